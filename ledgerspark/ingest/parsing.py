"""Parse each line against its file's header, cast its fields and report validation errors."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions import fields as csv
from ledgerspark.operators.skew import join_lookup
from ledgerspark.operators.upsert import column_bit
from ledgerspark.schema import Table
from ledgerspark.sources.extracts import Extract
from ledgerspark.staging import materialize


def read_headers(lines: DataFrame, delimiter: str) -> DataFrame:
    """Return each file's ``header_id`` and lowercase column ``names`` (null if the header is malformed)."""
    # Finding the header by line ID first keeps the text out of the aggregation, which would have to sort it.
    header_ids = lines.groupBy("file_name").agg(*exprs("min(line_id) AS line_id"))
    return materialize(
        join_lookup(lines, header_ids, ["file_name", "line_id"], "left_semi")
        .selectExpr(
            "file_name",
            "line_id AS header_id",
            f"{csv.strip_carriage_return('line_text')} AS header",
        )
        .selectExpr(
            "file_name",
            "header_id",
            f"transform({csv.split_fields('header', delimiter)},"
            f" name -> {csv.ascii_lower(csv.unescape_quotes('name'))}) AS names",
        )
    )


def split_lines(lines: DataFrame, headers: DataFrame, delimiter: str) -> DataFrame:
    """Split header and non-empty data lines into ``fields``, joined to their file's row in ``headers``."""
    return (
        join_lookup(lines, headers, ["file_name"], "inner")
        .where(
            r"line_id = header_id OR line_text IS NULL OR line_text NOT IN ('', '\r')"
        )
        .selectExpr(
            "*",
            "line_id = header_id AS is_header",
            f"{csv.strip_carriage_return('line_text')} AS bare",
        )
        .selectExpr("*", f"{csv.split_fields('bare', delimiter)} AS fields")
    )


def parse_lines(lines: DataFrame, extract: Extract) -> DataFrame:
    """Return one row per header or non-empty data line, with fields cast to the table's schema.

    ``delivered`` is a bitmask of the columns present in the file's header. ``reason`` is null for a valid line,
    otherwise the first failed check among ``header`` (set on every line of the file), ``shape``, ``required``,
    ``type`` and ``length``. Only invalid lines retain their ``line_text``.
    """
    table = extract.table
    headers = _map_header_columns(read_headers(lines, extract.delimiter), table)
    metadata_columns = ["file_name", "line_id", "is_header", "delivered"]
    return (
        split_lines(lines, headers, extract.delimiter)
        .selectExpr(
            *metadata_columns,
            "line_text",
            "header_fits",
            "fields IS NULL OR size(fields) > width AS misshapen",
            *(
                f"{csv.missing_to_null(f'get(fields, at_{name})')} AS raw_{name}"
                for name in table.columns
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{csv.parse_value(f'raw_{field.name}', field.type, extract.day_first)} AS {field.name}"
                for field in table.fields
            ),
        )
        .selectExpr(
            *metadata_columns,
            *table.columns,
            "line_text",
            f"{_first_error_reason(table)} AS reason",
        )
        .selectExpr(
            *metadata_columns,
            *table.columns,
            "reason",
            "IF(reason IS NULL, NULL, line_text) AS line_text",
        )
    )


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that cause their file to be rejected. An invalid header is reported once per file."""
    # A plain filter would be pushed down below the parsing, re-evaluating it for every check in ``reason``.
    reported_reasons = (
        "IF(reason != 'header' OR reason = 'header' AND is_header, array(reason), NULL)"
    )
    return parsed.selectExpr(
        "line_id", "file_name", "line_text", f"explode({reported_reasons}) AS reason"
    )


def _map_header_columns(headers: DataFrame, table: Table) -> DataFrame:
    """Map the table's columns to their positions in each file and validate the header against the schema."""
    column_literals = ", ".join(f"'{name}'" for name in table.columns)
    required_checks = "".join(
        f" AND array_contains(names, '{field.name}')"
        for field in table.fields
        if field.required
    )
    column_bits = (
        f"IF(array_contains(names, '{name}'), {column_bit(table, name)}L, 0)"
        for name in table.columns
    )
    return headers.selectExpr(
        "file_name",
        "header_id",
        "size(names) AS width",
        f"(size(array_intersect(names, array({column_literals}))) = size(names){required_checks}) IS TRUE AS header_fits",
        f"{' + '.join(column_bits)} AS delivered",
        *(
            f"CAST(array_position(names, '{name}') - 1 AS int) AS at_{name}"
            for name in table.columns
        ),
    )


def _first_error_reason(table: Table) -> str:
    conditions_by_reason = {
        "header": ["NOT header_fits"],
        None: ["is_header"],
        "shape": ["misshapen"],
        "required": [
            f"raw_{field.name} IS NULL" for field in table.fields if field.required
        ],
        "type": [
            f"raw_{field.name} IS NOT NULL AND {field.name} IS NULL"
            for field in table.fields
            if field.type != "string"
        ],
        "length": [
            f"length({field.name}) > {field.max_length}"
            for field in table.fields
            if field.max_length
        ],
    }
    branches = (
        f"WHEN {' OR '.join(conditions)} THEN {repr(reason) if reason else 'NULL'}"
        for reason, conditions in conditions_by_reason.items()
        if conditions
    )
    return f"CASE {' '.join(branches)} END"
