"""Schema inference for files that have no target table yet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs, text_literal
from ledgerspark.functions import fields as csv
from ledgerspark.ingest.parsing import read_headers, split_lines

# Eighteen digits always fit a 64-bit integer, so twenty-digit account numbers stay text.
_INTEGER = "-?[0-9]{1,18}"
_DECIMAL = _INTEGER + r"\.[0-9]++"

# One bit flag per value type; the bitwise OR of a column's flags determines its type.
_IS_INTEGER = 1
_IS_DECIMAL = 2
_IS_DATE = 4
_IS_TEXT = 8


def infer_columns(
    lines: DataFrame,
    delimiter: str,
    day_first: bool = False,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Infer the narrowest type of each column in each file, and count its null and non-null values.

    Types are ``empty``, ``integer``, ``decimal``, ``date`` and ``text``. ``overrides`` sets the type of
    columns by name, e.g. to preserve leading zeros in codes. Malformed lines and files are skipped.
    """
    headers = read_headers(lines, delimiter)
    header_widths = headers.selectExpr(
        "file_name", "header_id", "array_size(names) AS width"
    )
    type_flag = f"""CASE
        WHEN value IS NULL THEN NULL
        WHEN {csv.matches("value", _INTEGER)} THEN {_IS_INTEGER}
        WHEN {csv.matches("value", _DECIMAL)} THEN {_IS_DECIMAL}
        WHEN {csv.parse_date("value", day_first)} IS NOT NULL THEN {_IS_DATE}
        ELSE {_IS_TEXT}
    END"""
    padded_fields = "concat(fields, array_repeat('', width - size(fields)))"
    column_stats = (
        split_lines(lines, header_widths, delimiter)
        .selectExpr(
            "file_name",
            f"posexplode(IF(NOT is_header AND size(fields) <= width, {padded_fields}, NULL))",
        )
        .selectExpr("file_name", "pos", f"{csv.missing_to_null('col')} AS value")
        .selectExpr("file_name", "pos", f"{type_flag} AS kind")
        .groupBy("file_name", "pos")
        .agg(
            *exprs(
                "count(1) AS field_count",
                "count(kind) AS value_count",
                "bit_or(kind) AS kinds",
            )
        )
    )
    override_branches = "".join(
        f"WHEN column_name = {text_literal(name)} THEN {text_literal(type_name)} "
        for name, type_name in (overrides or {}).items()
    )
    return (
        headers.selectExpr("file_name", "posexplode(names) AS (pos, column_name)")
        .join(column_stats, ["file_name", "pos"], "left")
        .selectExpr(
            "file_name",
            "pos + 1 AS field_no",
            "column_name",
            "coalesce(field_count - value_count, 0) AS null_count",
            "coalesce(value_count, 0) AS value_count",
            f"""CASE {override_branches}
                WHEN kinds IS NULL THEN 'empty'
                WHEN kinds = {_IS_INTEGER} THEN 'integer'
                WHEN kinds <= {_IS_INTEGER | _IS_DECIMAL} THEN 'decimal'
                WHEN kinds = {_IS_DATE} THEN 'date'
                ELSE 'text'
            END AS inferred_type""",
        )
    )
