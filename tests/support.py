"""Test helpers for building small ledger datasets and comparing query results."""

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerspark import Warehouse, schema
from ledgerspark.sources.extracts import EXTRACTS, LineTables

INPUT_TABLES = {
    table.name: table
    for table in (
        *schema.DETAIL_TABLES,
        schema.STAMPED_POSTINGS,
        schema.AUDIT_LOG,
        *map(LineTables.line_table, EXTRACTS),
    )
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(table: schema.Table, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing fields are null; dates, timestamps and decimals may be strings."""
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    columns = {}
    for field in table.fields:
        if field.type.startswith("decimal"):
            arrow_type, parse = (
                pa.decimal128(*map(int, field.type[8:-1].split(","))),
                Decimal,
            )
        else:
            arrow_type = _ARROW_TYPES[field.type]
            parse = {"date": day, "timestamp_ntz": datetime.fromisoformat}.get(
                field.type
            )
        values = [row.get(field.name) for row in records]
        columns[field.name] = pa.array(
            [parse(str(v)) if parse and v is not None else v for v in values],
            arrow_type,
        )
    return pa.table(columns)


def make_df(spark: SparkSession, table: schema.Table, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_folder(path: Path, **tables: list) -> str:
    """Write all input tables as Parquet and return the folder path. Unspecified tables are written empty."""
    path.mkdir(parents=True, exist_ok=True)
    assert tables.keys() <= INPUT_TABLES.keys()
    for name, table in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(table, tables.get(name, [])), path / f"{name}.parquet"
        )
    return str(path)


def make_extract_lines(**files: list[str]) -> list[tuple]:
    """Build line table rows of (line ID, file name, line) from each file's list of lines."""
    file_lines = [
        (f"{name}.csv", line) for name, lines in files.items() for line in lines
    ]
    return [(line_id, *line) for line_id, line in enumerate(file_lines, 1)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given column expressions, as sorted tuples with nulls first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def list_data_files(
    warehouse: Warehouse, table: schema.Table, pattern: str = "*"
) -> set[Path]:
    """Return the Parquet files in partitions matching ``pattern``. Every write generates new file names."""
    return set(
        Path(urlparse(warehouse.location(table)).path).glob(f"*={pattern}/*.parquet")
    )


def count_audit_rows(warehouse: Warehouse) -> Counter:
    """Count audit log rows per table name."""
    return Counter(
        name
        for (name,) in collect_sorted_rows(
            warehouse.read(schema.AUDIT_LOG), "table_name"
        )
    )


def with_failing_row(df: DataFrame) -> DataFrame:
    """Append a row whose task fails with "disk full" while the other rows are being written."""
    name, dtype = df.dtypes[0]
    failing_df = df.sparkSession.range(1).selectExpr(
        f"CAST(raise_error('disk full ' || id) AS {dtype}) AS {name}"
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


def query_duckdb(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``folder``. Return (column name, Spark type) pairs and sorted rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        result = connection.sql(sql)
        dtypes = [str(dtype).lower().replace(" ", "") for dtype in result.types]
        columns = [
            (name, _DUCKDB_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, dtypes)
        ]
        return columns, _sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, with a small tolerance for floats."""
    columns, expected = query_duckdb(folder, sql)
    assert df.dtypes == columns
    actual = collect_sorted_rows(df)
    if len(actual) == len(expected) and all(map(_rows_match, actual, expected)):
        return
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    raise AssertionError(
        f"{unexpected.total()} surplus rows, such as {list(unexpected)[:2]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:2]}"
    )


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return actual == expected or all(
        (
            math.isclose(a, e, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(e, float)
            else a == e
        )
        for a, e in zip(actual, expected)
    )


def _sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
