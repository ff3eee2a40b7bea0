"""Read the source system's CSV extracts as numbered lines.

Both sources return the same three columns: ``file_name``, ``line_id``, which increases within a file, and
``line_text``, which is null if the line cannot be decoded. The first line of each file is its header.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark import schema
from ledgerspark.functions import exprs
from ledgerspark.functions.fields import decode, matches
from ledgerspark.operators.skew import join_lookup
from ledgerspark.schema import Field, Table
from ledgerspark.sources.files import HadoopFileSystem
from ledgerspark.sources.folder import TableFolder
from ledgerspark.staging import materialize


@dataclass(frozen=True)
class Extract:
    """A detail table and the CSV dialect of its source files."""

    table: Table
    delimiter: str = ";"
    encoding: str = "utf-8"
    day_first: bool = False
    # For a table without a key: whether to keep identical lines instead of deduplicating them.
    keep_repeats: bool = False
    # Used for the entire file if any of its lines is invalid in the primary encoding.
    fallback_encoding: str | None = None


SNAPSHOT_EXTRACT = Extract(schema.SNAPSHOTS, delimiter=",", day_first=True)
POSTING_EXTRACT = Extract(schema.POSTINGS, day_first=True)
ACCOUNT_EXTRACT = Extract(schema.ACCOUNTS)
CURRENCY_EXTRACT = Extract(schema.CURRENCIES, encoding="windows-1252")
RATE_EXTRACT = Extract(schema.RATES)
CHART_EXTRACT = Extract(schema.CHART)
EXTRACTS = (
    SNAPSHOT_EXTRACT,
    POSTING_EXTRACT,
    ACCOUNT_EXTRACT,
    CURRENCY_EXTRACT,
    RATE_EXTRACT,
    CHART_EXTRACT,
)


def get_extract(name: str, **overrides: str | bool) -> Extract:
    """Return the extract definition for a detail table, with any dialect ``overrides`` applied."""
    for extract in EXTRACTS:
        if name in (extract.table.name, extract.table.qualified_name):
            return replace(extract, **overrides)
    raise ValueError(f"{name!r} is not one of the detail tables")


class ExtractSource(Protocol):
    def lines(self, extract: Extract) -> DataFrame:
        """Read all lines of the extract's files."""

    def unclaimed_headers(self) -> DataFrame:
        """Return the header line and ``table_name`` of each file that matches no known table."""

    def stream(self, extract: Extract) -> DataFrame:
        """Stream the extract's files as they arrive, in bounded micro-batches."""

    def batch_lines(self, extract: Extract, batch_df: DataFrame) -> DataFrame:
        """Return all lines received so far for the files in a micro-batch from :meth:`stream`."""


def _make_line_table(name: str, *content_fields: Field) -> Table:
    return Table(
        "raw",
        name,
        (Field("line_id", "bigint"), Field("file_name", "string"), *content_fields),
    )


_TEXT_TABLES = {
    schema.POSTINGS.name: _make_line_table(
        "posting_extract", Field("line_text", "string")
    ),
    schema.SNAPSHOTS.name: _make_line_table(
        "balance_extract", Field("line_text", "string")
    ),
    schema.ACCOUNTS.name: _make_line_table(
        "account_extract", Field("line_text", "string")
    ),
}
LOOKUP_LINES = _make_line_table(
    "lookup_extract", Field("table_name", "string"), Field("line_bytes", "binary")
)


@dataclass(frozen=True)
class LineTables:
    """Extracts already landed as Parquet, one row per line. Small lookup extracts share a table of raw bytes."""

    spark: SparkSession
    path: str
    parts_per_batch: int = 1000

    @staticmethod
    def line_table(extract: Extract) -> Table:
        return _TEXT_TABLES.get(extract.table.name, LOOKUP_LINES)

    def lines(self, extract: Extract) -> DataFrame:
        raw_df = TableFolder(self.spark, self.path).read(self.line_table(extract))
        if self.line_table(extract) != LOOKUP_LINES:
            return raw_df
        return _decode_lines(
            raw_df.where(f"table_name = '{extract.table.name}'"), extract
        )

    def unclaimed_lines(self) -> DataFrame:
        """Return the raw lines of files that match no known table."""
        known_tables = tuple(
            extract.table.name
            for extract in EXTRACTS
            if self.line_table(extract) == LOOKUP_LINES
        )
        return (
            TableFolder(self.spark, self.path)
            .read(LOOKUP_LINES)
            .where(f"table_name NOT IN {known_tables}")
        )

    def unclaimed_headers(self) -> DataFrame:
        header_aggs = exprs(
            "min(line_id) AS line_id",
            f"{decode('min_by(line_bytes, line_id)', 'utf-8')} AS line_text",
        )
        return (
            self.unclaimed_lines().groupBy("table_name", "file_name").agg(*header_aggs)
        )

    def stream(self, extract: Extract) -> DataFrame:
        folder = TableFolder(self.spark, self.path)
        return folder.stream(
            self.line_table(extract), maxFilesPerTrigger=str(self.parts_per_batch)
        ).select("file_name")

    def batch_lines(self, extract: Extract, batch_df: DataFrame) -> DataFrame:
        """Read each file named in the micro-batch in full, since one CSV file may span several Parquet part files."""
        file_names_df = materialize(batch_df.distinct())
        # The range filter lets the scan skip part files that only contain other file names.
        min_name, max_name = file_names_df.selectExpr(
            "min(file_name)", "max(file_name)"
        ).first()
        in_range_df = self.lines(extract).where(
            F.col("file_name").between(min_name, max_name)
        )
        return join_lookup(in_range_df, file_names_df, ["file_name"], "left_semi")


@dataclass(frozen=True)
class CsvFolder:
    """Extracts stored as files named ``<table name>.csv`` or ``<table name>_<anything>.csv``.

    To load a single table from differently named files, pass a glob pattern as ``names``.
    """

    spark: SparkSession
    path: str
    files_per_batch: int = 1000
    names: str | None = None

    def lines(self, extract: Extract) -> DataFrame:
        fs = HadoopFileSystem(self.spark, self.path)
        if not fs.exists(self.path):
            raise FileNotFoundError(f"No extract folder at {self.path}")
        patterns = {self._pattern(extract, suffix) for suffix in ("", "_*")}
        if not (
            matched_patterns := [pattern for pattern in patterns if fs.count(pattern)]
        ):
            return self.spark.sql(
                "SELECT 0L AS line_id, '' AS file_name, '' AS line_text WHERE false"
            )
        return self.batch_lines(
            extract,
            _select_raw_lines(self.spark.read.text(matched_patterns, lineSep="\n")),
        )

    def unclaimed_headers(self) -> DataFrame:
        table_regex = "|".join(extract.table.name for extract in EXTRACTS)
        matches_known_table = matches("file_name", rf"(?:{table_regex})(?:_.*)?\.csv")
        return (
            self.spark.read.format("binaryFile")
            .load(self.path, pathGlobFilter="*.csv")
            .selectExpr(
                "CAST(NULL AS string) AS table_name",
                "_metadata.file_name AS file_name",
                "1L AS line_id",
                "CAST(NULL AS string) AS line_text",
            )
            .where(f"NOT {matches_known_table}")
        )

    def stream(self, extract: Extract) -> DataFrame:
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return _select_raw_lines(
            reader.text(self._pattern(extract, "{,_*}"), lineSep="\n")
        )

    def batch_lines(self, extract: Extract, batch_df: DataFrame) -> DataFrame:
        """Number and decode lines, offsetting each file split by the line count of the preceding splits."""
        raw_df = materialize(
            batch_df.selectExpr("*", "monotonically_increasing_id() AS row_id")
        )
        lines_before = (
            "sum(lines) OVER (PARTITION BY file_name ORDER BY split_start) - lines"
        )
        offsets_df = materialize(
            raw_df.groupBy("file_name", "split_start")
            .agg(*exprs("count(1) AS lines", "min(row_id) AS first_row_id"))
            .selectExpr(
                "file_name",
                "split_start",
                f"{lines_before} + 1 - first_row_id AS shift",
            )
        )
        joined_df = join_lookup(
            raw_df, offsets_df, ["file_name", "split_start"], "inner"
        )
        return _decode_lines(
            joined_df.selectExpr(
                "row_id + shift AS line_id", "file_name", "line_bytes"
            ),
            extract,
        )

    def _pattern(self, extract: Extract, suffix: str) -> str:
        return f"{self.path}/{self.names or f'{extract.table.name}{suffix}.csv'}"


def _decode_lines(raw_df: DataFrame, extract: Extract) -> DataFrame:
    text_expr = decode("line_bytes", extract.encoding)
    if extract.fallback_encoding:
        invalid_files_df = (
            raw_df.where(f"{text_expr} IS NULL")
            .selectExpr("file_name", "true AS falls_back")
            .distinct()
        )
        raw_df = join_lookup(raw_df, materialize(invalid_files_df), ["file_name"])
        text_expr = f"IF(falls_back, {decode('line_bytes', extract.fallback_encoding)}, {text_expr})"
    return raw_df.selectExpr("line_id", "file_name", f"{text_expr} AS line_text")


def _select_raw_lines(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "CAST(value AS binary) AS line_bytes",
    )
