"""Validation and preview queries for the pending extracts in a table folder."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions import exprs
from ledgerspark.ingest import previews
from ledgerspark.ingest.delivery import ExtractBatch
from ledgerspark.ingest.inference import infer_columns
from ledgerspark.ingest.parsing import get_invalid_lines, parse_lines
from ledgerspark.runtime import run_concurrently
from ledgerspark.sources import extracts
from ledgerspark.sources.extracts import EXTRACTS, LOOKUP_LINES, Extract, LineTables
from ledgerspark.sources.folder import TableFolder


def validate_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return every line that would cause its file to be rejected, with the reason."""
    source = LineTables(spark, folder)

    def find_errors(extract: Extract) -> DataFrame:
        return get_invalid_lines(
            parse_lines(source.lines(extract), extract)
        ).selectExpr(
            f"'{source.line_table(extract).name}' AS extract_name",
            "line_id",
            "file_name",
            "reason",
        )

    unmatched_headers = source.unclaimed_headers().selectExpr(
        f"'{LOOKUP_LINES.name}' AS extract_name",
        "line_id",
        "file_name",
        "'header' AS reason",
    )
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(find_errors, e) for e in EXTRACTS)),
        unmatched_headers,
    )


def extract_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each pending file's line counts, status and first invalid line. Files for unknown tables are rejected."""
    source = LineTables(spark, folder)

    def summarize_files(extract: Extract) -> DataFrame:
        batch = ExtractBatch(extract, parse_lines(source.lines(extract), extract))
        return batch.files().selectExpr(f"'{extract.table.name}' AS table_name", "*")

    is_non_empty = "line_bytes NOT IN (X'', X'0D')"
    unmatched_report = (
        source.unclaimed_lines()
        .groupBy("table_name", "file_name")
        .agg(
            *exprs(
                f"count_if({is_non_empty}) - int(min_by({is_non_empty}, line_id)) AS data_lines",
                "min(line_id) AS first_bad_line_id",
            )
        )
        .selectExpr(
            "*", "false AS accepted", "0L AS good_lines", "'header' AS first_reason"
        )
    )
    extract_reports = run_concurrently(
        spark, *(partial(summarize_files, extract) for extract in EXTRACTS)
    )
    return reduce(DataFrame.unionByName, [*extract_reports, unmatched_report])


def infer_extract_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of the posting, balance and account files from their contents alone."""
    source = LineTables(spark, folder)
    inferred = (
        infer_columns(
            source.lines(extract),
            extract.delimiter,
            extract.day_first,
            overrides={"currency_code": "text"},
        ).selectExpr(f"'{source.line_table(extract).name}' AS extract_name", "*")
        for extract in (
            extracts.POSTING_EXTRACT,
            extracts.SNAPSHOT_EXTRACT,
            extracts.ACCOUNT_EXTRACT,
        )
    )
    return reduce(DataFrame.union, inferred)


def balance_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the snapshots that the next balance load would insert or update."""
    return previews.upsert_changes(
        *_read_target_and_batch(spark, folder, extracts.SNAPSHOT_EXTRACT)
    )


def posting_refresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return a per-day summary of how the next full refresh would change the postings."""
    return previews.refresh_diff(
        *_read_target_and_batch(spark, folder, extracts.POSTING_EXTRACT)
    )


def _read_target_and_batch(
    spark: SparkSession, folder: str, extract: Extract
) -> tuple[DataFrame, ExtractBatch]:
    target = TableFolder(spark, folder).read(extract.table)
    return target, ExtractBatch.check(LineTables(spark, folder).lines(extract), extract)
