"""Nightly run metrics derived from the audit log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs, text_literal
from ledgerspark.functions.dates import day_array, on_days
from ledgerspark.periods import Period

# The word after a row count in a log message: Russian in legacy entries, English in those this package writes.
RUSSIAN_ROWS = "строк"
ENGLISH_ROWS = "rows"


def summarize_runs(
    audit_log: DataFrame,
    period: Period,
    row_count_suffixes: Sequence[str] = (RUSSIAN_ROWS, ENGLISH_ROWS),
) -> DataFrame:
    """Aggregate run counts, durations and reported row counts per table and day, including days with no runs."""
    row_count_pattern = text_literal(
        f"(?<![0-9])([0-9]++) (?:{'|'.join(row_count_suffixes)})"
    )
    daily_runs = (
        audit_log.selectExpr("*", "CAST(start_time AS date) AS run_date")
        .where(on_days("run_date", period))
        .distinct()
        .selectExpr("*", f"regexp_extract(message, {row_count_pattern}, 1) AS digits")
        .groupBy("table_name", "run_date")
        .agg(
            *exprs(
                "count(1) AS runs",
                "sum(duration) AS total_seconds",
                "max(duration) AS max_seconds",
                "sum(IF(length(digits) BETWEEN 1 AND 12, CAST(digits AS bigint), 0)) AS rows_reported",
            )
        )
    )
    calendar = (
        audit_log.select("table_name")
        .distinct()
        .selectExpr("*", f"explode({day_array(period)}) AS run_date")
    )
    return calendar.join(daily_runs, ["table_name", "run_date"], "left").selectExpr(
        "table_name",
        "run_date",
        "coalesce(runs, 0) AS runs",
        "coalesce(total_seconds, 0) AS total_seconds",
        "max_seconds",
        "coalesce(rows_reported, 0) AS rows_reported",
    )
