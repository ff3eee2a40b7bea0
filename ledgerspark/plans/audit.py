"""Audit logging. A row is appended only after its step succeeds. No job depends on the log."""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs, text_literal
from ledgerspark.schema import AUDIT_LOG
from ledgerspark.sources.warehouse import Warehouse


@contextmanager
def audited(warehouse: Warehouse, table_name: str) -> Iterator[list[str]]:
    """Time a step and, on success, log a row for each message added to the yielded list."""
    messages: list[str] = []
    start_time = datetime.now(UTC).replace(tzinfo=None)
    start_monotonic = time.monotonic()
    yield messages
    duration = timedelta(seconds=time.monotonic() - start_monotonic)
    if messages:
        log_df = warehouse.spark.sql(
            f"""SELECT TIMESTAMP_NTZ '{start_time}' AS start_time,
                       TIMESTAMP_NTZ '{start_time + duration}' AS end_time,
                       {duration.total_seconds():.6f} AS duration,
                       {text_literal(table_name)} AS table_name,
                       explode(array({", ".join(map(text_literal, messages))})) AS message"""
        )
        warehouse.append(AUDIT_LOG, log_df)


def purge_log(warehouse: Warehouse, patterns: Sequence[str]) -> None:
    """Delete rows whose message matches any of the SQL ``LIKE`` patterns. Rows with a null message are kept."""
    if patterns:
        match_condition = " OR ".join(
            f"message LIKE {text_literal(pattern)}" for pattern in patterns
        )
        warehouse.recover(AUDIT_LOG)
        warehouse.replace(
            AUDIT_LOG,
            warehouse.read(AUDIT_LOG).where(f"({match_condition}) IS NOT TRUE"),
        )


def compute_log_growth(previous_log: DataFrame, current_log: DataFrame) -> DataFrame:
    """Return the previous, added and current audit log row counts per table name."""
    return (
        previous_log.selectExpr("table_name", "true AS is_earlier")
        .union(current_log.selectExpr("table_name", "false AS is_earlier"))
        .groupBy("table_name")
        .agg(
            *exprs(
                "count_if(is_earlier) AS earlier_rows",
                "count_if(NOT is_earlier) AS total_rows",
            )
        )
        .selectExpr(
            "table_name",
            "earlier_rows",
            "total_rows - earlier_rows AS new_rows",
            "total_rows",
        )
    )
