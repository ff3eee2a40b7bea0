"""Dry-run previews of the changes a load would make."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.ingest.delivery import ExtractBatch


def upsert_changes(target: DataFrame, batch: ExtractBatch) -> DataFrame:
    """Return the keys the batch would insert or update, with old and new values. No-op updates are excluded."""
    table = batch.extract.table
    value_columns = table.value_columns
    before = target.selectExpr(
        *table.key,
        "true AS is_known",
        *(f"{name} AS old_{name}" for name in value_columns),
    )
    after = (
        batch.merged_into(target)
        .where("changes_applied > 0")
        .selectExpr(*table.key, *(f"{name} AS new_{name}" for name in value_columns))
    )
    is_unchanged = " AND ".join(f"old_{name} <=> new_{name}" for name in value_columns)
    return (
        after.join(before, list(table.key), "left")
        .where(f"is_known IS NULL OR NOT ({is_unchanged})")
        .selectExpr(
            *table.key,
            "IF(is_known, 'update', 'insert') AS change_type",
            *(
                f"{prefix}_{name}"
                for name in value_columns
                for prefix in ("old", "new")
            ),
        )
    )


def refresh_diff(
    target: DataFrame, batch: ExtractBatch, date_column: str = "oper_date"
) -> DataFrame:
    """Count the rows a full refresh would keep, add and remove per day. Each duplicate is counted separately."""
    columns = batch.extract.table.columns
    refreshed = batch.rows() if batch.takes_effect else target
    return (
        target.selectExpr(*columns, "1 AS old", "0 AS new")
        .union(refreshed.selectExpr(*columns, "0 AS old", "1 AS new"))
        .groupBy(*columns)
        .agg(*exprs("sum(old) AS old", "sum(new) AS new"))
        .groupBy(date_column)
        .agg(
            *exprs(
                "sum(old) AS old_rows",
                "sum(new) AS new_rows",
                "sum(least(old, new)) AS kept_rows",
            )
        )
        .selectExpr(
            "*",
            "new_rows - kept_rows AS added_rows",
            "old_rows - kept_rows AS removed_rows",
            "kept_rows < greatest(old_rows, new_rows) AS needs_recompute",
        )
    )
