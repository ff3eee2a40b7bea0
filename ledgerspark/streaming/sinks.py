"""Exactly-once micro-batch writes to the warehouse.

Spark can replay the last micro-batch after a restart, so writes must be idempotent.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.schema import Field, Table
from ledgerspark.sources.warehouse import PartitionValues, Warehouse
from ledgerspark.staging import temporary_stages

# Metadata column stored alongside the table's own columns but hidden from its readers.
_LAST_BATCH = Field("last_batch", "string")


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and a unique batch key that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_stages(batch_df.sparkSession):
            write_batch(batch_df, f"{query_id}.{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def accumulate(
    warehouse: Warehouse,
    table: Table,
    increments: DataFrame,
    batch_key: str,
    partitions: PartitionValues,
    maxima: Collection[str] = (),
) -> None:
    """Add ``increments`` (one row per key) to the given ``partitions``; ``maxima`` columns keep the greater value.

    The table is the only state, so no watermark is needed and late postings are never dropped. Each rewritten
    row is tagged with ``batch_key``, and rows that already have that tag are left unchanged. Replays are
    therefore idempotent even if an interrupted write committed only some of the partitions.
    """
    warehouse.recover(table)
    tagged_table = table.with_field(_LAST_BATCH)
    existing_df = warehouse.read_partitions(tagged_table, partitions)
    update_columns = [
        column for column in table.value_columns if column in increments.columns
    ]

    def build_merge_expr(column: str) -> str:
        if column not in update_columns:
            return column
        operands = f"{column}, more_{column}"
        combined = (
            f"greatest({operands})"
            if column in maxima
            else f"coalesce({column} + more_{column}, {operands})"
        )
        return (
            f"IF({_LAST_BATCH.name} = '{batch_key}', {column}, {combined}) AS {column}"
        )

    updates_df = increments.selectExpr(
        *table.key, *(f"{column} AS more_{column}" for column in update_columns)
    )
    merged_df = existing_df.join(updates_df, list(table.key), "full").selectExpr(
        *map(build_merge_expr, table.columns), f"'{batch_key}' AS {_LAST_BATCH.name}"
    )
    warehouse.replace_partitions(tagged_table, merged_df, partitions)
