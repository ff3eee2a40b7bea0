"""Streaming ingestion of extract files, with the same validation, quarantine and audit logging as the nightly load.

Rows track their source files, so the result does not depend on arrival order, batch size or restarts. A file that
arrives in parts is revalidated and reapplied in full with each new part. If a later part causes the file to be
rejected, the changes from its earlier parts are rolled back.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions import exprs
from ledgerspark.ingest.delivery import ExtractBatch
from ledgerspark.operators.days import collect_distinct_days
from ledgerspark.operators.skew import fits_broadcast, join_lookup
from ledgerspark.operators.upsert import with_lineage_columns, upsert_with_lineage
from ledgerspark.plans.load import load_delivery
from ledgerspark.schema import POSTINGS, STAMPED_POSTINGS, Table
from ledgerspark.sources.extracts import POSTING_EXTRACT, Extract, ExtractSource
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.staging import materialize_and_count
from ledgerspark.streaming.sinks import for_each_batch


def ingest_postings(
    warehouse: Warehouse,
    source: ExtractSource,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append postings from accepted files, skipping those already in the table."""
    return _load_batches(
        warehouse,
        source,
        POSTING_EXTRACT,
        with_lineage_columns(STAMPED_POSTINGS),
        _filter_new_rows,
        checkpoint,
        every,
    )


def upsert_files(
    warehouse: Warehouse,
    source: ExtractSource,
    extract: Extract,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert files into a keyed table. On conflict, the file whose name sorts last wins, regardless of arrival time."""
    if not extract.table.key:
        raise ValueError(f"{extract.table.name} has no key to upsert by")

    def merge_changes(delivery: ExtractBatch, stored: DataFrame) -> DataFrame:
        return upsert_with_lineage(stored, delivery.changes(), extract.table)

    return _load_batches(
        warehouse,
        source,
        extract,
        with_lineage_columns(extract.table),
        merge_changes,
        checkpoint,
        every,
    )


def _load_batches(
    warehouse: Warehouse,
    source: ExtractSource,
    extract: Extract,
    table: Table,
    transform: Callable[[ExtractBatch, DataFrame], DataFrame],
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming load. The output of ``transform`` replaces stored rows in a keyed table, or is appended."""

    def write_batch(delivery: ExtractBatch) -> int:
        warehouse.recover(table)
        days = (
            collect_distinct_days(delivery.parsed, table.partition_by)
            if table.partition_by
            else None
        )
        stored = (
            warehouse.read(table) if days is None else warehouse.read_days(table, days)
        )
        if (
            rejected_sources_df := _find_rejected_sources(stored, delivery)
        ) is not None:
            # Values overwritten by a rejected file can only be recovered from the other files, so replay them all.
            restored_df = _roll_back_rejected_rows(
                warehouse.read(table), rejected_sources_df
            )
            result_df = transform(
                ExtractBatch.check(source.lines(extract), extract), restored_df
            )
            result_df = (
                result_df
                if table.key
                else result_df.unionByName(restored_df, allowMissingColumns=True)
            )
            return warehouse.replace(table, result_df, tally="changes_applied")
        if not delivery.takes_effect:
            return 0
        if not table.key:
            return warehouse.append(
                table, transform(delivery, stored), tally="changes_applied"
            )
        if days is None:
            return warehouse.replace(
                table, transform(delivery, stored), tally="changes_applied"
            )
        return warehouse.replace_partitions(
            table, transform(delivery, stored), days, tally="changes_applied"
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        load_delivery(
            warehouse,
            extract,
            source.batch_lines(extract, batch_df),
            write_batch,
            batch_name,
        )

    return for_each_batch(source.stream(extract), process_batch, checkpoint, every)


def _find_rejected_sources(
    stored: DataFrame, delivery: ExtractBatch
) -> DataFrame | None:
    """Return the ``set_by`` values that reference a file rejected in this batch, or None if there are none."""
    if not delivery.totals.files_refused:
        return None
    lineage_df = (
        stored.select("set_by")
        .distinct()
        .selectExpr("set_by", "explode(set_by) AS file_name")
    )
    rejected_files_df = join_lookup(
        lineage_df, delivery.faulty_files(), ["file_name"], "left_semi"
    )
    rejected_sources_df, count = materialize_and_count(
        rejected_files_df.select("set_by").distinct()
    )
    return rejected_sources_df if count else None


def _roll_back_rejected_rows(
    stored: DataFrame, rejected_sources_df: DataFrame
) -> DataFrame:
    valid_df, invalid_df = (
        join_lookup(stored, rejected_sources_df, ["set_by"], how)
        for how in ("left_anti", "left_semi")
    )
    return valid_df.unionByName(
        invalid_df.where("original IS NOT NULL").select("original.*"),
        allowMissingColumns=True,
    )


def _filter_new_rows(delivery: ExtractBatch, stored: DataFrame) -> DataFrame:
    """Deduplicate postings against the target table. A duplicate can only be in the same date partition."""
    join_keys_df = delivery.usable.select(
        "oper_date", "credit_account_rk", "debet_account_rk"
    ).distinct()
    if fits_broadcast(join_keys_df):
        # Prefilter with a broadcast semi-join so a small batch shuffles only candidate duplicates, not full partitions.
        stored = stored.join(
            F.broadcast(join_keys_df), join_keys_df.columns, "left_semi"
        )
    return (
        delivery.usable.select(*POSTINGS.columns, "file_name")
        .unionByName(stored.select(*POSTINGS.columns), allowMissingColumns=True)
        .groupBy(*POSTINGS.columns)
        .agg(
            *exprs(
                "any(file_name IS NULL) AS is_stored", "array(min(file_name)) AS set_by"
            )
        )
        .where("NOT is_stored")
        .selectExpr(
            *POSTINGS.columns,
            "set_by",
            "localtimestamp() AS received_at",
            "1 AS changes_applied",
        )
    )
