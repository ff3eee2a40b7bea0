"""The nightly load: validate the extracts, then fully refresh the postings and upsert the keyed tables."""

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame

from ledgerspark.ingest.delivery import ExtractBatch
from ledgerspark.operators.days import collect_distinct_days
from ledgerspark.plans.audit import audited
from ledgerspark.plans.progress import LOADED, get_loaded_tables, record_progress
from ledgerspark.runtime import run_concurrently
from ledgerspark.schema import QUARANTINE, get_table
from ledgerspark.sources.extracts import EXTRACTS, Extract, ExtractSource, get_extract
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.staging import temporary_stages

logger = logging.getLogger(__name__)

T = TypeVar("T")

RETRIES = 2


class LoadResult(NamedTuple):
    table_name: str
    files_accepted: int
    files_refused: int
    rows_read: int
    rows_loaded: int


def load_detail_layer(
    warehouse: Warehouse,
    source: ExtractSource,
    run_id: str | None = None,
    extracts: Sequence[Extract] = EXTRACTS,
    parallel: bool = True,
) -> list[LoadResult]:
    """Load all extracts and return one result per loaded table.

    Rerunning with the same ``run_id`` skips the tables that the run has already loaded. The tables
    are independent, so they load concurrently unless ``parallel`` is False.
    """
    run_id = _resolve_run_id(run_id)
    loaded_tables = get_loaded_tables(warehouse, run_id)

    def load_extract(extract: Extract) -> LoadResult:
        with temporary_stages(warehouse.spark):
            return load_table(warehouse, extract, source.lines(extract), run_id)

    def quarantine_unmatched_files() -> None:
        headers_df = source.unclaimed_headers().selectExpr("*", "'header' AS reason")
        if file_count := _quarantine(warehouse, headers_df, f"{run_id}.unclaimed"):
            logger.warning(
                "%d files are meant for no known table: see %s",
                file_count,
                QUARANTINE.qualified_name,
            )

    steps = [
        partial(load_extract, extract)
        for extract in extracts
        if extract.table.name not in loaded_tables
    ]
    steps.append(quarantine_unmatched_files)
    results = (
        run_concurrently(warehouse.spark, *steps)
        if parallel
        else [step() for step in steps]
    )
    return results[:-1]


def load_named_table(
    warehouse: Warehouse,
    name: str,
    source: ExtractSource,
    lenient: bool = False,
    **dialect: str | bool,
) -> LoadResult:
    """Load one of the six detail tables by name. ``dialect`` overrides fields of its :class:`Extract`."""
    extract = get_extract(name, **dialect)
    with temporary_stages(warehouse.spark):
        return load_table(warehouse, extract, source.lines(extract), lenient=lenient)


def load_table(
    warehouse: Warehouse,
    extract: Extract,
    lines_df: DataFrame,
    run_id: str | None = None,
    lenient: bool = False,
) -> LoadResult:
    """Validate one extract's lines, write the accepted rows, quarantine the invalid lines and log the load.

    One invalid line rejects the entire file, unless ``lenient`` is set, in which case its valid lines are loaded.
    """
    return load_delivery(
        warehouse, extract, lines_df, partial(store, warehouse), run_id, lenient
    )


def load_delivery(
    warehouse: Warehouse,
    extract: Extract,
    lines_df: DataFrame,
    write_batch: Callable[[ExtractBatch], int],
    run_id: str | None = None,
    lenient: bool = False,
) -> LoadResult:
    """Load an extract like :func:`load_table`, but with a custom writer.

    ``write_batch`` must be idempotent and return the number of rows loaded.
    """
    name, run_id = extract.table.name, _resolve_run_id(run_id)
    with audited(warehouse, name) as messages, temporary_stages(warehouse.spark):
        delivery = _with_retries(
            f"Checking {name}", lambda: ExtractBatch.check(lines_df, extract, lenient)
        )

        def quarantine_invalid_lines() -> None:
            invalid_df = delivery.set_aside().selectExpr("*", f"'{name}' AS table_name")
            _quarantine(warehouse, invalid_df, f"{run_id}.{name}")

        rows_loaded, _ = run_concurrently(
            warehouse.spark,
            lambda: _with_retries(f"Loading {name}", lambda: write_batch(delivery)),
            lambda: _with_retries(
                f"Quarantining lines of {name}", quarantine_invalid_lines
            ),
        )
        totals = delivery.totals
        if invalid_file_count := totals.files_refused:
            logger.warning(
                "%d files for %s have bad lines: see %s",
                invalid_file_count,
                name,
                QUARANTINE.qualified_name,
            )
        messages.append(
            f"Loaded {rows_loaded} rows; {totals.files_accepted} files were clean and "
            f"{totals.files_refused} had bad lines (run {run_id})"
        )
    record_progress(warehouse, name, LOADED, [run_id])
    return LoadResult(name, *totals, rows_loaded)


def store(warehouse: Warehouse, delivery: ExtractBatch) -> int:
    """Fully refresh a table without a key, or upsert a keyed table, rewriting only the partitions in the batch."""
    if not delivery.takes_effect:
        return 0
    table = delivery.extract.table
    warehouse.recover(table)
    if not table.key:
        return warehouse.replace(table, delivery.rows(), tally="1")
    if not table.partition_by:
        return warehouse.replace(
            table, delivery.merged_into(warehouse.read(table)), tally="changes_applied"
        )
    days = collect_distinct_days(delivery.usable, table.partition_by)
    merged_df = delivery.merged_into(warehouse.read_days(table, days))
    return warehouse.replace_partitions(table, merged_df, days, tally="changes_applied")


def summarize(warehouse: Warehouse, results: Sequence[LoadResult]) -> DataFrame:
    """Return the load results as a DataFrame, including each table's current row count."""

    def summarize_result(result: LoadResult) -> DataFrame:
        count_exprs = (
            f"{count}L AS {name}"
            for name, count in result._asdict().items()
            if name != "table_name"
        )
        return warehouse.read(get_table(result.table_name)).selectExpr(
            f"'{result.table_name}' AS table_name",
            *count_exprs,
            "count(1) AS rows_stored",
        )

    return reduce(DataFrame.union, map(summarize_result, results))


def _quarantine(warehouse: Warehouse, invalid_df: DataFrame, delivery: str) -> int:
    """Quarantine a batch's invalid lines, overwriting those from earlier attempts, and return the row count."""
    labelled_df = invalid_df.selectExpr("*", f"'{delivery}' AS delivery")
    return warehouse.replace_partitions(QUARANTINE, labelled_df, [delivery], tally="1")


def _with_retries(description: str, step: Callable[[], T]) -> T:
    for _ in range(RETRIES):
        try:
            return step()
        except Exception as error:
            logger.warning(
                "%s failed with %s; trying again", description, type(error).__name__
            )
    return step()


def _resolve_run_id(run_id: str | None) -> str:
    """Return ``run_id`` after validating it for use in a directory name, or generate one if it is None."""
    if run_id is None:
        return uuid.uuid4().hex
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", run_id):
        raise ValueError(
            f"A run id may hold only letters, digits, '_', '.' and '-', not {run_id!r}"
        )
    return run_id
