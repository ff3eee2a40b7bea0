"""Repartitioning helpers that reduce shuffle size and control file sizes in partitioned writes."""

from pyspark.sql import DataFrame

from ledgerspark.functions.money import AMOUNT
from ledgerspark.operators.skew import get_shuffle_partitions
from ledgerspark.runtime import estimate_input_rows, input_bytes

_SMALL_INPUT_BYTES = 16 * 2**20
_TASKS_FOR_SMALL_INPUT = 8
_MIN_BYTES_FOR_COUNT = 2**20
_ROWS_PER_WRITING_TASK = 4_000_000


def repartition_for_write(
    rows: DataFrame,
    column: str,
    num_partitions: int | None = None,
    is_balanced: bool = False,
) -> DataFrame:
    """Prepare ``rows`` for a write partitioned by ``column``, which has ``num_partitions`` distinct values if known.

    Without repartitioning, each task writes a file per partition, even if few rows of a large input are written.
    That is acceptable for a large input with ``is_balanced`` set: one already shuffled into tasks sized for this write.
    """
    if num_partitions == 1:
        return rows
    if input_bytes(rows) <= _SMALL_INPUT_BYTES:
        # Rebalancing such a small input would leave a single task writing every file.
        return rows.repartition(_TASKS_FOR_SMALL_INPUT, column)
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    return rows if is_balanced else rows.hint("rebalance", column)


def estimate_write_tasks(source: DataFrame, max_rows: int | str) -> int | None:
    """Estimate the tasks needed to sort a partitioned write in memory, or return ``None`` if any number is enough.

    ``max_rows`` is an upper bound on the rows written: a number, or a SQL aggregate over ``source``.
    """
    if input_bytes(source) <= _MIN_BYTES_FOR_COUNT:
        return None
    rows = (
        max_rows
        if isinstance(max_rows, int)
        else source.selectExpr(max_rows).first()[0]
    )
    tasks = rows // _ROWS_PER_WRITING_TASK + 1
    return (
        max(tasks, source.sparkSession.sparkContext.defaultParallelism)
        if tasks > 1
        else None
    )


def estimate_max_rows(source: DataFrame, growth: int) -> int | str:
    """Return ``max_rows`` for :func:`estimate_write_tasks`, given at most ``growth`` output rows per ``source`` row.

    Parquet footers avoid a count but ignore filters, so they are used only if the resulting task count does not
    exceed the number of shuffle partitions.
    """
    input_rows = estimate_input_rows(source)
    if (
        input_rows is not None
        and growth * input_rows
        < get_shuffle_partitions(source) * _ROWS_PER_WRITING_TASK
    ):
        return growth * input_rows
    return f"{growth} * count(1)"


def by_account(rows: DataFrame, *amounts: str, tasks: int | None = None) -> DataFrame:
    """Repartition ``rows`` by ``account_rk``. Each column in ``amounts`` may have a matching ``_rub`` column.

    Decimals of over 18 digits take three times the shuffle space, and for rouble accounts the ``_rub`` columns
    duplicate the amounts. Each row is therefore shuffled with one compact decimal per amount when that is lossless.
    """
    source_columns = {
        name: amount
        for amount in amounts
        for name in (amount, f"{amount}_rub")
        if name in rows.columns
    }
    compact_exprs = {amount: f"try_cast({amount} AS {AMOUNT})" for amount in amounts}
    is_lossless = " AND ".join(
        f"{name} <=> {compact_exprs[amount]}" for name, amount in source_columns.items()
    )
    compact_df = rows.selectExpr(
        *(name for name in rows.columns if name not in source_columns),
        *(
            f"IF({is_lossless}, {value}, NULL) AS {amount}"
            for amount, value in compact_exprs.items()
        ),
        f"IF({is_lossless}, NULL, struct({', '.join(source_columns)})) AS _in_full",
    )
    shuffled_df = (
        compact_df.repartition(tasks, "account_rk")
        if tasks
        else compact_df.repartition("account_rk")
    )
    return shuffled_df.selectExpr(
        *(
            (
                f"coalesce(_in_full.{name}, {source_columns[name]}) AS {name}"
                if name in source_columns
                else name
            )
            for name in rows.columns
        )
    )
