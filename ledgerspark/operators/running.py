"""Running totals and row numbers over groups of any size.

A window function processes each group in a single task. Here, large groups are range-partitioned into blocks
instead. Each block computes its own running totals and adds the sum of the preceding blocks as an offset.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import exprs
from ledgerspark.operators.skew import build_salt_count_expr
from ledgerspark.staging import materialize


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add a running total, including the current row, for each ``name: column`` pair in ``totals``.

    Rows are grouped by ``keys`` and sorted by ``order`` ascending, nulls first. Each total keeps its column's
    type and treats nulls as 0. Only hot keys incur the cost of splitting into blocks. They are detected in
    ``sized_like``, if given: a table that is cheaper to read and has at least as many rows per key.
    """
    salt_count_expr = build_salt_count_expr(
        rows if sized_like is None else sized_like, keys
    )
    if salt_count_expr is None:
        return _with_window_totals(rows, keys, order, totals)
    non_skewed_df = _with_window_totals(
        rows.where(f"{salt_count_expr} = 1"), keys, order, totals
    )
    return non_skewed_df.unionByName(
        blockwise_totals(rows.where(f"{salt_count_expr} > 1"), keys, order, totals)
    )


def blockwise_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Compute :func:`running_totals` when all groups are large, or over the whole table if ``keys`` is empty."""
    # The input partition ID lets identical rows be split across blocks. Range boundaries are sampled, so the
    # blocks are materialized to keep both reads consistent.
    blocks = materialize(
        rows.selectExpr("*", "spark_partition_id() AS _origin")
        .repartitionByRange(*keys, *order, "_origin")
        .selectExpr(*rows.columns, "spark_partition_id() AS _block")
    ).selectExpr("*", f"struct({', '.join(keys) or '_block >= 0'}) AS _group")

    dtypes = dict(rows.dtypes)
    preceding_window = "OVER (PARTITION BY _group ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = (
        blocks.groupBy("_group", "_block")
        .agg(*exprs(*(f"sum({column}) AS {name}" for name, column in totals.items())))
        .selectExpr(
            "_group",
            "_block",
            f"count(1) {preceding_window} > 0 AS _continued",
            *(
                f"CAST(sum({name}) {preceding_window} AS {dtypes[column]}) AS _{name}"
                for name, column in totals.items()
            ),
        )
        .where("_continued")
    )
    # Only a block's first group can continue from an earlier block, so the broadcast has at most one row per block.
    local_totals = _with_window_totals(blocks, ["_block", *keys], order, totals)
    return local_totals.join(
        F.broadcast(offsets), ["_group", "_block"], "left"
    ).selectExpr(
        *rows.columns,
        *(
            f"CAST({name} + coalesce(_{name}, 0) AS {dtypes[column]}) AS {name}"
            for name, column in totals.items()
        ),
    )


def _with_window_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    running_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    return rows.selectExpr(
        "*",
        *(
            f"CAST(coalesce(sum({column}) {running_window}, 0) AS {dtypes[column]}) AS {name}"
            for name, column in totals.items()
        ),
    )
