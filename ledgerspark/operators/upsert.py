"""Upserts on plain DataFrames."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import exprs
from ledgerspark.operators.skew import fits_broadcast
from ledgerspark.schema import Field, Table


def column_bit(table: Table, column: str) -> int:
    """Return the bit for ``column`` in the ``delivered`` bitmask."""
    return 1 << table.columns.index(column)


def upsert(
    target: DataFrame, changes: DataFrame, table: Table, order: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``target`` as if applied sequentially in ascending ``order``.

    A change overwrites exactly the columns in its ``delivered`` bitmask, even with null. The result has the
    table's columns and ``changes_applied``, the number of changes per key.
    """
    return _merge_affected_rows(
        target, changes, table, lambda df: _merge(df, changes, table, order)
    )


def with_lineage_columns(table: Table) -> Table:
    """Extend the table schema with two lineage columns, which are stored with the data but hidden from readers.

    ``set_by`` holds the source file of each column's value. ``original`` is the row before any of those files
    were applied, or null if one of them inserted it. Both are null in rows stored by other writers.
    """
    return table.with_field(Field("set_by", "array<string>")).with_field(
        Field("original", f"struct<{table.ddl}>")
    )


def upsert_with_lineage(
    target: DataFrame, changes: DataFrame, table: Table
) -> DataFrame:
    """:func:`upsert` in ``file_name`` and ``line_id`` order into a table extended by :func:`with_lineage_columns`.

    Each existing value is treated as a change from its source file, so the upsert is idempotent and independent
    of how files are ordered or batched.
    """

    def merge(df: DataFrame) -> DataFrame:
        positions = {column: i for i, column in enumerate(table.columns)}
        source_files = ", ".join(
            f"IF(delivered & {column_bit(table, column)} != 0, file_name, NULL)"
            for column in positions
        )
        original_expr = (
            f"IF(set_by IS NULL, struct({', '.join(positions)}), original) AS original"
        )
        order_template = "IF(line_id IS NULL OR set_by[{0}] IS NOT NULL, struct(set_by[{0}], line_id), NULL)"
        agg_exprs = exprs(
            *(
                f"max_by({column}, {order_template.format(positions[column])}) AS {column}"
                for column in table.value_columns
            ),
            f"array({', '.join(f'max(set_by[{i}])' for i in positions.values())}) AS set_by",
            "max(original) AS original",
            "count(line_id) AS changes_applied",
        )
        return (
            changes.selectExpr(
                *positions, "line_id", f"array({source_files}) AS set_by"
            )
            .unionByName(
                df.selectExpr(*positions, "set_by", original_expr),
                allowMissingColumns=True,
            )
            .groupBy(*table.key)
            .agg(*agg_exprs)
        )

    return _merge_affected_rows(target, changes, with_lineage_columns(table), merge)


def _merge_affected_rows(
    target: DataFrame,
    changes: DataFrame,
    table: Table,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``merge`` to ``target``. If a large table has few changes, unmatched rows bypass it to avoid a shuffle."""
    changed_keys = changes.select(*table.key).distinct()
    if fits_broadcast(target) or not fits_broadcast(changed_keys):
        return merge(target)
    matched_df, unmatched_df = (
        target.join(F.broadcast(changed_keys), list(table.key), how)
        for how in ("left_semi", "left_anti")
    )
    return merge(matched_df).unionByName(
        unmatched_df.selectExpr(*table.columns, "0 AS changes_applied")
    )


def _merge(
    target: DataFrame, changes: DataFrame, table: Table, order: Sequence[str]
) -> DataFrame:
    """Merge in one aggregation, treating target rows as the oldest changes. Map-side aggregation handles hot keys."""
    agg_exprs = (
        f"max_by({column}, IF(delivered IS NULL OR delivered & {column_bit(table, column)} != 0, _turn, NULL))"
        f" AS {column}"
        for column in table.value_columns
    )
    return (
        changes.selectExpr(*table.columns, *order, "delivered")
        .unionByName(target.selectExpr(*table.columns), allowMissingColumns=True)
        .selectExpr("*", f"struct({', '.join(order)}) AS _turn")
        .groupBy(*table.key)
        .agg(*exprs(*agg_exprs, "count(delivered) AS changes_applied"))
        .selectExpr(*table.columns, "changes_applied")
    )
