"""Helpers for reproducible model training."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from ledgerspark.runtime import cached

_ROWS_PER_TASK = 500_000


def cache_with_deterministic_layout(
    df: DataFrame, keys: Sequence[str], estimated_rows: int
) -> AbstractContextManager[DataFrame]:
    """Cache ``df``, partitioned and sorted by its unique ``keys``. ``estimated_rows`` sets the partition count.

    Seeded sampling and floating-point sums depend on partitioning and row order, so a seed alone is not enough.
    """
    return cached(
        df.repartition(
            estimated_rows // _ROWS_PER_TASK + 2, *keys
        ).sortWithinPartitions(*keys)
    )
