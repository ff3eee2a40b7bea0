"""Temporary staging for multi-pass operators, and keys for joining their results back to the input rows."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.runtime import session_settings
from ledgerspark.staging import materialize, temporary_stages

_SETTINGS = {
    # Every pass is materialized to shared storage, so its shuffle files are not needed afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Executors hold several off-heap copies of each text batch, with allocations rounded up to a power of two.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    # Vectored reads also hold off-heap buffers, and offer little benefit when one column dominates the file.
    "parquet.hadoop.vectored.io.enabled": "false",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up the block's staged data on exit. Yield a function that materializes results that must outlive it."""
    outer_context = copy_context()
    with session_settings(spark, _SETTINGS), temporary_stages(spark):
        yield partial(outer_context.run, materialize)


def text_digest() -> Column:
    """Return the SHA-256 ``digest`` of ``text`` for use as a join key. Null is hashed as the empty string."""
    return F.expr("unhex(sha2(coalesce(text, ''), 256))").alias("digest")


def row_struct() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")
