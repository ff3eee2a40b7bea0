"""Utilities for session configuration, input size estimation, caching and concurrent Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources.files import HadoopFileSystem

T = TypeVar("T")

_MAX_FOOTERS_TO_READ = 16

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Decimal overflow must fail the job rather than produce a null amount.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A month-end run compiles several hundred classes, and a streaming query reuses the same ones every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Decimal arithmetic is CPU-intensive, so even small shuffles benefit from high parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Listing a year of daily partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
}


def session_builder(app_name: str = "ledgerspark") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller configures the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def count_input_rows(rows: DataFrame) -> int | None:
    """Return the source row count if ``rows`` reads one small Parquet table, else ``None``. Runs no Spark job."""
    if rows._jdf.queryExecution().analyzed().collectLeaves().size() != 1:
        return None
    paths = [unquote(uri) for uri in rows.inputFiles()]
    if not 0 < len(paths) <= _MAX_FOOTERS_TO_READ or not all(
        path.endswith(".parquet") for path in paths
    ):
        return None
    return sum(map(HadoopFileSystem(rows.sparkSession, paths[0]).parquet_rows, paths))


def estimate_input_rows(rows: DataFrame) -> int | None:
    """Like :func:`count_input_rows`, for a table of any size. Samples Parquet footers to estimate rows per byte."""
    paths = sorted(unquote(uri) for uri in rows.inputFiles())
    if not paths or not all(path.endswith(".parquet") for path in paths):
        return None
    fs = HadoopFileSystem(rows.sparkSession, paths[0])
    stride = math.ceil(len(paths) / _MAX_FOOTERS_TO_READ)
    # Skip zero-byte files: they have no footer, and scans ignore them.
    sample_sizes = {path: size for path in paths[::stride] if (size := fs.size(path))}
    sample_row_count = sum(map(fs.parquet_rows, sample_sizes))
    return (
        input_bytes(rows) * sample_row_count // sum(sample_sizes.values())
        if sample_row_count
        else None
    )


def input_bytes(rows: DataFrame) -> int:
    """Return the total input size of ``rows`` in bytes, or a very large value if unknown. Runs no Spark job."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit. Lost cache blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, waiting for all of them to finish before raising the first failure."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
