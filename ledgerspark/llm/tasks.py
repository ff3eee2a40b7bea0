"""Run vectorized code on bounded-size chunks inside Spark tasks."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.skew import get_shuffle_partitions
from ledgerspark.runtime import input_bytes

CHUNK_BYTES = 1 << 19

_CELLS_PER_PIECE = 1 << 13
_BYTES_PER_PARTIAL_SUM = 1 << 30
_UNKNOWN_SIZE = 1 << 60


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each at most ``size`` bytes excluding its first text.

    Nulls become empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    chunk_starts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(texts)]):
        # Copy the slice, because some Arrow string kernels misread slices with a large buffer offset.
        chunk = (
            pa.concat_arrays([texts[start:stop]]).fill_null("").cast(pa.large_string())
        )
        try:
            chunk.validate(full=True)
        except pa.ArrowInvalid:
            raw = chunk.view(pa.large_binary()).to_pylist()
            chunk = pa.array(
                [text.decode(errors="replace") for text in raw], chunk.type
            )
        yield chunk
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to chunks of ``text`` in an Arrow UDF. ``func`` must return one value per text."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, text_chunks(texts))

    return F.arrow_udf(map_batches, return_type)(text)


def with_fields(df: DataFrame, struct_col: Column, *names: str) -> DataFrame:
    """Add struct fields as top-level columns, replacing any existing columns with the same names."""
    return df.withColumns({name: struct_col[name] for name in names})


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return a task count that saturates the cluster and caps each task's stored input at ``bytes_per_task``."""
    size = input_bytes(df)
    tasks_by_size = (
        size // bytes_per_task + 1
        if size < _UNKNOWN_SIZE
        else get_shuffle_partitions(df)
    )
    return max(tasks_by_size, 2 * df.sparkSession.sparkContext.defaultParallelism)


def partition_for_aggregation(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` into a few large partitions, for aggregations where each task emits a large partial result."""
    return df.coalesce(estimate_task_count(df, _BYTES_PER_PARTIAL_SUM))


def aggregate_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate ``df`` into an array of ``shape``, using ``accumulate(total, batch)`` to add each batch in place.

    Each task computes a partial sum, and the partial sums are merged chunk by chunk in a shuffle, so the driver
    collects only one array regardless of the number of tasks.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        cells = total.ravel()
        yield from _pieces(
            {
                offset: cells[offset : offset + _CELLS_PER_PIECE]
                for offset in range(0, len(cells), _CELLS_PER_PIECE)
            }
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = {}
        for batch in batches:
            for offset, cells in zip(batch["at"].to_pylist(), batch["cells"]):
                chunks[offset] = chunks.get(offset, 0) + np.frombuffer(
                    cells.as_buffer()
                )
        yield from _pieces(chunks)

    schema = "at bigint, cells binary"
    partial_sums = partition_for_aggregation(df).mapInArrow(
        compute_partial_sums, schema
    )
    total = np.zeros(shape)
    for offset, cells in (
        partial_sums.repartition("at").mapInArrow(merge_partial_sums, schema).collect()
    ):
        total.ravel()[offset : offset + _CELLS_PER_PIECE] = np.frombuffer(cells)
    return total


def _pieces(chunks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for offset, cells in chunks.items():
        if cells.any():
            yield pa.record_batch({"at": [offset], "cells": [cells.tobytes()]})
