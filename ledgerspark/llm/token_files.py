"""Store a tokenized corpus as flat binary files that a training job can memory-map.

The corpus is range-partitioned into shards by ``doc_id``. Each shard has three files of little-endian integers:

- ``<name>.bin``: the concatenated token ids of its documents; uint16 if they fit, otherwise uint32.
- ``<name>.idx``: the uint64 start offset of each document in those ids, followed by the final end offset.
- ``<name>.doc``: the int64 ``doc_id`` of each document with a non-null id.

The folder's ``manifest`` is a Parquet table of ``shard``, ``name``, ``id_bytes``, ``n_documents``, ``n_tokens``
and ``base``, the number of tokens in all preceding shards. It is written last, and readers only use the files
it lists, so orphaned files from lost executors are ignored.
"""

import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.encoding import Encoder, largest_id
from ledgerspark.llm.shared_files import unique_attempt_name, create, memory_map_file
from ledgerspark.llm.stages import workspace
from ledgerspark.llm.tasks import estimate_task_count, text_chunks
from ledgerspark.operators.running import blockwise_totals
from ledgerspark.sources.files import HadoopFileSystem
from ledgerspark.staging import materialize

_ENCODED_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20


def default_tokenizer() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | Path | None = None,
    end_id: int = 0,
    shard_bytes: int = 64 << 20,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    ``folder`` must not exist and must be accessible to all executors. ``tokenizer`` is the path to a ``tokenizers``
    library file. Each shard covers about ``shard_bytes`` of stored input. A null or empty text produces only
    ``end_id``. Rows with duplicate ids are all written, ordered by text hash, and null ids sort last. Other
    columns are ignored. Empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    fs = HadoopFileSystem(spark, folder)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} already exists")
    folder = fs.qualified(folder)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer or default_tokenizer()).read_text(encoding="utf-8")
    )
    id_bytes = 2 if max(largest_id(tokenizer_json.value), end_id) < 1 << 16 else 4

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield _write_shard(
                chain([first], batches),
                folder,
                Encoder(tokenizer_json.value),
                end_id,
                id_bytes,
            )

    # Including the source partition id lets range partitioning split duplicate rows across shards.
    keyed_df = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id",
        "text",
        "xxhash64(text) AS text_hash",
        "spark_partition_id() AS origin",
    )
    sort_keys = [keyed_df.doc_id.asc_nulls_last(), "text_hash"]
    with workspace(spark):
        shards = materialize(
            keyed_df.repartitionByRange(
                estimate_task_count(docs, shard_bytes), *sort_keys, "origin"
            )
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text")
            .mapInArrow(
                write_shard,
                "shard bigint, name string, id_bytes bigint, n_documents bigint, n_tokens bigint",
            )
        )
        manifest = blockwise_totals(shards, [], ["shard"], {"so_far": "n_tokens"})
        manifest.selectExpr(*shards.columns, "so_far - n_tokens AS base").write.parquet(
            f"{folder}/manifest"
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian uint32 integers.
    """
    folder = HadoopFileSystem(spark, folder).qualified(folder)
    manifest = spark.read.parquet(f"{folder}/manifest")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_shard(
                f"{folder}/{shard['name']}", shard["id_bytes"], shard["base"], packed
            )

    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartitionByRange(max(manifest.count(), 1), "shard").mapInArrow(
        read_shards, schema
    )


def token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return :func:`read_token_files` output with ``ids`` replaced by ``ids_crc32``, the CRC-32 of the packed ids."""
    documents = read_token_files(spark, folder, packed=True)
    return documents.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    encoder: Encoder,
    end_id: int,
    id_bytes: int,
) -> pa.RecordBatch:
    shard_id = TaskContext.get().partitionId()
    name = unique_attempt_name(shard_id)
    n_documents = 0
    n_tokens = 0
    stem = f"{folder}/{name}"
    with create(f"{stem}.bin") as id_file, create(f"{stem}.idx") as offset_file, create(
        f"{stem}.doc"
    ) as doc_file:
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            doc_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            for texts in text_chunks(batch["text"], _ENCODED_BYTES):
                ids, offsets = encoder.encode(texts)
                id_file.write(
                    np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
                )
                offset_file.write(
                    (n_tokens + offsets + np.arange(len(offsets)))[1:].astype("<u8")
                )
                n_documents, n_tokens = n_documents + len(texts), n_tokens + len(
                    ids
                ) + len(texts)
    row = {
        "shard": shard_id,
        "name": name,
        "id_bytes": id_bytes,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    return pa.RecordBatch.from_pylist([row])


def _read_shard(
    stem: str, id_bytes: int, base_offset: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    ids = np.frombuffer(memory_map_file(f"{stem}.bin"), f"<u{id_bytes}")
    offsets = np.frombuffer(memory_map_file(f"{stem}.idx"), "<u8").view(np.int64)
    doc_ids = np.frombuffer(memory_map_file(f"{stem}.doc"), "<i8")
    if offsets[-1] != len(ids):
        raise OSError(
            f"{stem}.bin holds {len(ids)} ids, but its offsets end at {offsets[-1]}"
        )
    batch_starts = np.flatnonzero(np.diff(offsets[1:] // _TOKENS_PER_BATCH, prepend=-1))
    for start, stop in pairwise([*batch_starts, len(offsets) - 1]):
        values = ids[offsets[start] : offsets[stop]].astype("<i4")
        bounds = (offsets[start : stop + 1] - offsets[start]).astype(np.int32)
        if packed:
            sequences = pa.Array.from_buffers(
                pa.binary(),
                stop - start,
                [None, *map(pa.py_buffer, (4 * bounds, values))],
            )
        else:
            sequences = pa.ListArray.from_arrays(bounds, values)
        batch_doc_ids = pa.array(doc_ids[start:stop])
        yield pa.record_batch(
            {
                "doc_id": pa.concat_arrays(
                    [
                        batch_doc_ids,
                        pa.nulls(len(sequences) - len(batch_doc_ids), pa.int64()),
                    ]
                ),
                "start": base_offset + offsets[start:stop],
                "n_tokens": np.diff(offsets[start : stop + 1]),
                "ids": sequences,
            }
        )
