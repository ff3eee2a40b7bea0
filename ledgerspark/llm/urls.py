"""Match URLs against allowlists and blocklists of any size, stored as memory-mapped sorted hash arrays.

A rule is a host concatenated with a path prefix, such as ``example.net/en/``. The index shards rules into Arrow
files sorted by 64-bit xxhash. Tasks memory-map the files instead of loading them, so tasks on the same machine
share one copy and lookups require no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.functions import exprs
from ledgerspark.llm.shared_files import unique_attempt_name, create, memory_map_file
from ledgerspark.llm.tasks import temp_column_name, with_fields
from ledgerspark.llm.words import concat_ranges
from ledgerspark.sources.files import HadoopFileSystem

_MANIFEST_SCHEMA = (
    "shard bigint, name string, host_labels array<int>, path_lengths array<int>"
)
_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_URL_PART = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"
_HOST = _ASCII_LOWER.format(_URL_PART.format(1))
_PATH = _URL_PART.format(2)


@dataclass(frozen=True)
class UrlIndex:
    """A URL rule index: its shard files, and the distinct host label counts and path lengths of its rules."""

    files: dict[int, str]
    n_shards: int
    host_labels: list[int]
    path_lengths: list[int]

    @classmethod
    def build(
        cls, rules: DataFrame, folder: str, shard_rules: int = 1_000_000
    ) -> UrlIndex:
        """Index each rule's ``host``, ``path`` and ``verdict`` in a new ``folder`` accessible to all executors.

        A null path matches every path. Any verdict other than ``allow`` blocks, even if the same rule is also
        listed as allowed. Rules without a host or a verdict are skipped.
        """
        spark = rules.sparkSession
        folder = HadoopFileSystem(spark, folder).qualified(folder)
        rules = rules.where("host != '' AND verdict IS NOT NULL")
        n_shards = rules.count() // shard_rules + 1
        (
            rules.groupBy(
                *exprs(
                    f"{_ASCII_LOWER.format('host')} AS host",
                    "coalesce(path, '') AS path",
                )
            )
            .agg(*exprs("every(verdict = 'allow') AS allows"))
            .selectExpr(
                "host || path AS rule",
                "xxhash64(host || path) AS key",
                f"pmod(xxhash64(host || path), {n_shards}) AS shard",
                "allows",
                "size(split(host, '[.]')) AS host_labels",
                "length(path) AS path_lengths",
            )
            .groupBy("shard")
            .applyInArrow(lambda shard: _write_shard(shard, folder), _MANIFEST_SCHEMA)
            .selectExpr("*", f"{n_shards} AS n_shards")
            .write.parquet(f"{folder}/manifest")
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> UrlIndex:
        """Open an existing index. Files not listed in its manifest are ignored."""
        folder = HadoopFileSystem(spark, folder).qualified(folder)
        shards = spark.read.parquet(f"{folder}/manifest").collect()
        return cls(
            {shard.shard: f"{folder}/{shard.name}" for shard in shards},
            max((shard.n_shards for shard in shards), default=1),
            sorted({n_labels for shard in shards for n_labels in shard.host_labels}),
            sorted({length for shard in shards for length in shard.path_lengths}),
        )

    def judge(self, pages: DataFrame, unlisted: str = "allow") -> DataFrame:
        """Look up each ``url`` and add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns.

        The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path extends
        from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule applies to its
        host and all subdomains, and matches paths by prefix. The longest match takes precedence; ties prefer a
        blocking rule, then the longer host. If no rule matches, ``rule`` is null and the verdict defaults to
        ``unlisted``. Rows are evaluated independently, so duplicates get the same result.
        """
        files, n_shards = self.files, self.n_shards

        def match_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            shards = {
                shard_id: pa.ipc.open_file(memory_map_file(uri)).get_batch(0)
                for shard_id, uri in files.items()
            }
            for candidates, keys in batches:
                yield _match_rules(candidates, keys, shards, n_shards, unlisted)

        candidates_col = temp_column_name()
        keys_col = temp_column_name()
        keyed_df = pages.withColumns(
            {
                "host": F.expr(_HOST),
                "path": F.expr(_PATH),
                candidates_col: F.expr(self._candidates()),
            }
        ).withColumn(
            keys_col,
            F.expr(f"transform({candidates_col}, candidate -> xxhash64(candidate))"),
        )
        best_match = F.arrow_udf(match_batches, "rule string, verdict string")(
            candidates_col, keys_col
        )
        return with_fields(keyed_df, best_match, "rule", "verdict").drop(
            candidates_col, keys_col
        )

    def _candidates(self) -> str:
        """Build SQL listing candidate rules for ``url`` per indexed label count and path length, shortest host first."""
        label_counts_sql, path_lengths_sql = (
            f"CAST(array({', '.join(map(str, sizes))}) AS array<int>)"
            for sizes in (self.host_labels, self.path_lengths)
        )
        return f"""
            transform(array(struct(split({_HOST}, '[.]') AS labels, {_PATH} AS path)), parts ->
                flatten(transform(filter({label_counts_sql}, n -> n <= size(parts.labels)), n ->
                    transform(filter({path_lengths_sql}, k -> k <= length(parts.path)), k ->
                        array_join(slice(parts.labels, -n, n), '.') || substring(parts.path, 1, k)))))[0]
        """


def _match_rules(
    candidates: pa.Array,
    keys: pa.Array,
    shards: dict[int, pa.RecordBatch],
    n_shards: int,
    unlisted: str,
) -> pa.Array:
    rules = candidates.flatten()
    keys = keys.flatten().to_numpy()
    is_listed = np.zeros(len(keys), bool)
    is_allowed = np.zeros(len(keys), bool)
    sort_order = np.lexsort((keys, keys % n_shards))
    bounds = np.searchsorted(keys[sort_order] % n_shards, np.arange(n_shards + 1))
    for shard_id, shard in shards.items():
        if len(probe_indices := sort_order[bounds[shard_id] : bounds[shard_id + 1]]):
            hits, verdicts = probe_shard(
                shard, keys[probe_indices], rules.take(probe_indices)
            )
            is_listed[probe_indices[hits]], is_allowed[probe_indices[hits]] = (
                True,
                verdicts,
            )

    hits = np.flatnonzero(is_listed)
    hits = hits[
        np.lexsort(
            (-hits, is_allowed[hits], -pc.utf8_length(rules.take(hits)).to_numpy())
        )
    ]
    url_indices, first_hits = np.unique(
        pc.list_parent_indices(candidates).to_numpy()[hits], return_index=True
    )
    best_indices = np.full(len(candidates), -1)
    best_indices[url_indices] = hits[first_hits]
    best_indices = pa.array(best_indices, mask=best_indices < 0)
    verdicts = pc.if_else(
        pa.array(is_allowed).take(best_indices), "allow", "block"
    ).fill_null(unlisted)
    return pa.StructArray.from_arrays(
        [rules.take(best_indices), verdicts], ["rule", "verdict"]
    )


def probe_shard(
    shard: pa.RecordBatch, keys: np.ndarray, rules: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``rules`` present in the shard, and whether each is an allow rule.

    Binary search finds all entries with a matching key, then string comparison filters out hash collisions.
    """
    shard_keys = shard["key"].to_numpy()
    starts = np.searchsorted(shard_keys, keys, side="left")
    counts = np.searchsorted(shard_keys, keys, side="right") - starts
    probe_indices = np.repeat(np.arange(len(keys)), counts)
    entries = shard.take(concat_ranges(starts, counts))
    is_match = pc.equal(entries["rule"], rules.take(probe_indices)).to_numpy(
        zero_copy_only=False
    )
    return (
        probe_indices[is_match],
        entries["allows"].to_numpy(zero_copy_only=False)[is_match],
    )


def _write_shard(rules: pa.Table, folder: str) -> pa.Table:
    shard_id = rules["shard"][0].as_py()
    name = f"{unique_attempt_name(shard_id)}.arrow"
    entries = (
        rules.select(["key", "rule", "allows"])
        .sort_by([("key", "ascending")])
        .combine_chunks()
    )
    with create(f"{folder}/{name}") as file, pa.ipc.new_file(
        file, entries.schema
    ) as writer:
        writer.write_table(entries)
    rule_sizes = {
        column: pa.array([rules[column].unique().to_numpy()])
        for column in ("host_labels", "path_lengths")
    }
    return pa.table({"shard": [shard_id], "name": [name], **rule_sizes})
