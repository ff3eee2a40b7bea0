"""Connected components of accounts linked by postings in both directions."""

import math
import sys
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.operators.skew import join_lookup
from ledgerspark.staging import materialize, materialize_and_count

# Serialize this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_CHUNK = 2_000_000


def linked_groups(postings: DataFrame) -> DataFrame:
    """For each account with postings, return its connected component's smallest account key and size."""
    pairs = materialize(
        postings.groupBy(
            *exprs(
                "least(debet_account_rk, credit_account_rk) AS a",
                "greatest(debet_account_rk, credit_account_rk) AS b",
            )
        ).agg(*exprs("min(debet_account_rk) != max(debet_account_rk) AS is_mutual"))
    )
    members = connected_components(pairs.where("is_mutual").select("a", "b"))
    groups = members.groupBy("component").agg(
        *exprs("min(node) AS group_rk", "count(1) AS group_size")
    )
    return (
        pairs.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .join(join_lookup(members, groups, ["component"]), "node", "left")
        .selectExpr(
            "node AS account_rk",
            "coalesce(group_rk, node) AS group_rk",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def connected_components(
    edges: DataFrame, join_fn: Callable[..., DataFrame] = join_lookup
) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in the undirected edge list (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into a connected node of
    higher random priority, and the remaining edges form a smaller graph. Even a long path needs only a logarithmic
    number of iterations. Each task contracts across its local edges, not just between immediate neighbours.
    ``join_fn`` joins the labels to the edges.
    """
    label_history, edge_count = [], math.inf
    for seed in count():
        iteration_labels = materialize(
            edges.selectExpr(
                "a",
                "b",
                f"xxhash64({seed}, a) AS a_rank",
                f"xxhash64({seed}, b) AS b_rank",
            )
            .mapInArrow(
                _find_partition_roots, "node bigint, leader bigint, leader_rank bigint"
            )
            .groupBy("node")
            .agg(*exprs("min_by(leader, leader_rank) AS component"))
        )
        label_history.append(iteration_labels)
        if edge_count < _EDGES_PER_CHUNK:
            break
        edges, edge_count = materialize_and_count(
            _relabel(
                _relabel(edges, "a", iteration_labels, join_fn),
                "b",
                iteration_labels,
                join_fn,
            )
            .where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        if not edge_count:
            break
        # Larger partitions contract further. Once the remaining edges fit in one chunk, the next iteration is the last.
        edges = edges.coalesce(edge_count // _EDGES_PER_CHUNK + 1)
    labels = label_history.pop()
    while label_history:
        labels = materialize(
            _relabel(label_history.pop(), "component", labels, join_fn)
        )
    return labels


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Replace node IDs in ``column`` with their component labels, leaving unmatched nodes unchanged."""
    labelled = join_fn(
        df, labels.selectExpr(f"node AS {column}", "component AS label"), [column]
    )
    return labelled.selectExpr(
        *(
            f"coalesce(label, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find component roots for a partition's edges, one chunk at a time to bound memory use."""
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= _EDGES_PER_CHUNK:
            yield _find_roots(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _find_roots(pa.Table.from_batches(chunk))


def _find_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in ``edges`` to the lowest-ranked node in its component, using vectorized union-find."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    endpoint_ranks = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    # Hashing a single 64-bit key is collision-free, so a rank uniquely identifies its node.
    ranks, first_indices, node_indices = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(ranks))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {"node": nodes, "leader": nodes[parent], "leader_rank": ranks[parent]}
    )
