"""Merge per-tile links into duplicate groups without enumerating the pairs in a group."""

import numpy as np
from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.graph.groups import connected_components
from ledgerspark.operators.skew import join_shuffled
from ledgerspark.staging import materialize

TILE_RESULT_SCHEMA = "node bigint, leader bigint, together bigint, partners bigint"


class TileLinks:
    """Union-find over one tile, with a leader and a link count per node. Each node represents ``copies`` rows."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self.nodes, self.copies = nodes, copies
        self.leaders = np.arange(len(nodes))
        self.partners = np.zeros(len(nodes), np.int64)

    def link(self, index: int, neighbors: np.ndarray) -> None:
        self.partners[index] += self.copies[neighbors].sum()
        self.partners[neighbors] += self.copies[index]
        merge_mask = np.zeros(len(self.nodes), bool)
        merge_mask[self.leaders[neighbors]] = True
        self.leaders[merge_mask[self.leaders]] = self.leaders[index]

    def result(self) -> dict[str, np.ndarray]:
        """Return each linked node's leader, component size (``together``) and linked row count (``partners``)."""
        is_linked = self.partners > 0
        leaders = self.leaders[is_linked]
        return {
            "node": self.nodes[is_linked],
            "leader": self.nodes[leaders],
            "together": np.bincount(leaders)[leaders],
            "partners": self.partners[is_linked],
        }


def merge_tile_components(tile_results: DataFrame) -> DataFrame:
    """Return the global connected ``component`` of every ``node`` in ``tile_results``."""
    return connected_components(
        tile_results.where("node != leader").selectExpr("node AS a", "leader AS b"),
        join_shuffled,
    )


def assign_components(nodes: DataFrame, tile_results: DataFrame) -> DataFrame:
    """Add component assignments and link counts from ``tile_results`` to ``nodes``.

    A node is one distinct value, with its ``digest``, row count (``copies``) and minimum row id
    (``first_id``). The added columns are ``component_id``, the minimum id in its group; ``n_links``, the number
    of other rows linked to each copy; and ``is_first``, which is true for exactly one node per group.
    """
    link_counts = tile_results.groupBy("node").agg(*exprs("sum(partners) AS partners"))
    labelled = materialize(
        nodes.join(
            merge_tile_components(tile_results).join(link_counts, "node"),
            "node",
            "left",
        ).selectExpr(
            *nodes.columns,
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
    )
    representatives = materialize(
        labelled.where("n_links >= copies")
        .groupBy("component")
        .agg(
            *exprs(
                "min(struct(first_id IS NULL AS nameless, first_id, digest)) AS first"
            )
        )
    )
    return join_shuffled(labelled, representatives, ["component"]).selectExpr(
        *nodes.columns,
        "n_links",
        "coalesce(first.first_id, first_id) AS component_id",
        "coalesce(first.digest = digest, true) AS is_first",
    )
