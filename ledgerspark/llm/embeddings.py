"""Exact near-duplicate detection for embeddings, using tiled comparison along their principal axes.

Unit vectors are rotated so that their leading coordinates carry the most variance. This preserves cosine
similarity and enables two optimizations. Similar vectors lie in neighbouring cells of a grid on the first two
axes, so for a large label only those cells are compared. Within a tile, the first few coordinates and the norms
of the remaining ones give an upper bound that prunes nearly every pair.
"""

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import exprs
from ledgerspark.llm.groups import TILE_RESULT_SCHEMA, TileLinks, assign_components
from ledgerspark.llm.stages import workspace
from ledgerspark.llm.tasks import aggregate_array
from ledgerspark.llm.words import lengths_to_offsets
from ledgerspark.operators.skew import (
    LookupJoin,
    fits_broadcast,
    join_lookup,
    join_shuffled,
)
from ledgerspark.staging import materialize

_MAX_ROTATED_DIMENSIONS = 4096
_LEADING_DIMENSIONS = 8
_BLOCK_VALUES = 4_000_000
_ROWS_AT_ONCE = 512
# The grid replicates each vector to nine or more tiles, which is not worthwhile for a label with this few blocks.
_BLOCKS_WITHOUT_GRID = 4
# Allows for floating-point error in a cosine similarity that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-14

_IS_COMPARABLE = "label IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.98, block_rows: int = 8192
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows are linked if they share a ``label`` and their ``embedding`` cosine similarity, in double precision, is
    at least ``threshold``. ``n_links`` counts the other directly linked rows, ``component_id`` is the smallest ID
    in the connected component, and rows with that ID are kept. A row has no links if its label is null or its
    vector is null, empty, zero or has a null or non-finite element. Vectors of different lengths never link.
    Duplicate rows link to each other and each get a result. A row with a null ID links like any other but is
    not kept. Other columns are ignored. ``block_rows`` limits the tile size and does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    rows = embeddings.selectExpr(
        "vec_id", "label", "CAST(embedding AS array<double>) AS vector"
    ).selectExpr(
        "*",
        f"IF({_IS_COMPARABLE}, array(xxhash64(0, label, vector), xxhash64(1, vector, label)), NULL) AS digest",
    )
    with workspace(embeddings.sparkSession) as persist_result:
        distinct_vectors = materialize(
            rows.where("digest IS NOT NULL")
            .groupBy("digest", "label", "vector")
            .agg(*exprs("min(vec_id) AS first_id", "count(1) AS copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        nodes = materialize(
            distinct_vectors.withColumn(
                "vector", _rotate_to_principal_axes(distinct_vectors)
            )
        )
        tile_results = materialize(
            _assign_tiles(nodes, threshold, block_rows)
            .groupBy("label", "dimensions", "low_block", "high_block")
            .applyInArrow(
                lambda tile: _compare_tile(tile, threshold), TILE_RESULT_SCHEMA
            )
        )
        components = persist_result(
            assign_components(
                nodes.select("node", "digest", "first_id", "copies"), tile_results
            )
        )
    return (
        join_shuffled(rows.select("vec_id", "digest"), components, ["digest"])
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "coalesce(vec_id = component_id, false) AS kept")
    )


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices, in order, of unit vector pairs with cosine at least ``threshold``.

    Dot products are accumulated over coordinate ranges that double in length. The remainder of a dot product is
    at most the product of the two suffix norms, so a pair is pruned once its upper bound is below the threshold.
    """

    def compute_suffix_norms(vectors: np.ndarray, start: int) -> np.ndarray:
        return np.sqrt(np.einsum("ij,ij->i", vectors[:, start:], vectors[:, start:]))

    min_cosine, prefix_dims = threshold - _ROUNDING_TOLERANCE, _LEADING_DIMENSIONS
    # With the suffix norm as an extra coordinate, one matrix product gives every pair's initial upper bound.
    left_coords, right_coords = (
        np.column_stack(
            [side[:, :prefix_dims], compute_suffix_norms(side, prefix_dims)]
        )
        for side in (left, right)
    )
    upper_bounds = left_coords @ right_coords.T
    left_idx, right_idx = np.divmod(
        np.flatnonzero(upper_bounds >= min_cosine), len(right)
    )
    dot_products = (
        upper_bounds[left_idx, right_idx]
        - left_coords[left_idx, -1] * right_coords[right_idx, -1]
    )
    while len(left_idx) and prefix_dims < left.shape[1]:
        left_coords = left[:, prefix_dims : 2 * prefix_dims]
        right_coords = right[:, prefix_dims : 2 * prefix_dims]
        # When many pairs remain, one matrix product takes less time and memory than gathering their coordinates.
        if len(left_idx) * prefix_dims > len(left) * len(right):
            dot_products += (left_coords @ right_coords.T)[left_idx, right_idx]
        else:
            dot_products += np.einsum(
                "ij,ij->i", left_coords[left_idx], right_coords[right_idx]
            )
        prefix_dims *= 2
        is_candidate = (
            dot_products
            + compute_suffix_norms(left, prefix_dims)[left_idx]
            * compute_suffix_norms(right, prefix_dims)[right_idx]
            >= min_cosine
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        dot_products = dot_products[is_candidate]
    return left_idx, right_idx


def _rotate_to_principal_axes(vectors: DataFrame) -> Column:
    """Normalize ``vector`` and, if it has the most common dimensionality, rotate it onto the principal axes."""
    size_counts = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .where(f"size <= {_MAX_ROTATED_DIMENSIONS}")
    )
    modal_size = next(
        (row.size for row in size_counts.orderBy(F.desc("count"), "size").take(1)), 1
    )

    def accumulate_moments(moments: np.ndarray, batch: pa.RecordBatch) -> None:
        augmented = np.column_stack(
            [
                _normalize_vectors(batch["vector"])[0].reshape(-1, modal_size),
                np.ones(len(batch)),
            ]
        )
        moments += augmented.T @ augmented

    moments = aggregate_array(
        vectors.select("vector").where(f"size(vector) = {modal_size}"),
        accumulate_moments,
        (modal_size + 1, modal_size + 1),
    )
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    axes = vectors.sparkSession.sparkContext.broadcast(
        np.linalg.eigh(scatter).eigenvectors[:, ::-1].copy()
    )

    def rotate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values, lengths = _normalize_vectors(batch)
            has_modal_size = np.repeat(lengths == modal_size, lengths)
            values[has_modal_size] = (
                values[has_modal_size].reshape(-1, modal_size) @ axes.value
            ).ravel()
            yield pa.ListArray.from_arrays(lengths_to_offsets(lengths), values)

    return F.arrow_udf(rotate, "array<double>")("vector")


def _normalize_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened unit vectors and their sizes. Values are rescaled first so squares cannot overflow."""
    values = vectors.flatten().to_numpy()
    lengths = pc.list_value_length(vectors).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values * values, starts)), lengths),
        lengths,
    )


def _max_link_distance(threshold: float) -> float:
    """Return the maximum distance between linked unit vectors along any axis."""
    return math.sqrt(2 - 2 * threshold) + 1e-6


def _assign_tiles(nodes: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Split grid cells into blocks and assign each node to one tile per block in its 3x3 cell neighbourhood.

    A small label uses a single cell.
    """
    group_keys = ["label", "dimensions"]
    cell_keys = ["label", "dimensions", "x", "y"]
    block_count_expr = f"ceil(greatest(count(1) / {block_rows}, sum(dimensions) / {_BLOCK_VALUES})) AS parts"
    sized_nodes = nodes.withColumn("dimensions", F.size("vector"))
    large_groups = materialize(
        sized_nodes.groupBy(*group_keys)
        .agg(*exprs(block_count_expr))
        .where(f"parts > {_BLOCKS_WITHOUT_GRID}")
        .selectExpr(*group_keys, "true AS has_grid")
    )
    nodes_with_cells = join_lookup(sized_nodes, large_groups, group_keys).selectExpr(
        *sized_nodes.columns,
        f"IF(has_grid, floor(vector[0] / {_max_link_distance(threshold)}D), 0) AS x",
        f"IF(has_grid, floor(coalesce(get(vector, 1), 0) / {_max_link_distance(threshold)}D), 0) AS y",
    )
    cells = materialize(
        nodes_with_cells.groupBy(*cell_keys).agg(*exprs(block_count_expr))
    )
    neighbours = (
        cells.selectExpr("*", "x AS other_x", "y AS other_y")
        .withColumn("x", F.expr("explode(sequence(x - 1, x + 1))"))
        .withColumn("y", F.expr("explode(sequence(y - 1, y + 1))"))
        .withColumnRenamed("parts", "other_parts")
    )
    cell_join = LookupJoin.plan(
        nodes_with_cells, cell_keys, fits_broadcast(neighbours, growth=9)
    )
    node_columns = ["node", "copies", "vector", "label", "dimensions"]
    return (
        cell_join.join(
            cell_join.join(nodes_with_cells, cells, "inner"), neighbours, "inner"
        )
        .selectExpr("*", "explode(sequence(0L, other_parts - 1)) AS other_part")
        .selectExpr(
            *node_columns,
            "xxhash64(x, y, pmod(xxhash64(node), parts)) AS block",
            "xxhash64(other_x, other_y, other_part) AS other",
        )
        .selectExpr(
            *node_columns,
            "block",
            "least(block, other) AS low_block",
            "greatest(block, other) AS high_block",
        )
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's vectors in chunks, sorted along the first axis so that distant chunks can be skipped."""
    tile = tile.take(pc.sort_indices(pc.list_element(tile["vector"], 0)))
    links = TileLinks(tile["node"].to_numpy(), tile["copies"].to_numpy())
    vectors = pc.list_flatten(tile["vector"]).to_numpy().reshape(len(tile), -1)
    blocks = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    first_axis = vectors[:, 0]
    max_distance = _max_link_distance(threshold)
    for left, right in product(
        _pieces(blocks == low_block), _pieces(blocks == high_block)
    ):
        gap = max(
            first_axis[left[0]] - first_axis[right[-1]],
            first_axis[right[0]] - first_axis[left[-1]],
        )
        if gap <= max_distance and (low_block != high_block or left[0] <= right[0]):
            left_idx, right_idx = find_similar_pairs(
                vectors[left], vectors[right], threshold
            )
            is_new_pair = (low_block != high_block) | (
                left[left_idx] < right[right_idx]
            )
            left_idx = left[left_idx[is_new_pair]]
            right_idx = right[right_idx[is_new_pair]]
            for start, stop in pairwise(
                [*np.flatnonzero(np.diff(left_idx, prepend=-1)), len(left_idx)]
            ):
                links.link(left_idx[start], right_idx[start:stop])
    return pa.table(links.result())


def _pieces(block_mask: np.ndarray) -> list[np.ndarray]:
    """Split a block's row indices into chunks. Large blocks limit shuffle size; small chunks limit matrix size."""
    row_indices = np.flatnonzero(block_mask)
    return [
        row_indices[start : start + _ROWS_AT_ONCE]
        for start in range(0, len(row_indices), _ROWS_AT_ONCE)
    ]
