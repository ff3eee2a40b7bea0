import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerspark.llm import embeddings
from ledgerspark.llm.embeddings import find_similar_pairs, near_duplicate_vectors
from ledgerspark.llm.queries import near_duplicate_embeddings
from tests.llm.corpus import (
    assert_query_matches_sql,
    sort_rows,
    make_partitioned_df,
    table,
    with_conflicting_columns,
)
from tests.llm.graphs import build_adjacency_list, find_component_ids
from tests.support import collect_sorted_rows

EMBEDDINGS = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def generate_clustered_vectors(count, dimensions, seed=0):
    """Generate vectors in 12 clusters, with within-cluster similarity close to the threshold."""
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((12, dimensions)) * np.linspace(2, 0.2, dimensions)
    return (
        centroids[rng.integers(0, 12, count)]
        + rng.standard_normal((count, dimensions)) * 0.17
    )


def make_edge_case_rows():
    vectors = generate_clustered_vectors(300, 20).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 20,
        [None, *vectors[0][1:]],
        [math.nan] * 20,
        [math.inf, *vectors[0][1:]],
    ]
    edge_cases += [[1.0, 2.0], [3.0]]
    rows = [(n, vector, int(n % 4 == 0)) for n, vector in enumerate(vectors)]
    rows += [(400 + n, vector, 0) for n, vector in enumerate(edge_cases * 2)]
    rows += [(500 + n, vectors[1], 0) for n in range(100)]
    return [
        *rows,
        rows[2],
        (700, vectors[3], None),
        (701, vectors[3], None),
        (None, vectors[5], 0),
    ]


ROWS = make_edge_case_rows()


def brute_force(rows):
    def normalise(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return [x / math.hypot(*vector) for x in vector] if is_valid else []

    unit_vectors = [
        (label, normalise(vector) if label is not None else [])
        for _, vector, label in rows
    ]
    adjacency = build_adjacency_list(
        unit_vectors,
        lambda a, b: (a[0], len(a[1])) == (b[0], len(b[1]))
        and math.sumprod(a[1], b[1]) >= 0.98,
    )
    ids = [row[0] for row in rows]
    component_ids = find_component_ids(ids, adjacency)
    return sort_rows(
        (n, len(neighbours), min_id, n is not None and n == min_id)
        for n, neighbours, min_id in zip(ids, adjacency, component_ids)
    )


def test_edges_and_components_match_brute_force_across_many_tiles(at_scale):
    extremes = [
        (800, [x * 1e200 for x in ROWS[6][1]], 0),
        (801, [x * 1e-200 for x in ROWS[6][1]], 0),
    ]
    df = with_conflicting_columns(
        make_partitioned_df(at_scale, ROWS + extremes, EMBEDDINGS),
        "vector",
        "node",
        "n_links",
        "x",
    )
    assert collect_sorted_rows(near_duplicate_vectors(df, block_rows=8)) == brute_force(
        ROWS + extremes
    )


def test_query_matches_sql_when_tiles_are_compared_in_chunks(
    at_scale, tmp_path, monkeypatch
):
    monkeypatch.setattr(embeddings, "_ROWS_AT_ONCE", 5)
    pq.write_table(table(ROWS, EMBEDDINGS), tmp_path / "embeddings.parquet")
    assert_query_matches_sql(
        near_duplicate_embeddings, at_scale, tmp_path, "embeddings"
    )


def test_single_and_multi_tile_labels_match_brute_force(spark):
    assert collect_sorted_rows(
        near_duplicate_vectors(
            make_partitioned_df(spark, ROWS, EMBEDDINGS), block_rows=30
        )
    ) == brute_force(ROWS)


def test_vectors_are_not_replicated_when_label_fits_in_one_block(spark):
    unit_vector_expr = "array(cos(id), sin(id)) AS vector"
    nodes = spark.range(100).selectExpr(
        "id AS node", "1L AS copies", "id % 2 AS label", unit_vector_expr
    )
    assert embeddings._assign_tiles(nodes, 0.98, block_rows=50).count() == 100


def test_cosine_similarity_threshold_is_inclusive(at_scale):
    rows = [
        (1, [7, 1, 0], 0),
        (2, [7, 0, 1], 0),
        (3, [7, 1, 0], 1),
        (4, [7, 0, 1.000000001], 1),
    ]
    result = near_duplicate_vectors(make_partitioned_df(at_scale, rows, EMBEDDINGS))
    assert collect_sorted_rows(result) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_empty_input_returns_no_rows(at_scale):
    assert near_duplicate_vectors(
        make_partitioned_df(at_scale, [], EMBEDDINGS)
    ).isEmpty()


@pytest.mark.parametrize("dimensions", [1, 7, 8, 9, 64, 100])
@pytest.mark.parametrize("threshold", [0.3, 0.98])
def test_early_termination_finds_all_similar_pairs(dimensions, threshold):
    vectors = generate_clustered_vectors(200, dimensions)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    left, right = vectors[:80], vectors[80:]
    expected = np.nonzero(left @ right.T >= threshold)
    assert len(expected[0]) and np.array_equal(
        find_similar_pairs(left, right, threshold), expected
    )
