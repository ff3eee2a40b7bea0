import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm import jaccard
from ledgerspark.llm.queries import near_duplicate_documents
from ledgerspark.llm.shingles import Similarity, folded, overlap_bound, signature
from tests.llm.corpus import (
    TextGenerator,
    assert_query_matches_sql,
    sort_rows,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.llm.graphs import build_adjacency_list, find_component_ids
from tests.support import collect_sorted_rows


def make_edge_case_rows():
    generator = TextGenerator()
    base_text = generator.text(70)
    boilerplate = generator.text(60)
    long_text = generator.text(30_000)
    numbers = [str(n) for n in range(400)]
    texts = [generator.edited(base_text, n % 4) for n in range(120)]
    texts += [f"{boilerplate} {generator.text(n)}" for n in range(40)]
    # A transitive chain with disjoint endpoints, then nested sets of 40, 30 and 29 shingles, and of 100 and 74.
    texts += [" ".join(numbers[start : start + 44]) for start in range(0, 100, 5)]
    texts += [" ".join(numbers[200 : 200 + size]) for size in (44, 34, 33)]
    texts += [" ".join(numbers[250 : 250 + size]) for size in (104, 78)]
    texts += [
        long_text,
        generator.edited(long_text, 300),
        long_text[: len(long_text) // 2] + generator.text(15_000),
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One two",
        "one\r\nTWO ",
        "one two three",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += ["so " * 5, "so " * 500, "so " * 4]
    generator.random.shuffle(texts)
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], "an id that is taken"),
        (None, base_text),
        (None, "no id"),
        (-5, long_text),
    ]


ROWS = make_edge_case_rows()


def brute_force(rows, shingle_size=5, threshold=Fraction(3, 4)):
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for _, text in rows
    ]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    adjacency = build_adjacency_list(
        shingle_sets,
        lambda a, b: (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap),
    )
    ids = [doc_id for doc_id, _ in rows]
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            find_component_ids(ids, adjacency),
            map(len, adjacency),
        )
    )


def test_groups_match_brute_force_when_clusters_exceed_block_size(at_scale):
    docs = with_conflicting_columns(
        make_partitioned_df(at_scale, ROWS),
        "node",
        "digest",
        "n_shingles",
        "component_id",
    )
    groups_df = jaccard.near_duplicate_groups(docs, block_nodes=16)
    assert collect_sorted_rows(groups_df) == sort_rows(
        row[:3] for row in brute_force(ROWS)
    )


def test_link_counts_match_brute_force_with_custom_similarity(at_scale):
    groups_df = jaccard.near_duplicate_groups(
        make_partitioned_df(at_scale, ROWS),
        Similarity(3, 0.8),
        count_links=True,
        block_nodes=16,
    )
    assert collect_sorted_rows(groups_df) == sort_rows(
        brute_force(ROWS, 3, Fraction(4, 5))
    )


def test_deduplication_keeps_one_unchanged_row_per_group(at_scale):
    docs = with_conflicting_columns(
        make_partitioned_df(at_scale, ROWS), "row", "identity", "is_first"
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(ROWS, brute_force(ROWS))
        if doc_id == component_id
    }
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_tile_rows_stay_bounded_for_large_near_duplicate_cluster(at_scale, monkeypatch):
    sizes = Counter()
    banded_tiles = jaccard._banded_tiles

    def spy_banded_tiles(*args):
        tiles = banded_tiles(*args)
        sizes["members"] = tiles.count()
        return tiles

    monkeypatch.setattr(jaccard, "_banded_tiles", spy_banded_tiles)
    base_text = TextGenerator().text(100)
    groups_df = jaccard.near_duplicate_groups(
        make_partitioned_df(at_scale, [(n, f"{base_text} {n}") for n in range(6000)])
    )
    assert collect_sorted_rows(groups_df, "count(1)", "max(component_id)") == [
        (6000, 0)
    ]
    assert sizes["members"] < 6000


def test_empty_input_returns_no_groups(at_scale):
    assert jaccard.near_duplicate_groups(make_partitioned_df(at_scale, [])).isEmpty()


@given(
    st.sets(st.integers(0, 300), min_size=1), st.sets(st.integers(0, 300), min_size=1)
)
@settings(deadline=None)
def test_overlap_bound_never_underestimates_intersection(left, right):
    bitmaps = folded(
        [signature(np.array(sorted(members), np.uint64)) for members in (left, right)],
        width=8,
    )
    assert overlap_bound(
        bitmaps[0], bitmaps[1:], len(left), np.array([len(right)])
    ) >= len(left & right)


def test_bitmap_filter_prunes_unrelated_sets():
    sets = list(np.random.default_rng(0).integers(0, 2**63, (50, 300), np.uint64))
    sets.append(sets[7][:225])
    is_candidate = Similarity().screen(
        [*map(signature, sets)], np.array([*map(len, sets)]), np.arange(len(sets))
    )
    assert np.flatnonzero(is_candidate).tolist() == [7, 50]


@pytest.mark.parametrize("arguments", [(0, 0.5), (5, 0), (5, 1.5)])
def test_similarity_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Similarity(*arguments)


def test_query_matches_sql(spark, data_dir):
    assert_query_matches_sql(
        near_duplicate_documents, spark, data_dir / "sf0.01", "documents"
    )
