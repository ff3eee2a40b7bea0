import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm import decontamination
from ledgerspark.llm.decontamination import contamination, decontaminate
from ledgerspark.llm.latent import (
    WINDOW,
    to_list_array,
    fit_latent_space,
    half_passages,
    terms_of,
)
from ledgerspark.llm.leak_search import Queries, lcs_length
from ledgerspark.llm.queries import benchmark_contamination
from ledgerspark.llm.tables import read_table
from tests.llm.corpus import (
    TextGenerator,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

BENCHMARK = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# A synthetic exam question.
QUESTION = (
    "A ferry leaves Port Zell carrying seventeen crates of quince and unloads five crates at Dunmoor harbour before "
    "sailing onward through the night. How many crates of quince remain aboard the ferry? Answer: twelve whole crates"
)
REWORDED = (
    "Some ferry departs Port Zell with seventeen crates holding quince, then unloads five crates by Dunmoor harbour. "
    "Count what is still aboard: "
)


def test_detects_reworded_items_across_blocks_with_high_recall(spark):
    generator = TextGenerator()
    items = [generator.text(generator.random.randint(15, 60)) for _ in range(600)]

    def make_contaminated_text(item, edit_rate):
        words = generator.edited(item, int(edit_rate * len(item.split()))).split()
        words.insert(len(words) // 2, generator.text(int(10 * edit_rate)))
        prefix, suffix = (
            generator.words(generator.random.randint(0, max_words))
            for max_words in (300, 99)
        )
        return " ".join(prefix + words + suffix)

    contaminated = [
        (n, make_contaminated_text(items[n], n % 4 / 10)) for n in range(300)
    ]
    clean = [(1000 + n, generator.text(400)) for n in range(300)]
    benchmark = make_partitioned_df(spark, list(enumerate(items)), BENCHMARK)
    result = contamination(
        make_partitioned_df(spark, contaminated + clean), benchmark, block_bytes=80_000
    )
    leaks = dict(
        collect_sorted_rows(result.where("contaminated"), "doc_id", "item_ids")
    )

    assert all(item_ids == [doc_id] for doc_id, item_ids in leaks.items())
    assert set(range(0, 300, 4)) <= leaks.keys()
    expected_ids = {
        n
        for n, text in contaminated
        if lcs_length(items[n].split(), text.split()) >= 0.6 * len(items[n].split())
    }
    assert (
        len(expected_ids) == 300
        and len(expected_ids & leaks.keys()) / len(expected_ids) >= 0.95
    )


def test_handles_edge_case_rows_and_answer_matching(at_scale):
    generator = TextGenerator()
    item = generator.text(30)
    long_item = generator.text(3000)
    short_item = "zebras juggle quartz on tuesdays"
    benchmark = [(1, item), (2, item), (2, item), (3, None), (4, ""), (5, "th er")]
    benchmark += [(6, QUESTION), (7, short_item), (8, long_item)]
    cases = {
        1: (f"{generator.text(200_000)} {item}", [1, 2]),
        2: (item.upper().replace(" ", ",\n“"), [1, 2]),
        3: (f"{generator.text(50)} {short_item} {generator.text(50)}", [7]),
        4: (REWORDED + "twelve whole crates.", [6]),
        5: (REWORDED + "nobody knows.", []),
        6: (" ".join(sorted(item.split())), []),
        7: (None, []),
        8: ("", []),
        9: ("th er " * 300, []),
        10: (f"{generator.text(9)} {' '.join(long_item.split()[2000:2035])}", [8]),
        None: (item, [1, 2]),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    docs = with_conflicting_columns(
        make_partitioned_df(at_scale, [*rows, rows[1], rows[4]]),
        "digest",
        "row",
        "contaminated",
    )
    items = with_conflicting_columns(
        make_partitioned_df(at_scale, benchmark, BENCHMARK), "block", "bytes"
    )

    result = collect_sorted_rows(
        contamination(docs, items), "doc_id", "item_ids", "contaminated"
    )
    assert result == [
        (n, cases[n][1], bool(cases[n][1]))
        for n in (None, 1, 2, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10)
    ]
    clean_df = decontaminate(docs, items)
    assert clean_df.columns == docs.columns and collect_sorted_rows(
        clean_df, "doc_id"
    ) == [(5,), (5,), (6,), (7,), (8,), (9,)]


@pytest.mark.parametrize(
    ("docs", "benchmark"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_input_reports_no_contamination(at_scale, docs, benchmark):
    result = contamination(
        make_partitioned_df(at_scale, docs),
        make_partitioned_df(at_scale, benchmark, BENCHMARK),
    )
    assert collect_sorted_rows(result) == [(1, False, [], 0, 0, False)] * len(docs)


def test_query_flags_exactly_the_documents_containing_an_item(spark, data_dir):
    folder = data_dir / "sf0.01"
    items = [
        " ".join(text.split())
        for (text,) in collect_sorted_rows(
            read_table(spark, folder, "benchmark"), "text"
        )
    ]
    texts = {
        n: " ".join(text.split())
        for n, text in collect_sorted_rows(
            read_table(spark, folder, "documents"), "doc_id", "text"
        )
    }
    expected = [
        (n,) for n, text in texts.items() if any(item in text for item in items)
    ]
    assert (
        expected
        and collect_sorted_rows(
            benchmark_contamination(spark, str(folder)).where("contaminated"), "doc_id"
        )
        == expected
    )


def test_randomised_svd_approximates_exact_singular_values(spark):
    rng = np.random.default_rng(0)
    passages = (
        1 + rng.integers(0, 6, (500, 1)) * 10 + rng.integers(0, 12, (500, WINDOW))
    )
    idf = np.append(0, rng.uniform(1, 3, 63)).astype(np.float32)
    df = spark.createDataFrame(
        pa.table({"terms": to_list_array(passages), "weight": np.ones(500)})
    ).repartition(4)
    basis = fit_latent_space(df, idf, np.arange(1, 64), rank=6).basis

    matrix = np.array([np.bincount(terms, minlength=64) for terms in passages]) * idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert np.allclose((matrix @ basis).T @ (matrix @ basis), np.eye(6), atol=1e-4)
    assert np.allclose(
        1 / np.linalg.norm(basis, axis=0), np.linalg.svd(matrix).S[:6], rtol=0.01
    )


def assert_fitted_on_every_passage(monkeypatch, run, texts):
    """Assert that the latent space was fitted on all item and ``texts`` passages by checking orthonormality."""
    captured_blocks = []
    original_search = decontamination._search

    def search_spy(docs, blocks, thresholds):
        captured_blocks.extend(blocks)
        return original_search(docs, blocks, thresholds)

    monkeypatch.setattr(decontamination, "_search", search_spy)
    run()
    ((_, items, space),) = captured_blocks

    def project_normalised(passages):
        term_counts = (np.unique(terms, return_counts=True) for terms in passages)
        norms = np.array(
            [np.linalg.norm(space.idf[terms] * counts) for terms, counts in term_counts]
        )
        return space.project(passages).astype(float)[norms > 0] / norms[norms > 0, None]

    halves, _ = half_passages(
        terms_of(pa.array([text or "" for text in texts], pa.large_string()))
    )
    item_vectors = project_normalised(Queries.covering(items).passages)
    corpus_vectors = project_normalised(np.hstack([halves[:-1], halves[1:]]))
    gram_matrix = (
        item_vectors.T @ item_vectors
        + corpus_vectors.T @ corpus_vectors * len(item_vectors) / len(corpus_vectors)
    )
    assert np.allclose(gram_matrix, np.eye(len(gram_matrix)), atol=1e-4)


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    # Synthetic items with more distinct terms than fit in a task's term-pair table.
    generator = TextGenerator()
    items = [
        " ".join(generator.vocabulary[start : start + 50])
        for start in range(0, 5000, 50)
    ]
    texts = (
        [generator.text(n % 90) for n in range(300)]
        + items[::7] * 2
        + [generator.text(40_000), None]
    )
    docs = make_partitioned_df(spark, list(enumerate(texts)))
    benchmark = make_partitioned_df(spark, list(enumerate(items)), BENCHMARK)
    assert_fitted_on_every_passage(
        monkeypatch, lambda: contamination(docs, benchmark), texts
    )


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
@settings(deadline=None)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for term in first:
        prev_row, row = row, [0]
        for j, other in enumerate(second):
            row.append(
                prev_row[j] + 1 if term == other else max(prev_row[j + 1], row[j])
            )
    assert lcs_length(first, second) == row[-1]
