import math
import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerspark.llm.mixing import Mixture
from ledgerspark.llm.queries import source_mixture
from tests.llm.corpus import make_partitioned_df, with_conflicting_columns
from tests.support import collect_sorted_rows

MAX_DOC_TOKENS = 20
SOURCES = ["hot"] * 1500 + ["middle"] * 300 + [None] * 100 + [""] * 30
ROWS = [
    (n, "word " * random.Random(n).randint(1, MAX_DOC_TOKENS), None, source)
    for n, source in enumerate(SOURCES)
]
TOKENS_BY_SOURCE = {
    source: sum(len(row[1].split()) for row in ROWS if row[3] == source)
    for source in set(SOURCES)
}
TOTAL_TOKENS = sum(TOKENS_BY_SOURCE.values())


def weights_at(exponent):
    raw_weights = {
        source: tokens**exponent for source, tokens in TOKENS_BY_SOURCE.items()
    }
    return {
        source: weight / sum(raw_weights.values())
        for source, weight in raw_weights.items()
    }


def entropy_at(exponent):
    return -sum(
        weight * math.log(weight, len(TOKENS_BY_SOURCE))
        for weight in weights_at(exponent).values()
    )


def test_meets_target_entropy_with_full_epochs_and_one_partial_block(spark, at_scale):
    def sample_mixture(session, rows):
        docs = make_partitioned_df(session, rows)
        mixture = Mixture.plan(docs, entropy=0.9, max_epochs=99, block_rows=16)
        return mixture, collect_sorted_rows(
            mixture.draw(docs),
            "doc_id",
            "epoch",
            "source",
            "block",
            "position",
            "weight",
        )

    mixture, sampled_rows = sample_mixture(spark, ROWS)
    assert entropy_at(mixture.exponent) >= 0.9 > entropy_at(mixture.exponent + 1e-5)
    assert sample_mixture(at_scale, ROWS[::-1])[1] == [
        (*row[:-1], pytest.approx(row[-1])) for row in sampled_rows
    ]
    for source, weight in weights_at(mixture.exponent).items():
        source_rows = [row for row in sampled_rows if row[2] == source]
        assert source_rows[0][-1] == pytest.approx(weight)
        assert (
            0
            <= round(weight * TOTAL_TOKENS)
            - sum(len(ROWS[row[0]][1].split()) for row in source_rows)
            < MAX_DOC_TOKENS
        )

        sample_counts, full_epochs = Counter(row[0] for row in source_rows), int(
            weight * TOTAL_TOKENS / TOKENS_BY_SOURCE[source]
        )
        assert {sample_counts[row[0]] for row in ROWS if row[3] == source} <= {
            full_epochs,
            full_epochs + 1,
        }
        counts_by_block = defaultdict(set)
        for doc_id, _, _, block, *_ in source_rows:
            counts_by_block[block].add(sample_counts[doc_id])
        assert sum(len(counts) > 1 for counts in counts_by_block.values()) <= 1


def test_max_epochs_overrides_target_entropy(spark):
    mixture = Mixture.plan(
        make_partitioned_df(spark, ROWS),
        entropy=1,
        max_epochs=3,
        budget=TOTAL_TOKENS // 2,
    )
    assert collect_sorted_rows(mixture.sources, "max(quota / n_tokens)") == [
        (pytest.approx(3, abs=0.005),)
    ]
    assert (
        weights_at(mixture.exponent)[""] * (TOTAL_TOKENS // 2) / TOKENS_BY_SOURCE[""]
        <= 3
    )


def test_corpus_meeting_target_entropy_passes_through_without_python_udfs(
    spark, capsys
):
    edge_case_rows = [
        (None, None, None, "hot"),
        (None, "", None, "hot"),
        (1, "long " * 300_000, None, "hot"),
        ROWS[0],
        ROWS[0],
    ]
    docs = with_conflicting_columns(
        make_partitioned_df(spark, [*ROWS, *edge_case_rows, (9, " ", None, "silent")]),
        "row",
        "weight",
        "draw",
        "n_tokens",
    )
    mixture = Mixture.plan(docs, entropy=0)
    sampled_df = mixture.draw(docs, annotated=False)
    assert mixture.exponent == 1 and sampled_df.columns == docs.columns
    assert collect_sorted_rows(sampled_df) == collect_sorted_rows(
        docs.where("NOT source <=> 'silent'")
    )
    assert mixture.draw(docs).columns.count("weight") == 1
    sampled_df.explain()
    assert not re.search("Python|Pandas|Arrow|SortMergeJoin", capsys.readouterr().out)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None)],
        [(1, "a b", None, "only")],
        [(1, "a", None, "x"), (2, "b", None, "y")],
    ],
)
def test_oversamples_evenly_with_few_sources(spark, rows):
    docs = make_partitioned_df(spark, rows)
    expected = [(row[0], epoch) for row in rows if row[1] for epoch in range(3)]
    assert (
        collect_sorted_rows(Mixture.plan(docs, budget=6).draw(docs), "doc_id", "epoch")
        == expected
    )


def test_query_samples_each_document_at_most_once_per_epoch(spark, data_dir):
    sampled_rows = collect_sorted_rows(
        source_mixture(spark, str(data_dir / "sf0.001")),
        "doc_id",
        "epoch",
        "source",
        "weight",
    )
    assert len({row[:2] for row in sampled_rows}) == len(sampled_rows)
    assert sum(dict(row[2:] for row in sampled_rows).values()) == pytest.approx(1)
