"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import pyarrow as pa
import pytest

from ledgerspark.llm.queries import toxicity_scores
from ledgerspark.llm.tables import in_fold, read_table
from ledgerspark.llm.toxicity import ToxicityModel
from ledgerspark.llm.transducers import Symbol, Transducer, arc_table, compose
from tests.llm.corpus import (
    TextGenerator,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELS = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

WEIGHTS = {
    "What a stupid idea": 1,
    "You are an IDIOT!": 3,
    "stupid people": 3,
    "you stupid idiot": 4.5,
    "You are not an idiot.": 0,
    "You aren’t stupid": 0,
    "Not today, you idiot": 3,
    "Thank you. The idiot light is on": 1,
    "“You idiot. You fool.” It went on.": 0.6,
    "The witness said you are an idiot. You are a fool.": 3.3,
    "I'll kill you": 4,
    "that could hurt you": 1,
    "I will never hurt you": 0,
    "I will kill the process for you": 0,
    "The note said: I will kill you": 0.4,
    "": 0,
    None: 0,
    "A calm day. " * 100_000 + "You idiot": 3,
}


def test_clause_weights_depend_on_grammar(spark):
    docs = with_conflicting_columns(
        make_partitioned_df(spark, list(enumerate(WEIGHTS))), "score", "n_clauses"
    )
    actual = collect_sorted_rows(
        ToxicityModel().score(docs), "doc_id", "clause_weight", "score"
    )
    assert [weight for _, weight, _ in actual] == pytest.approx(list(WEIGHTS.values()))
    assert all(
        (score >= 0.3) == (weight > 1) and 0 < score < 1 for _, weight, score in actual
    )


def test_composition_chains_symbols_and_multiplies_weights():
    def tag_every_second_word(is_second, symbol):
        return not is_second, Symbol.INSULT if is_second else symbol, 2.0

    def triple_insult_weight(state, symbol):
        return state, symbol, 3.0 if symbol == Symbol.INSULT else 1.0

    first_arcs, second_arcs = arc_table(
        compose(
            Transducer(False, tag_every_second_word),
            Transducer(0, triple_insult_weight),
        )
    )
    assert (first_arcs[Symbol.OTHER], second_arcs[Symbol.OTHER]) == (
        (1, Symbol.OTHER, 2),
        (0, Symbol.INSULT, 6),
    )


def test_fit_learns_insults_and_ignores_neutral_words_in_duplicated_text(at_scale):
    generator = TextGenerator()
    duplicated_text = (
        f"{generator.text(30)} quartz bystander {generator.text(30)} grelk"
    )
    toxic_texts = [
        f"{generator.text(20)} {['grelk', 'Snörb'][n % 2]} {generator.text(20)}"
        for n in range(30)
    ]
    toxic_texts += [f"{duplicated_text} {n}" for n in range(30)] + [
        duplicated_text
    ] * 30
    texts = [*toxic_texts, *(generator.text(40) for _ in range(400)), None]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))] + [
        (0, 0),
        (1, 1),
        (100, None),
        (None, 1),
        (9999, 1),
    ]
    docs = with_conflicting_columns(
        make_partitioned_df(at_scale, list(enumerate(texts))), "toxic"
    )
    model = ToxicityModel.fit(
        docs,
        with_conflicting_columns(make_partitioned_df(at_scale, labels, LABELS), "text"),
    )

    unseen_texts = [
        "a grelk here",
        "SNÖRB",
        "not a grelk",
        "quartz bystander",
        generator.text(500),
    ]
    predictions = collect_sorted_rows(
        model.score(make_partitioned_df(at_scale, list(enumerate(unseen_texts)))),
        "doc_id",
        "score >= 0.3",
    )
    assert len(model.insults) == 2 and [is_toxic for _, is_toxic in predictions] == [
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_fit_returns_untrained_model_when_a_class_is_missing(spark, labels):
    model = ToxicityModel.fit(
        make_partitioned_df(spark, [(1, "some words")]),
        make_partitioned_df(spark, labels, LABELS),
    )
    assert (
        model == ToxicityModel()
        and model.score(make_partitioned_df(spark, [])).isEmpty()
    )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.1"
    labels = read_table(spark, folder, "labels").withColumn("hidden", in_fold(2, 4))
    labels.selectExpr("doc_id", "IF(hidden, 1 - toxic, toxic) AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    predictions_df = (
        toxicity_scores(spark, str(tmp_path)).join(labels, "doc_id").where("held_out")
    )
    ((true_positives, predicted_positives, actual_positives),) = collect_sorted_rows(
        predictions_df, "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    )
    assert (
        true_positives / predicted_positives > 0.9
        and true_positives / actual_positives > 0.9
    )
