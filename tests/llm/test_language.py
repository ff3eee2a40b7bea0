import math
import re
from collections import Counter

import pytest

from ledgerspark.llm.language import LanguageModel
from ledgerspark.llm.queries import document_languages
from ledgerspark.llm.tables import in_fold, read_table
from tests.llm.corpus import (
    TextGenerator,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TEXT_GENERATORS = {language: TextGenerator(language) for language in ("aa", "bb", "cc")}
LABELLED = [
    (n, TEXT_GENERATORS[language].text(40), language)
    for n, language in enumerate(["aa", "aa", "bb", "cc"] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        make_partitioned_df(
            spark, [*LABELLED, (90, None, "dd"), (91, "unlabelled"), (92, "zz", "und")]
        )
    )


def ngrams(text):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    grams = (
        word[i : i + n]
        for word in padded
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    return [gram for gram in grams if gram != " "]


def test_posteriors_match_unhashed_naive_bayes(spark, model):
    counts = {language: Counter() for language in TEXT_GENERATORS}
    for _, text, language in LABELLED:
        counts[language].update(ngrams(text))
    vocabulary = set().union(*counts.values())

    def predict_reference(text):
        def likelihood(ngram_counts):
            total = ngram_counts.total() + 0.1 * len(vocabulary)
            return math.prod(
                (ngram_counts[gram] + 0.1) / total
                for gram in ngrams(text)
                if gram in vocabulary
            )

        scores = {
            language: (1 + (language == "aa")) * likelihood(ngram_counts) ** 0.25
            for language, ngram_counts in counts.items()
        }
        return max(scores, key=scores.get), pytest.approx(
            max(scores.values()) / sum(scores.values()), abs=0.01
        )

    texts = ["e", "N", "er-en", "Ste, 12 ge"]
    predicted = collect_sorted_rows(
        model.predict(make_partitioned_df(spark, list(enumerate(texts)))),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1:] for row in predicted] == [*map(predict_reference, texts)]


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        TEXT_GENERATORS["aa"].text(20_000) + " " + TEXT_GENERATORS["bb"].text(200_000)
    )
    texts = [
        None,
        "",
        " 12 !? 😀",
        "語語語 語",
        mixed_language_text,
        TEXT_GENERATORS["cc"].text(5).upper(),
    ]
    docs = with_conflicting_columns(
        make_partitioned_df(
            spark, [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
        ),
        "score",
        "LANG_PRED",
    )
    assert model.languages == ["aa", "bb", "cc"]
    assert collect_sorted_rows(
        model.predict(docs), "doc_id", "lang_pred", "round(score, 2)"
    ) == [
        *[(None, "cc", 1)] * 2,
        *[(n, "und", 0) for n in range(3)],
        (3, "aa", 0),
        (4, "bb", 1),
        (5, "cc", 1),
    ]
    identified_df = model.keep_identified(docs)
    assert identified_df.columns == docs.columns and collect_sorted_rows(
        identified_df, "doc_id"
    ) == [(None,), (None,), (4,), (5,)]


def test_tie_predicts_first_language_and_is_filtered_out(spark):
    docs = make_partitioned_df(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")]
    )
    tied_model = LanguageModel.fit(docs)
    assert (
        collect_sorted_rows(tied_model.predict(docs), "lang_pred", "score")
        == [("yy", 0.5)] * 2
    )
    assert tied_model.keep_identified(docs).isEmpty()


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = LanguageModel.fit(make_partitioned_df(spark, []))
    assert empty_model.predict(make_partitioned_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        empty_model.predict(make_partitioned_df(spark, [(1, "words")])),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = read_table(spark, data_dir / "sf0.01", "documents").withColumn(
        "hidden", in_fold(1, 3)
    )
    mislabelled_df = docs.selectExpr(
        "doc_id", "text", "IF(hidden, 'wrong', lang) AS lang"
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    predictions_df = (
        document_languages(spark, str(tmp_path)).join(docs, "doc_id").where("held_out")
    )
    ((held_out_count, accuracy),) = collect_sorted_rows(
        predictions_df, "count(1)", "avg(int(lang_pred = lang))"
    )
    assert held_out_count > 250 and accuracy > 0.99
