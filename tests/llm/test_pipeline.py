from collections import Counter

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerspark.llm.token_files import default_tokenizer, read_token_files
from tests.llm.corpus import (
    TextGenerator,
    make_partitioned_df,
    table,
    with_conflicting_columns,
)
from tests.llm.test_decontamination import BENCHMARK, assert_fitted_on_every_passage
from tests.support import collect_sorted_rows


def run(spark, folder, rows, benchmark_rows):
    with_conflicting_columns(
        make_partitioned_df(spark, rows), "score", "row", "epoch"
    ).write.parquet(f"{folder}/documents.parquet")
    pq.write_table(table(benchmark_rows, BENCHMARK), folder / "benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder), f"{folder}/tokens")


def test_applies_all_stages_and_writes_clean_texts_to_token_files(spark, tmp_path):
    majority_generator = TextGenerator("aa")
    minority_generator = TextGenerator("bb")
    clean_rows = [(n, majority_generator.text(100), "aa", "large") for n in range(90)]
    clean_rows += [
        (100 + n, minority_generator.text(100), "bb", None) for n in range(30)
    ] + [(None, minority_generator.text(100))]
    benchmark_text = minority_generator.text(30)
    rejected_texts = [
        None,
        "",
        "12 34 !!",
        clean_rows[90][1],
        minority_generator.edited(clean_rows[91][1], 1),
        f"{minority_generator.text(70)} {benchmark_text}",
    ]
    result_df = run(
        spark,
        tmp_path,
        [*clean_rows, clean_rows[92], *enumerate(rejected_texts, 200)],
        [(1, benchmark_text)],
    )

    tokenizer = Tokenizer.from_file(str(default_tokenizer()))
    texts_by_id = {row[0]: row[1] for row in clean_rows}
    written_rows = collect_sorted_rows(
        read_token_files(spark, f"{tmp_path}/tokens"), "doc_id", "ids"
    )
    assert all(
        tokenizer.decode(ids[:-1]) == texts_by_id[doc_id]
        for doc_id, ids in written_rows
    )
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == [
        (doc_id, len(ids)) for doc_id, ids in written_rows
    ]
    sample_counts = Counter(doc_id for doc_id, _ in written_rows)
    assert {sample_counts[n] for n in range(90)} == {0, 1} and {
        sample_counts[row[0]] for row in clean_rows[90:]
    } == {1, 2}


def test_decontamination_stage_fits_on_all_texts(spark, tmp_path, monkeypatch):
    generator = TextGenerator()
    texts = [generator.text(300) for _ in range(60)]
    pq.write_table(
        table([(n, generator.text(30)) for n in range(400)], BENCHMARK),
        tmp_path / "benchmark.parquet",
    )
    stage = dict(corpus_pipeline.STAGES)["decontamination"]
    docs = make_partitioned_df(spark, list(enumerate(texts)))
    assert_fitted_on_every_passage(
        monkeypatch, lambda: stage(spark, docs, str(tmp_path)), texts
    )


def test_empty_corpus_produces_empty_output(at_scale, tmp_path):
    assert run(at_scale, tmp_path, [], []).isEmpty()
