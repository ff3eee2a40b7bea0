"""From raw documents to the token files of a training run.

Each stage takes a SparkSession, the previous stage's documents, and the input table directory.
All stages except the last preserve the input schema, including any extra columns. Empty input
produces an empty DataFrame.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.decontamination import decontaminate
from ledgerspark.llm.jaccard import drop_near_duplicates
from ledgerspark.llm.language import LanguageModel
from ledgerspark.llm.mixing import Mixture
from ledgerspark.llm.stages import workspace
from ledgerspark.llm.tables import read_table
from ledgerspark.llm.token_files import token_checksums, write_token_files
from ledgerspark.runtime import session_builder
from ledgerspark.staging import materialize, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and keep all documents it identifies confidently.

    Documents whose text is null or has no letters are dropped. Unlabelled documents are still eligible, but
    if no document has a label, the model has no languages and the result is empty.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates and repeated rows, keeping the smallest ID. Texts without words are retained."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, targeting the same total word count.

    Rows with a null source are treated as a single source.
    """
    return Mixture.plan(docs).draw(docs, annotated=False)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return their token checksums.

    ``output`` defaults to a new shared directory. Null or empty text produces only the end-of-document token.
    """
    output = output or new_scratch_path(spark, "tokens")
    write_token_files(docs, output)
    return token_checksums(spark, output)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing results as Parquet between stages."""
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    with workspace(spark) as retain_result:
        for _, stage in transform_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return retain_result(write_stage(spark, docs, sf_dir, output))


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the token files, shared by all executors"
    )
    args = parser.parse_args(argv)
    checksums = run(
        session_builder("corpus pipeline").getOrCreate(), args.tables, args.output
    )
    checksums.selectExpr(
        "count(1) AS documents", "coalesce(sum(n_tokens), 0) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
