"""Queries that run each corpus operator with its production settings on a full table in the given folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.decontamination import contamination
from ledgerspark.llm.embeddings import near_duplicate_vectors
from ledgerspark.llm.extraction import with_main_text
from ledgerspark.llm.jaccard import near_duplicate_groups
from ledgerspark.llm.labelers import ENTITY_TYPES
from ledgerspark.llm.language import LanguageModel
from ledgerspark.llm.mixing import Mixture
from ledgerspark.llm.personal_data import find_personal_data
from ledgerspark.llm.tables import in_fold, read_table
from ledgerspark.llm.token_files import token_checksums, write_token_files
from ledgerspark.llm.toxicity import ToxicityModel
from ledgerspark.llm.urls import UrlIndex
from ledgerspark.staging import new_scratch_path

_URL_RULES = """
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/') AS rules (verdict, host, path)
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(1, 3))
    model = LanguageModel.fit(docs.where("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report which benchmark items each document contains, if any, and the extent of the overlap."""
    return contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and Jaccard similarity >= 0.75."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's personal data spans as ``kind:start:end``, with counts and a digest for base entity types."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(type_name: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == type_name))
            .cast("bigint")
            .alias(f"n_{type_name}")
        )

    return find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            count_spans(entity_type.name)
            for entity_type in ENTITY_TYPES
            if entity_type.is_base
        ),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["is_base"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    index = UrlIndex.build(spark.sql(_URL_RULES), new_scratch_path(spark, "url-index"))
    return index.judge(read_table(spark, folder, "pages")).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    return with_main_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic. Labels for a quarter of them are held out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = ToxicityModel.fit(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, using cosine similarity >= 0.98."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the corpus at its original size with more balanced sources, returning one row per sampled copy."""
    docs = read_table(spark, folder, "documents")
    return (
        Mixture.plan(docs)
        .draw(docs)
        .select("doc_id", "source", "weight", "epoch", "block", "position")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files, then read back each document's location and token ID checksum."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, folder, "documents"), output_path)
    return token_checksums(spark, output_path)
