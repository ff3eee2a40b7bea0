"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from ledgerspark.llm.stages import workspace
from ledgerspark.llm.tasks import (
    map_text_chunks,
    aggregate_array,
    text_chunks,
    with_fields,
)
from ledgerspark.llm.words import lengths_to_offsets

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_MAX_NGRAM_ORDER = 4
# The 32-bit FNV prime, and 2^32 divided by the golden ratio.
_PRIME = np.uint32(16777619)
_SPREAD = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Log priors and a log-probability matrix with one row per language (at most 128 MB for 256 languages)."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, train_df: DataFrame, smoothing: float = 0.1) -> LanguageModel:
        """Fit the model by counting the n-grams of each full ``text`` per ``lang``.

        Rows with a null in either column or the label ``und`` are ignored, and duplicate rows each count.
        Empty input yields a model with no languages.
        """
        train_df = train_df.select("lang", "text").where(
            f"lang != '{UNDETERMINED}' AND text IS NOT NULL"
        )
        docs_per_language = dict(
            train_df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        )
        if len(docs_per_language) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
        languages = sorted(docs_per_language)

        def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
            for language in batch["lang"].unique().to_pylist():
                row = counts[languages.index(language)]
                for texts in text_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for buckets in _ngram_buckets(_letter_code_points(texts)[0]):
                        row[1:] += np.bincount(buckets, minlength=len(row))[1:]

        with workspace(train_df.sparkSession):
            counts = aggregate_array(
                train_df, update_counts, (len(languages), 1 << _BUCKET_BITS)
            )
        # Buckets unseen in training stay at 0, or smoothing would favour the language with the least data.
        seen = counts.any(axis=0)
        log_probabilities = np.zeros(counts.shape, np.float32)
        for row, language_counts in zip(log_probabilities, counts):
            row[seen] = np.log(
                (language_counts[seen] + smoothing)
                / (language_counts[seen] + smoothing).sum()
            )
        doc_counts = np.array(
            [docs_per_language[language] for language in languages], float
        )
        return cls(languages, np.log(doc_counts / doc_counts.sum()), log_probabilities)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, computed from ``text`` alone, replacing any columns with those names.

        The score is the language's posterior times the fraction of letters seen in training, so unseen scripts
        score low. Ties are broken by language name. Texts that are null or have no letters get ``und`` with
        score 0, as do all texts if the model has no languages. Texts are never truncated.
        """
        return with_fields(
            docs, self._prediction(docs.sparkSession), "lang_pred", "score"
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the rows, unchanged, whose :meth:`predict` score is above ``min_score``."""
        return docs.where(self._prediction(docs.sparkSession)["score"] > min_score)

    def _prediction(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(
            (self.log_probabilities, self.log_probabilities.any(axis=0))
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        log_priors = self.log_priors

        def classify(texts: pa.Array) -> pa.Array:
            label_indices, scores = _classify(texts, log_priors, *broadcast_model.value)
            return pa.StructArray.from_arrays(
                [labels.take(label_indices), pa.array(scores)], ["lang_pred", "score"]
            )

        return map_text_chunks(classify, "lang_pred string, score double")


def _classify(
    texts: pa.Array,
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
    seen: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Predict label indices and scores from sparse n-gram counts (buckets and row offsets) times the model matrix."""
    if not len(log_priors):
        return np.zeros(len(texts), int), np.zeros(len(texts))
    letters, offsets = _letter_code_points(texts)
    log_likelihoods = np.zeros((len(log_priors), len(texts)))
    for order, buckets in enumerate(_ngram_buckets(letters), 1):
        for total, row in zip(log_likelihoods, log_probabilities):
            total += np.add.reduceat(row.take(buckets), offsets)
        if order == 1:
            n_letters, n_seen = (
                np.add.reduceat(mask, offsets, dtype=int)
                for mask in (buckets > 0, seen[buckets])
            )
    # Normalize because each letter was counted once per n-gram order.
    log_joint = log_likelihoods / _MAX_NGRAM_ORDER + log_priors[:, None]
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
    return np.where(
        n_letters, log_joint.argmax(axis=0), len(log_priors)
    ), posterior * n_seen / n_letters.clip(1)


def _letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points (0 for non-letters and before each text) and each text's start offset."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        f" {' '.join(strings)}{' ' * _MAX_NGRAM_ORDER}".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    unique_points = np.flatnonzero(np.bincount(code_points))
    lowercase_map = np.zeros(unique_points[-1] + 1, np.uint32)
    lowercase_map[unique_points] = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, unique_points)
    ]
    return (
        lowercase_map.take(code_points),
        lengths_to_offsets([len(string) + 1 for string in strings])[:-1],
    )


def _ngram_buckets(letters: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, yield every n-gram's hash bucket, or 0 unless it lies within one word and its boundaries."""
    shifted = [
        letters[offset : offset - _MAX_NGRAM_ORDER]
        for offset in range(_MAX_NGRAM_ORDER)
    ]
    first, second, third = (column > 0 for column in shifted[:3])
    hashes = np.ones(len(first), np.uint32)
    for column, in_one_word in zip(
        shifted, (first, first | second, second, second & third)
    ):
        hashes = hashes * _PRIME + column
        yield (
            np.maximum((hashes * _SPREAD) >> (32 - _BUCKET_BITS), 1) * in_one_word
        ).astype(np.intp)
