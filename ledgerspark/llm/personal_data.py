"""Personal data (PII) detection by weak supervision, without labelled text or Python on the executors.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark counts each
combination of votes across the corpus. From that small table, expectation-maximisation (EM) estimates the
reliability of each labeler (Dawid and Skene, 1979). The resulting soft labels train a logistic span classifier,
which is applied as a Spark expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.labelers import ENTITY_TYPES, LABELERS, SPAN_FEATURES
from ledgerspark.llm.logistic import fit_logistic, logit, sigmoid
from ledgerspark.llm.spans import locate_spans, matches, redact_spans
from ledgerspark.staging import materialize

_EM_STEPS = 200
_PRIOR_SPANS = 50
# Clip the estimates so that no labeler is perfect or worse than chance, and no entity type is all true or all false.
_RELIABILITY_RANGE = (0.55, 0.99)
_SHARE_RANGE = (0.2, 0.7)


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities, and logistic weights ordered as entity types, votes, then span features."""

    reliabilities: dict[str, float]
    weights: list[float]

    @classmethod
    def fit(cls, docs: DataFrame, candidates: Column | None = None) -> SpanClassifier:
        """Fit on ``candidates``, extracted from ``text`` by default. With no spans, the labeler priors are kept."""
        spans = docs.select(
            F.inline(
                candidate_spans(F.col("text")) if candidates is None else candidates
            )
        )
        # One row per combination of entity type, votes and features, so the collect is bounded for any corpus size.
        signal_counts = sorted(spans.groupBy("rank", "signals").count().collect())
        entity_one_hot = np.eye(len(ENTITY_TYPES))[
            [row["rank"] for row in signal_counts]
        ]
        signals = np.array([row["signals"] for row in signal_counts]).reshape(
            -1, len(LABELERS) + len(SPAN_FEATURES)
        )
        counts = np.array([row["count"] for row in signal_counts], float)
        votes = signals[:, : len(LABELERS)]

        prior_reliabilities = np.array([labeler.trust for labeler in LABELERS])
        reliabilities, positive_rates, soft_labels = estimate_reliabilities(
            entity_one_hot, votes, counts, prior_reliabilities
        )
        prior = np.concatenate(
            [logit(positive_rates), logit(reliabilities), np.zeros(len(SPAN_FEATURES))]
        )
        # Log-scale the counts so that heavily duplicated spans do not dominate the fit.
        totals = np.log1p(counts)
        weights = fit_logistic(
            np.hstack([entity_one_hot, signals]),
            soft_labels * totals,
            totals,
            prior,
            strength=1.0,
        )
        return cls(
            dict(zip((labeler.name for labeler in LABELERS), reliabilities.tolist())),
            weights.tolist(),
        )

    def spans(self, text: Column) -> Column:
        """Return the personal data spans in ``text``; see :func:`find_personal_data`."""
        return self.accepted(candidate_spans(text))

    def accepted(self, candidates: Column) -> Column:
        """Keep valid spans of base entity types, and spans of other types with a positive vote and probability > 0.5."""
        intercepts = F.lit(self.weights[: len(ENTITY_TYPES)])
        weights = F.lit(self.weights[len(ENTITY_TYPES) :])

        def classify_span(span: Column) -> Column:
            terms = F.zip_with(
                span["signals"], weights, lambda signal, weight: signal * weight
            )
            log_odds = F.aggregate(
                terms, intercepts[span["rank"]], lambda acc, term: acc + term
            )
            is_base = F.lit([entity_type.is_base for entity_type in ENTITY_TYPES])[
                span["rank"]
            ]
            is_valid = span["signals"][0] > 0
            has_positive_vote = (
                F.array_max(F.slice(span["signals"], 1, len(LABELERS))) > 0
            )
            return F.when(
                F.when(is_base, is_valid).otherwise(has_positive_vote & (log_odds > 0)),
                F.struct(
                    F.lit([entity_type.name for entity_type in ENTITY_TYPES])[
                        span["rank"]
                    ].alias("kind"),
                    span["start"].alias("start"),
                    span["end"].alias("end"),
                    is_base.alias("is_base"),
                    (1 / (1 + F.exp(-log_odds))).alias("probability"),
                ),
            )

        return F.filter(
            F.transform(candidates, classify_span), lambda span: span.isNotNull()
        )


def find_personal_data(
    docs: DataFrame, keep_columns: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep_columns`` and the personal data ``spans`` found in its full ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``is_base`` and the classifier's
    ``probability``. Spans are sorted by start, then in ``ENTITY_TYPES`` order; spans of different types may
    overlap. Null or empty texts have no spans, and duplicate rows are preserved. Texts are scanned once,
    and their candidates are materialised for both fitting and classification.
    """
    passthrough = F.struct(*keep_columns).alias("row")
    candidates = materialize(
        docs.select(passthrough, candidate_spans(F.col("text")).alias("candidates"))
    )
    classifier = SpanClassifier.fit(candidates, F.col("candidates"))
    output_columns = (
        F.col("row")[name].alias(name) for name in keep_columns if name != "spans"
    )
    return candidates.select(
        *output_columns, classifier.accepted(F.col("candidates")).alias("spans")
    )


def redact(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace personal data in ``text`` with ``[KIND]`` placeholders. Null texts stay null."""
    spans = (classifier or SpanClassifier.fit(docs)).spans(F.col("text"))
    return docs.withColumn("text", redact_spans(F.col("text"), spans))


def candidate_spans(text: Column) -> Column:
    """Return sorted candidates with ``start``, entity type ``rank``, ``end`` and ``signals`` (votes and features)."""
    matches_by_type = {
        entity_type.name: F.when(
            reduce(or_, map(text.contains, entity_type.needs)),
            matches(text, entity_type.pattern),
        )
        for entity_type in ENTITY_TYPES
    }

    def add_signals(span: Column) -> Column:
        votes = [labeler.vote(span) for labeler in LABELERS]
        return F.struct(
            span["start"].alias("start"),
            (F.array_position(F.lit(list(matches_by_type)), span["kind"]) - 1)
            .cast("int")
            .alias("rank"),
            span["end"].alias("end"),
            F.array(
                *votes,
                *(feature(span).cast("int") for feature in SPAN_FEATURES.values()),
            ).alias("signals"),
        )

    return F.sort_array(F.transform(locate_spans(matches_by_type), add_signals))


def estimate_reliabilities(
    entity_one_hot: np.ndarray,
    votes: np.ndarray,
    counts: np.ndarray,
    prior_reliabilities: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Estimate each labeler's reliability, each entity type's positive rate and each row's soft label by EM.

    A row is a combination of ``votes`` and ``entity_one_hot`` that occurred ``counts`` times. Labeler errors are
    assumed to be independent, and ``prior_reliabilities`` has a pseudo-count of ``_PRIOR_SPANS``.
    """
    reliabilities = prior_reliabilities
    positive_rates = np.full(entity_one_hot.shape[1], 0.5)
    for _ in range(_EM_STEPS):
        soft_labels = sigmoid(
            entity_one_hot @ logit(positive_rates) + votes @ logit(reliabilities)
        ) * votes.any(axis=1)
        n_correct = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        reliabilities = (n_correct + _PRIOR_SPANS * prior_reliabilities) / (
            counts @ (votes != 0) + _PRIOR_SPANS
        )
        positive_rates = (
            (counts * soft_labels) @ entity_one_hot + _PRIOR_SPANS / 2
        ) / (counts @ entity_one_hot + _PRIOR_SPANS)
        reliabilities = reliabilities.clip(*_RELIABILITY_RANGE)
        positive_rates = positive_rates.clip(*_SHARE_RANGE)
    return reliabilities, positive_rates, soft_labels
