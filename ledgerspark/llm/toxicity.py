"""Score toxicity from the clauses matched by a weighted finite-state grammar.

Labelled documents are used to extend the small built-in English insult lexicon, in any language with word
delimiters, and to fit a calibration curve that maps a text's total clause weight to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import exprs
from ledgerspark.llm.logistic import fit_logistic, sigmoid
from ledgerspark.llm.stages import workspace
from ledgerspark.llm.tasks import map_text_chunks, text_chunks, with_fields
from ledgerspark.llm.transducers import Symbol, abuse_grammar, arc_table
from ledgerspark.llm.words import distinct, plain_words, positions_in
from ledgerspark.staging import materialize

_PUNCTUATION = b'",;:.!?\n'
# English words and punctuation for each class. "t" and "ll" are suffixes of contractions such as "don't" and "I'll".
_WORD_CLASSES = {
    Symbol.INSULT: "asshole bastard bitch cretin dumb dumbass fool fools idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid vermin worthless",
    Symbol.HARM: "choke hurt kill lynch murder punch shoot slaughter stab strangle torture",
    Symbol.INTENT: "go going gonna ll shall should wanna want will",
    Symbol.TARGET: "he her him people she them they u ur you your yourself yourselves",
    Symbol.NEGATION: "cannot hardly neither never nobody nor not t",
    Symbol.REPORT: "alleged called claimed claims quoted reported said says shouted told tweeted writes wrote",
    Symbol.QUOTE: '"',
    Symbol.PAUSE: ", ; : but",
    Symbol.STOP: ". ! ?",
    Symbol.LINE: "\n",
}

# Untrained default: a targeted insult or a threat with stated intent is toxic, but an isolated offensive word is not.
_DEFAULT_CALIBRATION = (-3.5, 3.3)
_INSULT_PRIOR = 1e-3
_TOXIC_GIVEN_INSULT = 0.9


class Lexicon(NamedTuple):
    """Sorted word hashes with their grammar symbols and strengths."""

    terms: np.ndarray
    symbols: np.ndarray
    strengths: np.ndarray

    @classmethod
    def with_insults(cls, insults: dict[int, float]) -> Lexicon:
        """Build a lexicon from the built-in word classes plus ``insults``, a mapping of word hash to strength."""
        words = plain_words(
            pa.array(_WORD_CLASSES.values(), pa.large_string()), _PUNCTUATION
        )
        classes = np.array(list(_WORD_CLASSES))[words.owners()]
        entries = {
            term: (symbol, 1.0)
            for term, symbol in zip(words.hashes.view(np.int64).tolist(), classes)
        }
        for term, strength in insults.items():
            if term not in entries or entries[term][0] == Symbol.INSULT:
                entries[term] = Symbol.INSULT, strength
        return cls(
            *map(
                np.array,
                zip(*sorted((term, *entry) for term, entry in entries.items())),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults and the calibration curve's intercept and slope. The defaults give an untrained model."""

    insults: dict[int, float] = field(default_factory=dict)
    curve: tuple[float, float] = _DEFAULT_CALIBRATION

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 200_000,
        max_insults: int = 50_000,
    ) -> ToxicityModel:
        """Fit the model on the full ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

        At most ``max_labelled`` ids are sampled by hash, and at most ``max_insults`` words are learned. Null
        labels and texts are ignored, texts are deduplicated, and conflicting labels resolve to 1. Returns the
        untrained model unless both classes are present.
        """
        sampled_labels = (
            labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(*exprs("max(CAST(toxic AS int) > 0) AS toxic"))
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_labelled)
        )
        with workspace(docs.sparkSession):
            labelled = (
                docs.select("doc_id", "text")
                .where("text IS NOT NULL")
                .join(F.broadcast(sampled_labels), "doc_id")
            )
            examples = materialize(
                labelled.groupBy("text").agg(*exprs("max(toxic) AS toxic"))
            )
            (toxic_rate,) = examples.selectExpr("avg(int(toxic))").first()
            if toxic_rate in (None, 0, 1):
                return cls()
            model = cls(_learn_insults(examples, toxic_rate, max_insults))
            return replace(model, curve=_fit_calibration(model.score(examples)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score``, ``n_clauses`` and ``clause_weight`` columns, computed from ``text`` alone.

        These are the probability that the full text is toxic, the number of matched clauses, and their total weight.
        Texts with no match, including null or empty ones, get the minimum score. Identical texts get the same score.
        """
        scorer = partial(
            _score_texts,
            arc_table(abuse_grammar()),
            Lexicon.with_insults(self.insults),
            self.curve,
        )
        prediction = map_text_chunks(
            scorer, "score double, n_clauses bigint, clause_weight double"
        )
        return with_fields(docs, prediction, "score", "n_clauses", "clause_weight")


def _score_texts(
    arcs: list, lexicon: Lexicon, curve: tuple[float, float], texts: pa.Array
) -> pa.Array:
    words = plain_words(texts, _PUNCTUATION)
    term_ids = positions_in(lexicon.terms, words.hashes.view(np.int64))
    symbols = np.where(term_ids >= 0, lexicon.symbols[term_ids], Symbol.OTHER)
    n_clauses = np.zeros(len(texts), np.int64)
    weights = np.zeros(len(texts))
    # Skip texts with no INSULT or HARM word, since the grammar cannot match them.
    for text_idx in distinct(
        words.owners()[(symbols == Symbol.INSULT) | (symbols == Symbol.HARM)]
    ):
        span = slice(*words.bounds[text_idx : text_idx + 2])
        clause_weights = list(
            _clause_weights(
                arcs, symbols[span].tolist(), lexicon.strengths[term_ids[span]].tolist()
            )
        )
        n_clauses[text_idx], weights[text_idx] = len(clause_weights), sum(
            clause_weights
        )
    scores = sigmoid(curve[0] + curve[1] * np.log1p(weights))
    return pa.StructArray.from_arrays(
        [scores, n_clauses, weights], ["score", "n_clauses", "clause_weight"]
    )


def _clause_weights(
    arcs: list, symbols: list[int], strengths: list[float]
) -> Iterator[float]:
    """Yield each matched clause's path weight multiplied by the maximum strength of its abusive words."""
    match_symbol = int(Symbol.MATCH)
    abuse_symbols = {int(Symbol.INSULT), int(Symbol.THREAT)}
    state, path_weight, max_strength = 0, 1.0, 0.0
    for symbol, strength in zip(symbols, strengths):
        state, output, weight = arcs[state][symbol]
        path_weight *= weight
        if output in abuse_symbols:
            max_strength = max(max_strength, strength)
        elif output == match_symbol:
            yield path_weight * max_strength
            path_weight, max_strength = 1.0, 0.0


def _learn_insults(
    examples: DataFrame, toxic_rate: float, limit: int
) -> dict[int, float]:
    """Return terms with an insult probability above 0.5, weighted by that probability times their texts' toxic rate.

    Near-duplicates of one toxic text would turn all of its rare words into false positives, so each term's
    evidence is scaled down to its number of distinct context words in toxic texts.
    """
    precision = max(_TOXIC_GIVEN_INSULT, (1 + toxic_rate) / 2)
    toxic_llr = math.log(precision / toxic_rate)
    clean_llr = math.log((1 - precision) / (1 - toxic_rate))
    log_prior = math.log(_INSULT_PRIOR)
    candidates = (
        examples.mapInArrow(
            _document_frequencies, "term bigint, toxic bigint, clean bigint"
        )
        .groupBy("term")
        .agg(*exprs("sum(toxic) AS toxic", "sum(clean) AS clean"))
        .selectExpr("*", f"toxic * {toxic_llr}D + clean * {clean_llr}D AS evidence")
        .where(f"evidence + {log_prior}D > 0")
        .orderBy(F.desc("evidence"), "term")
        .take(limit)
    )
    terms = np.array(sorted(candidate.term for candidate in candidates), np.int64)
    context_counts = dict(
        examples.where("toxic")
        .mapInArrow(
            lambda batches: _context_words(batches, terms),
            "term bigint, previous bigint, next bigint",
        )
        .groupBy("term")
        .agg(*exprs("least(count(DISTINCT previous), count(DISTINCT next))"))
        .collect()
    )
    insults = {}
    for term, n_toxic, n_clean, evidence in candidates:
        if (
            log_odds := log_prior + evidence * min(context_counts[term] / n_toxic, 1)
        ) > 0:
            insults[term] = (
                float(sigmoid(log_odds)) * (n_toxic + 1) / (n_toxic + n_clean + 1)
            )
    return insults


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_toxic in (False, True):
            class_texts = batch["text"].filter(
                batch["toxic"].to_numpy(zero_copy_only=False) == is_toxic
            )
            chunks = map(plain_words, text_chunks(class_texts))
            if doc_terms := [
                distinct(words.of(i))
                for words in chunks
                for i in range(len(words.bounds) - 1)
            ]:
                terms, counts = np.unique(
                    np.concatenate(doc_terms).view(np.int64), return_counts=True
                )
                yield pa.record_batch(
                    {
                        "term": terms,
                        "toxic": counts * is_toxic,
                        "clean": counts * (not is_toxic),
                    }
                )


def _context_words(
    batches: Iterator[pa.RecordBatch], terms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the words before and after each occurrence of ``terms``. At a text boundary, use the opposite neighbour."""
    for batch in batches:
        for words in map(plain_words, text_chunks(batch["text"])):
            hashes = words.hashes.view(np.int64)
            pos = np.flatnonzero(positions_in(terms, hashes) >= 0)
            text_indices = words.owners()[pos]
            first, last = words.bounds[text_indices], words.bounds[text_indices + 1] - 1
            prev_pos, next_pos = np.where(pos > first, pos - 1, pos + 1), np.where(
                pos < last, pos + 1, pos - 1
            )
            columns = [
                hashes[indices.clip(first, last)]
                for indices in (pos, prev_pos, next_pos)
            ]
            yield pa.record_batch(columns, ["term", "previous", "next"])


def _fit_calibration(scored_df: DataFrame) -> tuple[float, float]:
    """Fit the logistic calibration curve. Binning the log weights leaves at most a few hundred rows to collect."""
    bins = scored_df.groupBy(*exprs("round(log1p(clause_weight), 1)")).agg(
        *exprs("count_if(toxic)", "count(1)")
    )
    log_weights, n_toxic, n_total = np.array(sorted(bins.collect())).T
    features = np.column_stack([np.ones(len(log_weights)), log_weights])
    return tuple(
        fit_logistic(
            features, n_toxic, n_total, np.array(_DEFAULT_CALIBRATION), strength=0.1
        ).tolist()
    )
