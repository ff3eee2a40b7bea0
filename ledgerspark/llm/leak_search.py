"""Search a chunk of texts for one block of benchmark items, using cosine retrieval and word-level verification."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ledgerspark.llm.latent import (
    STRIDE,
    WINDOW,
    LatentSpace,
    half_passages,
    tfidf_norms,
    tfidf_products,
)
from ledgerspark.llm.words import Words

_HALF_PASSAGES_PER_BATCH = 1024
_TIERS = 8
# The latent-space prefilter only estimates cosine similarity, so it requires just this fraction of the threshold.
_LATENT_SLACK = 0.8
_MIN_SIGNIFICANT_WORDS = 8
_CLOSING_WORDS = 4


class Thresholds(NamedTuple):
    """Thresholds for matching a span of text to a benchmark item.

    One of the span's passages must have a similarity of at least ``cosine`` with one of the item's. The span must
    then contain a fraction ``copied`` of the item's words in order, or ``paraphrased`` if it also has the answer.
    It must cover the same fraction of the item's IDF weight, capped at ``content``, so that common words alone
    cannot match. For a long item, ``excerpt_words`` consecutive words are sufficient.
    Items shorter than ``min_words`` words are indistinguishable from ordinary text.
    """

    cosine: float = 0.4
    content: float = 0.5
    copied: float = 0.6
    paraphrased: float = 0.4
    excerpt_words: int = 30
    min_words: int = 4


class Item(NamedTuple):
    terms: list[int]
    answer: list[int]

    @classmethod
    def of(cls, terms: np.ndarray, answer: np.ndarray) -> Item:
        """Build an item. If it has no answer, treat it as a completion task and use its last words as the answer."""
        return cls(
            terms.tolist(),
            (answer if len(answer) else terms[-_CLOSING_WORDS:]).tolist(),
        )


class Queries(NamedTuple):
    """Query passages covering the items, each with its item index and starting word offset."""

    passages: np.ndarray
    items: np.ndarray
    starts: np.ndarray

    @classmethod
    def covering(cls, items: Sequence[Item]) -> Queries:
        locations = [
            (item_idx, max(min(start, len(item.terms) - WINDOW), 0))
            for item_idx, item in enumerate(items)
            for start in range(0, len(item.terms), WINDOW)
        ]
        passages = [
            (items[item_idx].terms[start : start + WINDOW] + [0] * WINDOW)[:WINDOW]
            for item_idx, start in locations
        ]
        return cls(np.array(passages), *np.array(locations).T)


class LeakSearch:
    def __init__(
        self, items: Sequence[Item], space: LatentSpace, thresholds: Thresholds
    ) -> None:
        self.items = items
        self.space = space
        self.thresholds = thresholds
        self.queries = Queries.covering(items)
        passages = self.queries.passages
        # Lower the threshold for short queries, which can only match part of a full passage.
        self.needed = thresholds.cosine * np.sqrt(
            np.count_nonzero(passages, axis=1) / WINDOW
        )
        self.query_norms = tfidf_norms(passages, space.idf)
        latent = space.project(passages) / self.query_norms[:, None]
        # Even an exact copy only scores the query energy retained by the projection. Scale probes to a cutoff of 1.
        retained_energy = (latent**2).sum(axis=1).clip(1e-9)
        probes = (
            latent / (retained_energy * self.needed * _LATENT_SLACK)[:, None]
        ).astype(np.float32)
        norms = np.linalg.norm(probes, axis=1)
        tiers = np.array_split(np.argsort(norms), min(_TIERS, len(norms)))
        self.tiers = [
            (query_ids, probes[query_ids].T.copy(), norms[query_ids].max())
            for query_ids in tiers
        ]

    def leaks(self, terms: Words) -> Iterator[tuple[int, int, float, float, bool]]:
        """Yield (text index, item index, LCS ratio, cosine, has answer) for the best match of each text and item."""
        best_matches, checked = {}, set()
        for text_idx, start, query_id, cosine in self.candidates(terms):
            item_idx = int(self.queries.items[query_id])
            start -= int(self.queries.starts[query_id])
            if (location := (text_idx, item_idx, start // STRIDE)) not in checked:
                checked.add(location)
                if match := self._check(
                    self.items[item_idx], terms.of(text_idx), start
                ):
                    lcs_ratio, has_answer = match
                    best_matches[text_idx, item_idx] = max(
                        best_matches.get((text_idx, item_idx), ()),
                        (lcs_ratio, cosine, has_answer),
                    )
        return (key + evidence for key, evidence in best_matches.items())

    def candidates(self, terms: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, word offset, query ID, cosine) for each passage that meets a query's threshold."""
        halves, text_offsets = half_passages(terms)
        idf = self.space.idf
        for offset in range(0, len(halves) - 1, _HALF_PASSAGES_PER_BATCH):
            rows, query_ids = self._near_in_space(
                halves[offset : offset + _HALF_PASSAGES_PER_BATCH + 1]
            )
            passages = np.hstack([halves[offset + rows], halves[offset + rows + 1]])
            products = tfidf_products(passages, self.queries.passages[query_ids], idf)
            cosines = (
                products / tfidf_norms(passages, idf) / self.query_norms[query_ids]
            )
            is_similar = cosines >= self.needed[query_ids]
            matched_rows = offset + rows[is_similar]
            text_indices = np.searchsorted(text_offsets, matched_rows, side="right") - 1
            columns = (
                text_indices,
                (matched_rows - text_offsets[text_indices] - 1) * STRIDE,
                query_ids[is_similar],
                cosines[is_similar].clip(max=1),
            )
            yield from zip(*(column.tolist() for column in columns))

    def _near_in_space(self, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the passage indices and query IDs of the pairs that pass the latent-space cosine prefilter."""
        projected = self.space.project(halves)
        squared_norms = tfidf_products(halves, halves, self.space.idf)
        # Terms shared by both halves only increase a passage's norm, so omitting the cross term loses no candidates.
        latent = (projected[:-1] + projected[1:]) / np.sqrt(
            squared_norms[:-1] + squared_norms[1:]
        ).clip(1e-9)[:, None]
        norms = np.sqrt(np.einsum("ij,ij->i", latent, latent))
        pairs = []
        for query_ids, probes, max_probe_norm in self.tiers:
            eligible_rows = np.flatnonzero(norms * max_probe_norm >= 1)
            rows, columns = np.divmod(
                np.flatnonzero(latent[eligible_rows] @ probes >= 1), len(query_ids)
            )
            pairs.append([eligible_rows[rows], query_ids[columns]])
        return tuple(np.hstack(pairs))

    def _check(
        self, item: Item, text_terms: np.ndarray, start: int
    ) -> tuple[float, bool] | None:
        """Return (LCS ratio, has answer) if the item occurs in the text near word ``start``, otherwise None."""
        size = len(item.terms)
        thresholds = self.thresholds
        margin = WINDOW + size // 2
        span = text_terms[
            max(start - margin, 0) : max(start + size + len(item.answer) + margin, 0)
        ].tolist()
        span_terms = set(span)
        weights = self.space.idf[item.terms]
        lcs_words = lcs_length(item.terms, span)
        excerpt_words = thresholds.excerpt_words
        has_answer = item.answer[0] in span_terms and _ngrams(
            item.answer, 2
        ) <= _ngrams(span, 2)
        min_ratio = thresholds.paraphrased if has_answer else thresholds.copied
        idf_coverage = (
            weights[[term in span_terms for term in item.terms]].sum() / weights.sum()
        )
        is_full_match = lcs_words >= max(
            size * min_ratio, min(size, _MIN_SIGNIFICANT_WORDS)
        )
        is_full_match &= idf_coverage >= min(min_ratio, thresholds.content)
        if (
            is_full_match
            or lcs_words >= excerpt_words
            and _ngrams(item.terms, excerpt_words) & _ngrams(span, excerpt_words)
        ):
            return lcs_words / size, has_answer
        return None


def _ngrams(terms: Sequence[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(terms[offset:] for offset in range(length))))


def lcs_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence (LCS) length, using a bit-parallel algorithm (Hyyrö, 2004)."""
    position_masks = {}
    for position, term in enumerate(first):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for term in second:
        matches = row & position_masks.get(term, 0)
        row = ((row + matches) | (row - matches)) & full_mask
    return len(first) - row.bit_count()
