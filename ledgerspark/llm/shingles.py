"""Build word shingle sets as sorted arrays of 64-bit hashes, and compare the sets within a tile."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa

from ledgerspark.llm.groups import TileLinks
from ledgerspark.llm.words import (
    GOLDEN_RATIO_64,
    distinct,
    lengths_to_offsets,
    positions_in,
    spaced_words,
)

_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``."""

    words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def band(self) -> str:
        """SQL for the size band of ``n_shingles``. Matching sets fall in the same or adjacent bands."""
        return f"floor(ln(n_shingles) / {math.log(1.001 / self.threshold)}D)"

    @property
    def reach(self) -> str:
        """SQL for the positional filter: the maximum size of a matching set if the first shared key is at ``place``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return f"(n_shingles - place) * {numerator + denominator} DIV {numerator} - n_shingles"

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set. A text shorter than ``words`` forms one shingle, or none if it has no words."""
        hashes, bounds = spaced_words(texts)
        padded = np.insert(hashes, np.repeat(bounds[1:], self.words), 0)
        shingles = np.zeros(len(padded) - self.words, np.uint64)
        for offset in range(self.words):
            shingles = shingles * GOLDEN_RATIO_64 + padded[offset : offset - self.words]
        starts = bounds[:-1] + self.words * np.arange(len(texts))
        n_words = np.diff(bounds)
        stops = starts + np.maximum(n_words - self.words + 1, n_words > 0)
        return [
            distinct(shingles[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def n_keys(self, size: int) -> int:
        """Return the prefix filter length. Under any fixed shingle order, the prefixes of matching sets overlap."""
        return size - math.ceil(self.threshold * size) + 1

    def reached(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        return (
            overlap * self.threshold.denominator
            >= (size + other_sizes - overlap) * self.threshold.numerator
        )

    def screen(
        self, signatures: Sequence[bytes], sizes: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the sets in a tile whose signatures allow a match with a set on a different side."""
        find_candidates = self._sieve(signatures, sizes)
        is_candidate = np.zeros(len(sizes), bool)
        for i in range(len(sizes) - 1):
            candidates = find_candidates(i, sides != sides[i])
            is_candidate[candidates] = True
            is_candidate[i] |= len(candidates) > 0
        return is_candidate

    def compare(
        self,
        sets: Sequence[np.ndarray],
        sides: np.ndarray,
        links: TileLinks,
        find_all_links: bool,
    ) -> None:
        """Record in ``links`` the matching pairs of sets that are on different ``sides`` of a tile.

        Unless ``find_all_links`` is set, pairs already in the same connected component are skipped.
        """
        sizes = np.array([*map(len, sets)])
        find_candidates = self._sieve([*map(signature, sets)], sizes)
        for i in range(len(sets) - 1):
            is_eligible = (sides != sides[i]) & (
                find_all_links | (links.leaders != links.leaders[i])
            )
            if len(candidates := find_candidates(i, is_eligible)):
                is_shared = (
                    positions_in(sets[i], np.concatenate([sets[j] for j in candidates]))
                    >= 0
                )
                overlap = np.add.reduceat(
                    is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=int
                )
                links.link(
                    i, candidates[self.reached(overlap, sizes[i], sizes[candidates])]
                )

    def _sieve(
        self, signatures: Sequence[bytes], sizes: np.ndarray
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build a function that returns the eligible sets after a given index that pass the size and bitmap filters."""
        widths = np.array([*map(len, signatures)])
        fold_to_width = cache(partial(folded, signatures))

        def find_candidates(i: int, is_eligible: np.ndarray) -> np.ndarray:
            size = sizes[i]
            candidates = i + np.flatnonzero(is_eligible[i:])
            candidates = candidates[
                self.reached(
                    np.minimum(size, sizes[candidates]), size, sizes[candidates]
                )
            ]
            if not len(candidates):
                return candidates
            bitmaps = fold_to_width(widths[candidates].min(initial=widths[i]))
            max_overlap = overlap_bound(
                bitmaps[i], bitmaps[candidates], size, sizes[candidates]
            )
            return candidates[self.reached(max_overlap, size, sizes[candidates])]

        return find_candidates


def signature(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle sets one bit. Its width is a power of two that scales with the set size."""
    bits = np.zeros(
        max(1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length(), 64), bool
    )
    bits[shingles & (len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def folded(signatures: Sequence[bytes], width: int) -> np.ndarray:
    """OR-fold the signatures to ``width`` bytes, as rows of 64-bit words. Narrower signatures give all-zero rows."""
    rows = (
        np.frombuffer(bitmap if len(bitmap) >= width else b"", np.uint64)
        for bitmap in signatures
    )
    return np.array([np.bitwise_or.reduce(row.reshape(-1, width // 8)) for row in rows])


def overlap_bound(
    bitmap: np.ndarray, other_bitmaps: np.ndarray, size: int, other_sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each overlap. A bit set in only one bitmap implies a shingle unique to that set."""
    left_only, right_only = (
        np.bitwise_count(bits).sum(1, dtype=int)
        for bits in (bitmap & ~other_bitmaps, other_bitmaps & ~bitmap)
    )
    return np.minimum(size - left_only, other_sizes - right_only)
