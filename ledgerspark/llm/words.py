"""Tokenize text chunks into word hashes without allocating a Python string per word."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_DOUBLE_QUOTES = "“”„«»"
_IS_NON_WHITESPACE = bytes(
    byte != 0x20 and not 0x09 <= byte <= 0x0D for byte in range(256)
)
_IS_WORD = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


class Words(NamedTuple):
    """64-bit word hashes for a chunk of texts. The hashes for text ``n`` are ``hashes[bounds[n]:bounds[n + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def spaced_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash the words, lowercasing only ASCII letters."""
    data, offsets = _join_and_pad(texts)
    starts, ends = _find_byte_spans(data, _IS_NON_WHITESPACE)
    return Words(
        _hash_spans(data.lower(), starts, ends), np.searchsorted(starts, offsets)
    )


def plain_words(texts: pa.Array, marks: bytes = b"") -> Words:
    """Hash lowercased alphanumeric words in any script. Each ASCII character in ``marks`` is a separate token."""
    data, offsets = _join_and_pad(pc.utf8_lower(texts))
    data = _normalize_unicode_punctuation(data)
    starts, ends = _find_byte_spans(data, _IS_WORD)
    if marks:
        mark_offsets = np.flatnonzero(
            np.frombuffer(
                data.translate(bytes(byte in marks for byte in range(256))), bool
            )
        )
        insert_pos = np.searchsorted(starts, mark_offsets)
        starts = np.insert(starts, insert_pos, mark_offsets)
        ends = np.insert(ends, insert_pos, mark_offsets + 1)
    return Words(_hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def utf8_buffers(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return a chunk's UTF-8 data buffer and the byte offsets of its texts."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def positions_in(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(keys, values)
    return np.where(keys.take(indices, mode="clip") == values, indices, -1)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _join_and_pad(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts with a newline after each, padding with spaces so eight-byte reads stay in bounds."""
    data, offsets = utf8_buffers(
        pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
    )
    return data.to_pybytes() + b" " * 8, offsets


def _find_byte_spans(data: bytes, lookup_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(lookup_table), bool), prepend=False)
    )
    return boundaries[::2], boundaries[1::2]


def _pack_uint64(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to eight bytes from each start offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        starts
    ] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span by summing its eight-byte block hashes, each salted with its distance from the span's end."""

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        value = _pack_uint64(data, offsets, remaining_bytes) ^ (
            remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64
        )
        for shift, multiplier in zip((30, 27), _MULTIPLIERS):
            value = (value ^ (value >> shift)) * multiplier
        return value ^ (value >> 31)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, n_extra_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_extra_blocks)
    np.add.at(
        hashes,
        span_indices,
        hash_blocks(
            starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
        ),
    )
    return hashes


def _normalize_unicode_punctuation(data: bytes) -> bytes:
    """Replace non-ASCII non-word characters with spaces, and Unicode double quotes with the ASCII double quote."""
    cleaned = np.frombuffer(data, np.uint8).copy()
    char_starts = np.flatnonzero(cleaned >= 0xC0)
    widths = (
        2 + (cleaned[char_starts] >= 0xE0) + (cleaned[char_starts] >= 0xF0).astype(int)
    )
    codes, inverse = np.unique(
        _pack_uint64(data, char_starts, widths), return_inverse=True
    )
    chars = [code.to_bytes(4, "little").decode()[0] for code in codes.tolist()]
    is_non_word = np.array(
        [unicodedata.category(char)[0] not in "LMN" for char in chars], bool
    )[inverse]
    is_quote = np.array([char in _DOUBLE_QUOTES for char in chars], bool)[inverse]
    cleaned[concat_ranges(char_starts[is_non_word], widths[is_non_word])] = ord(" ")
    cleaned[char_starts[is_quote]] = ord('"')
    return cleaned.tobytes()
