"""Encode chunks of text as token IDs, with a cache to avoid tokenizing the same word repeatedly."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerspark.llm.words import lengths_to_offsets, concat_ranges, utf8_buffers

_REMEMBERED_BYTES = 24 << 20
_PIECES_PER_CALL = 512


class Encoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A plain byte-level BPE tokenizer never merges across the boundaries from :func:`_piece_offsets`, so its texts
    are split into pieces whose token IDs are cached. Any other tokenizer receives each text as a single piece.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        if self._pieces.nbytes > _REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = utf8_buffers(texts)
        offsets = (
            _piece_offsets(data, text_offsets)
            if self._may_cut
            else np.unique(text_offsets)
        )
        pieces = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), data
        )
        cache_indices = self._numbers(pieces)
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(offsets, text_offsets)],
        )

    def _numbers(self, pieces: pa.Array) -> np.ndarray:
        """Return each piece's cache index, encoding and caching any pieces that are missing."""
        # Look up the cached pieces among the chunk's, so the hash table is no larger than a chunk.
        dict_encoded = pieces.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        self._remember(dict_encoded.dictionary.take(misses))
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _remember(self, pieces: pa.Array) -> None:
        token_ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            words = (
                pieces[start : start + _PIECES_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoded.ids, np.uint32))
            offsets.append(
                offsets[-1][-1]
                + np.bincount(
                    np.array(encoded.word_ids, int), minlength=len(words)
                ).cumsum()
            )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._ids, self._offsets = np.concatenate(token_ids), np.concatenate(offsets)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)


def largest_id(tokenizer_json: str) -> int:
    return max(Tokenizer.from_str(tokenizer_json).get_vocab().values())


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and set(
            chain.from_iterable(token["content"] for token in added_tokens)
        ).isdisjoint(" .,\n")
    )


def _piece_offsets(data: pa.Buffer, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: between texts, and before a word's leading space or trailing period, comma or newline."""
    byte_values = np.frombuffer(data, np.uint8)
    is_visible = (byte_values > 0x20) & (byte_values < 0x7F)
    is_letter = ((byte_values | 0x20) >= ord("a")) & ((byte_values | 0x20) <= ord("z"))
    # No two-byte character at or above U+00C0 is whitespace.
    can_start_word = is_visible | ((byte_values >= 0xC3) & (byte_values < 0xE0))
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[:-2] = (byte_values[:-1] == ord(" ")) & can_start_word[1:]
    is_boundary[1:-1] |= is_letter[:-1] & (
        (byte_values[1:] == ord(".")) | (byte_values[1:] == ord(","))
    )
    is_boundary[1:-1] |= is_visible[:-1] & (byte_values[1:] == ord("\n"))
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
