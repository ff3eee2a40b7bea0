import re
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm.tasks import aggregate_array, text_chunks
from ledgerspark.llm.words import plain_words, spaced_words

TEXTS = st.lists(
    st.text("aAbZ9 \t\n\x0b\x00\x1c.,éÉß\u00a0\u2003“—語😀", max_size=40),
    min_size=1,
    max_size=6,
)


def assert_same_words(words, expected):
    """Assert that word counts match for each text and that words map one-to-one to hashes."""
    assert np.diff(words.bounds).tolist() == [*map(len, expected)]
    all_words = [word for text in expected for word in text]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


@given(TEXTS)
@settings(deadline=None)
def test_spaced_words_split_only_on_ascii_whitespace(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    assert_same_words(
        spaced_words(pa.array(["before", *texts], pa.large_string())[1:]), expected
    )


@given(TEXTS)
@settings(deadline=None)
def test_plain_words_are_runs_of_letters_and_digits(texts):
    def tokenize(text):
        runs = groupby(
            text, lambda character: unicodedata.category(character)[0] in "LMN"
        )
        return ["".join(run) for is_word, run in runs if is_word]

    assert_same_words(
        plain_words(pa.array(texts, pa.large_string())),
        [tokenize(text.lower()) for text in texts],
    )


def test_long_word_hashes_depend_on_every_byte():
    texts = ["x" * i + "y" + "x" * (99 - i) for i in range(100)] + [
        "x" * 99,
        "x" * 100,
        "x" * 99 + "\0",
    ]
    assert len(set(spaced_words(pa.array(texts, pa.large_string())).hashes)) == len(
        texts
    )


def test_chunking_does_not_split_or_drop_texts():
    texts = ["a" * 30, None, "", "b" * 500, "c" * 30, "d" * 90]
    chunks = [chunk.to_pylist() for chunk in text_chunks(pa.array(texts), size=100)]
    assert sum(chunks, []) == [text or "" for text in texts]
    assert len(chunks) > 1 and all(sum(map(len, chunk[1:])) <= 100 for chunk in chunks)


def test_invalid_utf8_bytes_are_replaced():
    # The first value is intentionally invalid UTF-8.
    (chunk,) = text_chunks(
        pa.array([b"caf\xe9 au lait", "thé".encode()]).view(pa.string())
    )
    assert chunk.to_pylist() == ["caf\ufffd au lait", "thé"]


@pytest.mark.parametrize("split", [spaced_words, plain_words])
def test_word_hashes_are_independent_of_chunk_size(split):
    texts = pa.array([f"Wörd {n} AND more " * (n % 50) for n in range(2000)])
    (single_chunk,) = text_chunks(texts, size=1 << 30)
    chunk_hashes = [split(chunk).hashes for chunk in text_chunks(texts, size=50_000)]
    assert len(chunk_hashes) > 10 and np.array_equal(
        np.concatenate(chunk_hashes), split(single_chunk).hashes
    )


def test_aggregate_array_sums_across_partitions(spark):
    def add_batch(acc, batch):
        acc[0, 0] += len(batch)
        acc[-1, -1] += pc.sum(batch["id"]).as_py()

    total = aggregate_array(spark.range(1000, numPartitions=5), add_batch, (3, 10_000))
    assert (total[0, 0], total[-1, -1], np.count_nonzero(total)) == (1000, 499_500, 2)
