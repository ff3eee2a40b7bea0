import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerspark.llm import encoding
from ledgerspark.llm.queries import document_tokens
from ledgerspark.llm.tables import read_table
from ledgerspark.llm.token_files import (
    default_tokenizer,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    TextGenerator,
    sort_rows,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PIECES = [
    *" \n\t\r.,'!",
    "  ",
    "\n\n",
    "s",
    "ll",
    "The",
    "7",
    "é",
    "×",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "語",
    "😀",
]
TEXTS = st.lists(st.sampled_from([*PIECES, "<|endoftext|>"]), max_size=30).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(default_tokenizer()))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        default_tokenizer().with_name(request.param).read_text(encoding="utf-8")
    )
    return encoding.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def encode_without_special_tokens(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(TEXTS | st.text(max_size=20), min_size=1, max_size=5))
@settings(deadline=None, max_examples=500)
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    encoder, reference_tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_without_special_tokens(reference_tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 100)
    encoder, reference_tokenizer = encoders
    for text in [TextGenerator(seed=seed).text(50) for seed in range(3)]:
        assert encoder.encode(pa.array([text], pa.large_string()))[
            0
        ].tolist() == encode_without_special_tokens(reference_tokenizer, text)


@pytest.mark.parametrize(("end_id", "id_bytes"), [(0, 2), (70_000, 4)])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, tokenizer, tmp_path, end_id, id_bytes
):
    generator = TextGenerator()
    folder = tmp_path / "the tokens"
    rows = [(n * 7 % 101 - 50, generator.text(n)) for n in range(101)]
    rows += [
        (60, None),
        (61, ""),
        (62, generator.text(100_000)),
        (3, "an id that is taken"),
        rows[5],
        (None, "no id!"),
    ]
    write_token_files(
        with_conflicting_columns(make_partitioned_df(spark, rows), "origin", "start"),
        str(folder),
        end_id=end_id,
    )
    # Simulate an orphaned shard file left by a lost executor.
    (folder / "shard-000000-lost.bin").write_bytes(b"\1")

    actual = collect_sorted_rows(
        read_token_files(spark, str(folder)), "start", "n_tokens", "doc_id", "ids"
    )
    assert sort_rows(row[2:] for row in actual) == sort_rows(
        (n, [*encode_without_special_tokens(tokenizer, text), end_id])
        for n, text in rows
    )
    assert [row[2] for row in actual] == [*sorted(n for n, _ in rows[:-1]), None]
    assert [row[0] for row in actual] == [0, *accumulate(row[1] for row in actual[:-1])]

    shards = pq.read_table(folder / "manifest").sort_by("shard").to_pylist()
    all_token_ids = np.concatenate(
        [
            np.memmap(folder / f"{shard['name']}.bin", f"<u{id_bytes}", "r")
            for shard in shards
        ]
    )
    assert len(shards) > 1 and all_token_ids.tolist() == [
        token for row in actual for token in row[3]
    ]


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    folder = str(tmp_path / "tokens")
    write_token_files(make_partitioned_df(spark, []), folder)
    assert read_token_files(spark, folder).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(make_partitioned_df(spark, [(1, "more")]), folder)


def test_reading_truncated_file_raises(spark, tmp_path):
    write_token_files(
        make_partitioned_df(spark, [(1, "some words")]), str(tmp_path / "tokens")
    )
    (shard_path,) = tmp_path.glob("tokens/*.bin")
    shard_path.write_bytes(shard_path.read_bytes()[:-2])
    with pytest.raises(Exception, match="offsets end"):
        read_token_files(spark, str(tmp_path / "tokens")).collect()


def test_query_matches_reference_tokenizer(spark, tokenizer, data_dir):
    folder = data_dir / "sf0.001"
    expected = []
    start = 0
    for doc_id, text in collect_sorted_rows(
        read_table(spark, folder, "documents"), "doc_id", "text"
    ):
        ids = np.array([*encode_without_special_tokens(tokenizer, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(document_tokens(spark, str(folder))) == expected
