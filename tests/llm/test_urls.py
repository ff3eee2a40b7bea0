"""Tests for URL filtering. All hostnames are synthetic test data."""

import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs

from ledgerspark.llm import shared_files
from ledgerspark.llm.queries import url_verdicts
from ledgerspark.llm.urls import UrlIndex, probe_shard
from tests.llm.corpus import (
    assert_query_matches_sql,
    sort_rows,
    make_partitioned_df,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string()})
RULES = pa.schema({"host": pa.string(), "path": pa.string(), "verdict": pa.string()})
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "x://net",
    "x://net/",
    "x://NET/?q",
    "x://net?/",
    "x://internet/",
]
EDGE_CASE_URLS += [
    "x://É.Example.NET/en/É#x",
    "x://example.net/EN/",
    "x://example.net:80/",
    "a?b=x://example.com/de/\n",
]
EDGE_CASE_URLS += [
    "x://a.org/fr/x://net/",
    "x://.net/",
    "x://" + "a." * 50_000 + "net/" + "b/" * 50_000,
]


def test_query_matches_sql(spark, data_dir, tmp_path):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (5, EDGE_CASE_URLS[5]),
        (None, EDGE_CASE_URLS[5]),
    ]
    pq.write_table(table(pages, PAGES), tmp_path / "pages.parquet")
    for folder in (tmp_path, data_dir / "sf0.01"):
        assert_query_matches_sql(url_verdicts, spark, folder, "pages")


def test_sharded_index_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)

    def generate_host_and_path(max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(["/a", "/b", "/ab", "/"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [generate_host_and_path(4) for _ in range(2000)]

    def apply_rules(host, path):
        matching_rules = [
            (
                len(rule_host + path_prefix),
                verdict,
                len(rule_host),
                rule_host + path_prefix,
            )
            for rule_host, path_prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        return host, path, rule, verdict

    rules_df = make_partitioned_df(
        spark, [*rules, (None, "/", "block"), ("a", "/never", None)], RULES
    )
    UrlIndex.build(
        with_conflicting_columns(rules_df, "rule", "key"),
        f"{tmp_path}/an index",
        shard_rules=20,
    )
    index = UrlIndex.open(spark, f"{tmp_path}/an index")
    pages = with_conflicting_columns(
        make_partitioned_df(
            spark, [(0, f"x://{host}{path}") for host, path in url_parts], PAGES
        ),
        "host",
        "rule",
        "n",
    )
    assert len(index.files) > 5
    actual = collect_sorted_rows(
        index.judge(pages, unlisted="block"), "host", "path", "rule", "verdict"
    )
    assert actual == sort_rows(apply_rules(*parts) for parts in url_parts)


def test_handles_empty_rules_and_pages_without_shuffle(spark, tmp_path, capsys):
    index = UrlIndex.build(
        make_partitioned_df(spark, [], RULES), str(tmp_path / "index")
    )
    verdicts_df = index.judge(spark.range(1).selectExpr("'x://a/' || id AS url"))
    assert (
        collect_sorted_rows(verdicts_df, "rule", "verdict") == [(None, "allow")]
        and index.judge(make_partitioned_df(spark, [], PAGES)).isEmpty()
    )
    verdicts_df.explain()
    assert re.findall("Exchange|ArrowEvalPython", capsys.readouterr().out) == [
        "ArrowEvalPython"
    ]


def test_probe_shard_resolves_hash_collisions_by_comparing_strings():
    entries = [(1, "a/", True), (7, "b/", False), (7, "c/", True), (9, "d/", False)]
    shard = pa.record_batch(list(zip(*entries)), ["key", "rule", "allows"])
    hits, allows = probe_shard(
        shard, np.array([7, 7, 7, 8, 10]), pa.array(["c/", "x/", "b/", "d/", "d/"])
    )
    assert (hits.tolist(), allows.tolist()) == ([0, 2], [True, False])


def test_remote_file_is_memory_mapped_from_local_copy(tmp_path, monkeypatch):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(shared_files, "_locate", lambda uri: (remote_fs, uri))
    for content in (b"", b"digests"):
        with shared_files.create(f"bucket/{len(content)}") as file:
            file.write(content)
        assert (
            shared_files.memory_map_file(f"bucket/{len(content)}").to_pybytes()
            == content
        )
