"""Test the skew-handling operators against brute-force reference implementations."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from ledgerspark import Books, Period
from ledgerspark.operators.running import blockwise_totals, running_totals
from ledgerspark.operators.skew import BROADCAST_ROWS, LookupJoin, fits_broadcast
from ledgerspark.operators.upsert import upsert
from ledgerspark.runtime import count_input_rows, session_settings
from ledgerspark.schema import Field, Table
from tests.support import day, collect_sorted_rows


@pytest.fixture
def facts(at_scale):
    """Return 1,200 rows in 12 partitions, half of which are duplicates with key 0."""
    return at_scale.range(1200, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(at_scale, facts, how):
    lookup_df = at_scale.range(0, 1200, 3).selectExpr("id AS key", "id * 10 AS value")
    plan = LookupJoin.plan(facts, ["key"], fits_broadcast(lookup_df))
    assert plan.salts and not plan.broadcast
    assert collect_sorted_rows(
        plan.join(facts, lookup_df, how).drop(plan.salt)
    ) == collect_sorted_rows(facts.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicate_rows_across_partitions(at_scale, facts):
    lookup_df = at_scale.range(1200).toDF("key")
    joined_df = LookupJoin.plan(facts, ["key"], lookups_fit=False).join(
        facts, lookup_df
    )
    partition_sizes = Counter(
        partition
        for key, partition in collect_sorted_rows(
            joined_df, "key", "spark_partition_id()"
        )
        if key == 0
    )
    assert partition_sizes.total() == 600 and len(partition_sizes) == 3


def test_lookup_is_broadcast_only_within_row_threshold(spark):
    with session_settings(spark, {BROADCAST_ROWS: "100"}):
        assert [fits_broadcast(spark.range(size)) for size in (100, 101)] == [
            True,
            False,
        ]
        assert fits_broadcast(spark.range(10_000).where("id < 100"))
        assert not fits_broadcast(
            spark.range(10).selectExpr("explode(sequence(id, id + 30))"), growth=31
        )


def test_large_highly_compressed_table_is_not_broadcast(spark, tmp_path):
    spark.range(20_000_000, numPartitions=2).selectExpr("7L AS key").write.parquet(
        f"{tmp_path}/same keys"
    )
    lookup_df = spark.read.parquet(f"{tmp_path}/same keys")
    assert count_input_rows(lookup_df) == 20_000_000
    assert not fits_broadcast(lookup_df) and fits_broadcast(lookup_df.distinct())


@pytest.mark.parametrize(
    ("totals", "keys"),
    [(running_totals, ["key"]), (blockwise_totals, ["key"]), (blockwise_totals, [])],
)
def test_running_totals_match_sequential_sum(at_scale, totals, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 0, 0, n]),
            rng.choice([None, 1, n]),
            rng.choice([None, -3, 5]),
        )
        for n in range(300)
    ]
    rows += [(0, 1, 5)] * 150
    df = at_scale.createDataFrame(
        pa.table(list(zip(*rows)), names=["key", "rank", "amount"])
    )

    expected, running_sums = [], Counter()
    for key, rank, amount in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        group = key if keys else None
        running_sums[group] += amount or 0
        expected.append((key, rank, amount, running_sums[group]))
    order_by = [column for column in df.columns if column not in keys]
    assert Counter(
        collect_sorted_rows(
            totals(df.repartition(5), keys, order_by, {"total": "amount"})
        )
    ) == Counter(expected)


def test_version_spans_match_daily_effective_versions(spark, awkward):
    accounts = Books.open(spark, awkward).accounts
    period = Period(day("2017-12-20"), day("2018-02-10"))
    versions = collect_sorted_rows(
        accounts.rows,
        "data_actual_date",
        "data_actual_end_date",
        "account_rk",
        "account_number",
    )
    effective = {
        (key, d): number
        for start, end, key, number in versions
        for d in period
        if start <= d <= end
    }
    expected = sorted((*key, number) for key, number in effective.items())
    assert collect_sorted_rows(accounts.by_day(period, "account_number")) == expected
    spans = collect_sorted_rows(accounts.spans(period, "account_number"))
    daily_rows = [
        (key, d, number)
        for key, start, end, number in spans
        for d in period
        if start <= d <= end
    ]
    assert sorted(daily_rows) == expected


@pytest.mark.parametrize(
    "broadcast_rows",
    [0, 10],
    ids=["merging all rows", "passing untouched rows through"],
)
def test_upsert_result_is_independent_of_merge_strategy(spark, broadcast_rows):
    table = Table(
        "ds",
        "t",
        (Field("id", "bigint"), Field("a", "bigint"), Field("b", "bigint")),
        key=("id",),
    )
    changes_df = spark.sql(
        """VALUES (1, 7L, 70L, 70L, 7), (2, 7L, NULL, NULL, 3), (3, 8L, NULL, 80L, 5), (4, 99L, 1L, NULL, 3)
           AS changes(turn, id, a, b, delivered)"""
    )
    with session_settings(spark, {BROADCAST_ROWS: str(broadcast_rows)}):
        merged_df = upsert(
            spark.range(50).selectExpr("id", "id AS a", "id AS b"),
            changes_df,
            table,
            ["turn"],
        )
    changed_rows = [(7, None, 70, 2), (8, 8, 80, 1), (99, 1, None, 1)]
    assert collect_sorted_rows(merged_df) == sorted(
        changed_rows + [(n, n, n, 0) for n in range(50) if n not in (7, 8)]
    )
