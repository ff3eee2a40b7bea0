"""Compare approximate queries with exact results on the sample and edge-case datasets."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from ledgerspark.defaults import QUARTER
from ledgerspark.estimates import queries, sketches
from ledgerspark.plain_sql import load_sql
from tests.support import query_duckdb, collect_sorted_rows

LEGS = "(SELECT oper_date, unnest([debet_account_rk, credit_account_rk]) AS account_rk FROM ft_posting_f)"


@pytest.fixture(params=["sample", "awkward"])
def tables(request, spark, at_scale, data_dir, awkward):
    return (
        (spark, str(data_dir / "sf0.1"))
        if request.param == "sample"
        else (at_scale, awkward)
    )


def test_active_account_estimates_are_within_five_percent(tables):
    accounts_by_date = dict(
        query_duckdb(
            tables[1],
            f"SELECT oper_date, list(DISTINCT account_rk) FROM {LEGS} GROUP BY 1",
        )[1]
    )
    estimates = collect_sorted_rows(queries.approx_active_accounts(*tables))
    assert [row[0] for row in estimates] == list(QUARTER)
    for on_date, *counts in estimates:
        for window_days, estimate in zip((1, 7, 30), counts):
            exact = len(
                set().union(
                    *(
                        accounts_by_date.get(on_date - timedelta(offset), [])
                        for offset in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact) <= (max(3, 0.05 * exact) if exact else 0)


def test_busiest_accounts_include_all_heavy_hitters_and_no_infrequent_accounts(tables):
    _, exact_counts = query_duckdb(
        tables[1],
        f"""SELECT date_trunc('month', oper_date)::DATE AS month, account_rk, count(*),
                   sum(count(*)) OVER (PARTITION BY month) FROM {LEGS} GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_busiest_accounts(*tables))
    }
    for month, account, leg_count, month_leg_count in exact_counts:
        if estimate := estimates.pop((month, account), None):
            assert estimate[1] == month_leg_count
            assert abs(estimate[0] - leg_count) <= 0.0025 * month_leg_count <= leg_count
        else:
            assert leg_count < 0.005 * month_leg_count
    assert not estimates


def test_quantiles_are_observed_amounts_within_rank_error_bound(tables):
    _, groups = query_duckdb(
        tables[1],
        f"""SELECT ledger_account, currency_code, list(debet_amount ORDER BY debet_amount)
            FROM ft_posting_f JOIN ({load_sql("latest_accounts")}) ON account_rk = debet_account_rk
            WHERE debet_amount IS NOT NULL GROUP BY ALL""",
    )
    for (*group_key, amounts), row in zip(
        groups,
        collect_sorted_rows(queries.approx_amount_quantiles(*tables)),
        strict=True,
    ):
        assert row[:3] == (*group_key, len(amounts))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(amounts, estimate) + 1, bisect_right(amounts, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.002 * len(amounts) + 1
                for rank in ranks
            )


def test_sketches_merge_across_partitions(spark, ledger, tmp_path, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 1)
    folder = ledger(
        md_account_d=[("2018-01-01", "2018-03-31", 1, "30102", "А", 34, "643")]
    )
    (tmp_path / "md_account_d.parquet").symlink_to(f"{folder}/md_account_d.parquet")
    # Write four files so that each branch of the merge tree gets a distinct quarter of the amounts.
    spark.range(1, 101, numPartitions=4).selectExpr(
        "DATE '2018-01-09' AS oper_date",
        "2L AS credit_account_rk",
        "1L AS debet_account_rk",
        "CAST(id AS decimal(18,2)) AS debet_amount",
    ).write.parquet(f"{tmp_path}/ft_posting_f.parquet")
    assert (
        spark.read.parquet(f"{tmp_path}/ft_posting_f.parquet").rdd.getNumPartitions()
        > 1
    )
    assert collect_sorted_rows(
        queries.approx_amount_quantiles(spark, str(tmp_path))
    ) == [("30102", "643", 100, 50, 90, 99)]
    busiest_accounts = collect_sorted_rows(
        queries.approx_busiest_accounts(spark, str(tmp_path))
    )
    assert [row[1:] for row in busiest_accounts] == [(1, 100, 200), (2, 100, 200)]


def test_audit_sample_draw_on_a_boundary_selects_the_earlier_posting(spark, ledger):
    folder = ledger(
        ft_posting_f=[
            ("2018-01-09", 2, 1, 0, 1),
            ("2018-01-09", 3, 1, 0, 2),
            ("2018-01-10", 2, 1, 0, 397),
        ]
    )
    assert collect_sorted_rows(
        queries.audit_sample(spark, folder), "draw_no", "debet_amount"
    ) == [
        (1, 1),
        (2, 2),
        *((draw, 397) for draw in range(3, 201)),
    ]
