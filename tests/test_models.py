"""Test the models against held-out months, simple baselines and injected outliers."""

import math
import re
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from ledgerspark import schema
from ledgerspark.models import queries
from ledgerspark.operators.skew import BROADCAST_ROWS, HOT_KEY_ROWS
from ledgerspark.plain_sql import load_sql
from tests.support import (
    INPUT_TABLES,
    make_arrow_table,
    query_duckdb,
    day,
    collect_sorted_rows,
)

MARCH_FIRST = day("2018-03-01")
LEGS = """(SELECT oper_date, unnest([true, false]) AS is_debet, unnest([debet_account_rk, credit_account_rk]) AS key,
                  unnest([credit_account_rk, debet_account_rk]) AS other FROM ft_posting_f)"""


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


def write_modified_sample(sample: str, output_dir: Path, **transforms) -> str:
    for name in INPUT_TABLES:
        table = pq.read_table(f"{sample}/{name}.parquet")
        pq.write_table(
            transforms[name](table) if name in transforms else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def before_march(column):
    return lambda table: table.filter(pc.field(column) < MARCH_FIRST)


def test_forecast_beats_both_baselines_without_data_leakage(spark, sample, tmp_path):
    _, debits = query_duckdb(
        sample,
        f"""SELECT ledger_account, oper_date, coalesce(sum(debet_amount_rub), 0)
            FROM ({load_sql("priced_postings")}) JOIN ({load_sql("latest_accounts")}) ON account_rk = debet_account_rk
            GROUP BY ALL""",
    )
    actuals = {row[:2]: row[2] for row in debits}
    means = defaultdict(float)
    for ledger_account, on_date, amount_rub in debits:
        if on_date < MARCH_FIRST:
            means[ledger_account] += float(amount_rub) / 90

    rows = collect_sorted_rows(queries.forecast_ledger_turnover(spark, sample))
    assert [row[:3] for row in rows] == [
        (a, d, actuals.get((a, d), 0)) for a in sorted(means) for d in queries.MARCH
    ]
    error = sum(abs(float(actual) - forecast) for _, _, actual, forecast in rows)
    assert error < 0.8 * sum(abs(float(actual)) for _, _, actual, _ in rows)
    assert error < 0.8 * sum(
        abs(float(actual) - means[account]) for account, _, actual, _ in rows
    )
    without_march = write_modified_sample(
        sample, tmp_path, ft_posting_f=before_march("oper_date")
    )
    rows_without_march = collect_sorted_rows(
        queries.forecast_ledger_turnover(spark, without_march)
    )
    assert [row[3] for row in rows_without_march] == [row[3] for row in rows]


def roc_auc(scores, labels):
    positives = scores[labels][:, None]
    negatives = scores[~labels]
    return ((positives > negatives) + 0.5 * (positives == negatives)).mean()


def test_dormancy_model_meets_baseline_auc_and_is_calibrated_without_data_leakage(
    spark, sample, tmp_path
):
    _, expected = query_duckdb(
        sample,
        f"""SELECT key, count(*) FILTER (month(oper_date) = 2) AS legs, count(*) FILTER (month(oper_date) = 3) = 0
            FROM {LEGS} GROUP BY key HAVING legs > 0""",
    )
    rows = collect_sorted_rows(queries.predict_dormancy(spark, sample))
    assert [row[:3] for row in rows] == expected
    _, leg_counts, is_dormant, probability = map(np.array, zip(*rows))
    assert roc_auc(probability, is_dormant) >= roc_auc(-leg_counts, is_dormant)
    assert abs(probability.mean() - is_dormant.mean()) < 0.05
    without_march = write_modified_sample(
        sample,
        tmp_path,
        ft_posting_f=before_march("oper_date"),
        md_account_d=before_march("data_actual_date"),
    )
    assert [
        row[3]
        for row in collect_sorted_rows(queries.predict_dormancy(spark, without_march))
    ] == list(probability)


def test_segments_are_compact_and_independent_of_partitioning(spark, at_scale, sample):
    _, expected = query_duckdb(
        sample,
        f"""SELECT key, count(*) FILTER (is_debet), count(*) FILTER (NOT is_debet), count(DISTINCT oper_date),
                   count(DISTINCT other) FILTER (other != key) FROM {LEGS} GROUP BY key""",
    )
    rows = collect_sorted_rows(queries.segment_accounts(spark, sample))
    assert [row[:5] for row in rows] == expected
    features = np.log1p([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.25 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()
    assert collect_sorted_rows(queries.segment_accounts(at_scale, sample)) == rows


def test_injected_outliers_score_high_with_expected_reason(spark, sample, tmp_path):
    # A synthetic account with the same rent payment at noon every weekday, plus a few anomalous postings.
    weekdays = [d for d in queries.FEBRUARY if d.weekday() < 5] * 10
    normal_postings = [(d, 2, 1, 1000, 1000 + d.day, f"{d} 12:00") for d in weekdays]
    outliers = [
        ("amount", ("2018-02-05", 2, 1, 997, 90_000_000, "2018-02-05 12:00")),
        ("counterparty", ("2018-02-05", 3, 1, 998, 1000, "2018-02-05 12:00")),
        *[("counterparty", ("2018-02-05", 4, 1, 998, 1000, "2018-02-05 12:00"))] * 2,
        ("timing", ("2018-02-04", 2, 1, 999, 1000, "2018-02-04 03:00")),
        ("amount", ("2018-02-05", 2, 1, 90_000_000, 1000, "2018-02-05 12:00")),
    ]
    extra = make_arrow_table(
        schema.STAMPED_POSTINGS,
        [*normal_postings, *(posting for _, posting in outliers)],
    )
    input_dir = write_modified_sample(
        sample, tmp_path, ft_posting_f=lambda table: pa.concat_tables([table, extra])
    )
    scored_df = queries.score_unusual_postings(spark, input_dir).toPandas()
    assert (
        len(scored_df) == pq.read_metadata(f"{input_dir}/ft_posting_f.parquet").num_rows
    )
    account_df = scored_df[scored_df.debet_account_rk == 1].sort_values("credit_amount")
    outlier_df = account_df[account_df.credit_amount != 1000]
    normal_df = account_df[account_df.credit_amount == 1000]
    assert list(outlier_df.main_reason) == [reason for reason, _ in outliers]
    assert (
        outlier_df.score.min()
        > scored_df.score.quantile(0.8)
        > scored_df.score.median()
        > normal_df.score.max()
    )


def test_first_posting_is_scored_against_ledger_account_baseline(spark, ledger):
    numbers = {1: "20202", 2: "20202", 3: "30102", 4: "30102"}
    accounts = [
        ("2018-01-01", "2018-03-31", key, number, "А", 34, "643")
        for key, number in numbers.items()
    ]
    amounts = [(1, 100)] * 300 + [(3, 10**8)] * 300 + [(2, 10**8), (4, 10**8)]
    input_dir = ledger(
        md_account_d=accounts,
        ft_posting_f=[("2018-02-05", 9, key, 1, amount) for key, amount in amounts],
    )
    scores = dict(
        collect_sorted_rows(
            queries.score_unusual_postings(spark, input_dir),
            "debet_account_rk",
            "amount_score",
        )
    )
    assert scores[2] > 10 > 1 > scores[4]


def test_scoring_at_scale_shuffles_full_rows_three_times_and_preserves_scores(
    spark, ledger, monkeypatch, capsys
):
    # Synthetic postings skewed on one payer, one payee and one account pair.
    pairs = (
        [(n % 150, n * 7 % 149) for n in range(600)]
        + [(n % 40, 1) for n in range(400)]
        + [(2, 1)] * 400
    )
    input_dir = ledger(
        ft_posting_f=[
            (f"2018-02-{1 + n % 9:02}", *pair, n, 2 * n) for n, pair in enumerate(pairs)
        ],
        ft_balance_f=[("2018-01-31", n, 34 + n % 2, 0) for n in range(150)],
    )
    scale_session = spark.newSession()
    original_write = DataFrameWriter.parquet
    for name, value in {
        BROADCAST_ROWS: 50,
        HOT_KEY_ROWS: 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }.items():
        scale_session.conf.set(name, value)

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    expected = collect_sorted_rows(queries.score_unusual_postings(spark, input_dir))
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    scored_df = queries.score_unusual_postings(scale_session, input_dir)
    scored_df.explain("formatted")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*credit_amount#.*debet_amount#",
                capsys.readouterr().out,
            )
        )
        == 3
    )
    assert collect_sorted_rows(scored_df) == expected and len(expected) == len(pairs)


@pytest.mark.parametrize(
    ("query", "column", "highest"),
    [
        (queries.forecast_ledger_turnover, "forecast_rub", math.inf),
        (queries.predict_dormancy, "probability", 1),
        (queries.segment_accounts, "segment", 5),
        (queries.score_unusual_postings, "score", math.inf),
    ],
)
def test_models_handle_edge_case_single_row_and_empty_inputs(
    spark, at_scale, awkward, ledger, query, column, highest
):
    single_row_dir = ledger(ft_posting_f=[("2018-02-05", 1, 1, None, None)])
    values = collect_sorted_rows(
        query(at_scale, awkward), column
    ) + collect_sorted_rows(query(spark, single_row_dir), column)
    assert values and all(
        math.isfinite(value) and 0 <= value <= highest for (value,) in values
    )
    assert query(spark, ledger()).isEmpty()
