"""Approximate aggregates from mergeable sketches. Tasks pre-aggregate their rows, so only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import date_literal, day_array, month_start
from ledgerspark.functions.money import AMOUNT
from ledgerspark.marts.books import Books
from ledgerspark.marts.turnover import posting_legs
from ledgerspark.operators.skew import join_lookup
from ledgerspark.periods import Period

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# HyperLogLog with 2^15 registers has a standard error of about 0.6%.
_HLL_BITS = 15
# A KLL sketch of this size has a rank error within 0.07% at 99% confidence.
_KLL_SIZE = 4096
# The frequent-item count error is less than the month's leg count divided by this value.
_TRACKED_ACCOUNTS = 4000

_TASKS_PER_MERGE = 1000


def active_accounts(
    postings: DataFrame, period: Period, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate, for each day, the number of distinct accounts with postings in each trailing window."""
    lookback_days = max(window_days) - 1
    start_date = date_literal(period.first)
    end_date = date_literal(period.last)
    legs = posting_legs(
        postings.where(
            f"oper_date BETWEEN {start_date} - {lookback_days} AND {end_date}"
        )
    )
    merge_expr = "hll_union_agg(sketch, true)"
    window_sketches = (
        _aggregate_sketches(
            legs, ["on_date"], f"hll_sketch_agg(account_rk, {_HLL_BITS})", merge_expr
        )
        .selectExpr(
            "sketch",
            f"posexplode(sequence(on_date, on_date + {lookback_days})) AS (age, on_date)",
        )
        .groupBy("on_date")
        .agg(
            *exprs(
                *(
                    f"{merge_expr} FILTER (WHERE age < {n}) AS last_{n}"
                    for n in window_days
                )
            )
        )
    )
    calendar = postings.sparkSession.sql(
        f"SELECT explode({day_array(period)}) AS on_date"
    )
    return calendar.join(window_sketches, "on_date", "left").selectExpr(
        "on_date",
        *(
            f"coalesce(hll_sketch_estimate(last_{n}), 0) AS active_{n}d"
            for n in window_days
        ),
    )


def busiest_accounts(postings: DataFrame, share: float = 0.005) -> DataFrame:
    """Return accounts with approximately ``share`` or more of each month's posting legs, with no false negatives."""
    threshold = share - 1 / _TRACKED_ACCOUNTS
    if threshold < 1 / _TRACKED_ACCOUNTS:
        raise ValueError(f"The sketch cannot resolve a share as small as {share}")
    monthly_sketches = _aggregate_sketches(
        posting_legs(postings).selectExpr(
            "account_rk", f"{month_start('on_date')} AS from_date"
        ),
        ["from_date"],
        build=f"approx_top_k_accumulate(account_rk, {_TRACKED_ACCOUNTS})",
        merge=f"approx_top_k_combine(sketch, {_TRACKED_ACCOUNTS})",
    )
    return monthly_sketches.selectExpr(
        "from_date",
        f"inline(approx_top_k_estimate(sketch, {_TRACKED_ACCOUNTS})) AS (account_rk, estimated_legs)",
        "row_count AS month_legs",
    ).where(f"estimated_legs >= {threshold}D * month_legs")


def amount_quantiles(books: Books) -> DataFrame:
    """Estimate quantiles of the native debit amount per ledger account and currency.

    Amounts are sketched as integer hundredths, so every estimate is a value present in the input.
    """
    group_cols = ["ledger_account", "currency_code"]
    debits = books.postings.where("debet_amount IS NOT NULL").selectExpr(
        "debet_account_rk AS account_rk",
        "CAST(debet_amount * 100 AS bigint) AS hundredths",
    )
    sketches = _aggregate_sketches(
        join_lookup(
            debits, books.accounts.latest(*group_cols), ["account_rk"], "inner"
        ),
        group_cols,
        build=f"kll_sketch_agg_bigint(hundredths, {_KLL_SIZE})",
        merge=f"kll_merge_agg_bigint(sketch, {_KLL_SIZE})",
    )
    return sketches.selectExpr(
        *group_cols,
        "row_count AS postings",
        *(
            f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.01 AS {AMOUNT}) AS {name}"
            for name, rank in QUANTILES.items()
        ),
    )


def _aggregate_sketches(
    rows: DataFrame, group_cols: Sequence[str], build: str, merge: str
) -> DataFrame:
    """Compute a ``sketch`` and an exact ``row_count`` for each group.

    Every input task may produce a sketch for a group. On a large table that is too many for a single task
    to merge, so this uses a two-level tree aggregation.
    """
    return (
        rows.selectExpr("*", f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS branch")
        .groupBy(*group_cols, "branch")
        .agg(*exprs(f"{build} AS sketch", "count(1) AS row_count"))
        .groupBy(*group_cols)
        .agg(*exprs(f"{merge} AS sketch", "sum(row_count) AS row_count"))
    )
