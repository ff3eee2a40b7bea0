"""Data quality checks for postings."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.money import native, rub, rub_total, to_rub
from ledgerspark.marts.balances import account_sides, apply_net_debit
from ledgerspark.marts.books import Books
from ledgerspark.marts.rates import account_currencies, with_leg_details
from ledgerspark.marts.turnover import native_turnover
from ledgerspark.schema import POSTINGS


def find_duplicate_postings(postings_df: DataFrame) -> DataFrame:
    """Return groups of identical postings, with arrival times to distinguish separate payments from resent records."""
    return (
        postings_df.groupBy(*POSTINGS.columns)
        .agg(
            *exprs(
                "count(1) AS copies",
                "min(received_at) AS first_received_at",
                "max(received_at) AS last_received_at",
            )
        )
        .where("copies > 1")
        .selectExpr(
            "*", f"{native('debet_amount * (copies - 1)')} AS excess_debet_amount"
        )
    )


def check_double_entry(books: Books, tolerance: int = 1) -> DataFrame:
    """Compare daily debits and credits in roubles, and count postings whose legs differ by more than ``tolerance``."""
    converted_df = with_leg_details(
        books.postings,
        account_currencies(books.snapshots),
        books.rates,
        books.posting_days,
    ).selectExpr(
        "oper_date",
        f"{to_rub('coalesce(debet_amount, 0)', 'debet_rate')} AS debet_rub",
        f"{to_rub('coalesce(credit_amount, 0)', 'credit_rate')} AS credit_rub",
        "debet_amount IS NULL OR credit_amount IS NULL AS is_incomplete",
    )
    return converted_df.groupBy("oper_date").agg(
        *exprs(
            "count(1) AS postings",
            f"{rub_total('debet_rub')} AS debet_rub",
            f"{rub_total('credit_rub')} AS credit_rub",
            f"{rub(rub_total('debet_rub') + ' - ' + rub_total('credit_rub'))} AS difference",
            f"count_if(abs(debet_rub - credit_rub) > {tolerance}) AS unbalanced_postings",
            "count_if(is_incomplete) AS incomplete_postings",
        )
    )


def reconcile_snapshots(books: Books) -> DataFrame:
    """Return the snapshots that differ from the account's previous snapshot plus the postings in between."""
    movements_df = native_turnover(books.postings).selectExpr(
        "account_rk", "on_date", "debet_amount - credit_amount AS net_debit"
    )
    snapshots_df = books.snapshots.where("balance_out IS NOT NULL").selectExpr(
        "account_rk", "on_date", f"{native('balance_out')} AS reported_balance"
    )
    # A snapshot sorts after the same day's movement. An account has at most two rows per day,
    # so the size of each window partition is bounded by the number of calendar days.
    window_spec = (
        "PARTITION BY account_rk ORDER BY on_date, reported_balance NULLS FIRST"
    )
    return (
        movements_df.unionByName(snapshots_df, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"coalesce(sum(net_debit) OVER ({window_spec} ROWS UNBOUNDED PRECEDING), 0) AS net_so_far",
        )
        .where("reported_balance IS NOT NULL")
        .selectExpr(
            "*",
            f"lag(on_date) OVER ({window_spec}) AS previous_date",
            f"lag(reported_balance) OVER ({window_spec}) AS previous_balance",
            f"net_so_far - lag(net_so_far) OVER ({window_spec}) AS net_between",
        )
        .where("previous_date IS NOT NULL")
        .join(account_sides(books.accounts), "account_rk")
        .selectExpr(
            "account_rk",
            "on_date",
            "previous_date",
            "reported_balance",
            f"{apply_net_debit('previous_balance', 'net_between')} AS expected_balance",
        )
        .selectExpr(
            "*", f"{native('reported_balance - expected_balance')} AS difference"
        )
        .where("difference != 0")
    )
