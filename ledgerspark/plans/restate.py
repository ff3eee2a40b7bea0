"""Restate stored marts after late-arriving postings, amended postings or exchange rate corrections."""

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.money import rub, rub_total
from ledgerspark.marts.books import Books
from ledgerspark.marts.turnover import TURNOVER_AMOUNTS, posting_legs
from ledgerspark.operators.days import collect_distinct_days
from ledgerspark.periods import Period
from ledgerspark.plans.calculate import (
    fill_balances,
    fill_turnover,
    find_first_incomplete_day,
    refresh_seed_balances,
    read_turnover_sheet,
)
from ledgerspark.plans.load import load_table
from ledgerspark.runtime import run_concurrently
from ledgerspark.schema import BALANCES, TURNOVER
from ledgerspark.sources.extracts import RATE_EXTRACT
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.staging import materialize

_AMOUNTS = f"struct({', '.join(TURNOVER_AMOUNTS)})"
_RATE_DELTA_COLUMNS = {
    "opening_delta": "balance_in_rub",
    "debet_delta": "debet_amount_rub",
    "credit_delta": "credit_amount_rub",
    "closing_delta": "balance_out_rub",
}


def find_stale_turnover(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the days whose stored turnover no longer matches the detail tables, with their rouble deltas.

    The comparison does not rely on arrival timestamps, so it also detects postings updated or deleted by a refresh.
    """
    stored_df = warehouse.read_days(TURNOVER, period).selectExpr(
        *TURNOVER.key, f"{_AMOUNTS} AS stored"
    )
    expected_df = (
        Books(warehouse)
        .turnover(period)
        .selectExpr(*TURNOVER.key, f"{_AMOUNTS} AS due")
    )

    def build_delta_expr(amount_col: str) -> str:
        return rub(
            f"{rub_total(f'due.{amount_col}')} - {rub_total(f'stored.{amount_col}')}"
        )

    return (
        stored_df.join(expected_df, list(TURNOVER.key), "full")
        .where("NOT stored <=> due")
        .groupBy("on_date")
        .agg(
            *exprs(
                "count(1) AS accounts",
                f"{build_delta_expr('debet_amount_rub')} AS debet_delta",
                f"{build_delta_expr('credit_amount_rub')} AS credit_delta",
            )
        )
    )


def restate_stale_days(warehouse: Warehouse, period: Period) -> DataFrame:
    """Recompute stale turnover and the downstream balances. Return the result of :func:`find_stale_turnover`."""
    stale_df = materialize(find_stale_turnover(warehouse, period))
    if stale_days := collect_distinct_days(stale_df, "on_date"):
        fill_turnover(warehouse, stale_days)
    # Resuming from the progress table also completes an earlier restatement interrupted between the two mart writes.
    if resume_date := find_first_incomplete_day(warehouse, period):
        fill_balances(warehouse, Period(resume_date, period.last))
    return stale_df


def restate_late_postings(
    warehouse: Warehouse, period: Period, cut_off: datetime
) -> DataFrame:
    """Apply postings received at or after ``cut_off`` to the period's marts, and return the balances that changed.

    Turnover is overwritten only for the affected days. Balances are recomputed from the first affected day onward.
    """
    late_postings_df = (
        Books(warehouse)
        .postings_on(period)
        .where(f"received_at >= TIMESTAMP_NTZ '{cut_off}'")
    )
    affected_days = collect_distinct_days(late_postings_df, "oper_date")
    affected_accounts_df = (
        posting_legs(late_postings_df).select("account_rk").distinct()
    )
    stale_days = Period(affected_days[0], period.last) if affected_days else []

    def read_affected_balances(prefix: str) -> DataFrame:
        return (
            warehouse.read_days(BALANCES, stale_days)
            .join(affected_accounts_df, "account_rk", "left_semi")
            .selectExpr(
                "on_date",
                "account_rk",
                f"balance_out AS {prefix}_balance_out",
                f"balance_out_rub AS {prefix}_balance_out_rub",
            )
        )

    old_df = read_affected_balances("old")
    if affected_days:
        old_df, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(old_df),
            lambda: fill_turnover(warehouse, affected_days),
        )
        fill_balances(warehouse, stale_days)
    return (
        old_df.join(read_affected_balances("new"), ["on_date", "account_rk"])
        .where(
            "old_balance_out != new_balance_out OR old_balance_out_rub != new_balance_out_rub"
        )
        .selectExpr(
            "on_date",
            "account_rk",
            "old_balance_out",
            "new_balance_out",
            "old_balance_out_rub",
            "new_balance_out_rub",
        )
    )


def restate_rate_corrections(
    warehouse: Warehouse, rate_lines_df: DataFrame, month: Period
) -> DataFrame:
    """Load corrected rates, restate a month in the marts and return the rouble deltas per account.

    Opening balances seeded from snapshots are also restated. Those carried forward from an earlier month are not.
    """
    old_df = materialize(
        Books(warehouse)
        .sheet(month)
        .where("sign IS NOT NULL")
        .selectExpr(
            "account_rk",
            *(
                f"{amount_col} AS old_{amount_col}"
                for amount_col in _RATE_DELTA_COLUMNS.values()
            ),
        )
    )
    load_table(warehouse, RATE_EXTRACT, rate_lines_df)
    run_concurrently(
        warehouse.spark,
        lambda: refresh_seed_balances(warehouse, [month.eve]),
        lambda: fill_turnover(warehouse, month),
    )
    fill_balances(warehouse, month)
    delta_exprs = (
        f"{rub(f'coalesce({amount_col}, 0) - coalesce(old_{amount_col}, 0)')} AS {delta_col}"
        for delta_col, amount_col in _RATE_DELTA_COLUMNS.items()
    )
    return (
        old_df.join(read_turnover_sheet(warehouse, month), "account_rk")
        .selectExpr("account_rk", *delta_exprs)
        .where(" OR ".join(f"{delta_col} != 0" for delta_col in _RATE_DELTA_COLUMNS))
    )
