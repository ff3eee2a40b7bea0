"""Closing balances, initialized from snapshots and carried forward with daily turnover.

A daily balance is the opening balance plus a running sum, so a period of any length needs only one query
plan. The sum covers only days with account activity; inactive days are forward-filled afterwards.
"""

from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.accounts import side_sign
from ledgerspark.functions.dates import date_literal, on_days
from ledgerspark.functions.money import native, rub, to_rub
from ledgerspark.marts.rates import quoted_currencies, with_rate
from ledgerspark.marts.turnover import TURNOVER_AMOUNTS
from ledgerspark.operators.layout import by_account
from ledgerspark.operators.skew import join_lookup
from ledgerspark.operators.versions import VersionedDimension
from ledgerspark.periods import Days, Period


class NoValidAccountError(ValueError):
    """Raised when balances are requested for a day with no valid account version."""


def seed_balances(snapshots: DataFrame, rates: DataFrame, days: Days) -> DataFrame:
    """Build balance mart rows from the snapshots for ``days``, converted at each snapshot date's rate.

    Currencies with no rate rows, such as the rouble, convert at 1. A snapshot whose currency has rate rows,
    but none valid on the snapshot date, cannot be converted and is dropped.
    """
    return (
        snapshots.where(on_days("on_date", days))
        .transform(with_rate, rates, days)
        .transform(join_lookup, quoted_currencies(rates), ["currency_rk"])
        .where("day_is_quoted OR currency_is_quoted IS NULL")
        .selectExpr(
            "on_date",
            "account_rk",
            "currency_rk",
            f"{native('balance_out')} AS balance_out",
            f"{to_rub('balance_out')} AS balance_out_rub",
        )
    )


def account_sides(accounts: VersionedDimension) -> DataFrame:
    """Return each account's ``sign`` and currency from its latest version with a valid side (active or passive).

    Both are null for an account without such a version; no balances are computed for it.
    """
    ordering_expr = f"IF({side_sign()} IS NULL, NULL, {accounts.start})"
    return accounts.rows.groupBy("account_rk").agg(
        *exprs(
            f"max_by({side_sign()}, {ordering_expr}) AS sign",
            f"max_by(currency_rk, {ordering_expr}) AS currency_rk",
        )
    )


def opened_accounts(accounts: VersionedDimension, opening: DataFrame) -> DataFrame:
    """Return :func:`account_sides` with each account's ``opening`` and ``opening_rub`` (null if missing)."""
    amounts = opening.selectExpr(
        "account_rk", "balance_out AS opening", "balance_out_rub AS opening_rub"
    )
    return account_sides(accounts).join(amounts, "account_rk", "left")


def apply_net_debit(opening: str, net_debit: str) -> str:
    """Build SQL for the native-currency balance after a net debit, using the account's ``sign``.

    Null amounts are treated as 0.
    """
    return native(
        f"coalesce({opening}, 0) + sign * {native(f'coalesce({net_debit}, 0)')}"
    )


def apply_net_debit_rub(opening: str, net_debit: str) -> str:
    """Build SQL for the rouble balance after a net debit, at historical rates and without revaluation."""
    return rub(f"coalesce({opening}, 0) + sign * {rub(f'coalesce({net_debit}, 0)')}")


def movements(
    accounts: DataFrame, opening: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Return balance movements: each account's opening balance, dated the day before the period, and daily turnover.

    ``accounts`` has one row per account, with its ``sign`` and any grouping columns. ``change`` and
    ``change_rub`` sum to the balance, so a group's daily balance does not require a row per account and day.
    """
    opening_movements = accounts.join(
        opening.drop("currency_rk"), "account_rk", "left"
    ).selectExpr(
        *accounts.columns,
        f"{date_literal(period.eve)} AS on_date",
        "true AS is_opening",
        "balance_out AS change",
        "balance_out_rub AS change_rub",
    )
    daily_movements = turnover.join(accounts, "account_rk").selectExpr(
        *accounts.columns,
        "on_date",
        "false AS is_opening",
        f"{native('sign * (debet_amount - credit_amount)')} AS change",
        f"{rub('sign * (debet_amount_rub - credit_amount_rub)')} AS change_rub",
        *TURNOVER_AMOUNTS,
    )
    return daily_movements.unionByName(opening_movements, allowMissingColumns=True)


def balance_spans(
    accounts: DataFrame, turnover: DataFrame, period: Period, tasks: int | None = None
) -> DataFrame:
    """Return each account's balance as date ranges (``first_day`` to ``last_day``) covering the period.

    ``accounts`` has the columns of :func:`opened_accounts`, and ``turnover`` must be filtered to the period.
    Each span includes the native-currency turnover of its first day, which is null for the span that only
    carries the opening balance forward. There is at most one row per account and day, so the number of days
    bounds the window size. ``tasks`` sets the number of partitions.
    """
    # Treat the opening balance as the first movement; the window propagates its sign to later rows.
    opening_movements = accounts.where("sign IS NOT NULL").selectExpr(
        "account_rk",
        f"{date_literal(period.eve)} AS on_date",
        "sign",
        "currency_rk",
        f"{native('sign * coalesce(opening, 0)')} AS net_debit",
        f"{rub('sign * coalesce(opening_rub, 0)')} AS net_debit_rub",
    )
    daily_movements = turnover.selectExpr(
        "account_rk",
        "on_date",
        "debet_amount",
        "credit_amount",
        "debet_amount - credit_amount AS net_debit",
        "debet_amount_rub - credit_amount_rub AS net_debit_rub",
    )
    window_spec = "PARTITION BY account_rk ORDER BY on_date"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return (
        daily_movements.unionByName(opening_movements, allowMissingColumns=True)
        .transform(by_account, "net_debit", tasks=tasks)
        .selectExpr(
            "account_rk",
            "debet_amount",
            "credit_amount",
            f"first(sign) {running_window} AS sign",
            f"first(currency_rk) {running_window} AS currency_rk",
            f"{native(f'sum(net_debit) {running_window}')} AS debit_balance",
            f"{rub(f'sum(net_debit_rub) {running_window}')} AS debit_balance_rub",
            f"greatest(on_date, {date_literal(period.first)}) AS first_day",
            f"coalesce(lead(on_date) OVER ({window_spec}) - 1, {date_literal(period.last)}) AS last_day",
        )
        .where("sign IS NOT NULL AND first_day <= last_day")
        .selectExpr(
            "account_rk",
            "currency_rk",
            "first_day",
            "last_day",
            "debet_amount",
            "credit_amount",
            f"{native('sign * debit_balance')} AS balance_out",
            f"{rub('sign * debit_balance_rub')} AS balance_out_rub",
        )
    )


def daily_balances(spans: DataFrame) -> DataFrame:
    """Explode balance spans into balance mart rows, one per account and day."""
    return spans.selectExpr(
        "explode(sequence(first_day, last_day)) AS on_date",
        "account_rk",
        "currency_rk",
        "balance_out",
        "balance_out_rub",
    )


def days_without_accounts(accounts: VersionedDimension, period: Period) -> list[date]:
    """Return the days in the period that have no valid account version."""
    validity_ranges = (
        accounts.valid_within(period)
        .rows.groupBy(
            *exprs(f"greatest({accounts.start}, {date_literal(period.first)})")
        )
        .agg(*exprs(f"least(max({accounts.end}), {date_literal(period.last)})"))
    )
    # Collects at most one row per day in the period: the latest end date for each start date.
    covered_periods = [Period(start, end) for start, end in validity_ranges.collect()]
    return [day for day in period if not any(day in span for span in covered_periods)]


def require_valid_accounts(accounts: VersionedDimension, period: Period) -> None:
    """Raise :class:`NoValidAccountError` if any day in the period has no valid account version."""
    if missing_days := days_without_accounts(accounts, period):
        raise NoValidAccountError(
            f"No account is valid on {missing_days[0]} ({len(missing_days)} such days in all)"
        )
