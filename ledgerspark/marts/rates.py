"""Exchange rate lookups by account and date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.operators.skew import LookupJoin, fits_broadcast
from ledgerspark.operators.versions import VersionedDimension
from ledgerspark.periods import Days


def with_rate(rows: DataFrame, rates: DataFrame, days: Days) -> DataFrame:
    """Add the ``rate`` for each row's ``currency_rk`` and ``on_date``. The date must be in ``days``.

    ``day_is_quoted`` is true where a rate row is valid on that day, even if its value is null.
    """
    daily_rates = (
        VersionedDimension(rates, "currency_rk")
        .by_day(days, "reduced_cource")
        .selectExpr(
            "currency_rk", "on_date", "reduced_cource AS rate", "true AS day_is_quoted"
        )
    )
    rate_join = LookupJoin.plan(
        rows, ["currency_rk", "on_date"], fits_broadcast(daily_rates, growth=len(days))
    )
    return rate_join.join(rows, daily_rates).drop(rate_join.salt)


def quoted_currencies(rates: DataFrame) -> DataFrame:
    """Return the currencies that have at least one rate row."""
    return rates.selectExpr("currency_rk", "true AS currency_is_quoted").distinct()


def account_currencies(snapshots: DataFrame) -> DataFrame:
    """Return each account's turnover currency, taken from its latest snapshot with a non-null currency."""
    return (
        snapshots.where("currency_rk IS NOT NULL")
        .groupBy("account_rk")
        .agg(*exprs("max_by(currency_rk, on_date) AS currency_rk"))
    )


def with_day_rate(
    account_days: DataFrame, snapshots: DataFrame, rates: DataFrame, days: Days
) -> DataFrame:
    """Add ``currency_rk`` and ``rate`` to data already aggregated to one row per account and day."""
    return with_rate(
        account_days.join(account_currencies(snapshots), "account_rk", "left"),
        rates,
        days,
    )


def with_leg_details(
    postings: DataFrame,
    details: DataFrame,
    rates: DataFrame,
    days: Days,
    spans: DataFrame | None = None,
    legs: Sequence[str] = ("credit", "debet"),
) -> DataFrame:
    """Enrich the postings for ``days`` with per-leg account columns, prefixed with ``credit_`` and ``debet_``.

    ``details`` has one row per ``account_rk`` and includes ``currency_rk``, used to look up the leg's ``rate``.
    ``spans`` adds the account attributes that were valid on the posting date.
    """
    can_broadcast = fits_broadcast(details) and (
        spans is None or fits_broadcast(spans, growth=len(days))
    )
    accounts = postings.selectExpr(
        f"explode(array({', '.join(f'{leg}_account_rk' for leg in legs)})) AS account_rk"
    )
    account_join = LookupJoin.plan(accounts, ["account_rk"], can_broadcast)
    enriched = postings
    for leg in legs:
        leg_join = account_join.on(f"{leg}_account_rk")
        enriched = leg_join.join(enriched, _prefix_columns(details, leg))
        if spans is not None:
            validity_condition = (
                f"oper_date BETWEEN {leg}_valid_from AND {leg}_valid_to"
            )
            enriched = leg_join.join(
                enriched, _prefix_columns(spans, leg), where=validity_condition
            )
        enriched = with_leg_rate(enriched.drop(leg_join.salt), rates, days, leg)
    return enriched


def with_leg_rate(
    postings: DataFrame, rates: DataFrame, days: Days, leg: str
) -> DataFrame:
    """Add ``<leg>_rate`` to postings that have ``<leg>_currency_rk``."""
    with_join_keys = postings.selectExpr(
        "*", f"{leg}_currency_rk AS currency_rk", "oper_date AS on_date"
    )
    return with_rate(with_join_keys, rates, days).selectExpr(
        *postings.columns, f"rate AS {leg}_rate"
    )


def _prefix_columns(rows: DataFrame, leg: str) -> DataFrame:
    return rows.toDF(*(f"{leg}_{column}" for column in rows.columns))
