"""Forecast daily debit turnover per ledger account for liquidity planning."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import date_literal, day_array, on_days
from ledgerspark.functions.money import native_total, rub_total, to_rub
from ledgerspark.marts.books import Books
from ledgerspark.marts.rates import with_day_rate
from ledgerspark.periods import Period
from ledgerspark.staging import materialize

# Weekdays behave similarly and share one day type; Saturday and Sunday each have their own.
_DAY_KIND = "greatest(weekday(on_date), 4) AS day_kind"


def compute_daily_ledger_debits(books: Books, period: Period) -> DataFrame:
    """Sum debits in roubles (``actual_rub``) per ledger account and day, omitting days without debits."""
    debits = (
        books.postings.where(on_days("oper_date", period))
        .groupBy(*exprs("oper_date AS on_date", "debet_account_rk AS account_rk"))
        .agg(*exprs(f"{native_total('debet_amount')} AS debet_amount"))
        .join(books.accounts.latest("ledger_account"), "account_rk")
    )
    return (
        with_day_rate(debits, books.snapshots, books.rates, period)
        .groupBy("ledger_account", "on_date")
        .agg(*exprs(f"{rub_total(to_rub('debet_amount'))} AS actual_rub"))
    )


def forecast_debits(
    books: Books, training_period: Period, horizon: Period
) -> DataFrame:
    """Return the forecast and actual debits for each day of ``horizon``, trained only on ``training_period``.

    The forecast is the ledger account's weighted median over training days of the same day type, including days
    without debits and giving recent weeks more weight. Ledger turnover has rare, large outliers that inflate
    the mean, while the median minimises the absolute error.
    """
    actuals = materialize(
        compute_daily_ledger_debits(books, Period(training_period.first, horizon.last))
    )
    training_accounts = (
        actuals.where(on_days("on_date", training_period))
        .select("ledger_account")
        .distinct()
    )

    def build_daily_series(period: Period) -> DataFrame:
        return (
            training_accounts.selectExpr(
                "*", f"explode({day_array(period)}) AS on_date"
            )
            .join(actuals, ["ledger_account", "on_date"], "left")
            .selectExpr(
                "ledger_account",
                "on_date",
                "coalesce(actual_rub, 0) AS actual_rub",
                _DAY_KIND,
            )
        )

    recency_weight = (
        f"datediff(on_date, {date_literal(training_period.first)}) DIV 7 + 1"
    )
    medians = (
        build_daily_series(training_period)
        .groupBy("ledger_account", "day_kind")
        .agg(
            *exprs(
                f"percentile(CAST(actual_rub AS double), 0.5, {recency_weight}) AS level"
            )
        )
    )
    return (
        build_daily_series(horizon)
        .join(medians, ["ledger_account", "day_kind"], "left")
        .selectExpr(
            "ledger_account",
            "on_date",
            "actual_rub",
            "greatest(level, 0D) AS forecast_rub",
        )
    )
