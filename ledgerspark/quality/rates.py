"""Data quality checks for exchange rates and the fallback used when a rate is missing."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.accounts import is_rouble
from ledgerspark.functions.dates import date_literal, day_array, on_days
from ledgerspark.functions.money import applied_rate
from ledgerspark.marts.books import Books
from ledgerspark.marts.rates import quoted_currencies, with_day_rate
from ledgerspark.marts.turnover import native_turnover
from ledgerspark.operators.skew import join_lookup
from ledgerspark.operators.versions import VersionedDimension
from ledgerspark.periods import Period


def build_rate_calendar(books: Books, period: Period) -> DataFrame:
    """Return the applied rate, last known rate and validation status for each currency and day."""
    calendar = (
        books.rates.selectExpr("currency_rk", "true AS is_quoted")
        .union(books.currencies.rows.selectExpr("currency_rk", "false AS is_quoted"))
        .distinct()
        .selectExpr("*", f"explode({day_array(period)}) AS on_date")
    )
    effective_rates = (
        VersionedDimension(books.rates, "currency_rk")
        .daily(period)
        .selectExpr(
            "currency_rk",
            "on_date",
            "reduced_cource",
            "data_actual_date AS valid_since",
        )
    )
    published_rates = books.rates.where(
        f"reduced_cource IS NOT NULL AND data_actual_date <= {date_literal(period.last)}"
    ).selectExpr(
        "currency_rk",
        f"greatest(data_actual_date, {date_literal(period.first)}) AS on_date",
        "reduced_cource",
        "data_actual_date AS published_on",
    )
    running_window = (
        "OVER (PARTITION BY currency_rk ORDER BY on_date ROWS UNBOUNDED PRECEDING)"
    )
    return (
        calendar.unionByName(effective_rates, allowMissingColumns=True)
        .unionByName(published_rates, allowMissingColumns=True)
        .groupBy("currency_rk", "on_date")
        .agg(
            *exprs(
                "max(is_quoted) AS is_quoted",
                "count(valid_since) AS enclosing_rows",
                "max_by(reduced_cource, valid_since) AS rate",
                "max_by(reduced_cource, published_on) AS new_rate",
            )
        )
        .selectExpr(
            "currency_rk",
            "on_date",
            "enclosing_rows",
            f"{applied_rate()} AS applied_rate",
            f"last(new_rate, true) {running_window} AS last_known_rate",
            """CASE
                WHEN NOT is_quoted THEN 'no_rates'
                WHEN enclosing_rows = 0 THEN 'gap'
                WHEN enclosing_rows > 1 THEN 'overlap'
                WHEN rate IS NULL THEN 'null_rate'
                ELSE 'ok'
            END AS status""",
        )
    )


def compute_fallback_exposure(books: Books, period: Period) -> DataFrame:
    """Return daily foreign-currency turnover converted at the fallback rate of 1, and why the rate is missing."""
    fx_accounts = books.accounts.latest("currency_code").where(f"NOT {is_rouble()}")
    turnover = native_turnover(books.postings.where(on_days("oper_date", period))).join(
        fx_accounts, "account_rk"
    )
    return (
        with_day_rate(turnover, books.snapshots, books.rates, period)
        .where("rate IS NULL")
        .transform(join_lookup, quoted_currencies(books.rates), ["currency_rk"])
        .selectExpr(
            "on_date",
            "account_rk",
            "currency_code",
            "credit_amount",
            "debet_amount",
            """CASE
                WHEN currency_rk IS NULL THEN 'no_currency'
                WHEN currency_is_quoted IS NULL THEN 'no_rates'
                WHEN day_is_quoted IS NULL THEN 'gap'
                ELSE 'null_rate'
            END AS reason""",
        )
    )
