"""Queries for the intermediate steps between postings and Form 101, used to trace a value back to its inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.defaults import DAY, MONTH
from ledgerspark.functions.dates import date_literal, on_days
from ledgerspark.functions.money import applied_rate
from ledgerspark.marts.books import Books
from ledgerspark.marts.form101 import form101, report_accounts, report_chart
from ledgerspark.marts.rates import with_day_rate
from ledgerspark.marts.sheet import sheet_from_turnover
from ledgerspark.marts.turnover import native_turnover
from ledgerspark.operators.skew import join_lookup
from ledgerspark.periods import Period
from ledgerspark.schema import REPORT_LINE, REPORT_MEASURES


def account_rate_on_date(
    spark: SparkSession, folder: str, day: date = DAY
) -> DataFrame:
    """Return the currency and exchange rate used to convert turnover on ``day``, for each account with a snapshot."""
    books = Books.open(spark, folder)
    accounts = books.snapshots.selectExpr(
        "account_rk", f"{date_literal(day)} AS on_date"
    ).distinct()
    return with_day_rate(accounts, books.snapshots, books.rates, [day]).selectExpr(
        "account_rk",
        "currency_rk",
        "rate AS reduced_cource",
        f"{applied_rate()} AS applied_rate",
    )


def posted_accounts(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the accounts credited or debited on each day, with their posting leg counts."""
    postings = Books.open(spark, folder).postings.where(on_days("oper_date", period))
    return native_turnover(postings).select("on_date", "account_rk", "legs")


def signed_movement(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return each account's daily balance change, signed according to the account's side."""
    movements = (
        Books.open(spark, folder)
        .movements(period)
        .where("sign IS NOT NULL AND NOT is_opening")
    )
    return movements.select("on_date", "account_rk", "change", "change_rub")


def running_balance(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the balance mart in compact form, with one row per account and date range between movements."""
    spans = Books.open(spark, folder).balance_spans(period)
    return spans.select(
        "account_rk", "first_day", "last_day", "balance_out", "balance_out_rub"
    )


def ledger_prefix_join(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return the Form 101 line and currency class for each account."""
    books = Books.open(spark, folder)
    chart = report_chart(books.chart, month, "chapter").select(
        "ledger_account", "chapter"
    )
    return join_lookup(
        report_accounts(books.accounts, month), chart, ["ledger_account"], "inner"
    ).select("account_rk", "chapter", "ledger_account", "characteristic", "is_rouble")


def form101_opening(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return the opening section of Form 101, which does not depend on the reporting month's postings."""
    books = Books.open(spark, folder)
    last_month_start = month.months()[-1].first
    prior_turnover = books.turnover([day for day in month if day < last_month_start])
    sheet = sheet_from_turnover(books.opened_accounts(month), prior_turnover, month)
    return _section(form101(books.chart, books.accounts, sheet, month), "balance_in")


def form101_turnover(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return the debit and credit sections of Form 101."""
    return _section(Books.open(spark, folder).form101(month), "turn")


def form101_closing(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return the closing section of Form 101."""
    return _section(Books.open(spark, folder).form101(month), "balance_out")


def _section(report: DataFrame, prefix: str) -> DataFrame:
    return report.select(
        *REPORT_LINE, *(name for name in REPORT_MEASURES if name.startswith(prefix))
    )
