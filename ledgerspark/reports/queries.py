"""Entry points that build reports from the tables in a folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.defaults import CUT_OFF, MONTH, QUARTER
from ledgerspark.marts.books import Books
from ledgerspark.marts.form101 import legacy_form101
from ledgerspark.marts.rounding import round_report
from ledgerspark.periods import Period
from ledgerspark.reports import accounts, balances, postings, trial_balance


def accounts_as_of(
    spark: SparkSession, folder: str, as_of_date: date = MONTH.last
) -> DataFrame:
    """Return the account register as of the given date."""
    return accounts.get_register_as_of(Books.open(spark, folder), as_of_date)


def account_history(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return daily balances and turnover, sorted and numbered by account and date."""
    return accounts.build_account_history(Books.open(spark, folder), period)


def account_turnover_sheet(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Return the opening balance, turnover and closing balance per account and month."""
    return accounts.build_turnover_sheet(Books.open(spark, folder), period)


def account_statement(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Return statements for all accounts, with the running balance after each entry."""
    return accounts.build_statements(Books.open(spark, folder), period)


def dormant_accounts(
    spark: SparkSession, folder: str, as_of_date: date = QUARTER.last
) -> DataFrame:
    """Return open accounts with no postings for at least 60 days."""
    return accounts.find_dormant_accounts(Books.open(spark, folder), as_of_date)


def average_balances(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Return the average, minimum and maximum daily balance per account and month."""
    return balances.compute_average_balances(Books.open(spark, folder), period)


def negative_balance_spells(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Return the contiguous periods in which each account had a negative balance."""
    return balances.find_negative_balance_periods(Books.open(spark, folder), period)


def balance_ageing(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Return positive closing balances split into age bands on a FIFO basis."""
    return balances.compute_balance_ageing(Books.open(spark, folder), period)


def fx_revaluation(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Revalue month-end balances at the closing rate and compare them with their historical rouble values."""
    return balances.revalue_balances(Books.open(spark, folder), period)


def currency_position(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the bank's daily open position per currency."""
    return balances.compute_currency_position(Books.open(spark, folder), period)


def posting_journal(spark: SparkSession, folder: str) -> DataFrame:
    """Return every posting with its account numbers and rouble amounts."""
    return postings.build_journal(Books.open(spark, folder))


def correspondence_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly turnover between pairs of ledger accounts."""
    return postings.build_correspondence_matrix(Books.open(spark, folder))


def match_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Match postings one-to-one with their reversals."""
    return postings.match_reversals(Books.open(spark, folder).postings)


def form101_literal(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return Form 101 under the legacy rules, including join fan-out across versions and swapped sections."""
    books = Books.open(spark, folder)
    return legacy_form101(
        books.chart, books.accounts, books.sheet(month), books.opening(month), month
    )


def form101_chart_rollup(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return Form 101 subtotals rolled up the chart of accounts hierarchy."""
    books = Books.open(spark, folder)
    return trial_balance.roll_up_by_chart(books.form101(month), books.chart, month)


def form101_control(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Check that every Form 101 line satisfies the balance equation."""
    return trial_balance.check_balance_equation(
        Books.open(spark, folder).form101(month)
    )


def form101_rounded(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return Form 101 with its ``r_`` columns in thousands, rounded so that lines and totals still balance."""
    return round_report(Books.open(spark, folder).form101(month))


def form101_amendment(
    spark: SparkSession,
    folder: str,
    month: Period = MONTH,
    filed_at: datetime = CUT_OFF,
) -> DataFrame:
    """Return the Form 101 cells changed by late-arriving postings received after ``filed_at``."""
    books = Books.open(spark, folder)
    return trial_balance.diff_reports(
        books.as_of(filed_at).form101(month), books.form101(month)
    )


def daily_trial_balance(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return the Form 101 lines in roubles for every day of the month."""
    return trial_balance.compute_daily_trial_balance(Books.open(spark, folder), month)


def top_accounts_per_ledger(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return the top ten accounts by absolute closing balance for each Form 101 line."""
    return trial_balance.get_top_accounts(Books.open(spark, folder), month)
