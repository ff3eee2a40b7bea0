"""Entry points that run the data quality checks against a table folder."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.defaults import HISTORY, MONTH
from ledgerspark.marts.books import Books
from ledgerspark.operators.constraints import build_constraint_report
from ledgerspark.periods import Period
from ledgerspark.quality import postings, rates, register, runs
from ledgerspark.schema import AUDIT_LOG, DETAIL_TABLES
from ledgerspark.sources.folder import TableFolder

GUARDED_YEAR = Period(date(2017, 6, 1), date(2018, 5, 31))


def date_guard(
    spark: SparkSession, folder: str, period: Period = GUARDED_YEAR
) -> DataFrame:
    """Count the valid accounts for each day and flag whether balances can be computed."""
    return register.count_valid_accounts_by_day(
        Books.open(spark, folder).accounts, period
    )


def account_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find account versions that overlap, leave gaps or change side, currency or ledger account."""
    return register.find_version_conflicts(Books.open(spark, folder).accounts)


def compact_account_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account register with consecutive unchanged monthly versions merged."""
    return register.compact_versions(Books.open(spark, folder).accounts)


def chart_rule_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts whose number, side or currency violates the rules of the chart of accounts."""
    books = Books.open(spark, folder)
    return register.find_chart_rule_violations(books.accounts, books.chart)


def orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts whose postings or snapshots are missing from Form 101."""
    return register.find_orphan_accounts(Books.open(spark, folder))


def duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Find identical postings that a load would deduplicate."""
    return postings.find_duplicate_postings(Books.open(spark, folder).postings)


def double_entry_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily debits and credits in roubles."""
    return postings.check_double_entry(Books.open(spark, folder))


def snapshot_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find snapshots that do not reconcile with the previous snapshot plus the postings in between."""
    return postings.reconcile_snapshots(Books.open(spark, folder))


def rate_calendar(
    spark: SparkSession, folder: str, period: Period = HISTORY
) -> DataFrame:
    """Return the daily exchange rate per currency, flagging gaps, overlaps and null rates."""
    return rates.build_rate_calendar(Books.open(spark, folder), period)


def rate_fallback_exposure(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Return the foreign-currency turnover that is silently converted at the fallback rate of 1."""
    return rates.compute_fallback_exposure(Books.open(spark, folder), period)


def load_log_summary(
    spark: SparkSession, folder: str, period: Period = HISTORY
) -> DataFrame:
    """Summarize runs, durations and loaded rows per table and day from a Russian-language audit log."""
    return runs.summarize_runs(
        TableFolder(spark, folder).read(AUDIT_LOG), period, [runs.RUSSIAN_ROWS]
    )


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Check every not-null, length and key constraint on the stored tables and report the violations."""
    tables = TableFolder(spark, folder)
    reports = (
        build_constraint_report(tables.read(table), table)
        for table in (*DETAIL_TABLES, AUDIT_LOG)
    )
    return reduce(DataFrame.union, reports)
