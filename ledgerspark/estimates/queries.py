"""Built-in approximate and sampling queries over a table folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.defaults import QUARTER
from ledgerspark.estimates import sampling, sketches
from ledgerspark.marts.books import Books
from ledgerspark.periods import Period


def approx_active_accounts(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Estimate distinct active account counts for each day and its trailing 7-day and 30-day windows."""
    return sketches.active_accounts(Books.open(spark, folder).postings, period)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate debit amount quantiles per ledger account and currency."""
    return sketches.amount_quantiles(Books.open(spark, folder))


def approx_busiest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return accounts with approximately 0.5% or more of a month's posting legs."""
    return sketches.busiest_accounts(Books.open(spark, folder).postings)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 200 draws per month, weighted by rouble value."""
    return sampling.monetary_unit_sample(Books.open(spark, folder))
