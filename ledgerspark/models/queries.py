"""Entry points that run preconfigured models on a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.defaults import HISTORY
from ledgerspark.marts.books import Books
from ledgerspark.models import anomalies, dormancy, forecast, segments
from ledgerspark.periods import Period

FEBRUARY = Period.month_of(date(2018, 2, 1))
MARCH = Period.month_of(date(2018, 3, 1))


def forecast_ledger_turnover(
    spark: SparkSession, folder: str, horizon: Period = MARCH
) -> DataFrame:
    """Forecast daily debit turnover per ledger account over ``horizon``, using the history before it."""
    return forecast.forecast_debits(
        Books.open(spark, folder), Period(HISTORY.first, horizon.eve), horizon
    )


def segment_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into six segments, ordered from least to most active."""
    return segments.segment_accounts(Books.open(spark, folder).postings)


def predict_dormancy(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that an account active in February has no postings in March."""
    return dormancy.predict_dormancy(
        Books.open(spark, folder), FEBRUARY
    ).withColumnRenamed("legs", "february_legs")


def score_unusual_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Score each posting by how unusual its amount, counterparty and timing are for its account."""
    return anomalies.score_postings(Books.open(spark, folder))
