"""Built-in graph queries over a table folder."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.defaults import MONTH
from ledgerspark.functions.dates import on_days
from ledgerspark.graph import groups, rank, rings, tracing
from ledgerspark.marts.books import Books
from ledgerspark.marts.turnover import posting_legs
from ledgerspark.periods import Period


def linked_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of accounts linked by postings in both directions."""
    return groups.linked_groups(Books.open(spark, folder).postings)


def account_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score accounts by PageRank centrality in the money flow graph."""
    return rank.page_rank(rank.money_flows(Books.open(spark, folder)))


def trace_funds(spark: SparkSession, folder: str, period: Period = MONTH) -> DataFrame:
    """Trace possible destinations of funds from accounts that are missing from the accounts table."""
    books = Books.open(spark, folder)
    posted_accounts = posting_legs(
        books.postings.where(on_days("oper_date", period))
    ).select("account_rk")
    unregistered = posted_accounts.distinct().join(
        books.accounts.rows, "account_rk", "left_anti"
    )
    return tracing.trace_funds(books.postings, unregistered, period)


def circular_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Find same-day transfer cycles between three accounts."""
    return rings.circular_flows(Books.open(spark, folder).postings)
