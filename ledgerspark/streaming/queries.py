"""Entry points for running the streaming queries on a table folder.

Each streams the folder's files into a new sandbox warehouse and returns the output table once the query terminates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import schema
from ledgerspark.defaults import MONTH
from ledgerspark.periods import Period
from ledgerspark.plans.calculate import read_report
from ledgerspark.sources.extracts import SNAPSHOT_EXTRACT, LineTables
from ledgerspark.sources.folder import TableFolder
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.staging import new_scratch_path
from ledgerspark.streaming import files, postings

_BATCH_BYTES = 512 * 2**30


def stream_posting_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append the deduplicated postings from all accepted files to an empty table and return it."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    files.ingest_postings(
        warehouse, LineTables(spark, folder), _new_checkpoint_path(spark)
    ).awaitTermination()
    return warehouse.read(schema.POSTINGS)


def stream_balance_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert every balance file and return the resulting snapshots."""
    warehouse = Warehouse.sandbox(spark, folder)
    files.upsert_files(
        warehouse,
        LineTables(spark, folder),
        SNAPSHOT_EXTRACT,
        _new_checkpoint_path(spark),
    ).awaitTermination()
    return warehouse.read(schema.SNAPSHOTS)


def stream_daily_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Return the turnover mart built by streaming all postings."""
    warehouse = Warehouse.sandbox(spark, folder)
    postings.follow_turnover(
        warehouse, _read_posting_stream(spark, folder), _new_checkpoint_path(spark)
    ).awaitTermination()
    return warehouse.read(schema.TURNOVER)


def stream_current_balance(
    spark: SparkSession, folder: str, first_day: date = MONTH.first
) -> DataFrame:
    """Return each account's current balance after all postings are processed."""
    warehouse = Warehouse.sandbox(spark, folder)
    postings.follow_balances(
        warehouse,
        _read_posting_stream(spark, folder),
        first_day,
        _new_checkpoint_path(spark),
    ).awaitTermination()
    return warehouse.read(schema.CURRENT_BALANCES).drop("bucket")


def stream_form101(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Return the month-to-date Form 101 after all postings are processed."""
    warehouse = Warehouse.sandbox(spark, folder)
    postings.follow_form101(
        warehouse,
        _read_posting_stream(spark, folder),
        month,
        _new_checkpoint_path(spark),
    ).awaitTermination()
    return read_report(warehouse, month)


def stream_arrival_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly volume and lateness metrics for the postings stream."""
    warehouse = Warehouse.sandbox(spark, folder)
    postings.monitor_arrivals(
        warehouse, _read_posting_stream(spark, folder), _new_checkpoint_path(spark)
    ).awaitTermination()
    return warehouse.read(schema.ARRIVALS)


def _read_posting_stream(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).stream(
        schema.STAMPED_POSTINGS, maxBytesPerTrigger=str(_BATCH_BYTES)
    )


def _new_checkpoint_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
