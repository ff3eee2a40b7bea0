"""Entry points that run the jobs against a table folder.

Each runs in a new sandbox warehouse, leaves the folder unmodified and returns the job's stored output.
"""

import uuid
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import schema
from ledgerspark.defaults import CUT_OFF, DAY, MONTH, QUARTER, RUN_DATE
from ledgerspark.periods import Period
from ledgerspark.plans import audit, calculate, close, load, restate, setup
from ledgerspark.quality.totals import compute_control_totals
from ledgerspark.runtime import run_concurrently
from ledgerspark.sources import extracts
from ledgerspark.sources.extracts import Extract, LineTables
from ledgerspark.sources.folder import TableFolder
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.staging import materialize, new_scratch_path

# LIKE patterns for routine log messages: exports, imports of the 18-line report, daily mart loads and report runs.
ROUTINE_MESSAGES = ("%экспортир%", "%18 строк%", "Загрузка данных%", "Расчет%")

DATABASE_URL = "spark.ledgerspark.databaseUrl"


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Set up a warehouse and its catalog schemas twice to exercise idempotency, then describe its ten tables."""
    warehouse = Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        catalog_prefix=f"w{uuid.uuid4().hex}_",
    )
    for _ in range(2):
        setup.create_warehouse(warehouse, TableFolder(spark, folder))
    return setup.describe_tables(warehouse)


def load_detail_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Load all six extracts and return per-table counts of files and of rows read, loaded and stored."""
    warehouse = Warehouse.sandbox(spark, folder)
    return load.summarize(
        warehouse, load.load_detail_layer(warehouse, LineTables(spark, folder))
    )


def load_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings after a full refresh from the accepted files."""
    return _load_and_read(spark, folder, extracts.POSTING_EXTRACT)


def load_postings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings after a full refresh that quarantines invalid lines without rejecting their files."""
    return _load_and_read(spark, folder, extracts.POSTING_EXTRACT, lenient=True)


def load_postings_keeping_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the postings after a full refresh that treats duplicate lines as separate payments."""
    return _load_and_read(
        spark, folder, replace(extracts.POSTING_EXTRACT, keep_repeats=True)
    )


def load_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the balance snapshots and return the table."""
    return _load_and_read(spark, folder, extracts.SNAPSHOT_EXTRACT)


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the account versions and return the table."""
    return _load_and_read(spark, folder, extracts.ACCOUNT_EXTRACT)


def load_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the currency versions from Windows-1252 files and return the table."""
    return _load_and_read(spark, folder, extracts.CURRENCY_EXTRACT)


def load_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the exchange rates and return the table."""
    return _load_and_read(spark, folder, extracts.RATE_EXTRACT)


def load_ledger_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the chart of accounts, updating only the columns present in its files, and return the table."""
    return _load_and_read(spark, folder, extracts.CHART_EXTRACT)


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snapshots and the chart of accounts separately in lenient mode, and return their union.

    Chart files may be encoded in Windows-1251.
    """
    warehouse = Warehouse.sandbox(spark, folder)
    source = LineTables(spark, folder)
    load_leniently = partial(
        load.load_named_table, warehouse, source=source, lenient=True
    )
    run_concurrently(
        spark,
        lambda: load_leniently(schema.SNAPSHOTS.name, delimiter=",", day_first=True),
        lambda: load_leniently(
            schema.CHART.name,
            delimiter=";",
            day_first=False,
            fallback_encoding="windows-1251",
        ),
    )

    def read_with_common_key(
        table: schema.Table, number_col: str, date_col: str, *value_cols: str
    ) -> DataFrame:
        key_exprs = (
            f"'{table.name}' AS table_name",
            f"{number_col} AS key_number",
            f"{date_col} AS key_date",
        )
        return warehouse.read(table).selectExpr(*key_exprs, *value_cols)

    return read_with_common_key(
        schema.SNAPSHOTS, "account_rk", "on_date", "currency_rk", "balance_out"
    ).unionByName(
        read_with_common_key(
            schema.CHART,
            "ledger_account",
            "start_date",
            "chapter",
            "characteristic",
            "ledger_account_name",
        ),
        allowMissingColumns=True,
    )


def seed_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Seed the balance mart from all snapshots and return it."""
    warehouse = Warehouse.sandbox(spark, folder)
    calculate.seed_balance_mart(warehouse)
    return warehouse.read(schema.BALANCES)


def daily_turnover(spark: SparkSession, folder: str, day: date = DAY) -> DataFrame:
    """Build and return the turnover mart for one day."""
    return turnover_range(spark, folder, Period.day(day))


def turnover_range(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Build and return the turnover mart for a period."""
    warehouse = Warehouse.sandbox(spark, folder)
    calculate.fill_turnover(warehouse, period)
    return warehouse.read_days(schema.TURNOVER, period)


def daily_balance(
    spark: SparkSession, folder: str, day: date = MONTH.first
) -> DataFrame:
    """Build and return the balance mart for one day."""
    return balance_range(spark, folder, Period.day(day))


def balance_range(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Build and return the balance mart for a period."""
    return _build_warehouse_with_marts(spark, folder, period).read_days(
        schema.BALANCES, period
    )


def form101(spark: SparkSession, folder: str, run_date: date = RUN_DATE) -> DataFrame:
    """Build and return Form 101 for the month before ``run_date``."""
    return calculate.read_report(
        _build_warehouse_with_report(spark, folder, run_date),
        Period.month_before(run_date),
    )


def form101_quarter(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Build and return Form 101 for each month of a period, carrying closing balances forward to the next month."""
    warehouse = _build_warehouse_with_marts(spark, folder, period)
    calculate.fill_form101_months(warehouse, period.first, period.last)
    return calculate.read_report(warehouse, period)


def month_end_close(
    spark: SparkSession, folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full month-end close, from the pending extracts to the export, and return the stored Form 101."""
    warehouse = Warehouse.sandbox(spark, folder)
    close.close_month(
        warehouse,
        LineTables(spark, folder),
        run_date,
        new_scratch_path(spark, "exports"),
    )
    return calculate.read_report(warehouse, Period.month_before(run_date))


def reclose_after_corrections(
    spark: SparkSession, folder: str, period: Period = QUARTER
) -> DataFrame:
    """Close the period, load all pending corrections except postings, rerun the close and flag the changed lines.

    The audit log is purged between the two closes, which does not affect the result.
    """
    warehouse = Warehouse.sandbox(spark, folder)
    close.close_months(warehouse, period.first, period.last)
    filed_df = materialize(calculate.read_report(warehouse, period))
    audit.purge_log(warehouse, ["%"])
    corrected_extracts = (
        extracts.SNAPSHOT_EXTRACT,
        extracts.ACCOUNT_EXTRACT,
        extracts.RATE_EXTRACT,
        extracts.CHART_EXTRACT,
    )
    load.load_detail_layer(
        warehouse, LineTables(spark, folder), extracts=corrected_extracts
    )
    close.close_months(warehouse, period.first, period.last)
    return close.compare_with_filed(calculate.read_report(warehouse, period), filed_df)


def restate_late_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Close the month at its cut-off, apply the late-arriving postings and return the balances that changed."""
    warehouse = Warehouse.sandbox(spark, folder)
    calculate.fill_marts(warehouse, MONTH, received_before=CUT_OFF)
    return restate.restate_late_postings(warehouse, MONTH, CUT_OFF)


def restate_after_refresh(
    spark: SparkSession, folder: str, period: Period = MONTH
) -> DataFrame:
    """Build the marts, refresh the postings from the pending files, then restate and return the days that changed."""
    warehouse = _build_warehouse_with_marts(spark, folder, period)
    load.load_table(
        warehouse,
        extracts.POSTING_EXTRACT,
        LineTables(spark, folder).lines(extracts.POSTING_EXTRACT),
    )
    return restate.restate_stale_days(warehouse, period)


def restate_rate_corrections(
    spark: SparkSession, folder: str, month: Period = MONTH
) -> DataFrame:
    """Load the pending rate files, restate the month and return the rouble deltas per account."""
    rate_lines_df = LineTables(spark, folder).lines(extracts.RATE_EXTRACT)
    return restate.restate_rate_corrections(
        Warehouse.sandbox(spark, folder), rate_lines_df, month
    )


def purge_log(
    spark: SparkSession, folder: str, patterns: tuple[str, ...] = ROUTINE_MESSAGES
) -> DataFrame:
    """Delete the audit log rows that match ``patterns`` and return the remaining rows."""
    warehouse = Warehouse.sandbox(spark, folder)
    warehouse.fill(schema.AUDIT_LOG, TableFolder(spark, folder).read(schema.AUDIT_LOG))
    audit.purge_log(warehouse, patterns)
    return warehouse.read(schema.AUDIT_LOG)


def _load_and_read(
    spark: SparkSession, folder: str, extract: Extract, lenient: bool = False
) -> DataFrame:
    warehouse = Warehouse.sandbox(spark, folder)
    load.load_table(
        warehouse, extract, LineTables(spark, folder).lines(extract), lenient=lenient
    )
    return warehouse.read(extract.table)


def _build_warehouse_with_marts(
    spark: SparkSession, folder: str, period: Period
) -> Warehouse:
    warehouse = Warehouse.sandbox(spark, folder)
    calculate.fill_marts(warehouse, period)
    return warehouse


def _build_warehouse_with_report(
    spark: SparkSession, folder: str, run_date: date
) -> Warehouse:
    warehouse = _build_warehouse_with_marts(
        spark, folder, Period.month_before(run_date)
    )
    calculate.fill_form101(warehouse, run_date)
    return warehouse
