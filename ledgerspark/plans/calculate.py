"""Populate the turnover, balance and report marts. Each mart is written once per date range, whatever its length."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import day_array
from ledgerspark.functions.money import rub_total
from ledgerspark.marts import balances
from ledgerspark.marts.books import Books
from ledgerspark.marts.form101 import form101
from ledgerspark.marts.rounding import round_report
from ledgerspark.marts.sheet import sheet_from_marts
from ledgerspark.operators.days import collect_distinct_days
from ledgerspark.operators.layout import estimate_max_rows, estimate_write_tasks
from ledgerspark.periods import ONE_DAY, Days, Period
from ledgerspark.plans.audit import audited
from ledgerspark.plans.progress import (
    COMPUTED,
    SEEDED,
    MartProgress,
    read_mart_progress,
    record_progress,
)
from ledgerspark.runtime import run_concurrently
from ledgerspark.schema import (
    BALANCES,
    REPORT,
    REPORT_LINE,
    REPORT_MEASURES,
    TURNOVER,
    Table,
)
from ledgerspark.sources.warehouse import Warehouse


def seed_balance_mart(warehouse: Warehouse) -> bool:
    """Seed the balance mart from all snapshots. Return False without writing if it already has rows."""
    if warehouse.has_rows(BALANCES):
        return False
    books = Books(warehouse)
    days = collect_distinct_days(books.snapshots, "on_date")
    seed_df, _ = run_concurrently(
        warehouse.spark,
        lambda: balances.seed_balances(books.snapshots, books.rates, days),
        lambda: record_progress(warehouse, BALANCES.name, SEEDED, days),
    )
    warehouse.fill(BALANCES, seed_df)
    return True


def refresh_seed_balances(
    warehouse: Warehouse, target_days: Days | None = None
) -> list[date]:
    """Recompute seed balances from the current snapshots and rates, and return the days that changed.

    A day is updated only if it is marked as seeded, or has neither a progress marker nor stored rows.
    Days marked as computed are never overwritten.
    """
    books = Books(warehouse)
    progress = read_mart_progress(warehouse)
    untracked_days = (
        set(collect_distinct_days(books.snapshots, "on_date"))
        - progress.balances.keys()
    )
    empty_days = untracked_days - set(
        collect_distinct_days(warehouse.read_days(BALANCES, untracked_days), "on_date")
    )
    days = [
        day
        for day in progress.balances_that_were(SEEDED) | empty_days
        if target_days is None or day in target_days
    ]

    def pack_values(rows: DataFrame, alias: str) -> DataFrame:
        return rows.selectExpr(
            *BALANCES.key, f"struct({', '.join(BALANCES.value_columns)}) AS {alias}"
        )

    stored_df = pack_values(warehouse.read_days(BALANCES, days), "stored")
    expected_df = pack_values(
        balances.seed_balances(books.snapshots, books.rates, days), "due"
    )
    if changed_days := collect_distinct_days(
        stored_df.join(expected_df, list(BALANCES.key), "full").where(
            "NOT stored <=> due"
        ),
        "on_date",
    ):
        # Record progress before writing so that later days are treated as stale even if the job is interrupted.
        record_progress(warehouse, BALANCES.name, SEEDED, changed_days)
        warehouse.replace_partitions(
            BALANCES,
            balances.seed_balances(books.snapshots, books.rates, changed_days),
            changed_days,
        )
    return changed_days


def fill_turnover(
    warehouse: Warehouse, days: Days, received_before: datetime | None = None
) -> None:
    """Overwrite the given days of the turnover mart, optionally using only postings received before a cut-off."""
    books = Books(warehouse, received_before)
    postings_df = books.postings_on(days)
    num_tasks = estimate_write_tasks(
        postings_df, estimate_max_rows(postings_df, growth=2)
    )
    _replace_days(warehouse, TURNOVER, books.turnover(days, num_tasks), days)


def fill_turnover_day(warehouse: Warehouse, day: date) -> None:
    fill_turnover(warehouse, Period.day(day))


def fill_balances(warehouse: Warehouse, period: Period) -> None:
    """Overwrite the period in the balance mart, rolling forward from the previous day's stored balances.

    Days after the period are not updated, so the period must extend to the last day that needs recomputing.
    """
    accounts = Books(warehouse).accounts
    observation = Observation()
    # Count the accounts during the validation scan of the register. The count determines the number of write tasks.
    observed_df = accounts.rows.observe(
        observation, *exprs("approx_count_distinct(account_rk) AS accounts")
    )
    opening_df, _ = run_concurrently(
        warehouse.spark,
        lambda: balances.opened_accounts(
            accounts, warehouse.read_days(BALANCES, [period.eve])
        ),
        lambda: balances.require_valid_accounts(
            replace(accounts, rows=observed_df), period
        ),
    )
    num_tasks = estimate_write_tasks(
        accounts.rows, len(period) * observation.get["accounts"]
    )
    spans_df = balances.balance_spans(
        opening_df, warehouse.read_days(TURNOVER, period), period, num_tasks
    )
    _replace_days(warehouse, BALANCES, balances.daily_balances(spans_df), period)


def fill_balance_day(warehouse: Warehouse, day: date) -> None:
    fill_balances(warehouse, Period.day(day))


def fill_marts(
    warehouse: Warehouse, period: Period, received_before: datetime | None = None
) -> None:
    """Seed the balance mart if it is empty, then compute the period's turnover and balances."""
    run_concurrently(
        warehouse.spark,
        lambda: seed_balance_mart(warehouse),
        lambda: fill_turnover(warehouse, period, received_before),
    )
    fill_balances(warehouse, period)


def fill_form101(warehouse: Warehouse, run_date: date) -> None:
    """Overwrite the report for the month before ``run_date``."""
    month = Period.month_before(run_date)
    fill_form101_months(warehouse, month.first, month.first)


def fill_form101_months(
    warehouse: Warehouse, first_month: date, last_month: date
) -> None:
    """Rebuild the reports for a range of months from the stored marts. The ``r_`` columns are left null."""
    period = Period.whole_months(first_month, last_month)
    month_starts = [month.first for month in period.months()]
    with audited(warehouse, REPORT.name) as messages:
        books = Books(warehouse)
        report_df = form101(
            books.chart, books.accounts, read_turnover_sheet(warehouse, period), period
        )
        warehouse.replace_partitions(REPORT, report_df, month_starts)
        messages += [
            f"Computed the month from {month.first} to {month.last}"
            for month in period.months()
        ]


def fill_rounded_figures(
    warehouse: Warehouse, run_date: date, unit: int = 1000
) -> None:
    """Populate the rounded ``r_`` columns of the stored report for the month before ``run_date``."""
    month = Period.month_before(run_date)
    with audited(warehouse, REPORT.name) as messages:
        warehouse.replace_partitions(
            REPORT, round_report(read_report(warehouse, month), unit), [month.first]
        )
        messages.append(
            f"Rounded the month from {month.first} to {month.last} to units of {unit}"
        )


def read_turnover_sheet(warehouse: Warehouse, period: Period) -> DataFrame:
    """Build the turnover sheet for whole months from the stored marts, reading balances only at month ends."""
    month_ends = [period.eve, *(month.last for month in period.months())]
    return sheet_from_marts(
        warehouse.read_days(TURNOVER, period),
        warehouse.read_days(BALANCES, month_ends),
        period,
    )


def read_report(warehouse: Warehouse, period: Period) -> DataFrame:
    """Read the stored reports for the period's months, excluding the ``r_`` columns."""
    month_starts = [month.first for month in period.months()]
    return warehouse.read_days(REPORT, month_starts).selectExpr(
        *REPORT_LINE, *REPORT_MEASURES
    )


def backfill(warehouse: Warehouse, period: Period) -> date | None:
    """Backfill both marts from the period's first incomplete day, and return that day.

    Results are written month by month, so an interruption loses at most the month in progress.
    """
    resume_date = find_first_incomplete_day(warehouse, period)
    if resume_date is not None:
        for month in Period(resume_date, period.last).months():
            fill_marts(warehouse, month)
    return resume_date


def find_first_incomplete_day(
    warehouse: Warehouse, period: Period, progress: MartProgress | None = None
) -> date | None:
    """Return the first day that has not been fully computed or has stale balances, or None if there is none.

    Balances are stale if they predate the last update of that day's turnover or the previous day's balances.
    The check uses progress markers because stored rows may be snapshots or a partial write, and a completed
    day may have no rows.
    """
    turnover_markers, balance_markers = progress or read_mart_progress(warehouse)
    for day in period:
        marker = balance_markers.get(day)
        upstream_markers = [
            turnover_markers.get(day),
            balance_markers.get(day - ONE_DAY),
        ]
        if (
            day not in turnover_markers
            or marker is None
            or marker.state != COMPUTED
            or marker < max(filter(None, upstream_markers))
        ):
            return day
    return None


def compute_daily_totals(warehouse: Warehouse, period: Period) -> DataFrame:
    """Compute daily row counts and rouble totals of both stored marts, for reconciling two runs."""
    turnover_df = warehouse.read_days(TURNOVER, period).selectExpr(
        "*", "true AS is_turnover"
    )
    balances_df = warehouse.read_days(BALANCES, period).selectExpr(
        "*", "true AS is_balance"
    )
    return (
        warehouse.spark.sql(f"SELECT explode({day_array(period)}) AS on_date")
        .unionByName(turnover_df, allowMissingColumns=True)
        .unionByName(balances_df, allowMissingColumns=True)
        .groupBy("on_date")
        .agg(
            *exprs(
                "count(is_turnover) AS turnover_rows",
                "count(is_balance) AS balance_rows",
                f"{rub_total('debet_amount_rub')} AS debet_rub",
                f"{rub_total('credit_amount_rub')} AS credit_rub",
                f"{rub_total('balance_out_rub')} AS balance_rub",
            )
        )
    )


def _replace_days(
    warehouse: Warehouse, mart: Table, rows: DataFrame, days: Days
) -> None:
    with audited(warehouse, mart.name) as messages:
        # No rebalance is needed: both marts are computed by account, with at most one row per account per day.
        warehouse.replace_partitions(replace(mart, arrives_balanced=True), rows, days)
        messages += [f"Computed the day {day}" for day in days]
    record_progress(warehouse, mart.name, COMPUTED, days)
