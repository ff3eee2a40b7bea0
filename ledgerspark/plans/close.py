"""The month-end close, from raw files to the exported report."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.periods import Period
from ledgerspark.plans.calculate import (
    fill_form101_months,
    fill_marts,
    find_first_incomplete_day,
    refresh_seed_balances,
)
from ledgerspark.plans.exchange import export_table
from ledgerspark.plans.load import load_detail_layer
from ledgerspark.plans.progress import COMPUTED, read_mart_progress
from ledgerspark.schema import BALANCES, REPORT
from ledgerspark.sources.extracts import ExtractSource
from ledgerspark.sources.warehouse import Warehouse


def close_month(
    warehouse: Warehouse,
    source: ExtractSource,
    run_date: date,
    export_folder: str,
    run_id: str | None = None,
) -> str:
    """Load the extracts, compute the month before ``run_date``, export its report and return the export path.

    A failed step aborts the remaining steps; a rejected file is not a failure. Every step is idempotent,
    so the close is safe to rerun. Rerunning with the same ``run_id`` skips completed loads.
    """
    load_detail_layer(warehouse, source, run_id)
    month = Period.month_before(run_date)
    close_months(warehouse, month.first, month.last)
    return export_table(warehouse, REPORT, export_folder)


def close_months(warehouse: Warehouse, first_month: date, last_month: date) -> None:
    """Recompute the marts and the given months' reports from the detail tables, even if already closed.

    Seed balances are first refreshed from corrected snapshots and rates. The marts are then recomputed from the
    first month, or from an earlier stale day, through the last previously computed day. Reports for other
    months remain as filed.
    """
    period = Period.whole_months(first_month, last_month)
    if warehouse.exists(BALANCES):
        refresh_seed_balances(warehouse)
    progress = read_mart_progress(warehouse)
    for date_range in Period.runs_of({*period, *progress.balances_that_were(COMPUTED)}):
        start_date = min(
            find_first_incomplete_day(warehouse, date_range, progress) or date.max,
            max(period.first, date_range.first),
        )
        if start_date in date_range:
            fill_marts(warehouse, Period(start_date, date_range.last))
    fill_form101_months(warehouse, first_month, last_month)


def compare_with_filed(report_df: DataFrame, filed_df: DataFrame) -> DataFrame:
    """Compare each report line with the filed report and add a ``status`` of new, changed or same."""

    def pack_with_join_key(df: DataFrame, alias: str) -> DataFrame:
        # A struct key makes the join null-safe, because null fields compare as equal.
        return df.selectExpr(
            f"struct({', '.join(REPORT.key)}) AS key", f"struct(*) AS {alias}"
        )

    status_expr = "CASE WHEN filed IS NULL THEN 'new' WHEN filed = line THEN 'same' ELSE 'changed' END AS status"
    return (
        pack_with_join_key(report_df, "line")
        .join(pack_with_join_key(filed_df, "filed"), "key", "left")
        .selectExpr("line.*", status_expr)
    )
