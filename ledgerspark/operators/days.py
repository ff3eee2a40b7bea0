"""List the dates in a table and fill gaps in daily series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.functions.dates import date_literal
from ledgerspark.periods import Period


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct dates in ``column``. The result size is bounded by the date range, not the row count."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def compute_daily_running_totals(
    changes: DataFrame, keys: Sequence[str], sum_columns: Sequence[str], period: Period
) -> DataFrame:
    """Expand sparse rows, one per group and ``on_date``, into daily rows up to the end of ``period``.

    ``sum_columns`` become running totals, forward-filled over missing days. Other value columns are null on those days.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY on_date"
    dtypes = dict(changes.dtypes)
    other_columns = [
        column
        for column in changes.columns
        if column not in (*keys, *sum_columns, "on_date")
    ]
    return (
        changes.selectExpr(
            *keys,
            *other_columns,
            *(
                f"CAST(sum({name}) OVER ({window_spec}) AS {dtypes[name]}) AS {name}"
                for name in sum_columns
            ),
            "on_date AS first_day",
            f"coalesce(lead(on_date) OVER ({window_spec}) - 1, {date_literal(period.last)}) AS last_day",
        )
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS on_date")
        .selectExpr(
            *keys,
            "on_date",
            *sum_columns,
            *(
                f"IF(on_date = first_day, {name}, NULL) AS {name}"
                for name in other_columns
            ),
        )
    )
