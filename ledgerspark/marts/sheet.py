"""The turnover sheet: opening balance, turnover and closing balance per account and month (``from_date``).

Form 101 is a roll-up of this sheet. The sheet can be built from the stored marts, or directly from turnover
without expanding daily balances. In both cases, missing measures are null.
"""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import date_literal, day_array, month_start, on_days
from ledgerspark.functions.money import native, rub
from ledgerspark.marts.balances import apply_net_debit, apply_net_debit_rub
from ledgerspark.marts.turnover import TURNOVER_AMOUNTS
from ledgerspark.operators.layout import by_account
from ledgerspark.periods import Period

# Each measure has a corresponding rouble column with the suffix ``_rub``.
SHEET_MEASURES = ("balance_in", "debet_amount", "credit_amount", "balance_out")


def measure_sums(*measures: str) -> list[str]:
    """Build sum expressions for the measures and their ``_rub`` columns, preserving the column names."""
    return [
        f"{cast(f'sum({measure}{suffix})')} AS {measure}{suffix}"
        for measure in measures
        for suffix, cast in (("", native), ("_rub", rub))
    ]


def join_account_months(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left-join two DataFrames that each have one row per account and month.

    The month is matched with a range predicate, so the account is the only join key. Both sides are already
    partitioned by account, and an equi-join on the month would trigger another shuffle.
    """
    (join_condition,) = exprs(
        "account_rk = _account_rk AND _month BETWEEN from_date AND last_day(from_date)"
    )
    right = right.withColumnsRenamed(
        {"account_rk": "_account_rk", "from_date": "_month"}
    )
    return left.join(right, join_condition, "left").drop("_account_rk", "_month")


def sheet_from_marts(
    turnover: DataFrame, balances: DataFrame, period: Period
) -> DataFrame:
    """Build the sheet for a period of whole months from its turnover and month-end balances."""
    month_ends = balances.where(
        on_days("on_date", [period.eve, *(month.last for month in period.months())])
    )
    # In a single scan, emit each month-end balance as that month's closing and the next month's opening balance.
    openings_and_closings = month_ends.selectExpr(
        "account_rk",
        """stack(2,
            on_date + 1, balance_out, balance_out_rub, NULL, NULL,
            on_date, NULL, NULL, balance_out, balance_out_rub
        ) AS (on_date, balance_in, balance_in_rub, balance_out, balance_out_rub)""",
    ).where(on_days("on_date", period))
    # The marts store one row per account and day, so there are no hot keys and no need to pre-aggregate.
    return (
        turnover.selectExpr("account_rk", "on_date", *TURNOVER_AMOUNTS)
        .unionByName(openings_and_closings, allowMissingColumns=True)
        .withColumn("from_date", *exprs(month_start("on_date")))
        .drop("on_date")
        .transform(by_account, *SHEET_MEASURES)
        .groupBy("account_rk", "from_date")
        .agg(*exprs(*measure_sums(*SHEET_MEASURES)))
    )


def sheet_from_turnover(
    accounts: DataFrame, turnover: DataFrame, period: Period
) -> DataFrame:
    """Build the sheet for all known accounts over whole months, including ``sign``, currency and active days.

    ``accounts`` has the columns of :func:`~ledgerspark.marts.balances.opened_accounts`.
    """
    monthly = turnover.groupBy(
        "account_rk", *exprs(f"{month_start('on_date')} AS from_date")
    ).agg(
        *exprs(
            *measure_sums("debet_amount", "credit_amount"), "count(1) AS active_days"
        )
    )
    month_starts = [month.first for month in period.months()]
    window = "OVER (PARTITION BY account_rk ORDER BY from_date)"

    # Skip the window functions for a single-month period.
    def net_debit_expr(suffix: str) -> str:
        net = f"debet_amount{suffix} - credit_amount{suffix}"
        return f"sum({net}) {window}" if len(month_starts) > 1 else net

    def balance_in_expr(suffix: str) -> str:
        previous = (
            f"lag(balance_out{suffix}) {window}" if len(month_starts) > 1 else "NULL"
        )
        return f"IF(from_date = {date_literal(period.first)}, opening{suffix}, {previous}) AS balance_in{suffix}"

    return (
        join_account_months(
            accounts.selectExpr(
                "*", f"explode({day_array(month_starts)}) AS from_date"
            ),
            monthly,
        )
        .selectExpr(
            "*",
            f"{apply_net_debit('opening', net_debit_expr(''))} AS balance_out",
            f"{apply_net_debit_rub('opening_rub', net_debit_expr('_rub'))} AS balance_out_rub",
        )
        .selectExpr("*", balance_in_expr(""), balance_in_expr("_rub"))
        .drop("opening", "opening_rub")
    )
