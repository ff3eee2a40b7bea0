"""Daily turnover: credit and debit totals per account."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import on_days
from ledgerspark.functions.money import amount_total, to_rub
from ledgerspark.marts.rates import with_day_rate
from ledgerspark.operators.layout import by_account
from ledgerspark.periods import Days

TURNOVER_AMOUNTS = (
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)


def posting_legs(postings: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot postings into legs in a single scan: ``account_rk``, ``other_account_rk``, ``is_debet``, ``amount``."""
    return postings.selectExpr(
        "oper_date AS on_date",
        *extra_columns,
        """stack(2,
            credit_account_rk, debet_account_rk, false, credit_amount,
            debet_account_rk, credit_account_rk, true, debet_amount
        ) AS (account_rk, other_account_rk, is_debet, amount)""",
    )


def native_turnover(postings: DataFrame) -> DataFrame:
    """Aggregate native-currency credit and debit totals and the ``legs`` count per day and account.

    This is the only posting-scale shuffle that the marts need. Sums are partially aggregated before the
    shuffle, and even a hot account is reduced to one row per day, so it cannot skew downstream joins or windows.
    """
    return (
        posting_legs(postings)
        .groupBy("on_date", "account_rk")
        .agg(
            *exprs(
                f"{amount_total('IF(is_debet, NULL, amount)')} AS credit_amount",
                f"{amount_total('IF(is_debet, amount, NULL)')} AS debet_amount",
                "count(1) AS legs",
            )
        )
    )


def daily_turnover(
    postings: DataFrame,
    snapshots: DataFrame,
    rates: DataFrame,
    days: Days,
    tasks: int | None = None,
) -> DataFrame:
    """Build turnover mart rows for ``days``, including ``legs``. Each total is converted once, at that day's rate."""
    totals = native_turnover(postings.where(on_days("oper_date", days)))
    totals = by_account(totals, "credit_amount", "debet_amount", tasks=tasks)
    if tasks:
        # Match the partition count on both sides so that the join does not reshuffle the totals.
        snapshots = snapshots.repartition(tasks, "account_rk")
    return with_day_rate(totals, snapshots, rates, days).selectExpr(
        "on_date",
        "account_rk",
        "credit_amount",
        f"{to_rub('credit_amount')} AS credit_amount_rub",
        "debet_amount",
        f"{to_rub('debet_amount')} AS debet_amount_rub",
        "legs",
    )
