"""Streaming marts and monitors built from the postings stream.

Rates are reloaded for every micro-batch. The balance and Form 101 streams prepare account data once, at startup.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import date_literal, month_start, on_days
from ledgerspark.functions.money import to_rub
from ledgerspark.marts.balances import apply_net_debit, apply_net_debit_rub
from ledgerspark.marts.books import Books
from ledgerspark.marts.form101 import (
    filter_by_chart,
    report_accounts,
    roll_up,
    section_sums,
)
from ledgerspark.marts.rates import account_currencies, with_rate
from ledgerspark.marts.sheet import measure_sums
from ledgerspark.marts.turnover import TURNOVER_AMOUNTS, daily_turnover, native_turnover
from ledgerspark.operators.days import collect_distinct_days
from ledgerspark.operators.skew import fits_broadcast
from ledgerspark.periods import Days, Period
from ledgerspark.runtime import session_settings
from ledgerspark.schema import ARRIVALS, CURRENT_BALANCES, REPORT, TURNOVER
from ledgerspark.sources.files import HadoopFileSystem
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.staging import materialize
from ledgerspark.streaming.sinks import accumulate, for_each_batch

# The monitor keeps one state row per hour and pre-aggregates before the shuffle, so a few partitions are enough.
_MONITOR_PARTITIONS = "4"
_ACCOUNTS_PER_BUCKET = 100_000


def follow_turnover(
    warehouse: Warehouse,
    postings: DataFrame,
    checkpoint: str,
    every: str | None = None,
    rebuild: bool = False,
) -> StreamingQuery:
    """Merge each micro-batch into the turnover mart, overwriting only the affected dates, however old.

    A new checkpoint replays the source from the beginning and would double-count existing data. It therefore
    raises ``ValueError`` on a non-empty mart, unless ``rebuild`` is set to truncate the mart first.
    """
    if (
        _is_new_checkpoint(warehouse, checkpoint)
        and not warehouse.read(TURNOVER).isEmpty()
    ):
        if not rebuild:
            raise ValueError(
                f"A new checkpoint would double the rows of {TURNOVER.name}; pass rebuild=True"
            )
        warehouse.replace(TURNOVER, warehouse.read(TURNOVER).limit(0))

    def merge_batch(batch_df: DataFrame, batch_key: str) -> None:
        books = Books(warehouse)
        days = collect_distinct_days(batch_df, "oper_date")
        accumulate(
            warehouse,
            TURNOVER,
            daily_turnover(batch_df, books.snapshots, books.rates, days),
            batch_key,
            days,
        )

    return for_each_batch(postings, merge_batch, checkpoint, every)


def follow_balances(
    warehouse: Warehouse,
    postings: DataFrame,
    first_day: date,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each account's current balance: its balance the day before ``first_day`` plus all later postings.

    Accounts are partitioned into hash buckets, and a micro-batch overwrites only the buckets it affects.
    """
    accounts = materialize(
        _get_account_pricing(Books(warehouse), Period.day(first_day)).where(
            "sign IS NOT NULL"
        )
    )
    if _is_new_checkpoint(warehouse, checkpoint):
        opening_exprs = (
            "coalesce(opening, 0) AS balance_out",
            "coalesce(opening_rub, 0) AS balance_out_rub",
        )
        bucket_expr = _bucket_expr(accounts.count() // _ACCOUNTS_PER_BUCKET + 1)
        warehouse.replace(
            CURRENT_BALANCES,
            accounts.selectExpr("account_rk", bucket_expr, *opening_exprs, "0 AS legs"),
        )
    else:
        bucket_expr = _bucket_expr(
            warehouse.read(CURRENT_BALANCES)
            .selectExpr("coalesce(max(bucket), 0) + 1")
            .first()[0]
        )

    def merge_batch(batch_df: DataFrame, batch_key: str) -> None:
        if days := collect_distinct_days(batch_df, "oper_date"):
            agg_exprs = exprs(
                *measure_sums("balance_out"),
                "sum(legs) AS legs",
                "max(on_date) AS last_oper_date",
            )
            by_account = (
                _compute_daily_changes(warehouse, accounts, batch_df, days)
                .groupBy("account_rk")
                .agg(*agg_exprs)
            )
            changes = materialize(by_account.selectExpr("*", bucket_expr))
            buckets = [
                bucket_id
                for (bucket_id,) in changes.select("bucket").distinct().collect()
            ]
            accumulate(
                warehouse,
                CURRENT_BALANCES,
                changes,
                batch_key,
                buckets,
                maxima=["last_oper_date"],
            )

    return for_each_batch(
        postings.where(f"oper_date >= {date_literal(first_day)}"),
        merge_batch,
        checkpoint,
        every,
    )


def follow_form101(
    warehouse: Warehouse,
    postings: DataFrame,
    month: Period,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the month's stored Form 101 report to reflect all postings processed so far."""
    books = Books(warehouse)
    accounts = materialize(
        _get_account_pricing(books, month).join(
            report_accounts(books.accounts, month), "account_rk"
        )
    )
    if _is_new_checkpoint(warehouse, checkpoint):
        initial_balances = accounts.selectExpr(
            "*",
            "opening AS balance_in",
            "opening_rub AS balance_in_rub",
            *(f"0 AS {amount}" for amount in TURNOVER_AMOUNTS),
            f"{apply_net_debit('opening', '0')} AS balance_out",
            f"{apply_net_debit_rub('opening_rub', '0')} AS balance_out_rub",
        )
        warehouse.replace_partitions(
            REPORT, roll_up(books.chart, initial_balances, month), [month.first]
        )

    def merge_batch(batch_df: DataFrame, batch_key: str) -> None:
        agg_exprs = exprs(*section_sums("turn_deb", "turn_cre", "balance_out"))
        changes = (
            _compute_daily_changes(warehouse, accounts, batch_df, month)
            .groupBy(*REPORT.key)
            .agg(*agg_exprs)
        )
        accumulate(
            warehouse,
            REPORT,
            filter_by_chart(changes, Books(warehouse).chart),
            batch_key,
            [month.first],
        )

    return for_each_batch(
        postings.where(on_days("oper_date", month)), merge_batch, checkpoint, every
    )


def monitor_arrivals(
    warehouse: Warehouse, postings: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Track volume, lateness and postings to closed months by arrival hour."""
    received_on = "CAST(received_at AS date)"
    hourly_metrics = postings.groupBy(
        *exprs(
            f"timestampadd(HOUR, hour(received_at), CAST({received_on} AS timestamp_ntz)) AS hour_start"
        )
    ).agg(
        *exprs(
            "count(1) AS postings",
            f"count_if({received_on} > oper_date) AS late_postings",
            f"count_if({month_start(received_on)} > oper_date) AS closed_month_postings",
            f"max(datediff({received_on}, oper_date)) AS max_days_late",
            "count_if(credit_amount IS NULL OR debet_amount IS NULL) AS incomplete_postings",
        )
    )

    def overwrite_metrics(metrics_df: DataFrame, _batch_key: str) -> None:
        warehouse.replace(ARRIVALS, metrics_df)

    with session_settings(
        warehouse.spark, {"spark.sql.shuffle.partitions": _MONITOR_PARTITIONS}
    ):
        return for_each_batch(
            hourly_metrics, overwrite_metrics, checkpoint, every, output_mode="complete"
        )


def _bucket_expr(n_buckets: int) -> str:
    return f"pmod(hash(account_rk), {n_buckets}) AS bucket"


def _get_account_pricing(books: Books, period: Period) -> DataFrame:
    """Return each known account's sign, opening balance and the currency used to convert its turnover."""
    opening_balances = books.opened_accounts(period).drop("currency_rk")
    return opening_balances.join(
        account_currencies(books.snapshots), "account_rk", "left"
    )


def _compute_daily_changes(
    warehouse: Warehouse, accounts: DataFrame, batch_df: DataFrame, days: Days
) -> DataFrame:
    """Return the micro-batch's daily turnover for ``accounts``, with the balance change as ``balance_out``."""
    turnover = native_turnover(batch_df)
    if not fits_broadcast(accounts) and fits_broadcast(
        turnover := materialize(turnover)
    ):
        # Broadcast the small batch to avoid shuffling the large accounts table.
        turnover = F.broadcast(turnover)
    return (
        turnover.join(accounts, "account_rk")
        .transform(with_rate, Books(warehouse).rates, days)
        .selectExpr(
            "*",
            *(
                f"{to_rub(amount)} AS {amount}_rub"
                for amount in ("debet_amount", "credit_amount")
            ),
        )
        .selectExpr(
            "*",
            f"{apply_net_debit('0', 'debet_amount - credit_amount')} AS balance_out",
            f"{apply_net_debit_rub('0', 'debet_amount_rub - credit_amount_rub')} AS balance_out_rub",
        )
    )


def _is_new_checkpoint(warehouse: Warehouse, checkpoint: str) -> bool:
    """Return True if no micro-batch has been started from this checkpoint."""
    return not HadoopFileSystem(warehouse.spark, checkpoint).count(
        f"{checkpoint}/offsets/[0-9]*"
    )
