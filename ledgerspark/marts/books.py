"""Single entry point for a ledger's detail tables and the marts derived from them."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerspark import schema
from ledgerspark.functions import exprs
from ledgerspark.functions.accounts import ledger_prefix
from ledgerspark.functions.money import to_rub
from ledgerspark.marts.balances import (
    account_sides,
    balance_spans,
    movements,
    opened_accounts,
    seed_balances,
)
from ledgerspark.marts.form101 import form101
from ledgerspark.marts.rates import account_currencies, with_leg_details
from ledgerspark.marts.sheet import sheet_from_turnover
from ledgerspark.marts.turnover import daily_turnover
from ledgerspark.operators.days import collect_distinct_days
from ledgerspark.operators.versions import VersionedDimension
from ledgerspark.periods import Days, Period
from ledgerspark.sources.folder import TableFolder
from ledgerspark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Books:
    """Access to the detail tables as of their first read, and to marts computed on demand without persisting them.

    If ``received_before`` is set, postings received at or after that timestamp are excluded, giving a
    point-in-time view of the books at a period close.
    """

    tables: TableFolder | Warehouse
    received_before: datetime | None = None

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Books:
        return cls(TableFolder(spark, folder))

    def as_of(self, cutoff: datetime) -> Books:
        return replace(self, received_before=cutoff)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    @cached_property
    def postings(self) -> DataFrame:
        return self._received(self.tables.read(schema.STAMPED_POSTINGS))

    def postings_on(self, days: Days) -> DataFrame:
        """Read the postings for ``days``. For a warehouse, only the matching partition directories are listed."""
        return self._received(self.tables.read_days(schema.STAMPED_POSTINGS, days))

    def _received(self, postings: DataFrame) -> DataFrame:
        if self.received_before is None:
            return postings
        return postings.where(
            f"received_at IS NULL OR received_at < TIMESTAMP_NTZ '{self.received_before}'"
        )

    @cached_property
    def posting_days(self) -> list[date]:
        return collect_distinct_days(self.postings, "oper_date")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.tables.read(schema.SNAPSHOTS)

    @cached_property
    def rates(self) -> DataFrame:
        return self.tables.read(schema.RATES)

    @cached_property
    def accounts(self) -> VersionedDimension:
        """The versioned account dimension, with ``ledger_account`` derived from the account number prefix."""
        df = self.tables.read(schema.ACCOUNTS).selectExpr(
            "*", f"{ledger_prefix()} AS ledger_account"
        )
        return VersionedDimension(df, "account_rk")

    @cached_property
    def currencies(self) -> VersionedDimension:
        return VersionedDimension(self.tables.read(schema.CURRENCIES), "currency_rk")

    @cached_property
    def chart(self) -> VersionedDimension:
        """The versioned chart of accounts, with ``ledger_account`` cast to string to match the account dimension."""
        df = self.tables.read(schema.CHART).withColumn(
            "ledger_account", *exprs("CAST(ledger_account AS string)")
        )
        return VersionedDimension(df, "ledger_account", "start_date", "end_date")

    def priced_debits(self) -> DataFrame:
        """Return all postings with the currency, rate and rouble amount (``debet_rub``) of their debit leg."""
        currencies = account_currencies(self.snapshots)
        with_rates = with_leg_details(
            self.postings, currencies, self.rates, self.posting_days, legs=["debet"]
        )
        return with_rates.selectExpr(
            "*", f"{to_rub('debet_amount', 'debet_rate')} AS debet_rub"
        )

    def turnover(self, days: Days, tasks: int | None = None) -> DataFrame:
        return daily_turnover(
            self.postings_on(days), self.snapshots, self.rates, days, tasks
        )

    def opening(self, period: Period) -> DataFrame:
        """Return balances for the day before the period from the stored mart, falling back to the snapshots."""
        if isinstance(self.tables, Warehouse):
            stored_balances = self.tables.read_days(schema.BALANCES, [period.eve])
            if not stored_balances.isEmpty():
                return stored_balances
        return seed_balances(self.snapshots, self.rates, [period.eve])

    def opened_accounts(self, period: Period) -> DataFrame:
        return opened_accounts(self.accounts, self.opening(period))

    def movements(self, period: Period) -> DataFrame:
        return movements(
            account_sides(self.accounts),
            self.opening(period),
            self.turnover(period),
            period,
        )

    def balance_spans(self, period: Period) -> DataFrame:
        return balance_spans(
            self.opened_accounts(period), self.turnover(period), period
        )

    def sheet(self, period: Period) -> DataFrame:
        return sheet_from_turnover(
            self.opened_accounts(period), self.turnover(period), period
        )

    def form101(self, period: Period) -> DataFrame:
        return form101(self.chart, self.accounts, self.sheet(period), period)
