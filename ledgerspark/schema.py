"""Warehouse table definitions: schemas, constraints and storage layout.

``ds`` is the detail layer, ``dm`` holds the data marts and ``logs`` the audit trail. ``*_rk`` columns are
surrogate keys, ``debet`` is debit and ``reduced_cource`` is roubles per unit of currency.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace

from ledgerspark.functions.money import AMOUNT, NATIVE, RATE, RUB


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    # Whether a full overwrite must replace all partitions atomically.
    swapped_whole: bool = False
    # Write options, excluded from equality: a Parquet codec that overrides the session default, and whether
    # the input is already balanced across tasks and can be written without a shuffle.
    compression: str | None = dataclasses.field(default=None, compare=False)
    arrives_balanced: bool = dataclasses.field(default=False, compare=False)

    @property
    def qualified_name(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [column for column in self.columns if column not in self.key]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def with_field(self, field: Field) -> Table:
        return replace(self, fields=(*self.fields, field))

    def copy_as(self, qualified_name: str) -> Table:
        """Return a table definition with the same columns and types, but no constraints or storage layout."""
        return make_unconstrained_table(
            qualified_name, {field.name: field.type for field in self.fields}
        )


def make_unconstrained_table(
    qualified_name: str, column_types: Mapping[str, str]
) -> Table:
    """Define a table without constraints or layout. Names are validated because they are used in paths and SQL."""
    layer, _, name = qualified_name.partition(".")
    if invalid_names := [
        part for part in (layer, name, *column_types) if not is_plain_name(part)
    ]:
        raise ValueError(
            f"{qualified_name!r} needs a layer, a name and columns of a-z, 0-9 and '_', not {invalid_names}"
        )
    return Table(layer, name, tuple(Field(*column) for column in column_types.items()))


def is_plain_name(name: str) -> bool:
    return re.fullmatch("[a-z][a-z0-9_]*", name) is not None


POSTINGS = Table(
    "ds",
    "ft_posting_f",
    (
        Field("oper_date", "date", required=True),
        Field("credit_account_rk", "bigint", required=True),
        Field("debet_account_rk", "bigint", required=True),
        Field("credit_amount", AMOUNT),
        Field("debet_amount", AMOUNT),
    ),
    partition_by="oper_date",
    swapped_whole=True,
)

# Postings with an arrival timestamp, which is null for rows loaded from CSV files.
STAMPED_POSTINGS = POSTINGS.with_field(Field("received_at", "timestamp_ntz"))

SNAPSHOTS = Table(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("currency_rk", "bigint"),
        Field("balance_out", AMOUNT),
    ),
    key=("on_date", "account_rk"),
    partition_by="on_date",
)

ACCOUNTS = Table(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date", required=True),
        Field("account_rk", "bigint", required=True),
        Field("account_number", "string", required=True, max_length=20),
        Field("char_type", "string", required=True, max_length=1),
        Field("currency_rk", "bigint", required=True),
        Field("currency_code", "string", required=True, max_length=3),
    ),
    key=("data_actual_date", "account_rk"),
)

CURRENCIES = Table(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", "bigint", required=True),
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_code", "string", max_length=3),
        Field("code_iso_char", "string", max_length=3),
    ),
    key=("currency_rk", "data_actual_date"),
)

RATES = Table(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", "date", required=True),
        Field("data_actual_end_date", "date"),
        Field("currency_rk", "bigint", required=True),
        Field("reduced_cource", RATE),
        Field("code_iso_num", "string", max_length=3),
    ),
    key=("data_actual_date", "currency_rk"),
)

CHART = Table(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", "string", max_length=1),
        Field("chapter_name", "string", max_length=16),
        Field("section_number", "int"),
        Field("section_name", "string", max_length=22),
        Field("subsection_name", "string", max_length=21),
        Field("ledger1_account", "int"),
        Field("ledger1_account_name", "string", max_length=47),
        Field("ledger_account", "bigint", required=True),
        Field("ledger_account_name", "string", max_length=153),
        Field("characteristic", "string", max_length=1),
        Field("is_resident", "int"),
        Field("is_reserve", "int"),
        Field("is_reserved", "int"),
        Field("is_loan", "int"),
        Field("is_reserved_assets", "int"),
        Field("is_overdue", "int"),
        Field("is_interests", "int"),
        Field("pair_account", "string", max_length=5),
        Field("start_date", "date", required=True),
        Field("end_date", "date"),
        Field("is_rub_only", "int"),
        Field("min_term", "string", max_length=1),
        Field("min_term_measure", "string", max_length=1),
        Field("max_term", "string", max_length=1),
        Field("max_term_measure", "string", max_length=1),
        Field("ledger_acc_full_name_translit", "string", max_length=1),
        Field("is_revaluation", "string", max_length=1),
        Field("is_correct", "string", max_length=1),
    ),
    key=("ledger_account", "start_date"),
)

TURNOVER = Table(
    "dm",
    "dm_account_turnover_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        Field("credit_amount", NATIVE),
        Field("credit_amount_rub", RUB),
        Field("debet_amount", NATIVE),
        Field("debet_amount_rub", RUB),
    ),
    key=("on_date", "account_rk"),
    partition_by="on_date",
    compression="zstd",
)

BALANCES = Table(
    "dm",
    "dm_account_balance_f",
    (
        Field("on_date", "date"),
        Field("account_rk", "bigint"),
        Field("currency_rk", "bigint"),
        Field("balance_out", NATIVE),
        Field("balance_out_rub", RUB),
    ),
    key=("on_date", "account_rk"),
    partition_by="on_date",
    compression="zstd",
)

# Form 101 has four sections, each broken down into rouble accounts, foreign currency accounts and a total.
REPORT_SECTIONS = ("balance_in", "turn_deb", "turn_cre", "balance_out")
REPORT_CLASSES = {"rub": RUB, "val": NATIVE, "total": RUB}
REPORT_MEASURES = {
    f"{section}_{suffix}": dtype
    for section in REPORT_SECTIONS
    for suffix, dtype in REPORT_CLASSES.items()
}
REPORT_LINE = ("from_date", "to_date", "chapter", "ledger_account", "characteristic")

# Every measure is followed by an ``r_`` column for its rounded value.
REPORT = Table(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", "date"),
        Field("to_date", "date"),
        Field("chapter", "string"),
        Field("ledger_account", "string"),
        Field("characteristic", "string"),
        *(
            Field(prefix + name, dtype)
            for name, dtype in REPORT_MEASURES.items()
            for prefix in ("", "r_")
        ),
    ),
    key=("from_date", "ledger_account", "characteristic"),
    partition_by="from_date",
)
REPORT_COPY = REPORT.copy_as("dm.dm_f101_round_f_v2")

CURRENT_BALANCES = Table(
    "dm",
    "dm_current_balance_f",
    (
        Field("account_rk", "bigint"),
        Field("balance_out", NATIVE),
        Field("balance_out_rub", RUB),
        Field("legs", "bigint"),
        Field("last_oper_date", "date"),
        Field("bucket", "int"),
    ),
    key=("bucket", "account_rk"),
    partition_by="bucket",
)

AUDIT_LOG = Table(
    "logs",
    "data_load_logs",
    (
        Field("start_time", "timestamp_ntz", required=True),
        Field("end_time", "timestamp_ntz", required=True),
        Field("duration", "decimal(18,6)", required=True),
        Field("table_name", "string", required=True),
        Field("message", "string"),
    ),
)

# Job state for each data mart date or load run. Unlike the audit log, it is never purged.
PROGRESS = Table(
    "logs",
    "job_progress",
    (
        Field("table_name", "string"),
        Field("unit", "string"),
        Field("state", "string"),
        Field("reached_at", "timestamp_ntz"),
    ),
)

QUARANTINE = Table(
    "logs",
    "quarantine",
    (
        Field("delivery", "string"),
        Field("table_name", "string"),
        Field("file_name", "string"),
        Field("line_id", "bigint"),
        Field("line_text", "string"),
        Field("reason", "string"),
    ),
    partition_by="delivery",
)

ARRIVALS = Table(
    "logs",
    "posting_arrivals",
    (
        Field("hour_start", "timestamp_ntz"),
        Field("postings", "bigint"),
        Field("late_postings", "bigint"),
        Field("closed_month_postings", "bigint"),
        Field("max_days_late", "int"),
        Field("incomplete_postings", "bigint"),
    ),
    key=("hour_start",),
)

DETAIL_TABLES = (SNAPSHOTS, POSTINGS, ACCOUNTS, CURRENCIES, RATES, CHART)
MART_TABLES = (TURNOVER, BALANCES, REPORT)
ALL_TABLES = (
    *DETAIL_TABLES,
    *MART_TABLES,
    REPORT_COPY,
    CURRENT_BALANCES,
    AUDIT_LOG,
    PROGRESS,
    QUARANTINE,
    ARRIVALS,
)


def get_table(name: str) -> Table:
    """Look up a table by its qualified or unqualified name."""
    for table in ALL_TABLES:
        if name in (table.name, table.qualified_name):
            return table
    raise ValueError(f"Unknown table {name!r}")
