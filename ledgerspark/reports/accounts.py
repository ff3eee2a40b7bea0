"""Account-level reports, with one or more rows per account."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import date_literal, on_days
from ledgerspark.functions.money import native
from ledgerspark.marts.balances import account_sides
from ledgerspark.marts.books import Books
from ledgerspark.marts.sheet import SHEET_MEASURES
from ledgerspark.marts.turnover import posting_legs
from ledgerspark.operators.running import blockwise_totals, running_totals
from ledgerspark.operators.skew import join_lookup
from ledgerspark.periods import Period


def get_register_as_of(books: Books, as_of_date: date) -> DataFrame:
    """Return the accounts valid on ``as_of_date``, joined to the currency and chart versions valid on that date."""
    chart_entries = books.chart.in_force(
        as_of_date, "chapter", "ledger_account_name"
    ).selectExpr("*", "CAST(ledger_account AS bigint) AS chart_number")
    return (
        books.accounts.in_force(
            as_of_date, "account_number", "ledger_account", "char_type", "currency_rk"
        )
        .transform(
            join_lookup,
            books.currencies.in_force(as_of_date, "code_iso_char"),
            ["currency_rk"],
        )
        .transform(join_lookup, chart_entries, ["ledger_account"])
        .selectExpr(
            "account_rk",
            "account_number",
            "char_type",
            "currency_rk",
            "code_iso_char",
            "chart_number AS ledger_account",
            "chapter",
            "ledger_account_name",
        )
    )


def build_account_history(books: Books, period: Period) -> DataFrame:
    """Return daily balances and turnover, globally sorted by account and date and numbered by ``row_no``.

    Every account has a row for every day, so row numbers can be derived from the account's rank. Only accounts
    are ranked and only balance spans are shuffled; spans are exploded into daily rows after the final shuffle.
    """
    valid_accounts = (
        account_sides(books.accounts)
        .where("sign IS NOT NULL")
        .selectExpr("account_rk", "1L AS one")
    )
    account_ranks = blockwise_totals(
        valid_accounts, [], ["account_rk"], {"place": "one"}
    )
    return (
        books.balance_spans(period)
        .join(account_ranks, "account_rk")
        .repartitionByRange("account_rk")
        .selectExpr("*", "explode(sequence(first_day, last_day)) AS on_date")
        .selectExpr(
            f"(place - 1) * {len(period)} + datediff(on_date, {date_literal(period.eve)}) AS row_no",
            "account_rk",
            "on_date",
            "IF(on_date = first_day, debet_amount, NULL) AS debet_amount",
            "IF(on_date = first_day, credit_amount, NULL) AS credit_amount",
            "balance_out",
            "balance_out_rub",
        )
        .sortWithinPartitions("row_no")
    )


def build_turnover_sheet(books: Books, period: Period) -> DataFrame:
    """Return the Form 101 drill-down: opening balance, turnover and closing balance per account and month."""
    measure_columns = [
        measure + suffix for measure in SHEET_MEASURES for suffix in ("", "_rub")
    ]
    return (
        books.sheet(period)
        .where("sign IS NOT NULL")
        .selectExpr(
            "account_rk",
            "from_date",
            *(f"coalesce({column}, 0) AS {column}" for column in measure_columns),
            "CAST(coalesce(active_days, 0) AS int) AS active_days",
        )
    )


def build_statements(books: Books, period: Period) -> DataFrame:
    """Return each account's entries in booking order, with the running balance after each entry.

    The opening balance is unioned in as a null-dated row that sorts first. The running totals then propagate
    its amount and sign to every entry, so the entries are shuffled once and need no join.
    """
    opening_balances = (
        books.opened_accounts(period)
        .where("sign IS NOT NULL")
        .selectExpr("account_rk", "sign", f"{native('sign * opening')} AS net_debit")
    )
    entries = posting_legs(
        books.postings.where(on_days("oper_date", period)), "received_at"
    ).selectExpr(
        "account_rk",
        "on_date",
        "received_at",
        "is_debet",
        "other_account_rk",
        "coalesce(amount, 0) AS amount",
        f"{native('IF(is_debet, amount, -amount)')} AS net_debit",
        "1L AS one",
    )
    return (
        running_totals(
            entries.unionByName(opening_balances, allowMissingColumns=True),
            keys=["account_rk"],
            order=["on_date", "received_at", "is_debet", "other_account_rk", "amount"],
            totals={
                "entry_no": "one",
                "account_sign": "sign",
                "debit_balance": "net_debit",
            },
            sized_like=entries,
        )
        .where("entry_no > 0 AND account_sign != 0")
        .selectExpr(
            "account_rk",
            "entry_no",
            "on_date AS oper_date",
            "IF(is_debet, 'debet', 'credit') AS leg",
            "other_account_rk",
            "amount",
            f"{native('account_sign * debit_balance')} AS running_balance",
        )
    )


def find_dormant_accounts(
    books: Books, as_of_date: date, idle_days: int = 60
) -> DataFrame:
    """Find accounts open on ``as_of_date`` with no postings for at least ``idle_days``, or none at all."""
    last_activity = (
        posting_legs(books.postings.where(f"oper_date <= {date_literal(as_of_date)}"))
        .groupBy("account_rk")
        .agg(*exprs("max(on_date) AS last_oper_date"))
    )
    return (
        books.accounts.in_force(as_of_date, "account_number")
        .join(last_activity, "account_rk", "left")
        .where(
            f"last_oper_date IS NULL OR last_oper_date <= {date_literal(as_of_date - timedelta(days=idle_days))}"
        )
        .selectExpr(
            "*", f"datediff({date_literal(as_of_date)}, last_oper_date) AS idle_days"
        )
    )
