"""Form 101, the monthly trial balance, with one line per ledger account and side.

In each section, ``_rub`` sums the rouble amounts of rouble accounts, ``_val`` the native amounts of all other
accounts regardless of currency, and ``_total`` the rouble amounts of all accounts.
"""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.accounts import is_rouble
from ledgerspark.functions.dates import date_literal, month_start
from ledgerspark.functions.money import native, rub, rub_total
from ledgerspark.marts.sheet import SHEET_MEASURES, join_account_months
from ledgerspark.operators.versions import VersionedDimension
from ledgerspark.periods import Period
from ledgerspark.schema import REPORT, REPORT_LINE, REPORT_MEASURES, REPORT_SECTIONS
from ledgerspark.staging import materialize

_REPORT_LINE_EXPRS = (
    "ledger_account",
    "char_type AS characteristic",
    f"{is_rouble()} AS is_rouble",
)


def report_accounts(accounts: VersionedDimension, period: Period) -> DataFrame:
    """Map each account to one report line per month, using the account version known as of month end."""
    month_ends = [month.last for month in period.months()]
    return accounts.known_by(
        month_ends, "ledger_account", "char_type", "currency_code"
    ).selectExpr(
        f"{month_start('on_date')} AS from_date", "account_rk", *_REPORT_LINE_EXPRS
    )


def report_chart(chart: VersionedDimension, period: Period, *columns: str) -> DataFrame:
    """Return one row per month and ledger account, with ``columns`` from the version known as of month end."""
    return chart.known_by(
        [month.last for month in period.months()], *columns
    ).selectExpr(
        f"{month_start('on_date')} AS from_date",
        "on_date AS to_date",
        "ledger_account",
        *columns,
    )


def filter_by_chart(df: DataFrame, chart: VersionedDimension) -> DataFrame:
    """Keep the rows whose ``ledger_account`` exists in any version of the chart of accounts."""
    return df.join(chart.rows, "ledger_account", "left_semi")


def section_sums(*sections: str) -> list[str]:
    """Build expressions that aggregate sheet rows with ``is_rouble`` into the measures of the given sections.

    A balance's ``_rub`` or ``_val`` stays null if all accounts are in that currency class and have null balances.
    """
    agg_exprs = []
    for section in sections:
        measure = SHEET_MEASURES[REPORT_SECTIONS.index(section)]
        native_expr, rub_expr = measure, f"{measure}_rub"
        if not section.startswith("balance"):
            native_expr = f"coalesce({native_expr}, 0)"
            rub_expr = f"coalesce({rub_expr}, 0)"
        agg_exprs += [
            f"{rub(f'sum(IF(is_rouble, {rub_expr}, 0))')} AS {section}_rub",
            f"{native(f'sum(IF(NOT is_rouble, {native_expr}, 0))')} AS {section}_val",
            f"{rub_total(rub_expr)} AS {section}_total",
        ]
    return agg_exprs


def form101(
    chart: VersionedDimension,
    accounts: VersionedDimension,
    sheet: DataFrame,
    period: Period,
) -> DataFrame:
    """Build the report for each month in the period, excluding accounts missing from the chart of accounts."""
    return roll_up(
        chart, join_account_months(report_accounts(accounts, period), sheet), period
    )


def roll_up(
    chart: VersionedDimension, enriched_sheet: DataFrame, period: Period
) -> DataFrame:
    """Aggregate sheet rows into the report. The rows must already have the :func:`report_accounts` columns."""
    lines = enriched_sheet.groupBy(*REPORT.key).agg(
        *exprs(*section_sums(*REPORT_SECTIONS))
    )
    return _align_to_chart(
        report_chart(chart, period, "chapter"), lines, ["from_date", "ledger_account"]
    )


def legacy_form101(
    chart: VersionedDimension,
    accounts: VersionedDimension,
    sheet: DataFrame,
    opening: DataFrame,
    month: Period,
) -> DataFrame:
    """Build one month's report under the legacy rules, for reconciliation with reports filed under them.

    The legacy rules count every account and ledger account version, split the opening section by whether an
    account has an opening row, and join the sections on ledger account only. These rules are applied after
    aggregating the accounts, when only a few rows per ledger account remain.
    """
    lines = (
        accounts.rows.selectExpr("account_rk", *_REPORT_LINE_EXPRS)
        .join(sheet, "account_rk", "left")
        .join(
            opening.selectExpr("account_rk", "true AS is_opened"), "account_rk", "left"
        )
        .groupBy("ledger_account", "characteristic", "is_opened")
        .agg(*exprs(*section_sums(*REPORT_SECTIONS)))
    )
    chart_versions = chart.rows.selectExpr(
        f"{date_literal(month.first)} AS from_date",
        f"{date_literal(month.last)} AS to_date",
        "chapter",
        "ledger_account",
    )
    chart_lines = materialize(
        _align_to_chart(chart_versions, lines, ["ledger_account"], "is_opened")
    )

    def aggregate_section(prefix: str, *extra_keys: str) -> DataFrame:
        agg_exprs = (
            f"CAST(sum({name}) AS {data_type}) AS {name}"
            for name, data_type in REPORT_MEASURES.items()
            if name.startswith(prefix)
        )
        return chart_lines.groupBy(*REPORT_LINE, *extra_keys).agg(*exprs(*agg_exprs))

    duplicate_columns = [column for column in REPORT_LINE if column != "ledger_account"]
    return (
        aggregate_section("balance_in", "is_opened")
        .join(aggregate_section("turn").drop(*duplicate_columns), "ledger_account")
        .join(
            aggregate_section("balance_out").drop(*duplicate_columns), "ledger_account"
        )
        .selectExpr(*REPORT_LINE, *REPORT_MEASURES)
    )


def _align_to_chart(
    chart: DataFrame, lines: DataFrame, join_keys: list[str], *extra_columns: str
) -> DataFrame:
    """Keep the lines that match the chart of accounts, and zero-fill ledger accounts that have no lines."""
    return chart.join(
        lines.selectExpr("*", "true AS is_used"), join_keys, "left"
    ).selectExpr(
        *REPORT_LINE,
        *(f"IF(is_used, {name}, 0) AS {name}" for name in REPORT_MEASURES),
        *extra_columns,
    )
