"""Form 101 reports: subtotals, the balance check, amendments, and drill-downs by day and account."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.accounts import side_sign
from ledgerspark.functions.dates import date_literal, on_days
from ledgerspark.functions.money import rub, rub_total
from ledgerspark.marts.balances import account_sides, apply_net_debit_rub, movements
from ledgerspark.marts.books import Books
from ledgerspark.marts.form101 import filter_by_chart, report_accounts, report_chart
from ledgerspark.operators.days import compute_daily_running_totals
from ledgerspark.operators.versions import VersionedDimension
from ledgerspark.periods import Period
from ledgerspark.schema import REPORT_CLASSES, REPORT_MEASURES, REPORT_SECTIONS
from ledgerspark.staging import materialize

_LINE_KEYS = ["ledger_account", "characteristic"]


def roll_up_by_chart(
    report: DataFrame, chart: VersionedDimension, month: Period
) -> DataFrame:
    """Roll up a month's totals per account side at four levels: first-order account, section, chapter and bank."""
    levels = ["chapter", "section_number", "ledger1_account"]
    report_with_hierarchy = report.where("characteristic IS NOT NULL").join(
        report_chart(chart, month, *levels[1:]), ["from_date", "ledger_account"]
    )
    return (
        report_with_hierarchy.rollup("characteristic", *levels)
        .agg(
            *exprs(
                f"{len(levels)} - bit_count(grouping_id()) AS depth",
                "count(1) AS ledger_accounts",
                *(
                    f"{rub_total(f'{section}_total')} AS {section}_total"
                    for section in REPORT_SECTIONS
                ),
            )
        )
        .where("depth >= 0")
        .selectExpr(
            "depth",
            "characteristic",
            *levels,
            "ledger_accounts",
            *(f"{s}_total" for s in REPORT_SECTIONS),
        )
    )


def check_balance_equation(report: DataFrame) -> DataFrame:
    """Check that closing balance equals opening balance plus net turnover for each line and measure."""

    def build_measure_struct(measure: str) -> str:
        section_exprs = (
            f"{rub(f'coalesce({section}_{measure}, 0)')} AS {section}"
            for section in REPORT_SECTIONS
        )
        return f"struct('{measure}' AS measure, {', '.join(section_exprs)})"

    return (
        report.where("characteristic IS NOT NULL")
        .selectExpr(
            *_LINE_KEYS,
            f"{side_sign('characteristic')} AS sign",
            f"inline(array({', '.join(map(build_measure_struct, REPORT_CLASSES))}))",
        )
        .selectExpr(
            *_LINE_KEYS,
            "measure",
            "balance_out AS reported_out",
            f"{apply_net_debit_rub('balance_in', 'turn_deb - turn_cre')} AS expected_out",
        )
        .selectExpr(
            "*",
            f"{rub('reported_out - expected_out')} AS difference",
            "reported_out <=> expected_out AS passed",
        )
    )


def diff_reports(filed_report: DataFrame, amended_report: DataFrame) -> DataFrame:
    """Return the cells that differ between two versions of a monthly report."""
    stack_args = ", ".join(f"'{name}', {rub(name)}" for name in REPORT_MEASURES)
    unpivot_expr = f"stack({len(REPORT_MEASURES)}, {stack_args}) AS (measure, value)"
    return (
        filed_report.selectExpr(*_LINE_KEYS, unpivot_expr, "true AS is_filed")
        .union(
            amended_report.selectExpr(*_LINE_KEYS, unpivot_expr, "false AS is_filed")
        )
        .groupBy(*_LINE_KEYS, "measure")
        .agg(
            *exprs(
                "max(IF(is_filed, value, NULL)) AS filed_value",
                "max(IF(is_filed, NULL, value)) AS amended_value",
            )
        )
        .where("NOT filed_value <=> amended_value")
        .selectExpr(
            "*",
            f"{rub('coalesce(amended_value, 0) - coalesce(filed_value, 0)')} AS difference",
        )
    )


def compute_daily_trial_balance(books: Books, month: Period) -> DataFrame:
    """Compute each line's opening balance, turnover and closing balance in roubles for every day of a month."""
    accounts = report_accounts(books.accounts, month).join(
        account_sides(books.accounts), "account_rk"
    )
    changes = (
        movements(accounts, books.opening(month), books.turnover(month), month)
        .groupBy(*_LINE_KEYS, "on_date")
        .agg(
            *exprs(
                # An account with no valid side counts towards the month's opening balance but not daily balances.
                f"{rub_total('IF(is_opening, change_rub, NULL)')} AS month_opening",
                f"{rub_total('IF(sign IS NULL, NULL, change_rub)')} AS balance",
                f"{rub_total('debet_amount_rub')} AS debet",
                f"{rub_total('credit_amount_rub')} AS credit",
            )
        )
    )
    previous_balance = (
        f"lag(balance) OVER (PARTITION BY {', '.join(_LINE_KEYS)} ORDER BY on_date)"
    )
    return (
        compute_daily_running_totals(
            filter_by_chart(changes, books.chart),
            _LINE_KEYS,
            ["month_opening", "balance"],
            month,
        )
        .selectExpr(
            "on_date",
            *_LINE_KEYS,
            f"IF(on_date = {date_literal(month.first)}, month_opening, {previous_balance}) AS balance_in_total",
            "coalesce(debet, 0) AS turn_deb_total",
            "coalesce(credit, 0) AS turn_cre_total",
            "balance AS balance_out_total",
        )
        .where(on_days("on_date", month))
    )


def get_top_accounts(books: Books, month: Period, top_n: int = 10) -> DataFrame:
    """Return each line's top accounts by absolute closing balance, with their share of its absolute total."""
    balances = materialize(
        books.sheet(month)
        .where("balance_out_rub != 0")
        .join(report_accounts(books.accounts, month), "account_rk")
        .selectExpr(*_LINE_KEYS, "account_rk", "balance_out_rub")
    )
    line_totals = balances.groupBy(*_LINE_KEYS).agg(
        *exprs("sum(abs(balance_out_rub)) AS line_total")
    )
    # Spark also applies the row_number limit before the shuffle, so each task shuffles only a few rows per line.
    rank_window = f"OVER (PARTITION BY {', '.join(_LINE_KEYS)} ORDER BY abs(balance_out_rub) DESC, account_rk)"
    return (
        balances.selectExpr("*", f"row_number() {rank_window} AS place")
        .where(f"place <= {top_n}")
        .join(filter_by_chart(line_totals, books.chart), _LINE_KEYS)
        .selectExpr(
            *_LINE_KEYS,
            "place",
            "account_rk",
            "balance_out_rub",
            "CAST(abs(balance_out_rub) AS double) / CAST(line_total AS double) AS share",
        )
    )
