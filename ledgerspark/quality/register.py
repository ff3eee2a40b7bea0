"""Data quality checks for the account register."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs, matching_labels
from ledgerspark.functions.accounts import is_rouble, side_sign
from ledgerspark.functions.dates import date_literal, day_array
from ledgerspark.functions.fields import matches
from ledgerspark.marts.books import Books
from ledgerspark.marts.turnover import posting_legs
from ledgerspark.operators.skew import join_lookup
from ledgerspark.operators.versions import VersionedDimension
from ledgerspark.periods import Period

# An account has at most one version per start date, so window partition size is bounded by the number of days.
_VERSION_WINDOW = "PARTITION BY account_rk ORDER BY data_actual_date"
_MAX_PRIOR_END_DATE = f"max(data_actual_end_date) OVER ({_VERSION_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_ATTRIBUTES = ("account_number", "char_type", "currency_rk", "currency_code")


def _lag_expr(column: str) -> str:
    return f"lag({column}) OVER ({_VERSION_WINDOW})"


def count_valid_accounts_by_day(
    accounts: VersionedDimension, period: Period
) -> DataFrame:
    """Count the valid versions and distinct accounts per day, and flag days with at least one valid account.

    Versions are never exploded into daily rows. Each contributes +1 on its start date and -1 the day after
    its end date. For the distinct account count, it is first clipped to the days no earlier version covers.
    """
    start_date = date_literal(period.first)
    end_date = date_literal(period.last)
    count_deltas = (
        accounts.valid_within(period)
        .rows.selectExpr(
            f"greatest(data_actual_date, {start_date}) AS opens",
            f"least(data_actual_end_date, {end_date}) + 1 AS closes",
            f"greatest(data_actual_date, {start_date}, {_MAX_PRIOR_END_DATE} + 1) AS adds_from",
        )
        .selectExpr("""stack(3,
                opens, 1, 0,
                least(adds_from, closes), 0, 1,
                closes, -1, -1
            ) AS (day, versions, accounts)""")
        .where(f"day <= {end_date}")
        .groupBy("day")
        .agg(*exprs("sum(versions) AS versions", "sum(accounts) AS accounts"))
    )
    calendar = accounts.rows.sparkSession.sql(
        f"SELECT explode({day_array(period)}), 0L, 0L"
    )
    return (
        count_deltas.selectExpr(
            f"explode(sequence(day, {end_date})) AS on_date", "versions", "accounts"
        )
        .union(calendar)
        .groupBy("on_date")
        .agg(
            *exprs("sum(versions) AS valid_versions", "sum(accounts) AS valid_accounts")
        )
        .selectExpr("*", "valid_accounts > 0 AS allowed")
    )


def find_version_conflicts(accounts: VersionedDimension) -> DataFrame:
    """Return one row per version and issue: inverted date range, overlap, gap or changed immutable attribute."""
    issue_conditions = {
        "backwards": "data_actual_end_date < data_actual_date",
        "overlap": f"data_actual_date <= {_MAX_PRIOR_END_DATE}",
        "gap": f"datediff(data_actual_date, {_MAX_PRIOR_END_DATE}) > 1",
        "side": f"char_type != {_lag_expr('char_type')}",
        "currency": f"currency_rk != {_lag_expr('currency_rk')}",
        "ledger_account": f"ledger_account != {_lag_expr('ledger_account')}",
    }
    flagged_versions = accounts.rows.selectExpr(
        "*",
        f"{matching_labels(issue_conditions)} AS issues",
        f"{_lag_expr('data_actual_date')} AS previous_start",
    )
    return flagged_versions.selectExpr(
        "account_rk", "data_actual_date", "explode(issues) AS issue", "previous_start"
    )


def compact_versions(accounts: VersionedDimension) -> DataFrame:
    """Merge contiguous versions with identical attributes into a single version."""
    merge_condition = " AND ".join(
        [
            f"datediff(data_actual_date, {_lag_expr('data_actual_end_date')}) = 1",
            "data_actual_end_date >= data_actual_date",
            *(f"{column} = {_lag_expr(column)}" for column in _ATTRIBUTES),
        ]
    )
    return (
        accounts.rows.selectExpr(
            "*", f"IF({merge_condition}, NULL, data_actual_date) AS starts_run"
        )
        .selectExpr(
            "*",
            f"max(starts_run) OVER ({_VERSION_WINDOW} ROWS UNBOUNDED PRECEDING) AS run_start",
        )
        .groupBy("account_rk", "run_start", *_ATTRIBUTES)
        .agg(
            *exprs(
                "max(data_actual_end_date) AS data_actual_end_date",
                "count(1) AS versions_merged",
            )
        )
        .selectExpr(
            "run_start AS data_actual_date",
            "data_actual_end_date",
            "account_rk",
            *_ATTRIBUTES,
            "versions_merged",
        )
    )


def find_chart_rule_violations(
    accounts: VersionedDimension, chart: VersionedDimension
) -> DataFrame:
    """Validate each account's latest version against the chart of accounts, returning one row per violation."""
    violation_conditions = {
        "bad_number": f"NOT {matches('account_number', '[0-9]{20}')}",
        "not_in_chart": "is_in_chart IS NULL",
        "unknown_side": f"{side_sign()} IS NULL",
        "wrong_side": f"{side_sign()} != {side_sign('characteristic')}",
        "foreign_in_rub_only": f"is_rub_only = 1 AND NOT {is_rouble()}",
    }
    chart_entries = chart.latest("characteristic", "is_rub_only").selectExpr(
        "*", "true AS is_in_chart"
    )
    return (
        accounts.latest(
            "account_number", "ledger_account", "char_type", "currency_code"
        )
        .transform(join_lookup, chart_entries, ["ledger_account"])
        .selectExpr(
            "account_rk",
            f"explode({matching_labels(violation_conditions)}) AS breach",
            "account_number",
        )
    )


def find_orphan_accounts(books: Books) -> DataFrame:
    """Find referenced accounts that Form 101 omits because the account or its ledger account is unknown."""
    referenced_accounts = (
        posting_legs(books.postings)
        .selectExpr("account_rk", "on_date", "is_debet")
        .union(books.snapshots.selectExpr("account_rk", "on_date", "NULL AS is_debet"))
        .groupBy("account_rk")
        .agg(
            *exprs(
                "count_if(NOT is_debet) AS credit_legs",
                "count_if(is_debet) AS debet_legs",
                "count_if(is_debet IS NULL) AS snapshots",
                "min(on_date) AS first_seen",
                "max(on_date) AS last_seen",
            )
        )
    )
    return (
        referenced_accounts.join(
            books.accounts.latest("ledger_account"), "account_rk", "left"
        )
        .transform(
            join_lookup,
            books.chart.rows.select("ledger_account"),
            ["ledger_account"],
            "left_anti",
        )
        .selectExpr(
            "account_rk",
            "IF(ledger_account IS NULL, 'no_account', 'no_ledger_account') AS reason",
            *referenced_accounts.columns[1:],
        )
    )
