"""Reports on balances over time, computed without exploding accounts into daily rows."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import date_literal, month_start, on_days
from ledgerspark.functions.money import native, native_total, rub, rub_total, to_rub
from ledgerspark.marts.balances import apply_net_debit
from ledgerspark.marts.books import Books
from ledgerspark.marts.rates import with_rate
from ledgerspark.marts.turnover import native_turnover
from ledgerspark.operators.days import compute_daily_running_totals
from ledgerspark.periods import Period

# Inclusive upper bound of each age band, in days; a band starts where the previous one ends.
AGE_BANDS = {"age_0_7": 7, "age_8_30": 30, "age_31_89": 89}


def compute_average_balances(books: Books, period: Period) -> DataFrame:
    """Compute the average, min and max daily balance per account and month, weighting spans by day count."""
    month_starts = f"sequence({month_start('first_day')}, last_day, INTERVAL 1 MONTH)"
    # Encode the day as an offset below half a kopeck, so one min or max gives both the balance and its first date.
    encoded_day = "CAST(day(since) AS decimal(2,0)) * 0.0001"

    def decode_date(column: str) -> str:
        return (
            f"from_date - 1 + CAST(abs({column} - round({column}, 2)) * 10000 AS int)"
        )

    def average_expr(total_column: str, dtype: str) -> str:
        # These casts give the quotient a scale of 13, which is enough to avoid double rounding.
        return f"CAST(round(CAST({total_column} AS decimal(34,10)) / CAST(days AS decimal(2,0)), 2) AS {dtype})"

    return (
        books.balance_spans(period)
        .selectExpr("*", f"explode({month_starts}) AS from_date")
        .selectExpr("*", "greatest(first_day, from_date) AS since")
        .selectExpr(
            "*",
            "CAST(datediff(least(last_day, last_day(from_date)), since) + 1 AS tinyint) AS days",
        )
        .groupBy("account_rk", "from_date")
        .agg(
            *exprs(
                "sum(days) AS days",
                "sum(balance_out * days) AS total",
                "sum(balance_out_rub * days) AS total_rub",
                f"min(balance_out + {encoded_day}) AS lowest",
                f"max(balance_out - {encoded_day}) AS highest",
            )
        )
        .selectExpr(
            "account_rk",
            "from_date",
            f"{average_expr('total', 'decimal(20,2)')} AS average_balance",
            f"{average_expr('total_rub', 'decimal(24,2)')} AS average_balance_rub",
            f"{native('round(lowest, 2)')} AS min_balance",
            f"{decode_date('lowest')} AS min_date",
            f"{native('round(highest, 2)')} AS max_balance",
            f"{decode_date('highest')} AS max_date",
        )
    )


def find_negative_balance_periods(books: Books, period: Period) -> DataFrame:
    """Return one row per contiguous period in which an account's native-currency balance was negative."""
    running_window = (
        "OVER (PARTITION BY account_rk ORDER BY first_day ROWS UNBOUNDED PRECEDING)"
    )
    return (
        books.balance_spans(period)
        .selectExpr("*", f"sum(IF(balance_out < 0, 0, 1)) {running_window} AS spell")
        .where("balance_out < 0")
        .groupBy("account_rk", "spell")
        .agg(
            *exprs(
                "min(first_day) AS first_date",
                "max(last_day) AS last_date",
                "datediff(max(last_day), min(first_day)) + 1 AS day_count",
                "min(balance_out) AS lowest_balance",
                "min(struct(balance_out, first_day)).first_day AS lowest_date",
                f"max(last_day) = {date_literal(period.last)} AS still_negative",
            )
        )
        .drop("spell")
    )


def compute_balance_ageing(books: Books, period: Period) -> DataFrame:
    """Split each positive closing balance into age bands on a first-in, first-out (FIFO) basis."""
    age = f"datediff({date_literal(period.last)}, on_date)"
    turnover_by_age = (
        native_turnover(books.postings.where(on_days("oper_date", period)))
        .groupBy("account_rk")
        .agg(
            *exprs(
                "sum(debet_amount - credit_amount) AS net_debit",
                *(
                    f"{native_total(f'IF({age} <= {max_age}, greatest({leg}_amount, 0), 0)')} AS {leg}_{max_age}"
                    for max_age in AGE_BANDS.values()
                    for leg in ("debet", "credit")
                ),
            )
        )
    )
    # Cumulative balance up to each band's maximum age; band amounts are the differences between adjacent values.
    cumulative_amounts = [
        "0",
        *(
            f"least(balance_out, coalesce(IF(sign > 0, debet_{n}, credit_{n}), 0))"
            for n in AGE_BANDS.values()
        ),
        "balance_out",
    ]
    band_exprs = (
        f"{native(f'{upper} - {lower}')} AS {band}"
        for band, lower, upper in zip(
            [*AGE_BANDS, "age_older"], cumulative_amounts, cumulative_amounts[1:]
        )
    )
    return (
        books.opened_accounts(period)
        .join(turnover_by_age, "account_rk", "left")
        .selectExpr("*", f"{apply_net_debit('opening', 'net_debit')} AS balance_out")
        .where("balance_out > 0")
        .selectExpr("account_rk", "balance_out", *band_exprs)
    )


def revalue_balances(books: Books, period: Period) -> DataFrame:
    """Compare month-end balances at the closing rate with historical rouble values, dropping rows with no rate."""
    return (
        books.sheet(period)
        .selectExpr("*", "last_day(from_date) AS on_date")
        .transform(with_rate, books.rates, [month.last for month in period.months()])
        .where("rate IS NOT NULL")
        .selectExpr(
            "on_date",
            "account_rk",
            "currency_rk",
            "balance_out",
            "balance_out_rub",
            "rate AS closing_rate",
            f"{to_rub('balance_out')} AS revalued_rub",
        )
        .selectExpr("*", f"{rub('revalued_rub - balance_out_rub')} AS revaluation")
    )


def compute_currency_position(books: Books, period: Period) -> DataFrame:
    """Compute assets minus liabilities per currency and day, using running totals of daily movements."""
    daily_changes = (
        books.movements(period)
        .where("sign IS NOT NULL")
        .groupBy("currency_rk", "on_date")
        .agg(
            *exprs(
                "count_if(is_opening) AS accounts",
                f"{native_total('IF(sign > 0, change, 0)')} AS assets",
                f"{native_total('IF(sign < 0, change, 0)')} AS liabilities",
                f"{rub_total('IF(sign > 0, change_rub, -change_rub)')} AS net_position_rub",
            )
        )
    )
    measure_columns = ["accounts", "assets", "liabilities", "net_position_rub"]
    return (
        compute_daily_running_totals(
            daily_changes, ["currency_rk"], measure_columns, period
        )
        .where(on_days("on_date", period))
        .join(
            books.currencies.by_day(period, "code_iso_char"),
            ["currency_rk", "on_date"],
            "left",
        )
        .selectExpr(
            "on_date",
            "currency_rk",
            "code_iso_char",
            "accounts",
            "assets",
            "liabilities",
            f"{native('assets - liabilities')} AS net_position",
            "net_position_rub",
        )
    )
