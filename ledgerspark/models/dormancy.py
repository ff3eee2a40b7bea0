"""Predict which accounts active this month will have no postings next month."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import date_literal, month_start
from ledgerspark.marts.books import Books
from ledgerspark.marts.turnover import posting_legs
from ledgerspark.models.training import cache_with_deterministic_layout
from ledgerspark.periods import Period
from ledgerspark.staging import materialize

_INPUT_COLUMNS = ("legs", "active_days", "idle_days", "is_closed")

# The fourth feature is the expected number of active days in the trailing idle period, at the account's prior rate.
_FEATURES = (
    "log(legs)",
    "log(active_days)",
    "log1p(idle_days)",
    "log1p(idle_days * active_days / (31D - idle_days))",
    "CAST(is_closed AS double)",
)


def compute_monthly_activity(books: Books, last_month: Period) -> DataFrame:
    """Compute month-end features and the dormancy label per account and active month, up to ``last_month``."""
    last_month_start = date_literal(last_month.first)
    next_active_month = (
        "lead(from_date) OVER (PARTITION BY account_rk ORDER BY from_date)"
    )
    activity = (
        posting_legs(
            books.postings.where(f"oper_date < add_months({last_month_start}, 2)")
        )
        .groupBy("account_rk", *exprs(f"{month_start('on_date')} AS from_date"))
        .agg(
            *exprs(
                "count(1) AS legs",
                "bit_count(bit_or(shiftleft(1L, day(on_date)))) AS active_days",
                "datediff(last_day(max(on_date)), max(on_date)) AS idle_days",
            )
        )
        .selectExpr(
            "*", f"NOT {next_active_month} <=> add_months(from_date, 1) AS went_quiet"
        )
        .where(f"from_date <= {last_month_start}")
    )
    versions = books.accounts.rows.selectExpr(
        "account_rk AS version_rk", "data_actual_date", "data_actual_end_date"
    )
    (join_condition,) = exprs(
        "account_rk = version_rk AND data_actual_date <= last_day(from_date)"
    )
    return (
        activity.join(versions, join_condition, "left")
        .groupBy(*activity.columns)
        .agg(
            *exprs(
                "(max(data_actual_end_date) < last_day(from_date)) IS TRUE AS is_closed"
            )
        )
    )


def predict_dormancy(books: Books, month: Period) -> DataFrame:
    """Return the dormancy ``probability`` and actual outcome for each account active in ``month``.

    A logistic regression is trained on earlier months, whose labels are all known by the end of ``month``.
    """
    activity = materialize(compute_monthly_activity(books, month))
    start = date_literal(month.first)
    probability_expr = _fit(activity.where(f"from_date < {start}"))
    return activity.where(f"from_date = {start}").selectExpr(
        "account_rk", "legs", "went_quiet", f"{probability_expr} AS probability"
    )


def _fit(history: DataFrame) -> str:
    """Fit the model and return its predicted probability as a SQL expression over the input columns."""
    row_count, dormant_count = history.agg(
        *exprs("count(1)", "count_if(went_quiet)")
    ).first()
    if dormant_count in (0, row_count):
        # Training needs both classes; fall back to Laplace's rule of succession per account.
        return "1D / (legs + 2)"
    keys = [*_INPUT_COLUMNS, "went_quiet"]
    with cache_with_deterministic_layout(
        history.groupBy(*keys).agg(*exprs("count(1) AS cases")), keys, row_count
    ) as examples:
        training_df = examples.select(
            *exprs("CAST(went_quiet AS double) AS label", "cases"),
            array_to_vector(*exprs(f"array({', '.join(_FEATURES)})")).alias("features"),
        )
        model = LogisticRegression(
            weightCol="cases", regParam=0.01, maxIter=30, tol=1e-4
        ).fit(training_df)
    terms = (
        f"{weight:.6f}D * {feature}"
        for weight, feature in zip(model.coefficients.toArray(), _FEATURES)
    )
    return f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))"
