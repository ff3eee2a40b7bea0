"""Monetary-unit sampling: select postings at fixed intervals of each month's cumulative rouble amount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import month_start
from ledgerspark.functions.money import native_total, rub_total, to_rub
from ledgerspark.marts.books import Books
from ledgerspark.marts.rates import with_day_rate
from ledgerspark.operators.running import running_totals
from ledgerspark.operators.skew import join_lookup
from ledgerspark.staging import materialize

# A cell aggregates the debits for one account on one day.
_CELL_KEYS = ["oper_date", "debet_account_rk"]

# Positions are rouble amounts scaled by twice the number of draws, so computing sample points needs no division.
_POSITION_TYPE = "decimal(36,10)"


def monetary_unit_sample(books: Books, draws: int = 200) -> DataFrame:
    """Sample the postings at the midpoints of ``draws`` equal intervals of each month's positive rouble debits.

    Amounts accumulate in order of date, debit account, credit account and amount. To avoid a global sort,
    each sample point is resolved to a day, then to an account, and finally to a posting.
    """
    if not 0 < draws < 5000:
        raise ValueError("Positions stay exact only for 1 to 4999 draws")
    cells = materialize(_aggregate_cells(books))
    daily_totals = cells.groupBy("from_date", "oper_date").agg(
        *exprs(f"{rub_total('debet_rub')} AS debet_rub")
    )
    points = (
        daily_totals.groupBy("from_date")
        .agg(*exprs(f"{rub_total('debet_rub')} AS month_rub"))
        .selectExpr("*", f"explode(sequence(1, {draws})) AS draw_no")
        .selectExpr(
            "from_date",
            "draw_no",
            "CAST(2 * draw_no - 1 AS decimal(4,0)) * month_rub AS mark",
        )
    )
    points = _locate_sample_points(
        points, daily_totals, ["from_date"], ["oper_date"], draws
    )
    points = materialize(
        _locate_sample_points(points, cells, ["oper_date"], ["debet_account_rk"], draws)
    )
    candidates = (
        join_lookup(
            books.postings,
            points.select(*_CELL_KEYS, "from_date", "rate").distinct(),
            _CELL_KEYS,
            "inner",
        )
        .selectExpr(
            "from_date",
            *_CELL_KEYS,
            "credit_account_rk",
            "debet_amount",
            f"{to_rub('debet_amount')} AS debet_rub",
        )
        .where("debet_rub > 0")
    )
    sampled = _locate_sample_points(
        points,
        candidates,
        _CELL_KEYS,
        ["credit_account_rk", "debet_amount"],
        draws,
        sized_like=books.postings,
    )
    return sampled.select("from_date", "draw_no", *candidates.columns[1:])


def _aggregate_cells(books: Books) -> DataFrame:
    """Return the exchange rate and total ``debet_rub`` per account and day, counting only positive rouble debits."""
    totals = books.postings.groupBy(
        *exprs(
            "oper_date AS on_date",
            "debet_account_rk AS account_rk",
            "debet_amount > 0 AS is_positive",
        )
    ).agg(*exprs(f"{native_total('debet_amount')} AS debet_amount"))
    return (
        with_day_rate(totals, books.snapshots, books.rates, books.posting_days)
        .selectExpr(
            f"{month_start('on_date')} AS from_date",
            "on_date AS oper_date",
            "account_rk AS debet_account_rk",
            "rate",
            f"{to_rub('debet_amount')} AS debet_rub",
        )
        .where("debet_rub > 0")
    )


def _locate_sample_points(
    points: DataFrame,
    segments: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    draws: int,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join each sample point to the segment containing it, returning ``mark`` as an offset into that segment."""
    scaled_segments = segments.selectExpr(
        "*", f"CAST({2 * draws} * debet_rub AS {_POSITION_TYPE}) AS extent"
    )
    # Safe to broadcast: there are only ``draws`` sample points per month, regardless of the number of postings.
    broadcast_points = F.broadcast(points.select(*partition_cols, "draw_no", "mark"))
    return (
        running_totals(
            scaled_segments,
            partition_cols,
            order_cols,
            {"ends_at": "extent"},
            sized_like,
        )
        .selectExpr("*", f"CAST(ends_at - extent AS {_POSITION_TYPE}) AS starts_at")
        .join(broadcast_points, list(partition_cols))
        .where("mark <= ends_at AND mark > starts_at")
        .selectExpr(
            *segments.columns,
            "draw_no",
            f"CAST(mark - starts_at AS {_POSITION_TYPE}) AS mark",
        )
    )
