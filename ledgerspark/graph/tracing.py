"""Trace funds forward in time from a set of source accounts (temporal reachability)."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import date_literal, on_days
from ledgerspark.operators.skew import LookupJoin, fits_broadcast
from ledgerspark.periods import Period
from ledgerspark.staging import materialize, materialize_and_count


def trace_funds(postings: DataFrame, sources: DataFrame, period: Period) -> DataFrame:
    """Find accounts reachable from ``sources`` through transfers on strictly increasing dates.

    ``first_reached`` is the earliest arrival date and ``min_steps`` is the shortest path length. Each iteration
    expands one hop from only the accounts whose arrival date just improved. Dates strictly increase along a
    path, so the number of iterations is bounded by the number of days in the period.
    """
    transfers = materialize(
        postings.where(f"{on_days('oper_date', period)} AND debet_amount > 0")
        .selectExpr(
            "debet_account_rk AS account_rk",
            "credit_account_rk AS payee_rk",
            "oper_date",
        )
        .distinct()
    )
    reached, frontier_size = materialize_and_count(
        sources.selectExpr(
            "account_rk",
            f"{date_literal(period.eve)} AS first_reached",
            "0 AS min_steps",
            "true AS improved",
        )
    )
    for step in range(1, len(period) + 1):
        if not frontier_size:
            break
        frontier = reached.where("improved").select("account_rk", "first_reached")
        outgoing_transfers = LookupJoin.plan(
            transfers, ["account_rk"], fits_broadcast(frontier)
        ).join(transfers, frontier, "left_semi", where="oper_date > first_reached")
        reached, frontier_size = materialize_and_count(
            reached.selectExpr(
                "account_rk",
                "first_reached",
                "min_steps",
                "first_reached AS reached_before",
            )
            .union(
                outgoing_transfers.selectExpr(
                    "payee_rk", "oper_date", str(step), "NULL"
                )
            )
            .groupBy("account_rk")
            .agg(
                *exprs(
                    "min(first_reached) AS first_reached",
                    "min(min_steps) AS min_steps",
                    "NOT min(first_reached) <=> min(reached_before) AS improved",
                )
            ),
            "improved",
        )
    return reached.where("min_steps > 0").drop("improved")
