"""Detect same-day transfer cycles between three accounts."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.operators.skew import LookupJoin, fits_broadcast, get_hot_key_threshold
from ledgerspark.staging import materialize

# Accounts with at most this many daily postings produce too few payer-payee pairs to be worth ranking by degree.
_HUB_DEGREE = 32


def circular_flows(postings: DataFrame) -> DataFrame:
    """Find all directed three-account cycles per day, each rotated to start at its smallest key.

    Each cycle is enumerated only from its lowest-ranked account (Suri and Vassilvitskii, 2011). Hubs are ranked by
    daily posting count, above all other accounts, which are ranked by key and need no lookup. On a day with m
    postings, a hub has at most sqrt(2m) higher-ranked neighbours, and its other payers and payees are never paired.
    """
    # Null dates cannot form a cycle. Filtering them before the joins lets all three steps reuse one edge shuffle.
    transfers = postings.where(
        "debet_amount > 0 AND debet_account_rk != credit_account_rk AND oper_date IS NOT NULL"
    ).selectExpr("oper_date", "debet_account_rk AS payer", "credit_account_rk AS payee")
    edge_keys = ("oper_date", "payer", "payee")
    edges = transfers.groupBy(*edge_keys).agg(*exprs("count(1) AS postings"))
    hubs = materialize(
        transfers.selectExpr("oper_date", "stack(2, payer, payee) AS account_rk")
        .groupBy("oper_date", "account_rk")
        .agg(*exprs("count(1) AS degree"))
        .where(f"degree > {_HUB_DEGREE}")
    )
    ranked = edges
    broadcast_hubs = fits_broadcast(hubs)
    for endpoint in ("payer", "payee"):
        degrees = hubs.selectExpr(
            "oper_date", f"account_rk AS {endpoint}", f"degree AS {endpoint}_degree"
        )
        ranked = LookupJoin.plan(
            transfers, ["oper_date", endpoint], broadcast_hubs
        ).join(ranked, degrees)
    ranked = ranked.selectExpr(
        *edges.columns,
        "coalesce(payer_degree, 1) AS payer_degree",
        "coalesce(payee_degree, 1) AS payee_degree",
    )

    payer_ranks_lower = "(payer_degree, payer) < (payee_degree, payee)"
    out_edges = ranked.where(payer_ranks_lower).selectExpr(
        "oper_date",
        "payer AS pivot_rk",
        "payee AS payer",
        "payee_degree AS payer_degree",
        "postings AS paid",
    )
    in_edges = ranked.where(f"NOT {payer_ranks_lower}").selectExpr(
        "oper_date",
        "payee AS pivot_rk",
        "payer AS payee",
        "payer_degree AS payee_degree",
        "postings AS received",
    )
    # Each row is a two-edge path whose payer and payee identify the edge that would close the cycle.
    wedges = out_edges.join(in_edges, ["oper_date", "pivot_rk"])
    # The smaller endpoint degree bounds the cycles an edge can close, so salt counts need no sampling.
    # Salting costs an extra shuffle of the edges and is only needed for edges between two hot accounts.
    hot_threshold = get_hot_key_threshold(edges)
    if (
        hubs.where(f"degree > {hot_threshold}")
        .groupBy("oper_date")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        cycles = LookupJoin(edge_keys).join(wedges, edges, "inner")
    else:
        salt_count_expr = f"ceil(least(payer_degree, payee_degree) / {hot_threshold})"
        cycles = LookupJoin(edge_keys, salts=salt_count_expr).join(
            wedges, ranked, "inner"
        )
    return cycles.selectExpr(
        "*",
        """least(
            array(pivot_rk, payer, payee), array(payer, payee, pivot_rk), array(payee, pivot_rk, payer)
        ) AS ring""",
    ).selectExpr(
        "oper_date",
        "ring[0] AS first_rk",
        "ring[1] AS second_rk",
        "ring[2] AS third_rk",
        "paid + postings + received AS postings",
        "least(paid, postings, received) AS full_turns",
    )
