"""Account centrality in the money flow graph, using PageRank weighted by rouble amount."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.money import rub_total
from ledgerspark.marts.books import Books
from ledgerspark.operators.skew import (
    LookupJoin,
    fits_broadcast,
    join_lookup,
    get_shuffle_partitions,
)
from ledgerspark.runtime import cached
from ledgerspark.staging import materialize

_ITERATIONS_PER_CHECKPOINT = 5


def money_flows(books: Books) -> DataFrame:
    """Sum positive debits in roubles per ``source`` and ``target``. The weight is null for self-loops or no flow."""
    outflow_expr = "IF(debet_amount > 0 AND debet_account_rk != credit_account_rk, debet_rub, NULL)"
    return (
        books.priced_debits()
        .groupBy(*exprs("debet_account_rk AS source", "credit_account_rk AS target"))
        .agg(*exprs(f"{rub_total(outflow_expr)} AS roubles"))
        .selectExpr(
            "source",
            "target",
            "IF(roubles > 0, CAST(roubles AS double), NULL) AS weight",
        )
    )


def page_rank(
    flows: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank ``score`` over a fixed number of iterations. Scores sum to 1.

    Each iteration is one join and aggregation over the cached edges; only the scores are shuffled or broadcast.
    """
    flows = materialize(flows)
    accounts = materialize(
        flows.selectExpr(
            "stack(2, source, weight, target, CAST(NULL AS double)) AS (account_rk, weight)"
        )
        .groupBy("account_rk")
        .agg(*exprs("sum(weight) AS outflow"))
    )
    edges = _transitions(flows, accounts)
    join_plan = LookupJoin.plan(edges, ["source"], fits_broadcast(accounts))
    if not join_plan.broadcast:
        edges = join_plan.salted(edges).repartition(
            get_shuffle_partitions(edges), *join_plan.join_keys
        )
        edges = edges.sortWithinPartitions(*join_plan.join_keys)

    (score_expr,) = exprs(
        f"sum({1 - damping}D * restart + {damping}D * share * coalesce(score, 0)) AS score"
    )
    with cached(edges):
        scores = edges.groupBy("node").agg(*exprs("sum(restart) AS score"))
        for iteration in range(1, iterations + 1):
            contributions = join_plan.join(edges, scores.toDF("source", "score"))
            scores = contributions.groupBy(
                "node" if iteration < iterations else "target"
            ).agg(score_expr)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores.toDF("account_rk", "score")


def _transitions(flows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute transition probabilities (``share``) from each ``source`` node to each ``target`` and its ``node``.

    Dangling nodes (accounts without outflow) distribute their score uniformly, so they can be lumped into one node
    (Ipsen and Selee, 2007), identified by their smallest key. That node has one edge to every account, and these
    edges also carry the ``restart`` probability.
    """
    num_accounts, dangling_rk = accounts.agg(
        *exprs("count(1)", "min(IF(outflow IS NULL, account_rk, NULL))")
    ).first()
    dangling_node = "CAST(NULL AS bigint)" if dangling_rk is None else f"{dangling_rk}L"
    uniform_share = f"1D / {max(num_accounts, 1)}"
    sources = accounts.selectExpr("account_rk AS source", "outflow")
    targets = accounts.selectExpr(
        "account_rk AS target",
        f"IF(outflow IS NULL, {dangling_node}, account_rk) AS node",
    )
    weighted_edges = join_lookup(
        flows.where("weight IS NOT NULL"), sources, ["source"], "inner"
    )
    return (
        LookupJoin.plan(flows, ["target"], fits_broadcast(targets))
        .join(weighted_edges, targets, "inner")
        .selectExpr(
            "source", "target", "node", "weight / outflow AS share", "0D AS restart"
        )
        .union(
            targets.selectExpr(
                dangling_node, "target", "node", uniform_share, uniform_share
            )
        )
    )
