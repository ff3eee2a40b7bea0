import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from ledgerspark.graph import queries
from ledgerspark.graph.groups import connected_components
from ledgerspark.operators.skew import BROADCAST_ROWS, HOT_KEY_ROWS
from ledgerspark.plain_sql import load_sql
from ledgerspark.runtime import session_settings
from tests.small_bank import ACCOUNTS
from tests.support import query_duckdb, assert_matches_sql, day, collect_sorted_rows


def reference_pagerank(folder):
    columns = "debet_account_rk, credit_account_rk, debet_amount, debet_amount_rub"
    _, postings = query_duckdb(
        folder, f"SELECT {columns} FROM ({load_sql('priced_postings')})"
    )
    accounts = sorted({key for posting in postings for key in posting[:2]})
    weights = np.zeros((len(accounts), len(accounts)))
    for payer, payee, amount, amount_rub in postings:
        if payer != payee and amount and amount > 0:
            weights[accounts.index(payer), accounts.index(payee)] += float(amount_rub)
    weights[weights < 1e-11] = 0
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(accounts), 1 / len(accounts))
    for _ in range(20):
        scores = 0.15 / len(accounts) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    return dict(zip(accounts, scores))


def test_flow_rank_matches_power_iteration_when_hubs_are_salted(at_scale, awkward):
    assert dict(
        collect_sorted_rows(queries.account_flow_rank(at_scale, awkward))
    ) == pytest.approx(reference_pagerank(awkward), 1e-10)


@pytest.mark.parametrize(
    "flows",
    [
        [(1, 2, 5), (2, 1, 1), (2, 3, 2), (3, 1, 1)],
        [(1, 2, 5), (1, 3, 1), (4, 4, 1), (5, 1, None)],
        [(1, 2, 0)],
        [],
    ],
    ids=["no dead end", "several dead ends", "only dead ends", "no postings"],
)
def test_flow_rank_with_and_without_dangling_nodes(spark, ledger, flows):
    folder = ledger(
        ft_posting_f=[
            ("2018-01-09", payee, payer, 1, amount) for payer, payee, amount in flows
        ]
    )
    expected = reference_pagerank(folder) if flows else {}
    assert dict(
        collect_sorted_rows(queries.account_flow_rank(spark, folder))
    ) == pytest.approx(expected, 1e-10)


def test_connected_components_merges_long_paths_across_partitions(at_scale):
    nodes = random.Random(3).sample(range(-(10**15), 10**15), 240)
    paths = [nodes[:200], nodes[200:238], nodes[238:]]
    edges = [edge for path in paths for edge in pairwise(path)]
    edges_df = at_scale.createDataFrame(
        pa.table(list(zip(*edges)), names=["a", "b"])
    ).repartition(6)
    labels = dict(collect_sorted_rows(connected_components(edges_df)))
    assert [len({labels[node] for node in path}) for path in paths] == [1, 1, 1]
    assert len(set(labels.values())) == 3


def test_trace_funds_earliest_path_can_differ_from_shortest_path(spark, ledger):
    transfers = [(1, 99, 1), (2, 1, 2), (2, 2, 4), (3, 2, 3), (20, 99, 2), (5, 3, 98)]
    folder = ledger(
        md_account_d=ACCOUNTS,
        ft_posting_f=[
            (f"2018-01-{day_of_month:02}", payee, payer, 1, 1)
            for day_of_month, payer, payee in transfers
        ],
    )
    assert collect_sorted_rows(queries.trace_funds(spark, folder)) == [
        (1, day("2018-01-01"), 1),
        (2, day("2018-01-02"), 1),
        (3, day("2018-01-03"), 3),
    ]


def test_circular_flows_avoids_join_explosion_on_a_hub(spark, ledger):
    neighbours = range(1, 30_001)
    transfers = [
        *((0, key) for key in neighbours),
        *((key, 0) for key in neighbours),
        (5, 6),
        (5, 6),
        (6, 5),
    ]
    folder = ledger(
        ft_posting_f=[("2018-01-09", payee, payer, 1, 1) for payer, payee in transfers]
    )
    assert collect_sorted_rows(
        queries.circular_flows(spark, folder).drop("oper_date")
    ) == [(0, 5, 6, 4, 1), (0, 6, 5, 3, 1)]


def test_non_hub_accounts_above_the_broadcast_limit_add_no_shuffle(
    spark, ledger, capsys
):
    transfers = [
        (3 * cycle + n, 3 * cycle + (n + 1) % 3)
        for cycle in range(200)
        for n in range(3)
    ]
    folder = ledger(
        ft_posting_f=[
            ("2018-01-09", payee, payer, 1, 1)
            for payer, payee in transfers + [(0, 1)] * 50
        ]
    )
    with session_settings(
        spark, {BROADCAST_ROWS: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        cycles = queries.circular_flows(spark, folder)
        assert len(cycles.collect()) == 200
    cycles.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert [
        plan.count(step) for step in ("SortMergeJoin", "partial_count", "_salt")
    ] == [2, 1, 0]


@pytest.mark.parametrize(
    ("settings", "salted"),
    [
        ({}, False),
        ({HOT_KEY_ROWS: "20"}, True),
        ({BROADCAST_ROWS: "0", HOT_KEY_ROWS: "20"}, True),
    ],
    ids=["few hubs", "hot hubs", "too many hubs to broadcast"],
)
def test_circular_flows_matches_sql_with_hubs_duplicates_and_nulls(
    spark, ledger, capsys, settings, salted
):
    choice = random.Random(5).choice
    accounts = [*range(-30, 30), None, *[-7, 0, 11] * 8]
    days = ["2018-01-09", "2018-01-10", None]
    amounts = [1, 1, 1, 1, 0, -1, None]
    postings = [
        (choice(days), choice(accounts), choice(accounts), 1, choice(amounts))
        for _ in range(3000)
    ]
    folder = ledger(ft_posting_f=postings + postings[:300])
    with session_settings(spark, settings):
        cycles = queries.circular_flows(spark, folder)
        assert_matches_sql(cycles, folder, load_sql("circular_flows"))
    cycles.explain()
    assert (
        "_salt_oper_date_payer_payee" in capsys.readouterr().out
    ) == salted and not cycles.isEmpty()


def test_circular_flows_is_empty_without_postings(spark, ledger):
    assert queries.circular_flows(spark, ledger()).isEmpty()
