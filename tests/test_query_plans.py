"""Test physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ledgerspark import Books, Period
from ledgerspark.graph import queries as graph
from ledgerspark.ingest import queries as ingest
from ledgerspark.ingest.delivery import ExtractBatch
from ledgerspark.marts import queries as marts
from ledgerspark.marts.balances import daily_balances
from ledgerspark.models import queries as models
from ledgerspark.operators import layout
from ledgerspark.operators.layout import repartition_for_write
from ledgerspark.plans import calculate
from ledgerspark.quality import queries as quality
from ledgerspark.reports import queries as reports
from ledgerspark.schema import BALANCES, TURNOVER
from ledgerspark.sources.extracts import SNAPSHOT_EXTRACT
from tests.small_bank import JANUARY
from tests.support import day, make_df, collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_run(spark, plan_of, monkeypatch):
    """Provide a query runner that returns the plan of each write, count and collect, then the result's plan."""
    plans = []

    def patch_action(cls, action, get_df):
        original_action = getattr(cls, action)

        def record_plan_and_run(self, *args, **kwargs):
            plans.append(plan_of(get_df(self)))
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, record_plan_and_run)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for action in ("count", "collect"):
        patch_action(type(spark.range(0)), action, lambda df: df)

    def run(query, *args):
        result_plan = plan_of(query(*args))
        return "\n\n".join([*plans, result_plan])

    return run


def test_form101_opening_does_not_scan_postings(spark, awkward, plans_run):
    assert "ft_posting_f" not in plans_run(marts.form101_opening, spark, awkward)


def test_scoring_scans_postings_once_for_dates_and_once_for_currency_conversion(
    spark, awkward, plans_run
):
    assert (
        plans_run(models.score_unusual_postings, spark, awkward).count("ft_posting_f")
        == 2
    )


def test_circular_flows_joins_open_paths_only_once(at_scale, awkward, plans_run):
    assert (
        len(
            re.findall(
                r"Left keys.*pivot_rk",
                plans_run(graph.circular_flows, at_scale, awkward),
            )
        )
        == 1
    )


def test_header_detection_does_not_sort_lines(spark, awkward, plans_run):
    assert "min_by(line_text" not in plans_run(ingest.validate_extracts, spark, awkward)


def test_turnover_scans_postings_once_with_predicate_pushdown_and_column_pruning(
    spark, awkward, plan_of
):
    plan = plan_of(Books.open(spark, awkward).turnover(JANUARY))
    (scan,) = [node for node in plan.split("\n\n") if "ft_posting_f" in node]
    assert (
        "GreaterThanOrEqual(oper_date,2018-01-01), LessThanOrEqual(oper_date,2018-01-31)"
        in scan
    )
    assert "received_at" not in scan
    assert "partial_sum" in plan


def test_daily_balances_are_exploded_after_last_shuffle(spark, awkward, plan_of):
    plan = plan_of(daily_balances(Books.open(spark, awkward).balance_spans(JANUARY)))
    assert re.findall(r"Generate|Window|Exchange", plan)[:3] == [
        "Generate",
        "Window",
        "Exchange",
    ]


def test_large_marts_are_written_without_rebalance(bank, plans_run, monkeypatch):
    small, large = bank(), bank()
    calculate.fill_marts(small, JANUARY)
    calculate.seed_balance_mart(large)
    monkeypatch.setattr(layout, "input_bytes", lambda _: 2**40)
    assert "REBALANCE" not in plans_run(
        lambda: calculate.fill_marts(large, JANUARY) or large.read(BALANCES)
    )
    assert all(
        collect_sorted_rows(large.read(mart))
        == collect_sorted_rows(small.read(mart))
        != []
        for mart in (TURNOVER, BALANCES)
    )


def test_write_task_count_scales_with_row_count(spark):
    assert layout.estimate_write_tasks(spark.range(10**6), "count(1)") is None
    assert layout.estimate_write_tasks(spark.range(10**6), "4000 * count(1)") == 1001


def test_mart_size_is_estimated_without_extra_scan(bank, plans_run, monkeypatch):
    warehouse = bank()
    monkeypatch.setattr(layout, "input_bytes", lambda _: 2**40)
    plans = plans_run(
        lambda: calculate.fill_marts(warehouse, JANUARY) or warehouse.read(BALANCES)
    )
    assert (plans.count("ft_posting_f"), plans.count("md_account_d")) == (1, 2)


def test_row_estimate_uses_parquet_footers_unless_task_count_is_too_high(
    spark, tmp_path, monkeypatch
):
    spark.range(40_000, numPartitions=40).write.parquet(str(tmp_path), "append")
    (tmp_path / "empty.parquet").touch()
    stored_df = spark.read.schema("id bigint").parquet(str(tmp_path))
    assert layout.estimate_max_rows(stored_df, growth=2) == pytest.approx(
        80_000, rel=0.05
    )
    assert layout.estimate_max_rows(spark.range(10), growth=2) == "2 * count(1)"
    monkeypatch.setattr(layout, "_ROWS_PER_WRITING_TASK", 1000)
    assert (
        layout.estimate_max_rows(stored_df.where("id < 10"), growth=2) == "2 * count(1)"
    )


def test_seeding_distinguishes_populated_from_truncated_mart_without_scan(
    spark, bank, monkeypatch
):
    warehouse = bank()
    assert calculate.seed_balance_mart(warehouse)
    warehouse.replace(BALANCES, make_df(spark, BALANCES, []))
    assert calculate.seed_balance_mart(warehouse)
    warehouse.replace(BALANCES, make_df(spark, BALANCES, [(None, 1)]))
    monkeypatch.setattr(
        warehouse, "read", lambda table: pytest.fail(f"{table.name} was scanned")
    )
    assert not calculate.seed_balance_mart(warehouse)


def test_month_end_is_scanned_once_for_closing_and_next_opening_balances(
    spark, bank, plan_of
):
    warehouse = bank()
    duplicate_rows = [("2018-01-31", 1, 34, 2, 20)] * 2
    other_rows = [
        ("2017-12-31", 1, 34, 1, 10),
        ("2018-02-10", 1, 34, 9, 90),
        ("2018-02-28", None, None, 3, None),
    ]
    warehouse.fill(BALANCES, make_df(spark, BALANCES, [*duplicate_rows, *other_rows]))
    sheet_df = calculate.read_turnover_sheet(
        warehouse, Period(JANUARY.first, day("2018-02-28"))
    )
    balance_columns = ("balance_in", "balance_in_rub", "balance_out", "balance_out_rub")
    assert collect_sorted_rows(
        sheet_df, "account_rk", "month(from_date)", *balance_columns
    ) == [
        (None, 2, None, None, 3, None),
        (1, 1, 1, 10, 4, 40),
        (1, 2, 4, 40, None, None),
    ]
    assert plan_of(sheet_df).count("Location:") == 1


def test_usable_lines_require_single_scan_of_validated_lines(spark, plan_of):
    # Synthetic files: one valid with a duplicate line, one with a null line, one header-only and one with a null name.
    header = "on_date,account_rk"
    line = "31.12.2017,1"
    files = {
        "a": [header, line, line],
        "b": [header, line, None],
        "c": [header],
        None: [header, line],
    }
    numbered_lines = [
        (n, name, text)
        for name, file_lines in files.items()
        for n, text in enumerate(file_lines)
    ]
    lines_df = spark.createDataFrame(
        numbered_lines, "line_id bigint, file_name string, line_text string"
    )
    batch = ExtractBatch.check(lines_df, SNAPSHOT_EXTRACT)
    assert batch.totals == (2, 1, 2)
    assert collect_sorted_rows(batch.usable, "file_name", "line_id") == [
        ("a", 1),
        ("a", 2),
    ]
    assert collect_sorted_rows(batch.set_aside()) == [(2, "b", None, "shape")]
    assert len(re.findall("ReadSchema.*reason", plan_of(batch.usable))) == 1


def test_turnover_uses_requested_partition_count(spark, awkward):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        Books.open(session, awkward).turnover(JANUARY, tasks=2).rdd.getNumPartitions()
        == 2
    )


def test_compact_shuffle_preserves_decimal_types_and_values(spark):
    values = f"explode(array(NULL, '0', '-1.25', '1.2500000001', '{'9' * 18}.99'))"
    df = (
        spark.range(1)
        .selectExpr("id AS account_rk", f"{values} AS a")
        .selectExpr("*", f"{values} AS b")
    )
    df = df.selectExpr(
        "CAST(a AS decimal(20,2)) AS fee",
        "account_rk",
        "CAST(b AS decimal(32,10)) AS fee_rub",
    )
    shuffled_df = layout.by_account(df, "fee", tasks=3)
    assert shuffled_df.dtypes == df.dtypes and collect_sorted_rows(
        shuffled_df
    ) == collect_sorted_rows(df)


def test_top_accounts_applies_window_group_limit_before_shuffle(
    spark, awkward, plan_of
):
    assert re.search(
        r"WindowGroupLimit\n.*\n.*Partial",
        plan_of(reports.top_accounts_per_ledger(spark, awkward)),
    )


def test_account_history_is_globally_sorted_across_partitions(at_scale, awkward):
    history = (
        reports.account_history(at_scale, awkward)
        .selectExpr("row_no", "spark_partition_id()")
        .collect()
    )
    assert [row_no for row_no, _ in history] == list(range(1, len(history) + 1))
    assert len({partition for _, partition in history}) > 1


@pytest.mark.parametrize(
    "query",
    [
        quality.date_guard,
        quality.rate_calendar,
        quality.load_log_summary,
        quality.double_entry_check,
        reports.account_history,
        reports.account_statement,
        reports.posting_journal,
        reports.daily_trial_balance,
        reports.form101_control,
        reports.match_reversals,
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    at_scale, awkward, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python", plan_of(query(at_scale, awkward))
    )


@pytest.mark.parametrize(
    ("rows", "partitions", "shuffle"),
    [
        (10**3, 31, ["REPARTITION_BY_NUM"]),
        (10**7, 31, ["REBALANCE"]),
        (10**12, None, ["REBALANCE"]),
        (10**7, 1, []),
        (10**12, 31, ["REBALANCE"]),
    ],
)
def test_partitioned_write_avoids_small_files(
    spark, plan_of, rows, partitions, shuffle
):
    df = spark.range(rows).selectExpr("id", "id % 31 AS day")
    assert (
        re.findall(
            "REPARTITION_BY_NUM|REBALANCE",
            plan_of(repartition_for_write(df, "day", partitions)),
        )
        == shuffle
    )


@pytest.mark.parametrize(
    ("query", "splitting"),
    [
        (quality.double_entry_check, "_salt_debet_account_rk"),
        (reports.posting_journal, "_salt_debet_account_rk"),
        (reports.correspondence_matrix, "_salt_debet_account_rk"),
        (reports.account_statement, "_block"),
    ],
)
def test_skewed_account_is_split_only_at_scale(
    spark, at_scale, awkward, plan_of, query, splitting
):
    assert re.search(
        rf"hashpartitioning\(.*{splitting}", plan_of(query(at_scale, awkward))
    )
    assert splitting not in plan_of(query(spark, awkward))
