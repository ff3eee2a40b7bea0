"""Check that every built-in query with a reference SQL statement returns the same result as that statement."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path

import pytest

import ledgerspark
from ledgerspark.plain_sql import load_sql
from ledgerspark.plans.queries import reclose_after_corrections
from tests.support import (
    query_duckdb,
    assert_matches_sql,
    collect_sorted_rows,
    write_folder,
)

LEDGER_PACKAGES = (
    "estimates",
    "graph",
    "ingest",
    "marts",
    "models",
    "plans",
    "quality",
    "reports",
    "streaming",
)
QUERIES = {
    name: query
    for package in LEDGER_PACKAGES
    for name, query in inspect.getmembers(
        import_module(f"ledgerspark.{package}.queries"), callable
    )
    if Path(ledgerspark.__file__)
    .with_name(package)
    .joinpath("sql", f"{name}.sql")
    .exists()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, at_scale, data_dir, awkward):
    """Yield futures for the selected comparisons, run concurrently because each mostly waits on Spark."""
    scenarios = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "awkward_at_scale": (at_scale, awkward),
    }

    def compare(name: str, tables: str) -> None:
        session, folder = scenarios[tables]
        assert_matches_sql(QUERIES[name](session, folder), folder, load_sql(name))

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "awkward_at_scale"])
def test_query_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_reclosed_quarter_matches_sql_on_corrected_tables(spark, awkward, tmp_path):
    load_queries = {
        "ft_balance_f": "load_balances",
        "md_account_d": "load_accounts",
        "md_exchange_rate_d": "load_exchange_rates",
        "md_ledger_account_s": "load_ledger_accounts",
    }
    loaded_tables = {
        table: query_duckdb(awkward, load_sql(query_name))[1]
        for table, query_name in load_queries.items()
    }
    corrected_folder = write_folder(
        tmp_path,
        ft_posting_f=query_duckdb(awkward, "FROM ft_posting_f")[1],
        **loaded_tables,
    )
    report = reclose_after_corrections(spark, awkward)
    assert_matches_sql(
        report.drop("status"), corrected_folder, load_sql("form101_quarter")
    )

    original_rows_by_key = {
        (row[0], *row[3:5]): row
        for row in query_duckdb(awkward, load_sql("form101_quarter"))[1]
    }
    for *row, status in collect_sorted_rows(report):
        original_row = original_rows_by_key.get((row[0], *row[3:5]))
        assert status == (
            "new"
            if original_row is None
            else "same" if original_row == tuple(row) else "changed"
        )
