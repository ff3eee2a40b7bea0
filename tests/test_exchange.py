"""Tests for CSV export, CSV import and database copies. The edge-case strings are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerspark import schema
from ledgerspark.operators.constraints import build_constraint_report
from ledgerspark.plans import queries
from ledgerspark.quality.queries import check_constraints
from tests.support import day, make_df, collect_sorted_rows

TEXTS = [
    "a\r\nb",
    "a\rb",
    "\n",
    " x ",
    '"',
    'a\\"b\\',
    "#c",
    "a,b",
    "Счёт",
    " NA",
    "a\r",
]


def read_part_files(export_dir):
    return {path.name: path.read_bytes() for path in Path(export_dir).glob("part-*")}


def test_constraint_report_counts_violating_rows(spark, awkward):
    valid_row = ("2018-01-01", "2018-01-31", 1, "30102", "А", 34, "643")
    accounts = make_df(
        spark,
        schema.ACCOUNTS,
        [
            valid_row,
            valid_row,
            valid_row[:6],
            (*valid_row[:2], 2, "x" * 21, *valid_row[4:]),
        ],
    )
    violations = build_constraint_report(accounts, schema.ACCOUNTS).where(
        "violations > 0"
    )
    assert collect_sorted_rows(
        violations, "rule", "column_names", "violations", "rows_checked"
    ) == [
        ("key", "data_actual_date, account_rk", 2, 4),
        ("length", "account_number", 1, 4),
        ("required", "currency_code", 1, 4),
    ]
    assert collect_sorted_rows(
        check_constraints(spark, awkward),
        "count(DISTINCT table_name)",
        "sum(violations)",
    ) == [(7, 0)]
