"""Tests for loading CSV files from disk. The data is synthetic, and some files are deliberately malformed."""

from collections import Counter
from decimal import Decimal

import pytest

from ledgerspark import schema
from ledgerspark.ingest.queries import extract_file_report
from ledgerspark.plans.load import LoadResult, load_detail_layer, load_table
from ledgerspark.runtime import session_settings
from ledgerspark.sources import extracts
from ledgerspark.sources.extracts import CsvFolder
from tests.support import (
    list_data_files,
    day,
    with_failing_row,
    count_audit_rows,
    collect_sorted_rows,
)

POSTING_HEADER = (
    "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT\n"
)
BALANCE_HEADER = "ON_DATE,ACCOUNT_RK,CURRENCY_RK,BALANCE_OUT\n"


@pytest.fixture
def inbox(spark, tmp_path):
    def write_csv_files(**files):
        for name, content in files.items():
            (tmp_path / f"{name}.csv").write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return CsvFolder(spark, str(tmp_path))

    return write_csv_files


def load(warehouse, source, extract, **options):
    return load_table(warehouse, extract, source.lines(extract), **options)


def read_quarantined_rows(warehouse):
    return collect_sorted_rows(
        warehouse.read(schema.QUARANTINE), "file_name", "line_id", "reason"
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, inbox):
    source = inbox(
        **{
            "ft_posting_f": "".join(f"{n}\n" for n in range(1, 301)),
            "ft_posting_f_a +ж": "1\n\n3",
        }
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines = collect_sorted_rows(
            source.lines(extracts.POSTING_EXTRACT), "file_name", "line_id", "line_text"
        )
    assert lines[:300] == [("ft_posting_f.csv", n, str(n)) for n in range(1, 301)]
    assert lines[300:] == [
        ("ft_posting_f_a +ж.csv", n, text) for n, text in enumerate(["1", "", "3"], 1)
    ]


def test_file_report_marks_file_for_unknown_table_as_rejected(spark, ledger):
    lines = [
        (n, "b.csv", "md_branch_d", line)
        for n, line in enumerate([b"id", b"1", b"\r", b"\xff"], 5)
    ]
    report = extract_file_report(spark, ledger(lookup_extract=lines))
    assert collect_sorted_rows(report) == [
        ("md_branch_d", "b.csv", False, 2, 0, 5, "header")
    ]


def test_full_refresh_deduplicates_rows_and_rejects_entire_invalid_file(bank, inbox):
    warehouse = bank()
    source = inbox(
        ft_posting_f=POSTING_HEADER
        + "09.01.2018;1;2;12.5;\n\n9/1/2018;1;2;12.50;NULL\r\n",
        ft_posting_f_2='"debet_account_rk";Credit_Account_Rk;oper_date\n3;4;10-01-2018\n',
        ft_posting_f_3=POSTING_HEADER + "09.01.2018;5;6;1;1\n09.01.2018;5;6;1,5;1\n",
    )
    assert load(warehouse, source, extracts.POSTING_EXTRACT) == LoadResult(
        "ft_posting_f", 2, 1, 3, 2
    )
    assert collect_sorted_rows(warehouse.read(schema.POSTINGS)) == [
        (day("2018-01-09"), 1, 2, Decimal("12.5"), None),
        (day("2018-01-10"), 4, 3, None, None),
    ]
    assert read_quarantined_rows(warehouse) == [("ft_posting_f_3.csv", 3, "type")]


@pytest.mark.parametrize(
    ("files", "rows_left"),
    [
        ({}, 5),
        ({"ft_posting_f": "oper_date\n"}, 5),
        ({"ft_posting_f": POSTING_HEADER}, 0),
    ],
    ids=["no file", "only a refused file", "an accepted file without rows"],
)
def test_postings_are_truncated_only_when_a_file_is_accepted(
    bank, inbox, files, rows_left
):
    warehouse = bank()
    warehouse.create(schema.POSTINGS)
    load(warehouse, inbox(**files), extracts.POSTING_EXTRACT)
    assert warehouse.read(schema.POSTINGS).count() == rows_left


def test_lenient_mode_loads_valid_lines_and_quarantines_invalid_lines(bank, inbox):
    warehouse = bank()
    source = inbox(
        ft_posting_f=POSTING_HEADER
        + '9.1.2018;1;2;1;1\n9.1.2018;1;2;1;1;1\n9.1.2018;;x\n9.1.2018;1;"2\n',
        ft_posting_f_2="oper_date;oper_date\n\n9.1.2018;1\n",
    )
    assert (
        load(warehouse, source, extracts.POSTING_EXTRACT, lenient=True).rows_loaded == 1
    )
    assert collect_sorted_rows(
        warehouse.read(schema.QUARANTINE), "line_text", "reason"
    ) == [
        ("9.1.2018;1", "header"),
        ('9.1.2018;1;"2', "shape"),
        ("9.1.2018;1;2;1;1;1", "shape"),
        ("9.1.2018;;x", "required"),
        ("oper_date;oper_date", "header"),
    ]


def test_upsert_overwrites_only_columns_and_partitions_present_in_source(bank, inbox):
    warehouse = bank(
        ft_balance_f=[
            ("2017-11-30", 1, 34, 5),
            *[("2017-12-31", key, 34, 9) for key in (1, 2, 3, 4)],
        ]
    )
    warehouse.create(schema.SNAPSHOTS)
    november_files = list_data_files(warehouse, schema.SNAPSHOTS, "2017-11-30")
    source = inbox(
        ft_balance_f_1=BALANCE_HEADER
        + "31.12.2017,1,35,1\n31.12.2017,1,35,2\n31.12.2017,1,35,1.00\n31.12.2017,2\n",
        ft_balance_f_2="balance_out,on_date,account_rk\n7,31.12.2017,3\n8,1.1.2018,3\n",
    )
    for _ in range(2):
        assert load(warehouse, source, extracts.SNAPSHOT_EXTRACT) == LoadResult(
            "ft_balance_f", 2, 0, 6, 5
        )
        assert collect_sorted_rows(warehouse.read(schema.SNAPSHOTS)) == [
            (day("2017-11-30"), 1, 34, 5),
            (day("2017-12-31"), 1, 35, 2),
            (day("2017-12-31"), 2, None, None),
            (day("2017-12-31"), 3, 34, 7),
            (day("2017-12-31"), 4, 34, 9),
            (day("2018-01-01"), 3, None, 8),
        ]
    assert (
        november_files
        and list_data_files(warehouse, schema.SNAPSHOTS, "2017-11-30") == november_files
    )


def test_currencies_are_read_as_windows_1252(bank, inbox):
    warehouse = bank()
    header = b"CURRENCY_RK;DATA_ACTUAL_DATE;CURRENCY_CODE;CODE_ISO_CHAR\r\n"
    source = inbox(
        md_currency_d=header + b"50;2017-01-01;036;\x80\xa3\r\n",
        md_currency_d_2=header + b"51;2017-01-01;036;\x81\r\n52;2017-01-01;0360;\r\n",
    )
    load(warehouse, source, extracts.CURRENCY_EXTRACT)
    assert collect_sorted_rows(warehouse.read(schema.CURRENCIES)) == [
        (50, day("2017-01-01"), None, "036", "€£")
    ]
    assert read_quarantined_rows(warehouse) == [
        ("md_currency_d_2.csv", 2, "shape"),
        ("md_currency_d_2.csv", 3, "length"),
    ]


def inject_posting_write_failures(monkeypatch, warehouse, times):
    attempts, original_replace = [], warehouse.replace

    def flaky_replace(table, rows, **options):
        if table == schema.POSTINGS:
            attempts.append(table)
            rows = with_failing_row(rows) if len(attempts) <= times else rows
        return original_replace(table, rows, **options)

    monkeypatch.setattr(warehouse, "replace", flaky_replace)
    return attempts


def test_failed_write_is_retried_twice_and_logged_once(bank, inbox, monkeypatch):
    warehouse = bank()
    inject_posting_write_failures(monkeypatch, warehouse, times=2)
    load(
        warehouse,
        inbox(ft_posting_f=POSTING_HEADER + "9.1.2018;1;2;1;1\n"),
        extracts.POSTING_EXTRACT,
    )
    assert warehouse.read(schema.POSTINGS).count() == 1
    assert count_audit_rows(warehouse) == {"ft_posting_f": 1}


def test_failed_load_preserves_existing_rows_and_resumes_with_unfinished_tables(
    bank, inbox, monkeypatch
):
    warehouse = bank()
    warehouse.create(schema.POSTINGS)
    old_postings = collect_sorted_rows(warehouse.read(schema.POSTINGS))
    source = inbox(
        ft_posting_f=POSTING_HEADER + "9.1.2018;1;2;1;1\n",
        ft_balance_f=BALANCE_HEADER + "31.12.2017,9,34,1\n",
        md_branch_d="KEY\n1\n",
    )
    attempts = inject_posting_write_failures(monkeypatch, warehouse, times=3)
    with pytest.raises(Exception, match="disk full"):
        load_detail_layer(warehouse, source, "night-1", parallel=False)
    assert len(attempts) == 3
    assert collect_sorted_rows(warehouse.read(schema.POSTINGS)) == old_postings
    assert count_audit_rows(warehouse) == {"ft_balance_f": 1}

    snapshot_files = list_data_files(warehouse, schema.SNAPSHOTS)
    load_detail_layer(warehouse, source, "night-1")
    assert list_data_files(warehouse, schema.SNAPSHOTS) == snapshot_files
    assert warehouse.read(schema.POSTINGS).count() == 1
    assert count_audit_rows(warehouse) == Counter(
        table.name for table in schema.DETAIL_TABLES
    )
    assert read_quarantined_rows(warehouse) == [("md_branch_d.csv", 1, "header")]


def test_run_id_with_path_traversal_is_rejected(bank, inbox):
    with pytest.raises(ValueError, match="run id"):
        load_detail_layer(bank(), inbox(), "../x")
