"""Tests for the jobs that populate and restate the marts."""

from datetime import datetime

import pytest

from ledgerspark import Books, Period, schema
from ledgerspark.marts.balances import NoValidAccountError
from ledgerspark.plans import calculate, close, restate
from ledgerspark.plans.audit import audited, purge_log
from ledgerspark.schema import AUDIT_LOG, BALANCES, REPORT, TURNOVER
from ledgerspark.sources.extracts import CsvFolder
from tests.small_bank import ACCOUNTS, JANUARY, POSTINGS, SNAPSHOTS
from tests.support import (
    list_data_files,
    day,
    with_failing_row,
    make_df,
    count_audit_rows,
    collect_sorted_rows,
)

EARLY_POSTINGS = [
    (f"2018-01-0{1 + n % 3}", *posting[1:]) for n, posting in enumerate(POSTINGS)
]
THREE_DAYS = Period(day("2018-01-01"), day("2018-01-03"))
FEBRUARY = Period.month_of(day("2018-02-01"))


def marts(warehouse):
    return collect_sorted_rows(warehouse.read(TURNOVER)), collect_sorted_rows(
        warehouse.read(BALANCES)
    )


def test_range_fill_matches_daily_fills_and_is_idempotent(bank):
    batch_warehouse = bank(ft_posting_f=EARLY_POSTINGS)
    daily_warehouse = bank(ft_posting_f=EARLY_POSTINGS)
    for _ in range(2):
        calculate.fill_marts(batch_warehouse, THREE_DAYS)
    assert calculate.seed_balance_mart(daily_warehouse)
    for on_date in THREE_DAYS:
        calculate.fill_turnover_day(daily_warehouse, on_date)
        calculate.fill_balance_day(daily_warehouse, on_date)
    assert not calculate.seed_balance_mart(daily_warehouse)
    assert marts(batch_warehouse) == marts(daily_warehouse)
    assert count_audit_rows(daily_warehouse) == {TURNOVER.name: 3, BALANCES.name: 3}
    assert calculate.find_first_incomplete_day(daily_warehouse, THREE_DAYS) is None
    calculate.fill_balance_day(daily_warehouse, day("2018-01-02"))
    assert calculate.find_first_incomplete_day(daily_warehouse, THREE_DAYS) == day(
        "2018-01-03"
    )


def test_fill_balances_raises_when_a_day_has_no_valid_account(bank):
    warehouse = bank(
        md_account_d=[
            ("2018-01-01", "2018-01-01", *ACCOUNTS[0][2:]),
            ("2018-01-03", *ACCOUNTS[1][1:]),
        ]
    )
    with pytest.raises(NoValidAccountError, match="2018-01-02"):
        calculate.fill_balances(warehouse, THREE_DAYS)
    assert not warehouse.exists(BALANCES) and not count_audit_rows(warehouse)


def test_report_carries_balances_forward_and_overwrites_only_the_target_month(bank):
    warehouse = bank(ft_posting_f=[*POSTINGS, ("2018-02-05", 2, 1, 7, 7)])
    calculate.fill_marts(warehouse, Period(day("2018-01-01"), day("2018-02-28")))
    calculate.fill_form101_months(warehouse, day("2018-01-20"), day("2018-02-01"))
    january_files = list_data_files(warehouse, REPORT, "2018-01-01")
    calculate.fill_form101(warehouse, day("2018-03-15"))
    calculate.fill_rounded_figures(warehouse, day("2018-03-15"), unit=100)
    report_line = warehouse.read(REPORT).where("ledger_account = '30102'")
    assert collect_sorted_rows(
        report_line,
        "from_date",
        "balance_in_total",
        "balance_out_total",
        "r_balance_out_total",
    ) == [
        (day("2018-01-01"), 1000, 825, None),
        (day("2018-02-01"), 825, 832, 8),
    ]
    assert (
        january_files
        and list_data_files(warehouse, REPORT, "2018-01-01") == january_files
    )
    assert collect_sorted_rows(
        Books(warehouse).form101(FEBRUARY)
    ) == collect_sorted_rows(calculate.read_report(warehouse, FEBRUARY))


def test_repricing_a_later_month_preserves_its_computed_opening_balances(spark, bank):
    warehouse = bank(
        ft_posting_f=[("2018-02-05", 1, 3, 120, 2)],
        ft_balance_f=[("2018-01-30", 3, 35, 10)],
    )
    calculate.fill_marts(warehouse, Period.day(FEBRUARY.eve))
    opening_files = list_data_files(warehouse, BALANCES, "2018-01-31")
    rate_lines = spark.sql(
        """VALUES (1, 'rates.csv', 'currency_rk;data_actual_date;data_actual_end_date;reduced_cource'),
                  (2, 'rates.csv', '35;2018-01-31;2018-02-28;60') AS lines(line_id, file_name, line_text)"""
    )
    assert collect_sorted_rows(
        restate.restate_rate_corrections(warehouse, rate_lines, FEBRUARY)
    ) == [(3, 0, 118, 0, 118)]
    assert (
        opening_files
        and list_data_files(warehouse, BALANCES, "2018-01-31") == opening_files
    )


def test_repricing_preserves_computed_balances_after_rerun_log_purge_or_lost_progress(
    spark, bank
):
    warehouse = bank()
    calculate.fill_marts(warehouse, Period(JANUARY.first, FEBRUARY.last))
    marts_before = marts(warehouse)
    empty_rate_lines = spark.sql(
        "SELECT 1L AS line_id, '' AS file_name, '' AS line_text LIMIT 0"
    )
    calculate.fill_turnover_day(warehouse, FEBRUARY.eve)
    purge_log(warehouse, ["%"])
    assert calculate.find_first_incomplete_day(warehouse, JANUARY) == FEBRUARY.eve
    assert restate.restate_rate_corrections(
        warehouse, empty_rate_lines, FEBRUARY
    ).isEmpty()
    assert marts(warehouse) == marts_before

    warehouse.replace(schema.PROGRESS, make_df(spark, schema.PROGRESS, []))
    warehouse.append(
        schema.SNAPSHOTS, make_df(spark, schema.SNAPSHOTS, [(FEBRUARY.eve, 1, 34, 5)])
    )
    assert calculate.refresh_seed_balances(warehouse) == []


def test_reclose_with_corrected_snapshots_matches_a_fresh_close(spark, bank, tmp_path):
    deleted_snapshot = ("2017-12-15", 1, 34, 1)
    closed_warehouse = bank(ft_balance_f=[*SNAPSHOTS, deleted_snapshot])
    fresh_warehouse = bank()
    close.close_months(closed_warehouse, JANUARY.first, FEBRUARY.first)
    filed_february = collect_sorted_rows(
        calculate.read_report(closed_warehouse, FEBRUARY)
    )
    filed_january = spark.createDataFrame(
        calculate.read_report(closed_warehouse, JANUARY).toArrow()
    )

    closed_warehouse.replace(schema.SNAPSHOTS, fresh_warehouse.read(schema.SNAPSHOTS))
    (tmp_path / "ft_balance_f.csv").write_text(
        "on_date,account_rk,balance_out\n31.12.2017,1,999999\n30.11.2017,1,3\n15.2.2018,1,4\n"
    )
    for warehouse in (closed_warehouse, fresh_warehouse):
        close.close_month(
            warehouse,
            CsvFolder(spark, str(tmp_path)),
            FEBRUARY.first,
            str(tmp_path / "exports"),
        )
    calculate.fill_marts(fresh_warehouse, FEBRUARY)
    assert marts(closed_warehouse) == marts(fresh_warehouse)
    assert (
        collect_sorted_rows(calculate.read_report(closed_warehouse, FEBRUARY))
        == filed_february
    )

    report = calculate.read_report(closed_warehouse, JANUARY)
    comparison = close.compare_with_filed(
        report, filed_january.where("ledger_account != '30114'")
    )
    assert collect_sorted_rows(
        comparison, "ledger_account", "balance_in_rub", "status"
    ) == [
        ("30102", 999_999, "changed"),
        ("30111", 500, "same"),
        ("30114", 0, "new"),
        ("30199", 0, "same"),
    ]


def test_closing_a_month_first_restates_earlier_stale_months(spark, bank):
    warehouse = bank()
    close.close_months(warehouse, JANUARY.first, JANUARY.first)
    warehouse.replace(
        schema.SNAPSHOTS,
        make_df(spark, schema.SNAPSHOTS, [("2017-12-31", 1, 34, 2000)]),
    )
    close.close_months(warehouse, FEBRUARY.first, FEBRUARY.first)
    report_line = warehouse.read(REPORT).where("ledger_account = '30102'")
    assert collect_sorted_rows(
        report_line, "month(from_date)", "balance_out_total"
    ) == [(1, 825), (2, 1825)]


def test_backfill_resumes_at_the_first_incomplete_day(bank, monkeypatch):
    period = Period(day("2018-01-30"), day("2018-02-02"))
    tables = {
        "ft_posting_f": [("2018-01-30", 2, 1, 5, 5), ("2018-02-02", 2, 1, 7, 7)],
        "ft_balance_f": [("2018-01-29", *SNAPSHOTS[0][1:]), ("2018-02-01", 99, 34, 1)],
    }
    warehouse = bank(**tables)
    expected = bank(**tables)
    original_replace = warehouse.replace_partitions

    def fail_in_february(table, rows, days):
        return original_replace(
            table,
            (
                with_failing_row(rows)
                if table == BALANCES and min(days).month == 2
                else rows
            ),
            days,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(warehouse, "replace_partitions", fail_in_february)
        calculate.backfill(warehouse, period)
    assert count_audit_rows(warehouse)[BALANCES.name] == 2

    january_files = list_data_files(warehouse, BALANCES, "2018-01-*") | list_data_files(
        warehouse, TURNOVER, "2018-01-*"
    )
    assert calculate.backfill(warehouse, period) == day("2018-02-01")
    assert calculate.backfill(warehouse, period) is None
    assert january_files and january_files <= list_data_files(
        warehouse, BALANCES
    ) | list_data_files(warehouse, TURNOVER)
    calculate.fill_marts(expected, period)
    assert marts(warehouse) == marts(expected)


def test_late_postings_restate_balances_from_their_posting_date(bank):
    cutoff = datetime(2018, 2, 1)
    postings = [
        *EARLY_POSTINGS,
        ("2018-01-02", 2, 9, 5, 5, cutoff),
        ("2018-02-01", 2, 1, 1, 1, cutoff),
    ]
    warehouse = bank(ft_posting_f=postings)
    expected = bank(ft_posting_f=postings)
    calculate.fill_marts(warehouse, THREE_DAYS, received_before=cutoff)
    unaffected_files = list_data_files(
        warehouse, BALANCES, "2018-01-01"
    ) | list_data_files(warehouse, TURNOVER, "2018-01-0[13]")

    changes = restate.restate_late_postings(warehouse, THREE_DAYS, cutoff)
    assert collect_sorted_rows(
        changes, "on_date", "account_rk", "new_balance_out - old_balance_out"
    ) == [
        (day("2018-01-02"), 2, 5),
        (day("2018-01-03"), 2, 5),
    ]
    assert len(unaffected_files) == 3 and unaffected_files <= list_data_files(
        warehouse, BALANCES
    ) | list_data_files(warehouse, TURNOVER)
    assert restate.restate_late_postings(warehouse, THREE_DAYS, cutoff).isEmpty()
    calculate.fill_marts(expected, THREE_DAYS)
    assert marts(warehouse) == marts(expected)


def test_deleted_posting_makes_its_day_stale(bank):
    warehouse = bank(ft_posting_f=EARLY_POSTINGS)
    expected = bank(ft_posting_f=EARLY_POSTINGS[:2] + EARLY_POSTINGS[3:])
    calculate.fill_marts(warehouse, THREE_DAYS)
    warehouse.replace(schema.POSTINGS, expected.read(schema.POSTINGS))
    assert collect_sorted_rows(restate.restate_stale_days(warehouse, THREE_DAYS)) == [
        (day("2018-01-03"), 2, -115, -115)
    ]
    assert restate.restate_stale_days(warehouse, THREE_DAYS).isEmpty()
    assert count_audit_rows(warehouse) == {TURNOVER.name: 4, BALANCES.name: 4}
    calculate.fill_marts(expected, THREE_DAYS)
    assert marts(warehouse) == marts(expected)


def test_audit_rows_are_timed_and_purged_by_pattern(bank):
    warehouse = bank()
    with audited(warehouse, "t") as messages:
        messages += ["it's 100% done", "routine\nstep", "a routine step"]
    timing_checks = (
        "start_time <= end_time",
        "timestampdiff(MICROSECOND, start_time, end_time) = duration * 1000000",
    )
    assert (
        collect_sorted_rows(warehouse.read(AUDIT_LOG), *timing_checks)
        == [(True, True)] * 3
    )
    purge_log(warehouse, ["routine%", r"%'s 100\% %"])
    assert collect_sorted_rows(warehouse.read(AUDIT_LOG), "message") == [
        ("a routine step",)
    ]
