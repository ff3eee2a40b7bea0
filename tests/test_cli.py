"""CLI tests for month-end processing, using synthetic extract files."""

from datetime import datetime
from unittest.mock import ANY, create_autospec

import pytest

from ledgerspark import Period, Warehouse, schema
from ledgerspark.cli import main
from ledgerspark.plans import audit, calculate, close, load, restate
from tests.small_bank import JANUARY
from tests.support import day, collect_sorted_rows

FILES = {
    "ft_balance_f": "ON_DATE,ACCOUNT_RK,CURRENCY_RK,BALANCE_OUT\n31.12.2017,1,35,10\n",
    "ft_posting_f": "OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT\n09-01-2018;2;1;115;2\n",
    "md_account_d": (
        "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE\r\n"
        "2018-01-01;2018-01-31;1;30114840000000000001;А;35;840\r\n"
    ),
    "md_exchange_rate_d": (
        "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE\n2017-12-30;2018-01-31;35;57.5"
    ),
    "md_ledger_account_s": "CHAPTER;LEDGER_ACCOUNT;START_DATE\nА;30114;2014-01-01\n",
}


def test_close_is_idempotent_and_each_exchange_appends_the_report(
    spark, tmp_path, capsys
):
    root, inbox, exports = (
        str(tmp_path / name) for name in ("warehouse", "inbox", "exports")
    )
    (tmp_path / "inbox").mkdir()
    for name, text in FILES.items():
        (tmp_path / "inbox" / f"{name}.csv").write_bytes(text.encode())

    main([root, "setup"])
    states = []
    for _ in range(2):
        main([root, "close", inbox, "2018-02-01", exports])
        main([root, "exchange", exports])
        states.append(
            [
                collect_sorted_rows(Warehouse(spark, root).read(t))
                for t in (*schema.DETAIL_TABLES, *schema.MART_TABLES)
            ]
        )
    assert states[0] == states[1]

    capsys.readouterr()
    main(
        [
            root,
            "sql",
            "SELECT ledger_account, balance_out_total, r_balance_out_val FROM dm.dm_f101_round_f_v2",
        ]
    )
    assert (
        capsys.readouterr().out.replace(" ", "").count("|30114|690.0000000000|0.00|")
        == 2
    )


def test_load_table_accepts_a_custom_csv_dialect(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    header = "ledger_account|start_date|ledger_account_name\n"
    (tmp_path / "chart 1.txt").write_bytes(
        f"{header}1|31.1.2018|Касса \n2|2018-01-31|Банк\n".encode()
    )
    (tmp_path / "chart 2.txt").write_bytes(
        f"{header}3|1.2.2018|Счёт\n4|1.2.2018|".encode("windows-1251") + b"\x98"
    )
    dialect_args = [
        "--delimiter",
        "|",
        "--day-first",
        "--fallback-encoding",
        "windows-1251",
        "--files",
        "chart*.txt",
    ]
    main(
        [
            root,
            "load-table",
            "md_ledger_account_s",
            str(tmp_path),
            *dialect_args,
            "--lenient",
        ]
    )

    warehouse = Warehouse(spark, root)
    chart = warehouse.read(schema.CHART)
    assert collect_sorted_rows(chart, "ledger_account", "ledger_account_name") == [
        (1, "Касса "),
        (3, "Счёт"),
    ]
    assert collect_sorted_rows(
        warehouse.read(schema.QUARANTINE), "file_name", "line_id", "reason"
    ) == [
        ("chart 1.txt", 3, "type"),
        ("chart 2.txt", 3, "shape"),
    ]
    assert [table for table in schema.DETAIL_TABLES if warehouse.exists(table)] == [
        schema.CHART
    ]
    with pytest.raises(ValueError, match="not one of the detail tables"):
        main([root, "load-table", "dm_f101_round_f", str(tmp_path)])


@pytest.mark.parametrize(
    ("command", "module", "job", "arguments"),
    [
        ("load inbox --run-id night-1", load, "load_detail_layer", [ANY, "night-1"]),
        ("seed", calculate, "seed_balance_mart", []),
        (
            "turnover 2018-01-09",
            calculate,
            "fill_turnover",
            [Period.day(day("2018-01-09"))],
        ),
        ("balances 2018-01-01 2018-01-31", calculate, "fill_balances", [JANUARY]),
        ("backfill 2018-01-01 2018-01-31", calculate, "backfill", [JANUARY]),
        (
            "restate 2018-02-01 2018-01-01 2018-01-31",
            restate,
            "restate_late_postings",
            [JANUARY, datetime(2018, 2, 1)],
        ),
        ("resync 2018-01-01 2018-01-31", restate, "restate_stale_days", [JANUARY]),
        ("form101 2018-02-01", calculate, "fill_form101", [day("2018-02-01")]),
        (
            "round-form101 2018-02-01",
            calculate,
            "fill_rounded_figures",
            [day("2018-02-01"), 1000],
        ),
        (
            "reclose 2018-01-01 2018-02-01",
            close,
            "close_months",
            [day("2018-01-01"), day("2018-02-01")],
        ),
        ("purge a% %b", audit, "purge_log", [["a%", "%b"]]),
    ],
)
def test_command_dispatches_to_its_job(
    spark, tmp_path, monkeypatch, command, module, job, arguments
):
    monkeypatch.setattr(module, job, create_autospec(getattr(module, job)))
    main([str(tmp_path), *command.split()])
    getattr(module, job).assert_called_once_with(ANY, *arguments)
