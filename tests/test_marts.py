"""Compare mart calculations with manually computed expected values."""

from decimal import Decimal

import pytest

from ledgerspark import Books
from ledgerspark.marts.balances import daily_balances
from ledgerspark.marts.form101 import legacy_form101
from ledgerspark.schema import REPORT_MEASURES, TURNOVER
from tests.small_bank import ACCOUNTS, JANUARY, RATES, SNAPSHOTS
from tests.support import day, collect_sorted_rows


def build_literal_form101(books):
    return legacy_form101(
        books.chart,
        books.accounts,
        books.sheet(JANUARY),
        books.opening(JANUARY),
        JANUARY,
    )


def test_turnover_defaults_missing_exchange_rate_to_one(bank):
    assert collect_sorted_rows(Books(bank()).turnover(JANUARY), *TURNOVER.columns) == [
        (day("2018-01-09"), 1, 115, 115, 150, 150),
        (day("2018-01-09"), 2, 150, 150, 0, 0),
        (day("2018-01-09"), 3, 0, 0, 2, 115),
        (day("2018-01-10"), 1, 210, 210, 0, 0),
        (day("2018-01-10"), 2, 0, 0, 58, 58),
        (day("2018-01-10"), 3, 1, 58, 0, 0),
        (day("2018-01-10"), 4, 0, 0, 3, 3),
    ]


def test_balances_carry_forward_on_days_without_postings(bank):
    opening = [(1000, 1000), (500, 500), (10, 575), (20, 1400)]
    jan_9 = [(1035, 1035), (650, 650), (12, 690), (20, 1400)]
    from_jan_10 = [(825, 825), (592, 592), (11, 632), (23, 1403)]
    expected = [
        (on_date, account, *amounts)
        for on_date in JANUARY
        for account, amounts in enumerate(
            opening if on_date.day < 9 else jan_9 if on_date.day == 9 else from_jan_10,
            1,
        )
    ]
    balances = daily_balances(Books(bank()).balance_spans(JANUARY))
    assert (
        collect_sorted_rows(
            balances, "on_date", "account_rk", "balance_out", "balance_out_rub"
        )
        == expected
    )


def test_form101(bank):
    assert collect_sorted_rows(
        Books(bank()).form101(JANUARY),
        "ledger_account",
        "characteristic",
        *REPORT_MEASURES
    ) == [
        ("30102", "А", 1000, 0, 1000, 150, 0, 150, 325, 0, 325, 825, 0, 825),
        ("30111", "П", 500, 0, 500, 58, 0, 58, 150, 0, 150, 592, 0, 592),
        ("30114", "А", 0, 30, 1975, 0, 5, 118, 0, 1, 58, 0, 34, 2035),
        ("30199", None, *[0] * 12),
    ]


def test_snapshot_before_its_first_exchange_rate_is_not_seeded(bank):
    books = Books(
        bank(md_exchange_rate_d=[*RATES[:2], ("2018-01-01", "2018-01-09", 44, "70")])
    )
    assert collect_sorted_rows(books.opening(JANUARY), "account_rk") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("rates", "roubles"),
    [
        ([("2018-01-10", None, 35, "58")], 1),
        (
            [
                ("2017-12-30", "2018-01-10", 35, "57.5"),
                ("2018-01-10", "2018-01-31", 35, "58"),
            ],
            58,
        ),
        (
            [
                ("2017-12-30", "2018-01-10", 35, "57.5"),
                ("2018-01-10", "2018-01-31", 35, None),
            ],
            1,
        ),
        (
            [
                ("2017-12-30", "2018-01-31", 35, "57"),
                ("2018-01-05", "2018-01-09", 35, "58"),
            ],
            57,
        ),
    ],
    ids=["null end", "overlap", "later null rate", "older rate outlives a later one"],
)
def test_turnover_uses_the_effective_exchange_rate(bank, rates, roubles):
    turnover = Books(bank(md_exchange_rate_d=rates)).turnover([day("2018-01-10")])
    assert collect_sorted_rows(
        turnover.where("account_rk = 3"), "credit_amount_rub"
    ) == [(roubles,)]


def test_account_with_latin_char_type_has_opening_but_no_closing_balance(bank):
    latin_type_account = (*ACCOUNTS[0][:4], "A", *ACCOUNTS[0][5:])
    report_line = (
        Books(bank(md_account_d=[latin_type_account, *ACCOUNTS[1:]]))
        .form101(JANUARY)
        .where("ledger_account = '30102'")
    )
    assert collect_sorted_rows(
        report_line,
        "balance_in_rub",
        "turn_deb_rub",
        "balance_out_rub",
        "balance_out_total",
    ) == [(1000, 150, None, 0)]


def test_legacy_form101_fans_out_on_account_versions_and_report_sections(bank):
    second_version = ("2018-01-20", *ACCOUNTS[0][1:])
    passive_account = (*ACCOUNTS[3][:4], "П", *ACCOUNTS[3][5:])
    books = Books(bank(md_account_d=[*ACCOUNTS[:3], passive_account, second_version]))
    columns = ("ledger_account", "balance_in_total")
    common_lines = [("30111", 500), ("30114", 575), ("30114", 1400), ("30199", 0)]
    assert collect_sorted_rows(books.form101(JANUARY), *columns) == [
        ("30102", 1000),
        *common_lines,
    ]
    assert collect_sorted_rows(build_literal_form101(books), *columns) == sorted(
        [("30102", 2000), *common_lines, *common_lines[1:3] * 3]
    )


def test_legacy_form101_splits_a_line_when_some_accounts_lack_opening_balances(bank):
    books = Books(bank(ft_balance_f=[SNAPSHOTS[3]]))
    report_line = build_literal_form101(books).where("ledger_account = '30114'")
    assert collect_sorted_rows(report_line, "balance_in_val", "turn_deb_total") == [
        (None, 5),
        (20, 5),
    ]


def test_form101_preserves_decimal_precision(bank):
    amount = "9999999999999999.99"
    rate = "57.12345679"
    books = Books(
        bank(
            ft_posting_f=[("2018-01-09", 1, 3, 0, amount)] * 3,
            ft_balance_f=[("2017-12-31", 3, 35, "0.01")],
            md_exchange_rate_d=[("2017-12-01", "2018-01-31", 35, rate)],
        )
    )
    report_line = books.form101(JANUARY).where("ledger_account = '30114'")
    assert collect_sorted_rows(report_line, "balance_out_total") == [
        (Decimal("1713703703699999998.8575308642"),)
    ]


def test_turnover_raises_on_decimal_overflow(bank):
    books = Books(
        bank(ft_posting_f=[("2018-01-09", 1, 2, "9999999999999999.99", 0)] * 101)
    )
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        books.turnover(JANUARY).collect()
