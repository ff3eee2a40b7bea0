"""Test report tie-breaking and boundary cases against hand-calculated results on synthetic ledgers."""

from decimal import Decimal

from ledgerspark.quality.queries import snapshot_reconciliation
from ledgerspark.reports import queries
from tests.small_bank import SMALL_BANK
from tests.support import day, collect_sorted_rows

# Rouble accounts: 1 is active (asset), 2 is passive (liability), and 3 has an invalid side (Latin A, not Cyrillic).
ACCOUNTS = [
    ("2018-01-01", "2018-03-31", key, "30102", side, 34, "643")
    for key, side in enumerate("АПA", 1)
]


def test_averages_round_half_away_from_zero_and_min_max_use_earliest_date(
    spark, ledger
):
    # Both accounts have an absolute balance of 0.07 on two of February's 28 days, averaging exactly half a kopeck.
    debits = [(f"2018-02-{n}", 9, key, 0, "0.07") for n in (10, 20) for key in (1, 2)]
    credits = [(f"2018-02-{n}", key, 9, "0.07", 0) for n in (11, 21) for key in (1, 2)]
    averages_df = queries.average_balances(
        spark, ledger(md_account_d=ACCOUNTS, ft_posting_f=debits + credits)
    )
    columns = (
        "account_rk",
        "average_balance",
        "min_balance",
        "day(min_date)",
        "max_balance",
        "day(max_date)",
    )
    assert averages_df.count() == 6
    assert collect_sorted_rows(averages_df.where("month(from_date) = 2"), *columns) == [
        (1, Decimal("0.01"), 0, 1, Decimal("0.07"), 10),
        (2, Decimal("-0.01"), Decimal("-0.07"), 10, 0, 1),
    ]


def test_balance_ageing_uses_fifo_with_inclusive_bucket_bounds(spark, ledger):
    # Inflows aged 7, 8, 30, 31 and 89 days, a negative amount (not an inflow), and a payment leaving a balance of 25.
    inflows = {"03-24": 1, "03-23": 2, "03-01": 4, "02-28": 8, "01-01": 16, "03-30": -3}
    postings = [
        (f"2018-{month_day}", 9, 1, 0, amount) for month_day, amount in inflows.items()
    ]
    postings += [
        ("2018-03-31", 1, 9, 103, 0),
        ("2018-03-31", 2, 9, 5, 0),
        ("2018-03-31", 9, 3, 0, 5),
    ]
    snapshots = [("2017-12-31", key, 34, 100) for key in (1, 2, 3)]
    input_dir = ledger(
        md_account_d=ACCOUNTS, ft_posting_f=postings, ft_balance_f=snapshots
    )
    assert collect_sorted_rows(queries.balance_ageing(spark, input_dir)) == [
        (1, 25, 1, 6, 18, 0),
        (2, 105, 5, 0, 0, 100),
    ]


def test_reversals_match_in_date_order_and_exclude_unmatched_postings(spark, ledger):
    debits = [(f"2018-01-{n}", 2, 1, 7, 5) for n in (10, 10, 20)]
    reversals = [("2018-03-01", 1, 2, 5, 7), ("2018-01-08", 1, 2, 5, 7)]
    unswapped = ("2018-01-11", 1, 2, 7, 5)
    self_posting = ("2018-01-11", 1, 1, 5, 5)
    zero = ("2018-01-11", 1, 2, 0, 0)
    postings = [
        *debits,
        *reversals,
        unswapped,
        self_posting,
        self_posting,
        zero,
        ("2018-01-12", 2, 1, 0, 0),
    ]
    assert collect_sorted_rows(
        queries.match_reversals(spark, ledger(ft_posting_f=postings))
    ) == [
        (1, 2, 5, 7, 1, day("2018-01-10"), day("2018-01-08"), 2),
        (1, 2, 5, 7, 2, day("2018-01-10"), day("2018-03-01"), 50),
    ]


def test_snapshot_reconciliation_excludes_start_date_and_includes_end_date(
    spark, ledger
):
    reported = {"01-10": 100, "01-15": None, "01-20": 104, "01-25": 105}
    snapshots = [
        (f"2018-{month_day}", key, 34, amount)
        for month_day, amount in reported.items()
        for key in (1, 2, 3)
    ]
    debits = [("01-10", 50), ("01-11", None), ("01-20", 2), ("01-20", 2), ("01-26", 1)]
    postings = [
        (f"2018-{month_day}", 9, key, 0, amount)
        for month_day, amount in debits
        for key in (1, 2, 3)
    ]
    input_dir = ledger(
        md_account_d=ACCOUNTS, ft_posting_f=postings, ft_balance_f=snapshots
    )
    assert collect_sorted_rows(snapshot_reconciliation(spark, input_dir)) == [
        (1, day("2018-01-25"), day("2018-01-20"), 105, 104, 1),
        (2, day("2018-01-20"), day("2018-01-10"), 104, 96, 8),
        (2, day("2018-01-25"), day("2018-01-20"), 105, 104, 1),
    ]


def test_same_day_entries_are_sorted_by_arrival_leg_counterparty_and_amount(
    spark, ledger
):
    noon = "2018-01-09 12:00"
    postings = [("2018-01-09", 8, 2, 0, 4, noon), ("2018-01-09", 8, 2, 0, None, noon)]
    postings += [
        ("2018-01-09", 2, 2, 10, 20, noon),
        ("2018-01-09", 9, 2, 0, 1),
        ("2018-03-31", 2, 3, 7, 7),
    ]
    postings += [("2017-12-31", 2, 9, 1, 1), ("2018-04-01", 2, 9)]
    input_dir = ledger(
        md_account_d=ACCOUNTS,
        ft_posting_f=postings,
        ft_balance_f=[("2017-12-31", 2, 34, 100)],
    )
    columns = (
        "account_rk",
        "entry_no",
        "leg",
        "other_account_rk",
        "amount",
        "running_balance",
    )
    assert collect_sorted_rows(
        queries.account_statement(spark, input_dir), *columns
    ) == [
        (2, 1, "debet", 9, 1, 99),
        (2, 2, "credit", 2, 10, 109),
        (2, 3, "debet", 2, 20, 89),
        (2, 4, "debet", 8, 0, 89),
        (2, 5, "debet", 8, 4, 85),
        (2, 6, "credit", 3, 7, 92),
    ]


def test_daily_trial_balance_carries_forward_over_days_without_postings(spark, ledger):
    balance_df = queries.daily_trial_balance(spark, ledger(**SMALL_BANK))
    assert collect_sorted_rows(balance_df.groupBy("ledger_account").count()) == [
        ("30102", 31),
        ("30111", 31),
        ("30114", 31),
    ]
    # 10 USD at 57.5 and 20 EUR at 70. On the 10th, the USD rate is 58 and the missing EUR rate defaults to 1.
    foreign_currency_df = balance_df.where(
        "ledger_account = '30114' AND day(on_date) IN (1, 9, 10, 31)"
    )
    columns = (
        "day(on_date)",
        "balance_in_total",
        "turn_deb_total",
        "turn_cre_total",
        "balance_out_total",
    )
    assert collect_sorted_rows(foreign_currency_df, *columns) == [
        (1, 1975, 0, 0, 1975),
        (9, 1975, 115, 0, 2090),
        (10, 2090, 3, 58, 2035),
        (31, 2035, 0, 0, 2035),
    ]
