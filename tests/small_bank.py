"""Synthetic data for a bank with four accounts, small enough to calculate expected results by hand."""

from datetime import date

from ledgerspark import Period

JANUARY = Period(date(2018, 1, 1), date(2018, 1, 31))

ACCOUNTS = [
    ("2018-01-01", "2018-02-28", 1, "30102810000000000001", "А", 34, "643"),
    ("2018-01-01", "2018-02-28", 2, "30111810000000000002", "П", 34, "810"),
    ("2018-01-01", "2018-02-28", 3, "30114840000000000003", "А", 35, "840"),
    ("2018-01-01", "2018-02-28", 4, "30114978000000000004", "А", 44, "978"),
]
SNAPSHOTS = [
    ("2017-12-31", 1, 34, 1000),
    ("2017-12-31", 2, 34, 500),
    ("2017-12-31", 3, 35, 10),
    ("2017-12-31", 4, 44, 20),
]
# Currency 34 is the rouble and has no exchange rates. Currency 44 has no rates after 9 January.
RATES = [
    ("2017-12-30", "2018-01-09", 35, "57.5"),
    ("2018-01-10", "2018-01-31", 35, "58"),
    ("2017-12-30", "2018-01-09", 44, "70"),
]
POSTINGS = [
    ("2018-01-09", 2, 1, 100, 100),
    ("2018-01-09", 2, 1, 50, 50),
    ("2018-01-09", 1, 3, 115, 2),
    ("2018-01-10", 3, 2, 1, 58),
    ("2018-01-10", 1, 4, 210, 3),
]
CHART = [
    {
        "chapter": "А",
        "ledger_account": number,
        "start_date": "2014-01-01",
        "end_date": "2050-12-31",
    }
    for number in (30102, 30111, 30114, 30199)
]

SMALL_BANK = {
    "md_account_d": ACCOUNTS,
    "ft_balance_f": SNAPSHOTS,
    "md_exchange_rate_d": RATES,
    "ft_posting_f": POSTINGS,
    "md_ledger_account_s": CHART,
}
