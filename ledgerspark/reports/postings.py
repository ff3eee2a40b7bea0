"""Posting-level reports: the journal, the correspondence matrix and reversal matching."""

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import month_start
from ledgerspark.functions.money import rub_total, to_rub
from ledgerspark.marts.books import Books
from ledgerspark.marts.rates import account_currencies, with_leg_details
from ledgerspark.operators.skew import get_hot_key_threshold, get_shuffle_partitions
from ledgerspark.schema import POSTINGS


def build_journal(books: Books) -> DataFrame:
    """Enrich each posting with both legs' rouble amounts and account numbers as of the posting date."""
    posting_days = books.posting_days
    return with_leg_details(
        books.postings,
        account_currencies(books.snapshots),
        books.rates,
        posting_days,
        spans=books.accounts.spans(posting_days, "account_number"),
    ).selectExpr(
        *POSTINGS.columns,
        "credit_account_number",
        "debet_account_number",
        f"{to_rub('credit_amount', 'credit_rate')} AS credit_amount_rub",
        f"{to_rub('debet_amount', 'debet_rate')} AS debet_amount_rub",
    )


def build_correspondence_matrix(books: Books) -> DataFrame:
    """Aggregate monthly turnover for each pair of debit and credit ledger accounts."""
    details = books.accounts.latest("ledger_account").join(
        account_currencies(books.snapshots), "account_rk", "full"
    )
    return (
        with_leg_details(books.postings, details, books.rates, books.posting_days)
        .groupBy(
            *exprs(
                f"{month_start('oper_date')} AS from_date",
                "coalesce(debet_ledger_account, 'unknown') AS debet_ledger_account",
                "coalesce(credit_ledger_account, 'unknown') AS credit_ledger_account",
            )
        )
        .agg(
            *exprs(
                "count(1) AS postings",
                f"{rub_total(to_rub('debet_amount', 'debet_rate'))} AS debet_rub",
                f"{rub_total(to_rub('credit_amount', 'credit_rate'))} AS credit_rub",
            )
        )
    )


def match_reversals(postings: DataFrame) -> DataFrame:
    """Match postings one-to-one with their reversals, pairing the n-th posting in each direction.

    Identical postings are counted rather than ranked, so each day's postings cover a range of pair numbers.
    The two directions' ranges are then intersected, so a group of any size needs at most two rows per day.
    """
    match_keys = ["low_account_rk", "high_account_rk", "low_amount", "high_amount"]
    partition_clause = f"PARTITION BY {', '.join(match_keys)}"
    descending_window = f"{partition_clause} ORDER BY last_no DESC"
    pair_ranges = (
        postings.where(
            "debet_account_rk != credit_account_rk AND debet_amount > 0 AND credit_amount > 0"
        )
        .selectExpr("*", "debet_account_rk < credit_account_rk AS debits_low")
        .groupBy(
            *exprs(
                "least(debet_account_rk, credit_account_rk) AS low_account_rk",
                "greatest(debet_account_rk, credit_account_rk) AS high_account_rk",
                "IF(debits_low, debet_amount, credit_amount) AS low_amount",
                "IF(debits_low, credit_amount, debet_amount) AS high_amount",
                "debits_low",
                "oper_date",
            )
        )
        .agg(*exprs("count(1) AS copies"))
        .selectExpr(
            "*",
            f"bit_or(IF(debits_low, 1, 2)) OVER ({partition_clause}) = 3 AS goes_both_ways",
        )
        .where("goes_both_ways")
        .selectExpr(
            "*",
            f"""IF(debits_low,
                sum(IF(debits_low, copies, 0)) OVER ({partition_clause} ORDER BY oper_date),
                sum(IF(debits_low, 0, copies)) OVER ({partition_clause} ORDER BY oper_date)
            ) AS last_no""",
        )
    )
    # In each direction, pair number n belongs to the earliest date whose range ends at or after n.
    overlaps = pair_ranges.selectExpr(
        *match_keys,
        f"lead(last_no, 1, 0) OVER ({descending_window}) + 1 AS first_no",
        "last_no",
        f"min(IF(debits_low, oper_date, NULL)) OVER ({descending_window}) AS low_debited_on",
        f"min(IF(debits_low, NULL, oper_date)) OVER ({descending_window}) AS low_credited_on",
    ).where(
        "first_no <= last_no AND low_debited_on IS NOT NULL AND low_credited_on IS NOT NULL"
    )

    chunk_size = get_hot_key_threshold(postings)
    return (
        overlaps.selectExpr(
            "*", f"explode(sequence(first_no, last_no, {chunk_size})) AS chunk_start"
        )
        .repartition(get_shuffle_partitions(postings), *match_keys, "chunk_start")
        .selectExpr(
            *match_keys,
            f"explode(sequence(chunk_start, least(chunk_start + {chunk_size - 1}, last_no))) AS pair_no",
            "low_debited_on",
            "low_credited_on",
            "abs(datediff(low_debited_on, low_credited_on)) AS days_apart",
        )
    )
