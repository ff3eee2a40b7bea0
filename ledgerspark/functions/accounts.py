"""Constants and SQL expressions for account sides, currency codes and account numbers."""

# Account sides are coded as Cyrillic letters: U+0410 for active (assets), U+041F for passive (liabilities).
ACTIVE = "А"
PASSIVE = "П"

# The rouble's current and former numeric codes.
ROUBLE_CODES = ("643", "810")

# Length of the account number prefix that identifies the ledger account.
LEDGER_DIGITS = 5


def side_sign(side: str = "char_type") -> str:
    """Return the sign of a debit's effect on the balance: +1 if active, -1 if passive, otherwise null."""
    return f"CASE {side} WHEN '{ACTIVE}' THEN 1Y WHEN '{PASSIVE}' THEN -1Y END"


def is_rouble(code: str = "currency_code") -> str:
    return f"({code} IN {ROUBLE_CODES})"


def ledger_prefix(number: str = "account_number") -> str:
    return f"substring({number}, 1, {LEDGER_DIGITS})"
