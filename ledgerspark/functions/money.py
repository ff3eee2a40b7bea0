"""Exact decimal arithmetic for monetary amounts.

Spark silently reduces the scale when a result's precision exceeds 38 digits. Casting back to one of the
types below after every sum and product keeps subsequent arithmetic exact.
"""

AMOUNT = "decimal(18,2)"  # one posting leg or snapshot
RATE = "decimal(16,8)"  # roubles per unit of currency
NATIVE = "decimal(20,2)"  # sums in account currency
RUB = "decimal(32,10)"  # converted amounts and their sums


def native(value: str) -> str:
    return f"CAST({value} AS {NATIVE})"


def rub(value: str) -> str:
    return f"CAST({value} AS {RUB})"


def native_total(value: str) -> str:
    """Sum amounts in account currency, returning 0 instead of null."""
    return native(f"coalesce(sum({value}), 0)")


def amount_total(amount: str) -> str:
    """Sum an ``AMOUNT`` like :func:`native_total`, using a separate, smaller buffer for values under a million."""
    small_amount = f"try_cast({amount} AS decimal(8,2))"
    return native(
        f"{native_total(small_amount)} + coalesce(sum(IF({small_amount} IS NULL, {amount}, NULL)), 0)"
    )


def rub_total(value: str) -> str:
    """Sum amounts in roubles, returning 0 instead of null."""
    return rub(f"coalesce(sum({value}), 0)")


def applied_rate(rate: str = "rate") -> str:
    """Return the exchange rate used for conversion, defaulting to 1 when null."""
    return f"coalesce({rate}, CAST(1 AS {RATE}))"


def to_rub(amount: str, rate: str = "rate") -> str:
    """Convert an ``AMOUNT`` or ``NATIVE`` value to roubles without rounding."""
    return rub(f"({amount}) * {applied_rate(rate)}")
