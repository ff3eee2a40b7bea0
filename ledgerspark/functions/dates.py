"""Date literals and predicates that Spark can push down to the scan."""

from datetime import date

from ledgerspark.periods import Days


def date_literal(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def _is_contiguous(days: Days) -> bool:
    return bool(days) and len(set(days)) == (max(days) - min(days)).days + 1


def _date_literals(days: Days) -> str:
    return ", ".join(date_literal(day) for day in sorted(set(days)))


def day_array(days: Days) -> str:
    """Build a sorted date array expression that can be exploded into a calendar."""
    if _is_contiguous(days):
        return f"sequence({date_literal(min(days))}, {date_literal(max(days))})"
    return f"CAST(array({_date_literals(days)}) AS array<date>)"


def on_days(column: str, days: Days) -> str:
    """Build a predicate that is true when ``column`` is in ``days``."""
    if not days:
        return "false"
    range_filter = (
        f"{column} BETWEEN {date_literal(min(days))} AND {date_literal(max(days))}"
    )
    return (
        range_filter
        if _is_contiguous(days)
        else f"({range_filter} AND {column} IN ({_date_literals(days)}))"
    )


def month_start(day: str) -> str:
    return f"trunc({day}, 'MM')"
