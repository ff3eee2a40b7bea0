"""Date ranges over which marts are computed, replaced and reported."""

from __future__ import annotations

import calendar
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)

Days = Collection[date]


@dataclass(frozen=True)
class Period(Collection[date]):
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"A period cannot start on {self.first} and end on {self.last}"
            )

    @classmethod
    def day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def month_of(cls, day: date) -> Period:
        return cls(
            day.replace(day=1),
            day.replace(day=calendar.monthrange(day.year, day.month)[1]),
        )

    @classmethod
    def month_before(cls, run_date: date) -> Period:
        """Return the reporting month for ``run_date``, which is the previous calendar month."""
        return cls.month_of(run_date.replace(day=1) - ONE_DAY)

    @classmethod
    def whole_months(cls, first_month: date, last_month: date) -> Period:
        """Return the period from the start of one month to the end of another, each given by any date in it."""
        return cls(cls.month_of(first_month).first, cls.month_of(last_month).last)

    @classmethod
    def runs_of(cls, days: Days) -> list[Period]:
        """Group ``days`` into contiguous periods, in chronological order."""
        days = set(days)
        starts, ends = (
            sorted(day for day in days if day + step not in days)
            for step in (-ONE_DAY, ONE_DAY)
        )
        return [cls(first, last) for first, last in zip(starts, ends)]

    @property
    def eve(self) -> date:
        """The day before the period, whose closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    def months(self) -> list[Period]:
        """Split the period at month boundaries; the first and last months may be partial."""
        starts = [day for day in self if day == self.first or day.day == 1]
        return [
            Period(start, min(Period.month_of(start).last, self.last))
            for start in starts
        ]

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __contains__(self, day: object) -> bool:
        return isinstance(day, date) and self.first <= day <= self.last
