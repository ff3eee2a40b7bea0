"""Version selection for slowly changing dimensions (SCD Type 2).

A version is valid from its start date to its end date, inclusive; with a null end date it is never valid. A key
has at most one version per start date. Overlaps resolve to the version with the latest start date, so joining
to the resolved versions never duplicates rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame

from ledgerspark.functions import exprs
from ledgerspark.functions.dates import date_literal, day_array
from ledgerspark.periods import Days


@dataclass(frozen=True)
class VersionedDimension:
    rows: DataFrame
    key: str
    start: str = "data_actual_date"
    end: str = "data_actual_end_date"

    def where(self, condition: str) -> VersionedDimension:
        return replace(self, rows=self.rows.where(condition))

    def valid_within(self, days: Days) -> VersionedDimension:
        """Filter to versions that are valid at any point between the earliest and latest of ``days``."""
        if not days:
            return self.where("false")
        first = date_literal(min(days))
        last = date_literal(max(days))
        return self.where(
            f"{self.start} <= {last} AND {self.end} >= {first} AND {self.start} <= {self.end}"
        )

    def latest(self, *columns: str) -> DataFrame:
        """Return the version with the latest start date for each key, regardless of validity."""
        return self.rows.groupBy(self.key).agg(*self._latest_values(columns))

    def in_force(self, day: date, *columns: str) -> DataFrame:
        """Return each key's effective version on ``day``, omitting keys without one."""
        return self.valid_within([day]).latest(*columns)

    def daily(self, days: Days) -> DataFrame:
        """Explode each version into one row (``on_date``) for each of ``days`` on which it is valid."""
        valid_days = f"filter({day_array(days)}, day -> day >= {self.start} AND day <= {self.end})"
        return self.valid_within(days).rows.selectExpr(
            "*", f"explode({valid_days}) AS on_date"
        )

    def by_day(self, days: Days, *columns: str) -> DataFrame:
        """Return the effective version per key and ``on_date``, which turns a range join into an equi-join."""
        return (
            self.daily(days)
            .groupBy(self.key, "on_date")
            .agg(*self._latest_values(columns))
        )

    def known_by(self, days: Days, *columns: str) -> DataFrame:
        """Return each key's latest version starting on or before each ``on_date``, falling back to its earliest."""
        version = f"struct({', '.join(columns)})"

        def build_map_entry(day: str) -> str:
            eligible_start = f"IF({self.start} <= {day}, {self.start}, NULL)"
            return f"{day}, coalesce(max_by({version}, {eligible_start}), min_by({version}, {self.start}))"

        map_entries = ", ".join(build_map_entry(date_literal(day)) for day in days)
        return (
            self.rows.groupBy(self.key)
            .agg(*exprs(f"map({map_entries}) AS choices"))
            .selectExpr(self.key, "explode(choices) AS (on_date, chosen)")
            .selectExpr(self.key, "on_date", "chosen.*")
        )

    def spans(self, days: Days, *columns: str) -> DataFrame:
        """Return the result of :meth:`by_day` as non-overlapping intervals from ``valid_from`` to ``valid_to``.

        A version is normally truncated where the next one starts. A key is expanded into daily rows only if
        one of its versions ends after its successor and so becomes effective again.
        """
        version_window = f"OVER (PARTITION BY {self.key} ORDER BY {self.start})"
        flagged_df = (
            self.valid_within(days)
            .rows.selectExpr(
                "*",
                f"least({self.end}, lead({self.start}) {version_window} - 1) AS valid_to",
                f"{self.end} > lead({self.end}) {version_window} AS outlives",
            )
            .selectExpr(
                "*", f"max(outlives) OVER (PARTITION BY {self.key}) IS TRUE AS nested"
            )
        )
        sequential_df = flagged_df.where("NOT nested").selectExpr(
            self.key, f"{self.start} AS valid_from", "valid_to", *columns
        )
        nested_df = replace(self, rows=flagged_df.where("nested")).by_day(
            days, *columns
        )
        return sequential_df.unionByName(
            nested_df.selectExpr(
                self.key, "on_date AS valid_from", "on_date AS valid_to", *columns
            )
        )

    def _latest_values(self, columns: tuple[str, ...]) -> list[Column]:
        return exprs(
            *(f"max_by({column}, {self.start}) AS {column}" for column in columns)
        )
