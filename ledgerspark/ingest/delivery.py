"""An extract batch: the files of one extract that are validated and loaded together."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.ingest.parsing import get_invalid_lines, parse_lines
from ledgerspark.operators.skew import join_lookup
from ledgerspark.operators.upsert import upsert
from ledgerspark.sources.extracts import Extract
from ledgerspark.staging import materialize


class LoadTotals(NamedTuple):
    files_accepted: int
    files_refused: int
    rows_read: int


@dataclass(frozen=True)
class ExtractBatch:
    """The parsed lines of an extract. An invalid line rejects its whole file, or only that line if ``lenient``."""

    extract: Extract
    parsed: DataFrame
    lenient: bool = False

    @classmethod
    def check(
        cls, lines: DataFrame, extract: Extract, lenient: bool = False
    ) -> ExtractBatch:
        """Parse every line once and materialize the result, so the load uses exactly the validated data."""
        return cls(extract, materialize(parse_lines(lines, extract)), lenient)

    def files(self) -> DataFrame:
        """Return one row per file with its line counts, validation status and first invalid line, if any."""
        bad_line_id = "IF(reason IS NULL, NULL, line_id)"
        return self.parsed.groupBy("file_name").agg(
            *exprs(
                "count(reason) = 0 AS accepted",
                "count_if(NOT is_header) AS data_lines",
                "count_if(NOT is_header AND reason IS NULL) AS good_lines",
                f"min({bad_line_id}) AS first_bad_line_id",
                f"min_by(reason, {bad_line_id}) AS first_reason",
            )
        )

    @cached_property
    def _verdicts(self) -> DataFrame:
        """Per-file validation results, materialized to avoid recomputing them on every use of ``usable``."""
        return materialize(self.files().select("file_name", "accepted", "good_lines"))

    @cached_property
    def totals(self) -> LoadTotals:
        usable_lines = "good_lines" if self.lenient else "IF(accepted, good_lines, 0)"
        counts = exprs(
            "count_if(accepted)",
            "count_if(NOT accepted)",
            f"coalesce(sum({usable_lines}), 0)",
        )
        return LoadTotals(*self._verdicts.agg(*counts).first())

    def set_aside(self) -> DataFrame:
        """Return the lines to quarantine: all rejected lines if lenient, otherwise those that failed their file."""
        invalid_lines = self.parsed.where("reason IS NOT NULL")
        return (
            invalid_lines.selectExpr("line_id", "file_name", "line_text", "reason")
            if self.lenient
            else get_invalid_lines(invalid_lines)
        )

    @cached_property
    def usable(self) -> DataFrame:
        """The data lines eligible for loading, including duplicates."""
        valid_lines = self.parsed.where("reason IS NULL AND NOT is_header")
        if self.lenient:
            return valid_lines
        return join_lookup(valid_lines, self.faulty_files(), ["file_name"], "left_anti")

    def faulty_files(self) -> DataFrame:
        return self._verdicts.where("NOT accepted").select("file_name")

    def rows(self) -> DataFrame:
        """Return the rows to load into a table without a key."""
        rows = self.usable.selectExpr(*self.extract.table.columns)
        return rows if self.extract.keep_repeats else rows.distinct()

    def changes(self) -> DataFrame:
        """Return the changes to a keyed table, deduplicated within each file by keeping the first occurrence."""
        grouped = self.usable.groupBy(
            "file_name", "delivered", *self.extract.table.columns
        )
        return grouped.agg(*exprs("min(line_id) AS line_id"))

    def merged_into(self, target: DataFrame) -> DataFrame:
        """Return ``target`` with the batch upserted, applying files in name order."""
        return upsert(
            target, self.changes(), self.extract.table, order=["file_name", "line_id"]
        )

    @property
    def takes_effect(self) -> bool:
        """Whether to apply the batch. A strict batch with no accepted files must not truncate its table."""
        return self.lenient or self.totals.files_accepted > 0
