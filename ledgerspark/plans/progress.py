"""Job progress tracking. Restarts and restatements rely on the progress table, never on the audit log."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from typing import NamedTuple

from ledgerspark.functions import exprs, text_literal
from ledgerspark.schema import BALANCES, PROGRESS, TURNOVER
from ledgerspark.sources.warehouse import Warehouse

SEEDED = "seeded"
COMPUTED = "computed"
LOADED = "loaded"


class ProgressMarker(NamedTuple):
    reached_at: datetime
    state: str


class MartProgress(NamedTuple):
    """The latest progress marker per day for each mart. Its size is bounded by the number of calendar days."""

    turnover: dict[date, ProgressMarker]
    balances: dict[date, ProgressMarker]

    def balances_that_were(self, state: str) -> set[date]:
        return {day for day, marker in self.balances.items() if marker.state == state}


def record_progress(
    warehouse: Warehouse, table_name: str, state: str, units: Iterable[date | str]
) -> None:
    """Append a progress marker with the given state for each unit of work (a mart day or a load's run id)."""
    if unit_literals := ", ".join(text_literal(str(unit)) for unit in units):
        markers_df = warehouse.spark.sql(
            f"""SELECT '{table_name}' AS table_name, explode(array({unit_literals})) AS unit, '{state}' AS state,
                       TIMESTAMP_NTZ '{datetime.now(UTC).replace(tzinfo=None)}' AS reached_at"""
        )
        warehouse.append(PROGRESS, markers_df)


def read_mart_progress(warehouse: Warehouse) -> MartProgress:
    markers_by_mart = {TURNOVER.name: {}, BALANCES.name: {}}
    grouped_by_day = (
        warehouse.read(PROGRESS)
        .where(f"state != '{LOADED}'")
        .groupBy("table_name", "unit")
    )
    for mart, day, latest_marker in grouped_by_day.agg(
        *exprs("max(struct(reached_at, state))")
    ).collect():
        markers_by_mart[mart][date.fromisoformat(day)] = ProgressMarker(*latest_marker)
    return MartProgress(*markers_by_mart.values())


def get_loaded_tables(warehouse: Warehouse, run_id: str) -> set[str]:
    """Return the names of the tables that this run has loaded (at most six)."""
    loaded_df = warehouse.read(PROGRESS).where(
        f"state = '{LOADED}' AND unit = {text_literal(run_id)}"
    )
    return {name for (name,) in loaded_df.select("table_name").distinct().collect()}
