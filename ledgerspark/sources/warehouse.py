"""Warehouse storage: Parquet tables under one root directory, written with Spark's built-in save modes.

Overwrites use dynamic partition overwrite. Spark writes the new rows to a staging directory and swaps
partitions only after all tasks have succeeded, so a job can read the table it overwrites, and a failed or
interrupted write leaves the old rows in place. Unpartitioned tables are stored in a single constant
partition to get the same guarantee. The swap is a series of renames, not a transaction, so only one
application should write to a table at a time.

A ``swapped_whole`` table has an active and a standby slot. A full overwrite writes to the standby slot, then
renames a marker file to publish all partitions atomically. The previous version is kept until the next one.
"""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Collection, Iterator
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession

from ledgerspark.functions import exprs, text_literal
from ledgerspark.functions.dates import on_days
from ledgerspark.operators.layout import repartition_for_write
from ledgerspark.periods import Days
from ledgerspark.schema import (
    ALL_TABLES,
    DETAIL_TABLES,
    Table,
    is_plain_name,
    make_unconstrained_table,
)
from ledgerspark.sources.files import HadoopFileSystem
from ledgerspark.sources.folder import TableFolder
from ledgerspark.staging import new_scratch_path

_WHOLE_COLUMN, _WHOLE_VALUE = "part", "all"
_FILL_STARTED = "_FILL_STARTED"
_FILL_DONE = "_FILL_DONE"
_LIVE_SLOT, _COLUMNS = "_LIVE_{}", "_COLUMNS.json"
# Committer v2, which some clusters configure, would expose a task's output before the other tasks have succeeded.
_COMMITTER_V1_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}

PartitionValues = Collection[date | str | int]


class Warehouse:
    """Tables stored as ``<root>/<layer>/<table name>``.

    If ``base`` is set, detail tables are read from it until their first write (copy-on-write), so testing a job
    on a large ledger copies only the tables it changes. If ``catalog_prefix`` is set (it may be empty), written
    tables are also registered in the session catalog as ``<prefix><layer>.<table name>``.

    Writes resolve columns by name and fill missing columns with null. If ``tally`` is given, a write returns the
    sum of that SQL expression over its rows without a second pass; use ``"1"`` for a row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: TableFolder | None = None,
        catalog_prefix: str | None = None,
    ) -> None:
        self.spark = spark
        self.base = base
        self.catalog_prefix = catalog_prefix
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._append_locks = defaultdict(threading.Lock)
        self._catalog_lock = threading.Lock()

    @classmethod
    def sandbox(cls, spark: SparkSession, base_path: str) -> Warehouse:
        """Create a warehouse in shared scratch space, backed by the detail tables in ``base_path``."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            base=TableFolder(spark, base_path),
        )

    def tables(self) -> Iterator[Table]:
        """Yield the standard tables, followed by any custom tables created in this warehouse."""
        yield from ALL_TABLES
        for layer in filter(is_plain_name, self._files.names(f"{self.root}/*")):
            for name in self._files.names(f"{self.root}/{layer}/*"):
                if self._files.exists(
                    schema_path := f"{self.root}/{layer}/{name}/{_COLUMNS}"
                ):
                    yield make_unconstrained_table(
                        f"{layer}.{name}",
                        json.loads(self._files.read_text(schema_path)),
                    )

    def find(self, name: str) -> Table | None:
        """Look up a table in :meth:`tables` by its qualified or unqualified name."""
        return next(
            (
                table
                for table in self.tables()
                if name in (table.name, table.qualified_name)
            ),
            None,
        )

    def location(self, table: Table) -> str:
        """Return the directory that contains the table's partitions."""
        return (
            self._slot(table, self._live_slot(table))
            if table.swapped_whole
            else self._folder(table)
        )

    def exists(self, table: Table) -> bool:
        """Return whether the table is stored in this warehouse. An incomplete initial load counts as missing."""
        if self._is_marked(table, _FILL_STARTED):
            return self._is_marked(table, _FILL_DONE)
        return self._files.exists(self._data(table))

    def has_rows(self, table: Table) -> bool:
        """Check for stored rows using Parquet footers (usually just the first), without running a Spark job."""
        partition_paths = (
            self._stored_partitions(table, None) if self.exists(table) else []
        )
        files = (
            f"{path}/{name}"
            for path in partition_paths
            for name in self._files.names(f"{path}/[^_.]*")
        )
        return any(
            self._files.size(file) and self._files.parquet_rows(file) for file in files
        )

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it is missing. Read it again after a write."""
        if self.exists(table):
            return self._scan(table, self._data(table))
        return self.base.read(table) if self._inherits(table) else self._empty(table)

    def read_days(self, table: Table, days: Days) -> DataFrame:
        """Read the given days of a date-partitioned table without listing files in other partitions."""
        if not self.exists(table):
            return self.read(table).where(on_days(table.partition_by, days))
        return self.read_partitions(table, days)

    def read_partitions(
        self, table: Table, partition_values: PartitionValues
    ) -> DataFrame:
        """Read the given partitions, skipping any that are not stored in this warehouse."""
        partition_paths = self._stored_partitions(table, partition_values)
        return (
            self._scan(table, *partition_paths)
            if partition_paths
            else self._empty(table)
        )

    def create(self, table: Table) -> None:
        """Create the table if it does not exist."""
        if self._awaits_fill(table):
            self.fill(table, self.read(table))
        self._files.make_folder(self._data(table))
        self._announce(table)

    def fill(
        self, table: Table, rows: DataFrame, tally: str | None = None
    ) -> int | None:
        """Run the initial load of a missing or empty table. If it is interrupted, no rows become visible."""
        self._files.touch(f"{self._folder(table)}/{_FILL_STARTED}")
        total = self._overwrite(table, rows, tally)
        self._files.make_folder(self._data(table))
        self._files.touch(f"{self._folder(table)}/{_FILL_DONE}")
        return total

    def replace(
        self, table: Table, rows: DataFrame, tally: str | None = None
    ) -> int | None:
        """Overwrite the entire table."""
        if not self.exists(table):
            return self.fill(table, rows, tally)
        return self._overwrite(table, rows, tally)

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        partition_values: PartitionValues,
        tally: str | None = None,
    ) -> int | None:
        """Overwrite the given partitions, truncating those that have no data in ``rows``."""
        if self._awaits_fill(table):
            unchanged_df = self.read(table).where(
                f"NOT ({on_days(table.partition_by, partition_values)})"
            )
            return self._fill_beside(unchanged_df, table, rows, tally)
        return self._overwrite(table, rows, tally, partition_values)

    def append(
        self, table: Table, rows: DataFrame, tally: str | None = None
    ) -> int | None:
        """Append rows, creating the table if it does not exist."""
        # Appends to the same path share Spark's temporary directory, so they must not run concurrently.
        with self._append_locks[table.qualified_name]:
            if self._awaits_fill(table):
                return self._fill_beside(self.read(table), table, rows, tally)
            total = self._write(table, rows, "append", tally)
        self.create(table)
        return total

    def recover(self, table: Table) -> None:
        """Recover from an interrupted partition swap. Call this before reading a table in order to rewrite it.

        Spark deletes an old partition just before it renames the new one into place. If the application crashes
        in between, the new partition is complete but still in Spark's staging directory.
        """
        location = self.location(table)
        for staging_dir in self._files.names(f"{location}/.spark-staging-*"):
            if self._files.exists(f"{location}/{staging_dir}/_SUCCESS"):
                for partition in self._files.names(f"{location}/{staging_dir}/*=*"):
                    if not self._files.exists(f"{location}/{partition}"):
                        self._files.rename(
                            f"{location}/{staging_dir}/{partition}",
                            f"{location}/{partition}",
                        )

    def catalog_name(self, table: Table) -> str:
        return f"{self.catalog_prefix}{table.qualified_name}"

    def register(self, table: Table) -> None:
        """Register or refresh the table in the session catalog, if this warehouse uses the catalog."""
        if self.catalog_prefix is None:
            return
        name = self.catalog_name(table)
        db_location = text_literal(f"{self.root}/{table.layer}")
        partition_clause = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        self._files.make_folder(self._data(table))
        with self._catalog_lock:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.catalog_prefix}{table.layer} LOCATION {db_location}"
            )
            if table.swapped_whole and self._is_registered_at(
                name, self._slot(table, 1 - self._live_slot(table))
            ):
                # The table is external, so dropping it does not delete any files.
                self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({table.ddl}) USING parquet {partition_clause} "
                f"LOCATION {text_literal(self._data(table))}"
            )
            self.spark.sql(
                f"REPAIR TABLE {name}"
                if table.partition_by
                else f"REFRESH TABLE {name}"
            )

    def _is_registered_at(self, name: str, location: str) -> bool:
        if not self.spark.catalog.tableExists(name):
            return False
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )
        return (
            metadata["type"] == "EXTERNAL"
            and self._files.qualified(metadata["location"]) == location
        )

    def _announce(self, table: Table) -> None:
        """Register the table and, if it is a custom one, save its schema so that later runs can discover it."""
        is_standard = any(
            table.qualified_name == known.qualified_name for known in ALL_TABLES
        )
        with self._catalog_lock:
            if not is_standard and not self._is_marked(table, _COLUMNS):
                column_types = {field.name: field.type for field in table.fields}
                self._files.write_text(
                    f"{self._folder(table)}/{_COLUMNS}", json.dumps(column_types)
                )
        self.register(table)

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _slot(self, table: Table, slot: int) -> str:
        return f"{self._folder(table)}/slot{slot}"

    def _live_slot(self, table: Table) -> int:
        return int(self._is_marked(table, _LIVE_SLOT.format(1)))

    def _inherits(self, table: Table) -> bool:
        return self.base is not None and any(
            table.qualified_name == t.qualified_name for t in DETAIL_TABLES
        )

    def _is_marked(self, table: Table, marker: str) -> bool:
        return self._files.exists(f"{self._folder(table)}/{marker}")

    def _awaits_fill(self, table: Table) -> bool:
        return (
            self._inherits(table) or self._is_marked(table, _FILL_STARTED)
        ) and not self.exists(table)

    def _data(self, table: Table) -> str:
        return self.location(table) + (
            "" if table.partition_by else f"/{_WHOLE_COLUMN}={_WHOLE_VALUE}"
        )

    def _stored_partitions(
        self, table: Table, partition_values: PartitionValues | None
    ) -> list[str]:
        location = self.location(table)
        value_glob = (
            "*"
            if partition_values is None
            else "{" + ",".join(map(str, partition_values)) + "}"
        )
        names = self._files.names(
            f"{location}/{table.partition_by or _WHOLE_COLUMN}={value_glob}"
        )
        return [f"{location}/{name}" for name in names]

    def _scan(self, table: Table, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(table.ddl).option("basePath", self._data(table))
        return reader.parquet(*paths).selectExpr(*table.columns)

    def _empty(self, table: Table) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def _fill_beside(
        self, existing_df: DataFrame, table: Table, rows: DataFrame, tally: str | None
    ) -> int | None:
        """Run the first write to a table backed by ``base``, copying ``existing_df`` without counting its rows."""
        counted_df = rows.selectExpr("*", f"{tally or 0} AS _counted")
        return self.fill(
            table,
            counted_df.unionByName(existing_df, allowMissingColumns=True),
            tally and "_counted",
        )

    def _overwrite(
        self,
        table: Table,
        rows: DataFrame,
        tally: str | None,
        partition_values: PartitionValues | None = None,
    ) -> int | None:
        """Overwrite the given partitions, or all partitions if ``partition_values`` is None."""
        if partition_values is None and table.swapped_whole:
            return self._swap(table, rows, tally)
        old_files = {
            path: self._files.any_data_file(path)
            for path in self._stored_partitions(table, partition_values)
        }
        total = self._write(
            table,
            rows,
            "overwrite",
            tally,
            len(partition_values) if partition_values else None,
        )
        # Dynamic overwrite only replaces partitions that receive rows, so truncate any that still have an old file.
        for partition_path, old_file in old_files.items():
            if old_file and self._files.exists(old_file):
                self._empty(table).drop(
                    table.partition_by or _WHOLE_COLUMN
                ).write.parquet(partition_path, "overwrite")
        self._announce(table)
        return total

    def _swap(self, table: Table, rows: DataFrame, tally: str | None) -> int | None:
        active = self._live_slot(table)
        total = self._write(
            table, rows, "overwrite", tally, spare=self._slot(table, 1 - active)
        )
        marker, new_marker = (
            f"{self._folder(table)}/{_LIVE_SLOT.format(slot)}"
            for slot in (active, 1 - active)
        )
        self._files.touch(marker)
        self._files.rename(marker, new_marker)
        self._announce(table)
        return total

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        mode: str,
        tally: str | None,
        num_partitions: int | None = None,
        spare: str | None = None,
    ) -> int | None:
        input_columns = set(rows.columns)
        rows = rows.selectExpr(
            *(
                f"CAST({f.name if f.name in input_columns else 'NULL'} AS {f.type}) AS {f.name}"
                for f in table.fields
            ),
            f"{tally or 0} AS _tally",
        )
        if partition_col := table.partition_by:
            rows = repartition_for_write(
                rows, partition_col, num_partitions, table.arrives_balanced
            )
        observation = Observation()
        if tally:
            # Observe in the write stage, where Spark counts a retried task only once.
            rows = rows.observe(
                observation, *exprs("coalesce(sum(_tally), 0) AS total")
            )
        if not partition_col:
            # Add the column last so that Spark recognizes it as a constant and skips sorting by it.
            partition_col = _WHOLE_COLUMN
            rows = rows.selectExpr("*", f"'{_WHOLE_VALUE}' AS {_WHOLE_COLUMN}")
        writer = rows.drop("_tally").write.option(
            "partitionOverwriteMode", "static" if spare else "dynamic"
        )
        if mode == "append":
            writer = writer.options(**_COMMITTER_V1_OPTIONS)
        writer.partitionBy(partition_col).parquet(
            spare or self.location(table), mode, compression=table.compression
        )
        return observation.get["total"] if tally else None
