"""A read-only source with one Parquet file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.dates import on_days
from ledgerspark.periods import Days
from ledgerspark.schema import Table


@dataclass(frozen=True)
class TableFolder:
    """Tables stored as ``<path>/<table name>.parquet``."""

    spark: SparkSession
    path: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.path}/{table.name}.parquet"
        )

    def read_days(self, table: Table, days: Days) -> DataFrame:
        return self.read(table).where(on_days(table.partition_by, days))

    def stream(self, table: Table, **options: str) -> DataFrame:
        """Read the table as a stream. ``options`` such as ``maxBytesPerTrigger`` limit the micro-batch size."""
        # The braces make the path a glob, so the streaming source accepts a single file as well as a directory.
        pattern = f"{self.path}/{{{table.name}.parquet}}"
        return (
            self.spark.readStream.schema(table.ddl).options(**options).parquet(pattern)
        )
