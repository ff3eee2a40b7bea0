"""Warehouse setup and migration of existing tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame

from ledgerspark.runtime import run_concurrently
from ledgerspark.schema import AUDIT_LOG, DETAIL_TABLES, MART_TABLES, Table
from ledgerspark.sources.folder import TableFolder
from ledgerspark.sources.warehouse import Warehouse

STANDARD_TABLES = (*DETAIL_TABLES, *MART_TABLES, AUDIT_LOG)


def create_warehouse(warehouse: Warehouse, source: TableFolder | None = None) -> None:
    """Create any missing standard tables. New detail and log tables are populated from ``source``, if given."""

    def create_table(table: Table) -> None:
        if (
            source is not None
            and table not in MART_TABLES
            and not warehouse.exists(table)
        ):
            warehouse.fill(table, source.read(table))
        else:
            warehouse.create(table)

    run_concurrently(
        warehouse.spark, *(partial(create_table, table) for table in STANDARD_TABLES)
    )


def describe_tables(
    warehouse: Warehouse, tables: tuple[Table, ...] = STANDARD_TABLES
) -> DataFrame:
    """Return each table's column and row counts, reading through the catalog if one is configured."""

    def describe_table(table: Table) -> DataFrame:
        in_catalog = warehouse.catalog_prefix is not None
        df = (
            warehouse.spark.table(warehouse.catalog_name(table))
            if in_catalog
            else warehouse.read(table)
        )
        return df.selectExpr(
            f"'{table.layer}' AS schema_name",
            f"'{table.name}' AS table_name",
            f"{len(df.columns)} AS column_count",
            "count(1) AS row_count",
        )

    return reduce(DataFrame.union, map(describe_table, tables))
