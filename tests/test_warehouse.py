from dataclasses import replace

import pytest

from ledgerspark import Books, Warehouse, schema
from ledgerspark.plans.setup import create_warehouse
from ledgerspark.runtime import run_concurrently
from ledgerspark.sources.files import HadoopFileSystem
from tests.support import (
    list_data_files,
    day,
    with_failing_row,
    make_df,
    collect_sorted_rows,
)

TWO_DAY_SNAPSHOTS = [("2018-01-01", 1, 34, 1), ("2018-01-02", 1, 34, 2)]
UNPARTITIONED = schema.SNAPSHOTS.copy_as("ds.plain")
FULL_SWAP_TABLE = replace(schema.SNAPSHOTS, swapped_whole=True)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a warehouse"))


@pytest.mark.parametrize(
    "table",
    [schema.SNAPSHOTS, UNPARTITIONED, FULL_SWAP_TABLE],
    ids=["partitioned", "unpartitioned", "swapped whole"],
)
def test_replace_table_is_atomic(spark, warehouse, table):
    assert (
        warehouse.replace(table, make_df(spark, table, TWO_DAY_SNAPSHOTS), tally="1")
        == 2
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(
            table, with_failing_row(make_df(spark, table, [("2018-01-01", 9)]))
        )
    assert collect_sorted_rows(warehouse.read(table), "balance_out") == [(1,), (2,)]
    warehouse.replace(table, warehouse.read(table).where("balance_out = 2"))
    assert collect_sorted_rows(warehouse.read(table)) == [(day("2018-01-02"), 1, 34, 2)]
    assert (
        warehouse.replace(
            table, warehouse.read(table).where("balance_out = 3"), tally="1"
        )
        == 0
    )
    assert warehouse.read(table).isEmpty()


def test_replace_partitions_with_empty_df_clears_only_target_partitions(
    spark, warehouse
):
    table = schema.SNAPSHOTS
    warehouse.replace(table, make_df(spark, table, TWO_DAY_SNAPSHOTS))
    other_partition_files = list_data_files(warehouse, table, "2018-01-02")
    warehouse.replace_partitions(
        table, make_df(spark, table, []), [day("2018-01-01"), day("2018-01-05")]
    )
    assert collect_sorted_rows(warehouse.read(table), "on_date") == [
        (day("2018-01-02"),)
    ]
    warehouse.replace_partitions(
        table, make_df(spark, table, TWO_DAY_SNAPSHOTS[:1]), [day("2018-01-01")]
    )
    warehouse.replace_partitions(table, make_df(spark, table, []), [])
    assert warehouse.read(table).count() == 2
    assert (
        other_partition_files
        and list_data_files(warehouse, table, "2018-01-02") == other_partition_files
    )


def test_read_days_scans_only_requested_partitions(spark, warehouse):
    warehouse.replace(
        schema.SNAPSHOTS, make_df(spark, schema.SNAPSHOTS, TWO_DAY_SNAPSHOTS)
    )
    (input_file,) = warehouse.read_days(
        schema.SNAPSHOTS, [day("2018-01-02"), day("2018-01-03")]
    ).inputFiles()
    assert "on_date=2018-01-02" in input_file


def test_turnover_scans_only_requested_posting_partition(bank):
    warehouse = bank()
    warehouse.create(schema.POSTINGS)
    input_files = [
        path
        for path in Books(warehouse).turnover([day("2018-01-10")]).inputFiles()
        if "ft_posting_f" in path
    ]
    assert input_files and all("oper_date=2018-01-10" in path for path in input_files)


def test_full_swap_publishes_all_partitions_atomically(spark, warehouse, monkeypatch):
    warehouse.replace(
        FULL_SWAP_TABLE, make_df(spark, FULL_SWAP_TABLE, TWO_DAY_SNAPSHOTS)
    )
    pre_swap_df = warehouse.read(FULL_SWAP_TABLE)
    new_df = make_df(spark, FULL_SWAP_TABLE, [("2018-01-02", 9), ("2018-01-03", 9)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFileSystem, "rename", lambda *_: 1 / 0)
        warehouse.replace(FULL_SWAP_TABLE, new_df)
    assert collect_sorted_rows(warehouse.read(FULL_SWAP_TABLE), "account_rk") == [
        (1,),
        (1,),
    ]
    warehouse.replace(FULL_SWAP_TABLE, new_df)
    assert (
        collect_sorted_rows(warehouse.read(FULL_SWAP_TABLE))
        == collect_sorted_rows(new_df)
        and pre_swap_df.count() == 2
    )


def test_interrupted_initial_load_is_discarded(spark, warehouse, monkeypatch):
    table = schema.SNAPSHOTS
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFileSystem, "make_folder", lambda *_: 1 / 0)
        warehouse.fill(table, make_df(spark, table, TWO_DAY_SNAPSHOTS))
    assert list_data_files(warehouse, table) and not warehouse.exists(table)
    warehouse.append(table, make_df(spark, table, [("2018-01-03", 1)]))
    assert collect_sorted_rows(warehouse.read(table), "on_date") == [
        (day("2018-01-03"),)
    ]


def test_recover_restores_missing_partition_after_interrupted_swap(spark, warehouse):
    table = schema.SNAPSHOTS
    # Simulate a crash mid-swap: the second partition is missing and both new partitions are fully staged.
    warehouse.replace(table, make_df(spark, table, TWO_DAY_SNAPSHOTS[:1]))
    staged_df = make_df(spark, table, [(*row[:3], 9) for row in TWO_DAY_SNAPSHOTS])
    staged_df.write.partitionBy("on_date").parquet(
        f"{warehouse.location(table)}/.spark-staging-killed"
    )
    warehouse.recover(table)
    assert collect_sorted_rows(
        warehouse.read(table), "day(on_date)", "balance_out"
    ) == [(1, 1), (2, 9)]


def test_concurrent_appends_write_all_rows(spark, warehouse):
    df = make_df(spark, UNPARTITIONED, TWO_DAY_SNAPSHOTS)
    assert (
        run_concurrently(
            spark, *[lambda: warehouse.append(UNPARTITIONED, df, tally="1")] * 4
        )
        == [2] * 4
    )
    assert warehouse.read(UNPARTITIONED).count() == 8


def test_setup_preserves_existing_tables_and_keeps_catalog_in_sync(
    spark, bank, tmp_path
):
    source = bank().base
    warehouse = Warehouse(spark, str(tmp_path), catalog_prefix="setup_")
    create_warehouse(warehouse, source)
    assert spark.table("setup_ds.ft_balance_f").count() == 4
    warehouse.replace(
        schema.SNAPSHOTS, make_df(spark, schema.SNAPSHOTS, TWO_DAY_SNAPSHOTS)
    )
    warehouse.replace(schema.POSTINGS, make_df(spark, schema.POSTINGS, []))
    create_warehouse(warehouse, source)
    assert collect_sorted_rows(spark.table("setup_ds.ft_balance_f"), "balance_out") == [
        (1,),
        (2,),
    ]
    assert spark.table("setup_ds.ft_posting_f").isEmpty()
    warehouse.replace(
        schema.POSTINGS, make_df(spark, schema.POSTINGS, [("2018-03-01", 1, 2)])
    )
    assert collect_sorted_rows(
        spark.table("setup_ds.ft_posting_f"), "month(oper_date)"
    ) == [(3,)]
    assert len(spark.table("setup_dm.dm_f101_round_f").columns) == 29


def test_get_table_raises_for_unknown_name():
    assert schema.get_table("dm.dm_f101_round_f") is schema.get_table("dm_f101_round_f")
    with pytest.raises(ValueError, match="Unknown table"):
        schema.get_table("md_branch_d")
