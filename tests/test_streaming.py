"""Test streams across micro-batches, including recovery from a failure between a write and its checkpoint commit."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerspark import Books, TableFolder, Warehouse, schema
from ledgerspark.plain_sql import load_sql
from ledgerspark.plans.calculate import fill_turnover, read_report
from ledgerspark.plans.load import load_table
from ledgerspark.sources.extracts import (
    POSTING_EXTRACT,
    SNAPSHOT_EXTRACT,
    CsvFolder,
    LineTables,
)
from ledgerspark.streaming import files, postings
from tests.small_bank import JANUARY
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    day,
    collect_sorted_rows,
)


def stop_after_next_write(monkeypatch, warehouse, method, table):
    original_write = getattr(warehouse, method)

    def write_then_fail(target, *args, **kwargs):
        result = original_write(target, *args, **kwargs)
        if target.name == table.name:
            raise OSError("power cut")
        return result

    monkeypatch.setattr(warehouse, method, write_then_fail)


def run_with_restart(monkeypatch, start_query, warehouse, method, table):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        stop_after_next_write(patch, warehouse, method, table)
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize(
    ("follow", "arguments", "table", "statement"),
    [
        (postings.follow_turnover, [], schema.TURNOVER, "stream_daily_turnover"),
        (
            postings.follow_balances,
            [JANUARY.first],
            schema.CURRENT_BALANCES,
            "stream_current_balance",
        ),
        (postings.follow_form101, [JANUARY], schema.REPORT, "stream_form101"),
        (postings.monitor_arrivals, [], schema.ARRIVALS, "stream_arrival_monitor"),
    ],
    ids=["turnover", "balances", "form101", "arrivals"],
)
def test_result_is_unaffected_by_micro_batching_and_restart(
    spark, awkward, tmp_path, monkeypatch, follow, arguments, table, statement
):
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), base=TableFolder(spark, awkward)
    )
    all_postings = pq.read_table(f"{awkward}/ft_posting_f.parquet")
    landing_dir = tmp_path / "ft_posting_f.parquet"
    landing_dir.mkdir()

    def start_query():
        stream_df = TableFolder(spark, str(tmp_path)).stream(
            schema.STAMPED_POSTINGS, maxFilesPerTrigger="1"
        )
        return follow(warehouse, stream_df, *arguments, str(tmp_path / "checkpoint"))

    pq.write_table(all_postings[:200], landing_dir / "first.parquet")
    start_query().awaitTermination()
    pq.write_table(all_postings[200:203], landing_dir / "second.parquet")
    pq.write_table(all_postings[203:], landing_dir / "third.parquet")
    run_with_restart(
        monkeypatch,
        start_query,
        warehouse,
        "replace_partitions" if table.partition_by else "replace",
        table,
    )
    stored_df = (
        read_report(warehouse, JANUARY)
        if table == schema.REPORT
        else warehouse.read(table).drop("bucket")
    )
    assert_matches_sql(stored_df, awkward, load_sql(statement))


def test_form101_is_fully_initialized_before_first_posting(spark, bank, tmp_path):
    warehouse = bank()
    (tmp_path / "ft_posting_f.parquet").mkdir()
    stream_df = TableFolder(spark, str(tmp_path)).stream(schema.STAMPED_POSTINGS)
    postings.follow_form101(
        warehouse, stream_df, JANUARY, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert collect_sorted_rows(read_report(warehouse, JANUARY)) == collect_sorted_rows(
        Books(bank(ft_posting_f=[])).form101(JANUARY)
    )


def write_csv(output_dir: Path, name: str, *lines: str) -> None:
    output_dir.mkdir(exist_ok=True)
    (output_dir / f"{name}.csv").write_text("\n".join(lines))


def test_posting_ingest_deduplicates_across_files_and_restarts(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "inbox"
    header = "oper_date;credit_account_rk;debet_account_rk;credit_amount"

    def start_query():
        return files.ingest_postings(
            warehouse, CsvFolder(spark, str(landing_dir)), str(tmp_path / "checkpoint")
        )

    write_csv(
        landing_dir, "ft_posting_f_9", header, "9.1.2018;1;2;12.5", "9.1.2018;1;2;12.5"
    )
    start_query().awaitTermination()
    write_csv(
        landing_dir, "ft_posting_f_1", header, "09.01.2018;1;2;12.50", "10.1.2018;1;2"
    )
    write_csv(
        landing_dir, "ft_posting_f_2", header, "11.1.2018;1;2;1", "a made-up bad line"
    )
    run_with_restart(monkeypatch, start_query, warehouse, "append", schema.POSTINGS)
    assert collect_sorted_rows(warehouse.read(schema.POSTINGS)) == [
        (day("2018-01-09"), 1, 2, 12.5, None),
        (day("2018-01-10"), 1, 2, None, None),
    ]
    assert collect_sorted_rows(
        warehouse.read(schema.QUARANTINE), "file_name", "line_id"
    ) == [("ft_posting_f_2.csv", 3)]


def test_balance_upsert_keeps_values_from_latest_file(
    spark, bank, tmp_path, monkeypatch
):
    warehouse = bank()
    landing_dir = tmp_path / "inbox"

    def start_query():
        source = CsvFolder(spark, str(landing_dir))
        return files.upsert_files(
            warehouse, source, SNAPSHOT_EXTRACT, str(tmp_path / "checkpoint")
        )

    write_csv(
        landing_dir,
        "ft_balance_f_1",
        "on_date,account_rk,currency_rk,balance_out",
        "31.12.2017,1,35,1",
    )
    start_query().awaitTermination()
    write_csv(
        landing_dir,
        "ft_balance_f_3",
        "on_date,account_rk,balance_out",
        "31.12.2017,1,3",
    )
    write_csv(
        landing_dir,
        "ft_balance_f_2",
        "on_date,account_rk,balance_out",
        "31.12.2017,1,2",
        "31.12.2017,2,",
    )
    run_with_restart(
        monkeypatch, start_query, warehouse, "replace_partitions", schema.SNAPSHOTS
    )
    stored_rows = collect_sorted_rows(
        warehouse.read(schema.SNAPSHOTS), "account_rk", "currency_rk", "balance_out"
    )
    assert stored_rows == [(1, 35, 3), (2, 34, None), (3, 35, 10), (4, 44, 20)]


@pytest.mark.parametrize("files_per_batch", [1, 2, 1000])
def test_streaming_out_of_order_files_matches_batch_load(
    spark, bank, tmp_path, monkeypatch, files_per_batch
):
    stream_warehouse = bank()
    batch_warehouse = bank()
    landing_dir = tmp_path / "inbox"
    write_csv(
        landing_dir,
        "ft_balance_f_a",
        "on_date,account_rk,currency_rk,balance_out",
        "31.12.2017,1,7,111",
        "1.1.2018,9,7,1",
    )
    write_csv(
        landing_dir,
        "ft_balance_f_b",
        "on_date,account_rk,balance_out",
        "31.12.2017,1,222",
        "31.12.2017,2,5",
    )
    write_csv(
        landing_dir,
        "ft_balance_f_c",
        "on_date,account_rk,balance_out",
        "31.12.2017,2,",
        "1.1.2018,9,3",
    )
    for age_minutes, path in enumerate(sorted(landing_dir.iterdir())):
        os.utime(path, (path.stat().st_mtime - 60 * age_minutes,) * 2)
    source = CsvFolder(spark, str(landing_dir), files_per_batch)

    def start_query():
        return files.upsert_files(
            stream_warehouse, source, SNAPSHOT_EXTRACT, str(tmp_path / "checkpoint")
        )

    run_with_restart(
        monkeypatch,
        start_query,
        stream_warehouse,
        "replace_partitions",
        schema.SNAPSHOTS,
    )
    load_table(batch_warehouse, SNAPSHOT_EXTRACT, source.lines(SNAPSHOT_EXTRACT))
    stored_rows = collect_sorted_rows(stream_warehouse.read(schema.SNAPSHOTS))
    assert stored_rows == collect_sorted_rows(
        batch_warehouse.read(schema.SNAPSHOTS)
    ) and stored_rows[0][1:] == (1, 7, 222)


@pytest.mark.parametrize(
    "is_spoilt", [False, True], ids=["clean", "spoilt by its last part"]
)
@pytest.mark.parametrize(
    "extract", [POSTING_EXTRACT, SNAPSHOT_EXTRACT], ids=["postings", "snapshots"]
)
def test_multipart_file_is_fully_loaded_or_fully_rejected(
    spark, bank, tmp_path, extract, is_spoilt
):
    stream_warehouse = bank(ft_posting_f=[])
    batch_warehouse = bank()
    source = LineTables(spark, str(tmp_path), parts_per_batch=1)
    header = (
        "on_date,account_rk,balance_out"
        if extract.table.key
        else "oper_date,credit_account_rk,debet_account_rk"
    )
    last_line = "a made-up bad line" if is_spoilt else "1.1.2018,1,8"
    parts = [
        [
            (1, "a", header),
            (2, "a", "31.12.2017,2,6"),
            (3, "a", "31.12.2017,3,6"),
            (4, "b", header),
        ],
        [
            (5, "b", "31.12.2017,1,7"),
            (6, "b", "31.12.2017,2,7"),
            (7, "b", "31.12.2017,9,7"),
        ],
        [(8, "b", last_line)],
    ]
    landing_dir = tmp_path / f"{source.line_table(extract).name}.parquet"
    landing_dir.mkdir()
    for part_index, part in enumerate(parts):
        lines = [
            (*metadata, line.replace(",", extract.delimiter))
            for *metadata, line in part
        ]
        pq.write_table(
            make_arrow_table(source.line_table(extract), lines),
            landing_dir / f"{part_index}.parquet",
        )
        if extract.table.key:
            files.upsert_files(
                stream_warehouse, source, extract, str(tmp_path / "checkpoint")
            ).awaitTermination()
        else:
            files.ingest_postings(
                stream_warehouse, source, str(tmp_path / "checkpoint")
            ).awaitTermination()
    assert (
        load_table(batch_warehouse, extract, source.lines(extract)).files_refused
        == is_spoilt
    )
    assert collect_sorted_rows(
        stream_warehouse.read(extract.table)
    ) == collect_sorted_rows(batch_warehouse.read(extract.table))


def test_ingest_batch_reads_only_affected_date_partitions(spark, bank, tmp_path):
    warehouse = bank()
    warehouse.create(schema.POSTINGS)
    (other_partition_file,) = list_data_files(warehouse, schema.POSTINGS, "2018-01-09")
    other_partition_file.write_text(
        "corrupted on purpose, so that reading it would fail"
    )
    write_csv(
        tmp_path / "inbox",
        "ft_posting_f",
        "oper_date;credit_account_rk;debet_account_rk",
        "10.1.2018;8;9",
    )
    source = CsvFolder(spark, str(tmp_path / "inbox"))
    files.ingest_postings(
        warehouse, source, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert warehouse.read_days(schema.POSTINGS, [day("2018-01-10")]).count() == 3


def test_new_checkpoint_does_not_double_count_stored_turnover(bank, tmp_path):
    warehouse = bank()
    fill_turnover(warehouse, JANUARY)
    stored_rows = collect_sorted_rows(warehouse.read(schema.TURNOVER))
    stream_df = warehouse.base.stream(schema.STAMPED_POSTINGS)
    with pytest.raises(ValueError, match="would double"):
        postings.follow_turnover(warehouse, stream_df, str(tmp_path))
    postings.follow_turnover(
        warehouse, stream_df, str(tmp_path), rebuild=True
    ).awaitTermination()
    assert (
        stored_rows
        and collect_sorted_rows(warehouse.read(schema.TURNOVER)) == stored_rows
    )


def test_batch_rewrites_only_affected_account_buckets(
    spark, bank, tmp_path, monkeypatch
):
    monkeypatch.setattr(postings, "_ACCOUNTS_PER_BUCKET", 50)
    accounts = [
        ("2018-01-01", "2018-01-31", key, "30102", "А", 34, "643") for key in range(200)
    ]
    warehouse = bank(md_account_d=accounts)
    landing_dir = tmp_path / "ft_posting_f.parquet"
    landing_dir.mkdir()

    def stream_posting(credit_account, debit_account):
        posting = make_arrow_table(
            schema.STAMPED_POSTINGS,
            [("2018-01-09", credit_account, debit_account, 5, 5)],
        )
        pq.write_table(posting, landing_dir / f"{credit_account}.parquet")
        stream_df = TableFolder(spark, str(tmp_path)).stream(schema.STAMPED_POSTINGS)
        postings.follow_balances(
            warehouse, stream_df, JANUARY.first, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return list_data_files(warehouse, schema.CURRENT_BALANCES)

    files_before = stream_posting(10, 11)
    files_after = stream_posting(12, 11)
    assert len(files_after) == 5 and 1 <= len(files_after - files_before) <= 2
    updated_df = warehouse.read(schema.CURRENT_BALANCES).where(
        "account_rk BETWEEN 10 AND 12"
    )
    assert collect_sorted_rows(updated_df, "account_rk", "balance_out") == [
        (10, -5),
        (11, 10),
        (12, -5),
    ]
