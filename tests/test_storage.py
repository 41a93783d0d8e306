import shutil
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from loadlens import Lake, execution
from loadlens.errors import ContractViolationError, MissingInputError
from loadlens.queries import bronze
from loadlens.storage.catalog import create_view, register_table
from loadlens.storage.contracts import TableContract
from loadlens.storage.table import SMALL_INPUT_BYTES, Table
from tests.support import (
    NAN,
    SimulatedCrash,
    assert_same_rows,
    at_hour,
    get_data_file_mtimes,
    make_df,
    collect_rows,
    crash_at_call,
)

COLUMNS = {"region": "string", "timestamp_utc": "timestamp", "mw": "double"}
KEY = ("region", "timestamp_utc")
DAILY_CONTRACT = TableContract(
    "trial.daily", COLUMNS, KEY, partition_by=("date",), null_limits={"mw": 0.5}
)
LOG_CONTRACT = TableContract(
    "trial.log", COLUMNS, KEY, partition_by=("month_start",), append_only=True
)

STORED_ROWS = [("A", at_hour(1), 1.0), ("B", at_hour(23), 2.0), ("A", at_hour(24), 3.0)]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, DAILY_CONTRACT.schema)


@pytest.fixture
def table(lake, rows):
    daily_table = lake.table(DAILY_CONTRACT)
    daily_table.overwrite(rows(*STORED_ROWS))
    return daily_table


def test_conform_reports_all_missing_columns(spark):
    with pytest.raises(ContractViolationError, match="timestamp_utc, mw"):
        DAILY_CONTRACT.conform(make_df(spark, [], "region string"))


def test_null_ratio_limit_is_inclusive(rows):
    assert (
        DAILY_CONTRACT.check(rows(("A", at_hour(0), None), ("A", at_hour(1), 1.0))) == 2
    )
    with pytest.raises(ContractViolationError, match="mw 0.6667"):
        DAILY_CONTRACT.check(
            rows(
                ("A", at_hour(0), None), ("A", at_hour(1), NAN), ("A", at_hour(2), 1.0)
            )
        )
    with pytest.raises(ContractViolationError, match="no rows"):
        DAILY_CONTRACT.check(rows())


def test_rejects_lake_root_with_glob_characters(spark):
    with pytest.raises(ValueError, match="glob"):
        Lake(spark, "/lakes/run[1]")


def test_read_raises_for_missing_table_but_not_empty_table(lake, rows):
    with pytest.raises(MissingInputError):
        lake.table(DAILY_CONTRACT).read()
    lake.table(DAILY_CONTRACT).overwrite(rows())
    assert collect_rows(lake.table(DAILY_CONTRACT).read()) == []
    lake.table(DAILY_CONTRACT).upsert(rows(*STORED_ROWS))
    assert_same_rows(lake.table(DAILY_CONTRACT).read(), STORED_ROWS)


@pytest.mark.parametrize(
    "small_input_bytes", [SMALL_INPUT_BYTES, 0], ids=["small", "large"]
)
def test_upsert_preserves_unmatched_rows_and_unaffected_partitions(
    table, rows, monkeypatch, small_input_bytes
):
    monkeypatch.setattr("loadlens.storage.table.SMALL_INPUT_BYTES", small_input_bytes)
    second_day_mtimes = get_data_file_mtimes(f"{table.path}/date=2026-01-02")
    table.upsert(rows(("A", at_hour(1), 9.0), ("C", at_hour(2), 8.0)))
    assert_same_rows(
        table.read(), [("A", at_hour(1), 9.0), ("C", at_hour(2), 8.0), *STORED_ROWS[1:]]
    )
    assert get_data_file_mtimes(f"{table.path}/date=2026-01-02") == second_day_mtimes
    [first_day_file] = get_data_file_mtimes(f"{table.path}/date=2026-01-01")
    assert pq.read_table(first_day_file)["region"].to_pylist() == ["A", "B", "C"]


def test_upsert_changed_skips_unchanged_partitions(table, rows):
    second_day_mtimes = get_data_file_mtimes(f"{table.path}/date=2026-01-02")
    table.upsert_changed(rows(("A", at_hour(1), None), STORED_ROWS[2]))
    assert_same_rows(table.read(), [("A", at_hour(1), None), *STORED_ROWS[1:]])
    assert get_data_file_mtimes(f"{table.path}/date=2026-01-02") == second_day_mtimes


def test_numbered_readings_are_sorted_within_files(spark, sample_dir):
    for path in bronze.time_order(spark, sample_dir).inputFiles():
        keys = collect_rows(pq.read_table(path, columns=["region", "row_index"]))
        assert keys == sorted(keys)


def test_replace_partitions_overwrites_only_affected_partitions(table, rows):
    second_day_mtimes = get_data_file_mtimes(f"{table.path}/date=2026-01-02")
    table.replace_partitions(rows(("C", at_hour(2), 8.0)))
    assert_same_rows(table.read(), [("C", at_hour(2), 8.0), STORED_ROWS[2]])
    assert get_data_file_mtimes(f"{table.path}/date=2026-01-02") == second_day_mtimes


def test_merge_interrupted_during_file_replacement_is_recovered_once(table, rows):
    with crash_at_call(Table, "_write_partitions", 1), pytest.raises(SimulatedCrash):
        table.upsert(rows(("A", at_hour(1), 9.0)))
    shutil.rmtree(f"{table.path}/date=2026-01-01")

    table.upsert(rows(("A", at_hour(1), 10.0)))
    table.upsert(rows(("A", at_hour(24), 11.0)))
    assert_same_rows(
        table.read(),
        [("A", at_hour(1), 10.0), STORED_ROWS[1], ("A", at_hour(24), 11.0)],
    )


def test_interrupted_merge_does_not_revert_later_overwrite(spark, lake):
    table = lake.table(
        TableContract(
            "trial.parts",
            {"part": "int", "version": "int"},
            ("part",),
            partition_by=("part",),
        )
    )
    table.overwrite(make_df(spark, [(24, 1)], table.contract.schema), part=24)
    with crash_at_call(Table, "_write_partitions", 1), pytest.raises(SimulatedCrash):
        table.upsert(make_df(spark, [(24, 2)], table.contract.schema))
    assert collect_rows(table.read()) == [(24, 2)]
    table.overwrite(make_df(spark, [(24, 3)], table.contract.schema), part=24)
    table.upsert(make_df(spark, [(1, 1)], table.contract.schema))
    assert_same_rows(table.read(), [(24, 3), (1, 1)])


def test_overwrite_interrupted_during_file_replacement_is_read_from_journal(
    table, rows
):
    with crash_at_call(Table, "_put_in_place", 1), pytest.raises(SimulatedCrash):
        table.overwrite(rows(("Z", at_hour(1), 7.0)))
    shutil.rmtree(f"{table.path}/date=2026-01-01")
    assert (
        collect_rows(table.read())
        == collect_rows(table.read_partitions_of(rows(*STORED_ROWS)))
        == [("Z", at_hour(1), 7.0)]
    )
    table.upsert(rows(STORED_ROWS[0]))
    assert_same_rows(table.read(), [("Z", at_hour(1), 7.0), STORED_ROWS[0]])


def test_append_inserts_only_new_keys_without_rewriting_files(lake, rows):
    log_table = lake.table(LOG_CONTRACT)
    log_table.append_new(rows(*STORED_ROWS[:2]))
    mtimes_before = get_data_file_mtimes(log_table.path)
    log_table.append_new(rows(("B", at_hour(23), 99.0), STORED_ROWS[2]))
    assert_same_rows(log_table.read(), STORED_ROWS)
    assert mtimes_before.items() < get_data_file_mtimes(log_table.path).items()

    register_table(lake, LOG_CONTRACT)
    assert_same_rows(lake.spark.table(LOG_CONTRACT.name).select(*COLUMNS), STORED_ROWS)


def test_register_table_creates_external_table_and_is_idempotent(spark, lake, table):
    for _ in range(2):
        register_table(lake, DAILY_CONTRACT)
    assert collect_rows(spark.sql("SHOW PARTITIONS trial.daily")) == [
        ("date=2026-01-01",),
        ("date=2026-01-02",),
    ]
    assert collect_rows(
        spark.sql("SELECT mw FROM trial.daily WHERE date = '2026-01-02'")
    ) == [(3.0,)]
    spark.sql("DROP TABLE trial.daily")
    assert_same_rows(table.read(), STORED_ROWS)
    assert all(
        path.endswith(".snappy.parquet")
        for path in get_data_file_mtimes(Path(lake.root, "trial", "daily"))
    )


def test_register_table_does_not_replace_managed_table(spark, lake):
    spark.sql("CREATE DATABASE IF NOT EXISTS trial")
    spark.sql("CREATE TABLE trial.owned (id int) USING parquet")
    with pytest.raises(ValueError, match="not an external table"):
        register_table(lake, TableContract("trial.owned", COLUMNS))


def test_view_reflects_table_overwrite(spark, lake, table, rows):
    assert create_view(lake, "trial", "daily_view", DAILY_CONTRACT).count() == 3
    table.overwrite(rows(("Z", at_hour(100), 7.0)))
    assert collect_rows(spark.table("trial.daily_view")) == [("Z", at_hour(100), 7.0)]
    table.overwrite(rows())
    assert collect_rows(spark.table("trial.daily_view")) == []


def test_staged_data_is_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with execution.staged(spark.range(3)) as staged_df:
        assert (
            staged_df.count() == 3 and len(list(checkpoint_dir.glob("staged-*"))) == 1
        )
    assert not list(checkpoint_dir.glob("staged-*"))


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.ensure_shared_dir(mock_spark)


def test_region_buckets_persist_across_overwrite_and_registration(spark, lake, rows):
    contract = replace(DAILY_CONTRACT, splittable=True)
    assert lake.split_by_region(contract, 64) and not lake.split_by_region(contract, 2)
    for _ in range(2):
        Lake(spark, lake.root).table(contract).overwrite(rows(*STORED_ROWS))
    assert (
        len(list(Path(lake.table(contract).path).glob("date=*/region_bucket=*"))) == 3
    )
    assert_same_rows(
        lake.table(contract).read_between(at_hour(0), at_hour(23)), STORED_ROWS[:2]
    )
    register_table(lake, contract)
    assert_same_rows(spark.table(contract.name).select(*COLUMNS), STORED_ROWS)


def test_existing_table_is_not_split_into_buckets(lake, table):
    contract = replace(DAILY_CONTRACT, splittable=True)
    assert not lake.split_by_region(contract, 4)
    assert_same_rows(lake.table(contract).read(), STORED_ROWS)
    with pytest.raises(ValueError, match="cannot be split"):
        lake.split_by_region(DAILY_CONTRACT, 4)


def test_evolved_schema_is_resolved_without_reading_every_file(lake, rows):
    table = lake.table(replace(DAILY_CONTRACT, open=True))
    table.overwrite(rows(*STORED_ROWS))
    table.upsert(rows(("A", at_hour(48), 4.0)).selectExpr("*", "7d as fog"))
    # Deliberately corrupt this file so that any read of its Parquet footer fails.
    next(Path(table.path).glob("date=2026-01-01/*.parquet")).write_bytes(b"damaged")
    assert_same_rows(
        table.read_between(at_hour(24), at_hour(48)).select("mw", "fog"),
        [(3.0, None), (4.0, 7.0)],
    )
