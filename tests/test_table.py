"""Tests for table commits, batch replay, compaction and catalog registration."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tillhouse.storage import catalog
from tillhouse.storage.compaction import compact
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.table import MicroBatch, ChangeType
from tillhouse.streaming.runner import await_streams, start_stream

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "day date, n int")


@pytest.fixture
def table(lake, frame):
    return lake.table("bronze", "numbers").create_if_absent(frame().schema, "day")


def numbers(df):
    return sorted(row.n for row in df.collect())


def test_new_table_is_empty_and_missing_table_raises(lake, table):
    assert table.read().dtypes == [("day", "date"), ("n", "int")]
    assert numbers(table.read()) == []
    with pytest.raises(FileNotFoundError):
        lake.table("bronze", "missing").read()


def test_partition_overwrite_preserves_files_in_other_partitions(table, frame):
    table.append(frame((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    untouched_files = table.read({"2024-01-02"}).inputFiles()
    table.overwrite(frame((MONDAY, 4)), {"2024-01-01", None})
    assert numbers(table.read()) == [2, 4]
    assert table.read({"2024-01-02"}).inputFiles() == untouched_files


def test_append_skips_replayed_batches_and_rejects_second_stream(table, frame):
    for batch_id in (0, 1, 1, 0):
        table.append(frame((MONDAY, batch_id)), MicroBatch("first", batch_id))
    with pytest.raises(ValueError, match="fed by stream first"):
        table.append(frame((MONDAY, 9)), MicroBatch("second", 0))
    assert numbers(table.read()) == [0, 1]


def test_failed_write_leaves_table_unchanged(table, frame):
    table.append(frame((MONDAY, 1)))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.overwrite(
            frame((MONDAY, 1), (TUESDAY, 0)).withColumn("n", (1 / col("n")).cast("int"))
        )
    with pytest.raises(TypeError, match="has the columns"):
        table.overwrite(frame((MONDAY, 1)).withColumn("n", lit("one")))
    assert numbers(table.read()) == [1]


def test_commit_from_stale_snapshot_fails(table, frame):
    base_snapshot = table.snapshot()
    table.append(frame((MONDAY, 1)))
    with pytest.raises(FileExistsError):
        table.commit(base_snapshot, ChangeType.APPEND, frame((MONDAY, 2)))
    assert numbers(table.read()) == [1]


def test_reads_have_snapshot_isolation(table, frame):
    table.append(frame((MONDAY, 1)))
    snapshot_df = table.read()
    table.overwrite(frame((MONDAY, 2)))
    assert (numbers(snapshot_df), numbers(table.read())) == ([1], [2])


@pytest.mark.parametrize(
    ("with_rewrites", "expected"), [(False, [1, 2, 3]), (True, [1, 2, 3, 4])]
)
def test_stream_reads_each_commit_once_and_skips_compaction(
    lake, table, frame, with_rewrites, expected
):
    target = lake.table("silver", "copy").create_if_absent(frame().schema)

    def run_stream():
        await_streams(
            start_stream(
                lake, "copy", table.stream(with_rewrites), target.append, [target]
            )
        )

    run_stream()
    table.append(frame((MONDAY, 1), (None, 2)))
    run_stream()
    table.append(frame((MONDAY, 3)))
    compact(table)
    table.overwrite(frame((TUESDAY, 4)), {"2024-01-02"})
    run_stream()
    assert numbers(target.read()) == expected


def test_compaction_merges_small_files_and_is_idempotent(table, frame):
    table.append(frame((TUESDAY, 9)))
    for batch_id in range(3):
        table.append(
            frame((MONDAY, batch_id), (None, 1)), MicroBatch("stream", batch_id)
        )
    rows = sorted(table.read().collect(), key=str)
    single_file = table.read({"2024-01-02"}).inputFiles()
    compact(table)
    compacted_snapshot = table.snapshot()
    compact(table)
    assert table.snapshot() == compacted_snapshot
    assert compacted_snapshot.holds(MicroBatch("stream", 2))
    assert sorted(table.read().collect(), key=str) == rows
    assert len(table.read().inputFiles()) == 3
    assert table.read({"2024-01-02"}).inputFiles() == single_file


def test_compaction_splits_large_partition_of_identical_rows_across_files(table, frame):
    for _ in range(12):
        table.append(frame(*[(MONDAY, 1)] * 50))
    total_bytes = sum(folder.total_bytes for folder in table.snapshot().folders)
    compact(table, target_bytes=total_bytes // 4)
    assert 1 < len(table.read().inputFiles()) <= 4
    assert table.read().count() == 600


def test_lists_only_folders_superseded_before_cutoff(table, frame):
    table.append(frame((MONDAY, 1), (TUESDAY, 2)))
    for value in (3, 4):
        table.overwrite(frame((MONDAY, value)), {"2024-01-01"})
    assert table.superseded(before=datetime.now(UTC) - timedelta(hours=1)) == []

    old_dirs = tuple(
        f"{path.removeprefix('file:')}/"
        for path in table.superseded(before=datetime.now(UTC))
    )
    all_files = map(str, Path(table.path.removeprefix("file:")).rglob("*.parquet"))
    active_files = {file.removeprefix("file://") for file in table.read().inputFiles()}
    assert {file for file in all_files if not file.startswith(old_dirs)} == active_files


@pytest.mark.parametrize("partition_by", ["day", None])
def test_register_syncs_catalog_with_table_changes(spark, lake, frame, partition_by):
    table = lake.table("bronze", "numbers").create_if_absent(
        frame().schema, partition_by
    )
    operations = [
        lambda: None,
        lambda: table.append(frame((MONDAY, 1), (None, 2))),
        lambda: table.append(frame((MONDAY, 3), (None, 4))),
        lambda: compact(table),
        lambda: table.overwrite(frame((TUESDAY, 5))),
    ]
    for operation in operations:
        operation()
        catalog.register(table)
        catalog_df = spark.table(table.name).select("day", "n")
        assert sorted(catalog_df.collect(), key=str) == sorted(
            table.read().collect(), key=str
        )
    assert catalog.describe_table(spark, table.name) == (
        lake.schema("bronze"),
        "numbers",
        True,
        table.path,
    )


@pytest.mark.parametrize("whole_partitions", [True, False])
def test_all_partitions_stay_visible_during_registration(
    spark, table, frame, monkeypatch, whole_partitions
):
    table.overwrite(frame((MONDAY, 1), (TUESDAY, 2), (None, 3)))
    catalog.register(table, whole_partitions)
    table.overwrite(frame((MONDAY, 4), (TUESDAY, 5), (None, 6)))
    original_sql = spark.sql

    def run_sql_and_check_partitions(statement):
        result = original_sql(statement)
        spark.catalog.refreshTable(table.name)
        assert {row.day for row in spark.table(table.name).collect()} == {
            MONDAY,
            TUESDAY,
            None,
        }
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_check_partitions)
    catalog.register(table, whole_partitions)
    assert numbers(spark.table(table.name)) == [4, 5, 6]


def test_register_rejects_name_used_by_another_table(
    spark, lake, table, frame, tmp_path
):
    catalog.register(table)
    other_lake = Lakehouse(spark, str(tmp_path / "other"), lake.schema_prefix)
    catalog.unregister_scratch_tables(spark, [table.name])
    with pytest.raises(ValueError, match="in the catalog already"):
        catalog.register(
            other_lake.store("bronze", "numbers", frame((MONDAY, 1)), "day")
        )


def test_find_tables_matches_exact_names_only(spark, lake, frame):
    for layer, name in [
        ("bronze", "orders"),
        ("silver", "orders_daily"),
        ("gold", "orders"),
    ]:
        catalog.register(lake.table(layer, name).create_if_absent(frame().schema))
    entries = catalog.find_tables(spark, "orders")
    assert [entry.schema_name for entry in entries] == [
        lake.schema("bronze"),
        lake.schema("gold"),
    ]
    assert catalog.find_tables(spark, "order*") == []


def test_root_path_supports_special_characters(spark, lake, frame, tmp_path):
    special_char_lake = Lakehouse(
        spark, str(tmp_path / "it's a lake, 100%"), lake.schema_prefix
    )
    table = special_char_lake.store("bronze", "numbers", frame((MONDAY, 1)), "day")
    catalog.register(table)
    catalog.register(table)
    assert numbers(table.read()) == numbers(spark.table(table.name)) == [1]
