"""Tests for keyed upserts, aggregate upserts and ordered change merges."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.operators.upsert import (
    upsert_aggregates,
    merge_changes,
    upsert,
    with_bucket,
)
from tillhouse.storage.buckets import BucketSpec
from tillhouse.storage.table import MicroBatch


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "part int, key string, n bigint")


@pytest.fixture
def table(lake, frame):
    return lake.table("silver", "numbers").create_if_absent(frame().schema, "part")


def assert_rows(table, *expected):
    assert sorted(
        map(tuple, table.read().drop("bucket_of_64").collect()), key=str
    ) == sorted(expected, key=str)


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(table, frame):
    upsert(
        table,
        frame((1, "a", 1), (1, "b", 1), (None, None, 1), (2, "a", 1)),
        ["part", "key"],
    )
    untouched_files = table.read({"2"}).inputFiles()
    for _ in range(2):
        upsert(
            table, frame((1, "a", 5), (None, None, None), (3, "c", 7)), ["part", "key"]
        )
    assert_rows(
        table, (1, "a", 5), (1, "b", 1), (None, None, None), (2, "a", 1), (3, "c", 7)
    )
    assert table.read({"2"}).inputFiles() == untouched_files


def test_upsert_into_unpartitioned_key_only_table(lake, frame):
    table = lake.store("silver", "keys", frame((1, "a", 1), (1, None, 1)).select("key"))
    upsert(table, frame((1, None, 1), (1, "b", 1)).select("key"), ["key"])
    assert_rows(table, ("a",), (None,), ("b",))


def test_upsert_rejects_duplicate_keys(table, frame):
    with pytest.raises(ValueError, match="several rows"):
        upsert(table, frame((1, None, 1), (1, None, 2)), ["part", "key"])
    assert_rows(table)


def test_upsert_aggregates_applies_each_batch_once(table, frame):
    batches = [
        frame((1, "a", 1), (1, None, None), (1, "b", None)),
        frame((1, "a", 2), (1, None, 4), (1, "b", None)),
    ]
    for batch_id in (0, 1, 1):
        upsert_aggregates(
            table, batches[batch_id], {"n": F.sum}, MicroBatch("stream", batch_id)
        )
    assert_rows(table, (1, "a", 3), (1, None, 4), (1, "b", None))


@pytest.fixture
def bucketed(lake, frame):
    """Return a factory for bucketed ``merge_changes`` targets, with ``n`` as the ordering column."""
    buckets = BucketSpec(64)
    return lambda *rows: lake.store(
        "silver",
        "merged",
        with_bucket(frame(*rows), "key", "n", buckets),
        buckets.column,
    )


def test_merge_keeps_latest_change_regardless_of_arrival_order(bucketed, frame):
    def get_unchanged_row_files():
        return sorted(
            table.read()
            .filter("n IS NULL AND NOT key <=> 'a'")
            .select("_metadata.file_path")
            .collect()
        )

    table = bucketed((1, "a", None), (2, "a", None), (1, None, None), (4, "b", None))
    untouched_files = get_unchanged_row_files()
    newer_df = frame(
        (3, "a", 9),
        (3, "a", 9),
        (1, "a", 8),
        (1, None, 5),
        (1, None, 5),
        (1, "c", 2),
        (1, "5", 1),
    )
    older_df = frame((1, "a", 7), (1, None, 6), (2, "c", 3))
    for changes_df in (newer_df, older_df, newer_df):
        merge_changes(table, changes_df, key="key", order="n")
    changed_rows = [
        (3, "a", 9),
        (3, "a", 9),
        (1, None, 5),
        (1, None, 6),
        (2, "c", 3),
        (1, "5", 1),
    ]
    assert_rows(table, (1, None, None), (4, "b", None), *changed_rows)
    assert get_unchanged_row_files() == untouched_files


def test_failed_merge_raises_and_leaves_table_unchanged(bucketed, frame):
    table = bucketed((1, "a", 1))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        merge_changes(
            table,
            frame((1, "a", 0)).withColumn("n", expr("5 DIV n")),
            key="key",
            order="n",
        )
    assert_rows(table, (1, "a", 1))
