"""Tests for erasure, archiving and quarantine repair, including crash recovery and idempotency."""

from datetime import date
from functools import reduce
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.comparison import assert_matches_sql, collect_rows
from tests.failures import crash_after_one_commit
from tests.samples import message, utc
from tillhouse.events import FEEDS, LOGS
from tillhouse.plans import archive, erasure, layers
from tillhouse.sources.datasets import read_history, stream_table
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.table import Table
from tillhouse.streaming import ingest, repair
from tillhouse.streaming.runner import await_streams

# Synthetic customers: customer 1 is the erasure target and shares an email address with customer 2.
CUSTOMER_KEYS = [
    (1, "One@x.test"),
    (1, ""),
    (2, "one@x.test"),
    (None, " ONE@x.test "),
    (None, ""),
    (None, "else@x.test"),
]
RETAINED_CUSTOMER_KEYS = {CUSTOMER_KEYS[2], *CUSTOMER_KEYS[4:]}


@pytest.fixture
def seven_tables(spark, dataset, lake):
    rows = [
        {"customer_id": customer, "customer_email": email, "event_time": 0}
        for customer, email in CUSTOMER_KEYS
    ]
    return layers.set_up_lakehouse(
        lake,
        read_history(spark, dataset(**{f"raw_{feed.name}": rows for feed in FEEDS})),
    )


def read_customer_keys_from_files(lake):
    files = (pq.ParquetFile(path) for path in Path(lake.root).rglob("*.parquet"))
    return {
        (row["customer_id"], row["customer_email"])
        for file in files
        for row in file.read().to_pylist()
    }


@pytest.mark.parametrize("commits_before_crash", [2, 8])
def test_erasure_retry_removes_customer_from_all_files(
    lake, seven_tables, monkeypatch, commits_before_crash
):
    original_commit = Table.commit
    call_counter = count()

    def commit_or_crash(*args, **kwargs):
        if next(call_counter) >= commits_before_crash:
            raise RuntimeError("crash made up by the test")
        original_commit(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made up by the test"
    ):
        patch.setattr(Table, "commit", commit_or_crash)
        erasure.erase(seven_tables, [1])
    assert [row.rows_after for row in erasure.erase(seven_tables, [1]).collect()] == [
        3
    ] * 6 + [1]
    assert read_customer_keys_from_files(lake) == RETAINED_CUSTOMER_KEYS
    assert [
        lake.spark.table(table.name).count() for table in seven_tables.values()
    ] == [3] * 6 + [1]
    assert {row.rows_erased for row in erasure.erase(seven_tables, [1]).collect()} == {
        0
    }


@pytest.mark.parametrize("days", [[None], [None, date(2024, 1, 1), date(2024, 1, 2)]])
def test_erasure_retry_matches_email_linked_to_customer_in_only_one_table(
    spark, dataset, lake, monkeypatch, days
):
    anonymous_row = {"customer_email": "one@x.test", "event_time": 0}
    log_rows = [anonymous_row | {"customer_id": 1, "log_date": day} for day in days]
    tables = layers.set_up_lakehouse(
        lake, read_history(spark, dataset(raw_logs=log_rows, raw_posts=[anonymous_row]))
    )

    def crash(*_, **__):
        raise RuntimeError("crash made up by the test")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made up by the test"
    ):
        patch.setattr(tables["bronze", "posts"], "commit", crash)
        erasure.erase(tables, [1])
    assert {row.rows_after for row in erasure.erase(tables, [1]).collect()} == {0}
    assert read_customer_keys_from_files(lake) == set()


def test_files_from_previous_run_are_listed_for_expiry_but_not_deleted(
    lake, seven_tables
):
    original_files = set(Path(lake.root).rglob("*.parquet"))
    reopened_tables = {name: lake.table(*name) for name in seven_tables}
    erasure.erase(reopened_tables, [1])
    old_dirs = tuple(
        path
        for table in reopened_tables.values()
        for path in table.superseded(before=utc("2999-01-01"))
    )
    assert all(
        path.exists() and f"file:{path}".startswith(old_dirs) for path in original_files
    )


def test_archive_retry_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, lake, monkeypatch
):
    history = read_history(spark, awkward_dir)
    date_range = (date(2019, 1, 1), date(2024, 1, 14))
    initial_load_filter = "unix_micros(landed_at) % 2 = 0"
    for feed, df in history.items():
        layers.store_bronze(
            lake, feed, df.filter(initial_load_filter) if feed is LOGS else df
        )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made up by the test"
    ):
        crash_after_one_commit(patch)
        archive.archive_dates(lake, LOGS, *date_range)
    logs = lake.table("bronze", "logs")
    logs.append(history[LOGS].filter(f"NOT {initial_load_filter}"))
    untouched_files = logs.read({"2024-01-15", None}).inputFiles()

    for feed in (*FEEDS, LOGS):
        archive.archive_dates(lake, feed, *date_range)
    summaries = (
        archive.summarize_by_month(lake, feed, layer)
        for feed in FEEDS
        for layer in ("bronze", "archive")
    )
    assert_matches_sql(
        reduce(DataFrame.union, summaries), archive.ARCHIVE_SUMMARY_SQL, awkward_dir
    )
    assert logs.read({"2024-01-15", None}).inputFiles() == untouched_files


def test_repaired_messages_are_accepted_exactly_once(spark, dataset, lake, monkeypatch):
    iso_time = "2024-03-05T08:07:00"
    ts = utc("2024-03-05 08:07")
    # Synthetic examples of producer errors.
    cases = [
        (
            {
                "CUSTOMERID": "007",
                "timestamp": "05/03/2024 8h07",
                "Amount": 2,
                "Status": "INFO",
            },
            (7, None, 2.0, ts),
        ),
        (
            {
                "customerID": 1,
                "customerId": 2,
                "TimeStamp": iso_time,
                "transactionID": "5",
            },
            (1, 5, None, ts),
        ),
        (
            {
                "customerID": None,
                "customerId": 2,
                "timestamp": iso_time,
                "transactionId": 3,
            },
            (None, 3, None, ts),
        ),
        (
            {"customerid": 1, "customerId": 1, "timestamp": iso_time, "amount": "2"},
            (None, None, None, ts),
        ),
        (
            {"customerID": "2147483648", "timestamp": iso_time, "transactionID": "-1"},
            (None, None, None, ts),
        ),
        (
            {"customerId": 1.0, "timestamp": "05/03/2024 24h00"},
            (None, None, None, None),
        ),
        ({"customerID": "1", "timestamp": "30/02/2024 8h07"}, (1, None, None, None)),
        (b'{"customerId": 1', (None, None, None, None)),
    ]
    bodies = [*(body for body, _ in cases), {"customerID": 1, "timestamp": iso_time}]
    data_dir = dataset(
        bus_messages=[
            message(message_id, body) for message_id, body in enumerate(bodies)
        ]
    )
    await_streams(
        ingest.start_quarantine(lake, stream_table(spark, data_dir, "bus_messages"))
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made up by the test"
    ):
        crash_after_one_commit(patch)
        repair.replay_quarantine(lake)
    repair.replay_quarantine(lake)

    monkeypatch.setattr(Lakehouse, "scratch", lambda _: lake)
    actual = [
        tuple(row.values())
        for row in collect_rows(repair.quarantine_repair_replay(spark, data_dir))
    ]
    assert sorted(actual) == [
        (message_id, message_id < 2, *fields)
        for message_id, (_, fields) in enumerate(cases)
    ]
    accepted_df = spark.table(lake.table(*ingest.ACCEPTED_EVENTS).name).select(
        "message_id", "log_status"
    )
    assert sorted(accepted_df.collect()) == [(0, "INFO"), (1, None), (8, None)]
