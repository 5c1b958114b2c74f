"""Tests for streaming behavior across micro-batches."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.comparison import assert_matches_sql, collect_rows
from tests.failures import crash_after_one_commit
from tests.samples import message, utc
from tillhouse.events import FEEDS, LOGS
from tillhouse.plans import layers, serving
from tillhouse.sources import bus
from tillhouse.sources.datasets import (
    read_history,
    read_table,
    stream_history,
    stream_table,
)
from tillhouse.sources.replay import Replay, split_by_arrival
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming import (
    bronze,
    corrections,
    customers,
    final_windows,
    ingest,
    metrics,
    monitors,
    pipeline,
    purchases,
    silver,
)
from tillhouse.streaming.runner import (
    COMPACT_AFTER_COMMITS,
    Schedule,
    await_streams,
    start_stream,
)


def test_running_streams_keep_catalog_tables_up_to_date(spark, dataset, lake):
    messages = samples.make_edge_case_tables()["bus_messages"]
    data_dir = dataset()
    queries = pipeline.start(
        lake, stream_table(spark, data_dir, "bus_messages"), "500 milliseconds"
    )
    try:
        for batch in (messages[:90], messages[90:]):
            dataset(bus_messages=batch)
            for query in queries:
                query.processAllAvailable()
            enriched = spark.table(f"{lake.schema('gold')}.enriched")
            assert_matches_sql(
                serving.aggregate_by_customer(enriched),
                pipeline.BUS_ROLLUP_SQL,
                data_dir,
            )
    finally:
        for query in queries:
            query.stop()
    for table in (lake.table(*name) for name in layers.MEDALLION_TABLES):
        assert spark.table(table.name).count() == table.read().count() > 0


def test_backfill_repairs_silver_and_gold_without_double_counting_backlog(
    spark, dataset, lake
):
    messages = samples.make_edge_case_tables()["bus_messages"]
    data_dir = dataset(bus_messages=messages[:90])
    source = stream_table(spark, data_dir, "bus_messages")
    pipeline.process_backlog(lake, source)
    logs = lake.table("silver", "logs")
    logs.overwrite(logs.read(partitions=()), {"2024-01-31", "2024-02-01"})
    dataset(bus_messages=messages[90:])
    await_streams(bronze.start(lake, source))

    pipeline.backfill(lake, LOGS, date(2024, 1, 31), date(2024, 2, 1))
    pipeline.process_backlog(lake, source)
    rollup = serving.aggregate_by_customer(lake.table("gold", "enriched").read())
    assert_matches_sql(rollup, pipeline.BUS_ROLLUP_SQL, data_dir)


def test_bronze_stream_compacts_small_files(spark, dataset, lake):
    num_batches = COMPACT_AFTER_COMMITS + 1
    for i in range(num_batches):
        data_dir = dataset(
            bus_messages=[message(i, {"logID": i, "logDate": "2024-02-26"})]
        )
    source = bus.from_capture(
        spark, f"{data_dir}/bus_messages.parquet", maxFilesPerTrigger="1"
    )
    await_streams(bronze.start(lake, source, [LOGS]))
    table = lake.table("bronze", "logs")
    assert sorted(row.log_id for row in spark.table(table.name).collect()) == list(
        range(num_batches)
    )
    assert len(table.read().inputFiles()) == 2


def test_deduplicated_messages_can_replace_bus_source(spark, dataset, lake):
    data_dir = dataset(bus_messages=[message(i, {"logID": i // 2}) for i in range(6)])
    await_streams(
        ingest.start_deduplication(lake, stream_table(spark, data_dir, "bus_messages"))
    )
    await_streams(
        bronze.start(lake, lake.table(*ingest.UNIQUE_MESSAGES).stream(), [LOGS])
    )
    assert sorted(
        row.log_id for row in lake.table("bronze", "logs").read().collect()
    ) == [0, 1, 2]


def test_deduplication_keeps_earliest_message_when_files_arrive_in_reverse_order(
    spark, dataset, lake
):
    for day in (29, 28, 27):
        data_dir = dataset(
            bus_messages=[
                message(day, {"logID": 1}, f"2024-02-{day}"),
                message(-day, {"logID": day}),
            ]
        )
    source = bus.from_capture(
        spark, f"{data_dir}/bus_messages.parquet", maxFilesPerTrigger="1"
    )
    await_streams(ingest.start_deduplication(lake, source))
    deduplicated = lake.table(*ingest.UNIQUE_MESSAGES)
    assert sorted(
        row.message_id for row in spark.table(deduplicated.name).collect()
    ) == [-29, -28, -27, 27]
    await_streams(bronze.start(lake, deduplicated.stream(), [LOGS]))
    assert sorted(
        row.log_id for row in lake.table("bronze", "logs").read().collect()
    ) == [1, 27, 28, 29]


def test_final_windows_are_written_once_and_evicted_from_state(spark, dataset, lake):
    def process_batch(landed_at, *event_times):
        rows = [
            {"customer_id": 1, "event_time": utc(time), "landed_at": utc(landed_at)}
            for time in event_times
        ]
        data_dir = dataset(
            **{
                f"raw_{feed.name}": [row | {feed.record_id: 1} for row in rows]
                for feed in FEEDS
            }
        )
        history = stream_history(spark, data_dir)
        await_streams(
            final_windows.start(lake, history),
            final_windows.start_verdict_counts(lake, history),
        )
        finalized = lake.table(*final_windows.FINAL_WINDOWS).read().drop("window_date")
        assert_matches_sql(finalized, final_windows.FINAL_WINDOWS_SQL, data_dir)
        return finalized.count()

    assert (
        process_batch("2024-01-01 10:05", "2024-01-01 10:00", "2024-03-01 00:00") == 0
    )
    assert (
        process_batch(
            "2024-01-01 11:29:59.999999",
            "2024-01-01 10:29:59.999999",
            "2024-01-01 11:29:59.999999",
        )
        == 0
    )
    assert (
        process_batch("2024-01-01 11:30", "2024-01-01 11:30", "2024-01-01 10:10") == 1
    )
    assert lake.table(*final_windows.OPEN_WINDOWS).read().count() == 2
    counts = final_windows.left_out(lake.table(*final_windows.STATUS_COUNTS).read())
    assert sorted(counts.collect()) == sorted(
        (feed.name, 4, 0, 0, 1, 1) for feed in FEEDS
    )


def test_watermark_survives_restart_when_only_one_feed_advances(
    spark, dataset, lake, caplog
):
    def process_batch(**feed_times):
        times = {
            name: [utc(f"2024-01-01 {time}") for time in values]
            for name, values in feed_times.items()
        }
        tables = {
            f"raw_{n}": [
                {"customer_id": 1, "event_time": t, "landed_at": t} for t in times[n]
            ]
            for n in times
        }
        await_streams(
            final_windows.start(lake, stream_history(spark, dataset(**tables)))
        )
        return lake.table(*final_windows.FINAL_WINDOWS).read().count()

    assert (
        process_batch(
            transactions=["10:00", "15:00"], logs=["10:00", "15:00"], posts=["10:00"]
        )
        == 0
    )
    assert process_batch(posts=["15:05"]) == 1
    assert process_batch(transactions=["10:00"], logs=["10:00"], posts=["10:00"]) == 1
    assert "leave out 3 rows" in caplog.text


def test_final_windows_backlog_resumes_after_crash(spark, small_dir, lake, monkeypatch):
    history = read_history(spark, small_dir)
    replays = {
        feed: Replay(df, "landed_at", 3, lake.folder(feed.name))
        for feed, df in history.items()
    }
    streams = {feed: replay.stream() for feed, replay in replays.items()}
    for _ in zip(*(replay.deliveries() for replay in replays.values()), strict=True):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up by the test"
        ):
            crash_after_one_commit(patch)
            await_streams(final_windows.start(lake, streams))
        await_streams(final_windows.start(lake, streams))
    finalized = lake.table(*final_windows.FINAL_WINDOWS).read().drop("window_date")
    assert_matches_sql(finalized, final_windows.FINAL_WINDOWS_SQL, small_dir)


def test_restart_preserves_bucket_count(spark, dataset, lake):
    data_dir = dataset(raw_transactions=[{"customer_id": i} for i in range(20)])
    inputs = read_table(spark, data_dir, "raw_transactions"), stream_table(
        spark, data_dir, "bus_messages"
    )
    await_streams(customers.start_totals(lake, *inputs, buckets=3))
    with pytest.raises(ValueError, match="has 3 buckets"):
        customers.start_totals(lake, *inputs, buckets=4)
    dataset(bus_messages=[message(i, {"customerID": i}) for i in range(20)])
    await_streams(customers.start_totals(lake, *inputs))
    assert lake.table(*customers.CUSTOMER_TOTALS).read().count() == 20


def test_stateful_stream_does_not_modify_caller_session_config(spark, small_dir, lake):
    original_conf = spark.conf.getAll
    transactions = stream_table(spark, small_dir, "raw_transactions")
    query = purchases.start_sliding_revenue(lake, transactions, state_partitions=2)
    await_streams(query)
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_corrections_propagate_to_gold_despite_crash_after_commit(
    spark, dataset, lake, monkeypatch, configure, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    monkeypatch.setattr(Lakehouse, "scratch", lambda _: lake)
    rows = [
        {"customer_id": 1, "event_time": utc(day), "transaction_id": 5}
        for day in ("2024-01-01", "2024-01-02")
    ]
    data_dir = dataset(raw_transactions=rows[:1], raw_logs=rows, raw_posts=rows)
    corrections.lakehouse_apply_corrections(spark, data_dir)
    dataset(transaction_updates=[rows[1] | {"change_id": 1}])
    for _ in range(3):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made up by the test"
        ):
            crash_after_one_commit(patch)
            corrections.lakehouse_apply_corrections(spark, data_dir)
    corrected_rows = collect_rows(
        corrections.lakehouse_apply_corrections(spark, data_dir)
    )
    assert [row["window_start"] for row in corrected_rows] == [utc("2024-01-02")]
    assert spark.table(lake.table("silver", "transactions").name).count() == 1


def test_feed_replayed_in_single_batch_advances_watermark(spark, dataset):
    def make_rows(*time_pairs):
        times = [
            (utc(f"2024-01-01 {event}"), utc(f"2024-01-01 {landed}"))
            for event, landed in time_pairs
        ]
        return [
            {"customer_id": 1, "event_time": event, "landed_at": landed}
            for event, landed in times
        ]

    sparse_rows = make_rows(("10:00", "10:00"), ("15:00", "15:00"))
    posts = make_rows(
        ("10:00", "10:00"), ("12:00", "12:00"), ("09:00", "13:00"), ("09:00", "14:00")
    )
    data_dir = dataset(
        raw_transactions=sparse_rows, raw_logs=sparse_rows, raw_posts=posts
    )
    assert final_windows.stream_gold_bounded_lateness(spark, data_dir).count() == 1


@pytest.mark.parametrize("order", ["heavy first", "heavy last", "mixed"])
def test_heavy_hitter_estimates_are_within_error_bound_in_any_order(
    spark, dataset, lake, order
):
    ids = [1] * 6000 + [2] * 100 + [3] * 79 + [None] * 500 + list(range(10, 13831))
    if order == "heavy last":
        ids.reverse()
    elif order == "mixed":
        random.Random(0).shuffle(ids)
    for start in range(0, len(ids), 6050):
        data_dir = dataset(
            raw_logs=[
                {"customer_id": customer} for customer in ids[start : start + 6050]
            ]
        )
        await_streams(
            monitors.start_frequent_customers(
                lake, stream_table(spark, data_dir, "raw_logs")
            )
        )

    summary = lake.table(*monitors.FREQUENT_CUSTOMERS).read()
    exact_counts = Counter(ids)
    heavy_hitters = monitors.heavy_customers(summary).collect()
    assert sorted((row.customer_id, row.total_rows) for row in heavy_hitters) == [
        (1, 20_000),
        (2, 20_000),
    ]
    assert all(
        abs(row.estimated_rows - exact_counts[row.customer_id]) <= 20
        for row in heavy_hitters
    )
    assert summary.count() < 10


def test_replay_delivers_rows_exactly_once_in_arrival_order(spark, awkward_dir, lake):
    logs = read_table(spark, awkward_dir, "raw_logs")
    replay = Replay(logs, "landed_at", slices=3, folder=lake.folder("replay"))
    table = lake.table("bronze", "logs").create_if_absent(logs.schema)
    arrival_times = sorted(row["landed_at"] for row in collect_rows(logs))
    batch_sizes = []
    for _ in replay.deliveries():
        await_streams(
            start_stream(lake, "copy", replay.stream(), table.append, [table])
        )
        delivered = sorted(row["landed_at"] for row in collect_rows(table.read()))
        assert delivered == arrival_times[: len(delivered)]
        batch_sizes.append(len(delivered) - sum(batch_sizes))
    assert sum(batch_sizes) == len(arrival_times)
    assert batch_sizes == [
        batch.count() for batch in split_by_arrival(logs, "landed_at", 3)
    ]


def test_resumed_replay_reuses_existing_slices(spark, lake):
    df = spark.range(1000)
    replay_dir = lake.folder("replay")
    next(Replay(df, "id", 12, replay_dir).deliveries())
    assert list(Replay(df, "id", 2, replay_dir).deliveries()) == list(range(12))
    delivered = spark.read.parquet(f"{replay_dir}/delivered-*")
    assert sorted(row.id for row in delivered.collect()) == list(range(1000))
    assert len(delivered.inputFiles()) == 12


def test_bus_backlog_is_processed_in_bounded_batches(spark, dataset, lake, monkeypatch):
    monkeypatch.setattr(bus, "_BATCH_BYTES_PER_TASK", 1)
    for i in range(3):
        data_dir = dataset(bus_messages=[message(i, {"logID": i})])
    query = bronze.start(lake, bus.read_captured_messages(spark, data_dir), [LOGS])
    await_streams(query)
    assert [progress.numInputRows for progress in query.recentProgress] == [1, 1, 1]


def test_metrics_report_covers_all_medallion_streams(spark, awkward_dir):
    report = {
        row["stream"]: row
        for row in collect_rows(metrics.stream_run_metrics(spark, awkward_dir))
    }
    message_count = read_table(spark, awkward_dir, "bus_messages").count()
    assert set(report) == {f"{layer}_{name}" for layer, name in layers.MEDALLION_TABLES}
    for name, row in report.items():
        assert (row["batches"] > 0, row["backlog_rows"]) == (True, 0)
        assert (
            min(row["rows_per_second"], row["state_rows"], row["state_bytes_per_batch"])
            > 0
        )
        assert row["input_rows"] == message_count or name == "gold_enriched"


def make_hourly_events(start_hour, end_hour):
    times = [
        (utc("2024-02-26") + timedelta(hours=hour)).isoformat()
        for hour in range(start_hour, end_hour)
    ]
    return [
        message(start_hour + i, {"customerID": 1, "timestamp": time})
        for i, time in enumerate(times)
    ]


def test_recorder_tracks_size_and_backlog_of_every_micro_batch(
    spark, dataset, lake, configure
):
    configure({"spark.sql.streaming.numRecentProgressUpdates": "2"})
    for start_hour in range(0, 20, 5):
        data_dir = dataset(bus_messages=make_hourly_events(start_hour, start_hour + 5))
    source = bus.from_capture(
        spark, f"{data_dir}/bus_messages.parquet", maxFilesPerTrigger="1"
    )
    with metrics.ProgressRecorder(
        lake, read_table(spark, data_dir, "bus_messages").count
    ) as recorder:
        await_streams(
            bronze.start(
                lake, source, [LOGS], Schedule(after_batch=recorder.after_batch)
            )
        )
    batches = metrics.get_batch_history(lake).orderBy("batch_id").collect()
    assert [(row.input_rows, row.waiting_rows) for row in batches] == [
        (5, 15),
        (5, 10),
        (5, 5),
        (5, 0),
    ]
    assert all(row.grown_bytes > 0 for row in batches)
    [report] = metrics.build_stream_report(lake).collect()
    assert (report.peak_backlog_rows, report.state_bytes_per_batch) == (
        15,
        report.state_bytes / 4,
    )


def test_metrics_report_shows_backlog_per_layer(spark, dataset, lake):
    data_dir = dataset(bus_messages=make_hourly_events(0, 3))
    source = stream_table(spark, data_dir, "bus_messages")
    with metrics.ProgressRecorder(lake) as recorder:
        schedule = Schedule(after_batch=recorder.after_batch)
        pipeline.process_backlog(lake, source, after_batch=recorder.after_batch)
        dataset(bus_messages=make_hourly_events(3, 8))
        await_streams(bronze.start(lake, source, schedule=schedule))
        await_streams(
            silver.start(lake, LOGS, lake.table("bronze", "logs").stream(), schedule)
        )
    dataset(bus_messages=make_hourly_events(8, 10))

    report = metrics.build_stream_report(
        lake, read_table(spark, data_dir, "bus_messages")
    )
    assert dict(report.select("stream", "backlog_rows").collect()) == {
        "bronze_transactions_logs_posts": 2,
        "silver_transactions": 5,
        "silver_logs": 0,
        "silver_posts": 5,
        "gold_enriched": 5,
    }
