"""Check that query plans scale to large, skewed data, using lowered Spark size thresholds."""

import re
from contextlib import contextmanager
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when, xxhash64

from tests.comparison import assert_matches_sql
from tests.samples import message
from tillhouse.events import FEEDS, TRANSACTIONS
from tillhouse.functions.times import DAY
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.timeline import asof_join, build_validity_periods
from tillhouse.operators.upsert import (
    upsert_aggregates,
    merge_changes,
    get_latest_changes,
    with_bucket,
)
from tillhouse.plans import (
    activity,
    corrections,
    erasure,
    gold,
    layers,
    message_quality,
    purchases,
    serving,
    silver,
)
from tillhouse.sources.datasets import read_history, read_table, stream_table
from tillhouse.storage import catalog
from tillhouse.storage.buckets import BucketSpec
from tillhouse.storage.scratch import materialize, get_scratch_root
from tillhouse.storage.table import ChangeType
from tillhouse.streaming import pipeline
from tillhouse.streaming.corrections import (
    CORRECTED_GOLD_SQL,
    lakehouse_apply_corrections,
)

SMALL_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
}


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def counting_shuffled_rows(spark):
    """Yield a list that is filled on exit with the shuffle write record count of each stage run in the block."""
    context, counts = spark.sparkContext._jsc.sc(), []
    start = context.dagScheduler().numTotalJobs()
    yield counts
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(start, context.dagScheduler().numTotalJobs()),
    )
    # In a long session Spark evicts skipped stages first, regardless of age. They have no shuffle writes to count.
    stages = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        {stage for job in jobs for stage in job.stageIds},
    )
    counts.extend(
        context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_against_aggregate_splits_hot_key(spark, configure, how, hot_key):
    configure(SMALL_LIMITS)
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("key")
    df = spark.range(0, 150_000, numPartitions=16).select(
        key, xxhash64("id").alias("payload")
    )
    joined = lookup_join(
        df, df.filter("payload > 0").groupBy("key").count(), ["key"], how
    )
    assert "skew=true" in final_plan(joined.groupBy("key").max(*joined.columns))


def test_write_uses_many_tasks_for_skewed_partition_and_one_for_small_partition(
    spark, configure, lake
):
    configure(SMALL_LIMITS)
    partition_col = when(col("id") < 50, 1).otherwise(0).alias("part")
    df = spark.range(0, 150_000, numPartitions=16).select(
        partition_col, xxhash64("id").alias("payload")
    )
    folders = lake.store("bronze", "numbers", df, "part").snapshot().folders
    assert {folder.partition: min(folder.file_count, 8) for folder in folders} == {
        "0": 8,
        "1": 1,
    }


def test_upsert_rebalances_skewed_partition_in_one_shuffle(
    spark, configure, lake, monkeypatch
):
    configure(SMALL_LIMITS)
    df = spark.range(60_000).select(
        "id", (col("id") < 50).cast("int").alias("part"), col("id").alias("n")
    )
    table = lake.store("silver", "numbers", df, "part")
    commit_stats = []

    def fake_commit(base, change, merged, **_):
        commit_stats.append(
            (final_plan(merged).count("Exchange"), largest_task_share(merged) < 0.1)
        )

    monkeypatch.setattr(table, "commit", fake_commit)
    upsert_aggregates(table, df, {"n": F.sum}, batch=None)
    assert commit_stats == [(1, True)]


def test_small_upsert_shuffles_only_changed_groups(spark, lake):
    df = spark.range(60_000).select("id", lit(0).alias("part"), col("id").alias("n"))
    table = lake.store("silver", "numbers", df, "part")
    with counting_shuffled_rows(spark) as shuffle_counts:
        upsert_aggregates(table, df.filter("id < 10"), {"n": F.sum}, batch=None)
    assert 0 < sum(shuffle_counts) < 50
    assert table.read().filter("n = 2 * id").count() == 10


def test_gold_joins_only_changed_windows(spark, dataset, lake):
    def process_logs(customers):
        bodies = [
            {"customerID": customer, "logID": 1, "timestamp": "2024-01-01T10:00:00"}
            for customer in customers
        ]
        data_dir = dataset(
            bus_messages=[message(i, body) for i, body in enumerate(bodies)]
        )
        pipeline.process_backlog(lake, stream_table(spark, data_dir, "bus_messages"))

    process_logs(range(2_000))
    with counting_shuffled_rows(spark) as shuffle_counts:
        process_logs([7])
    assert 0 < sum(shuffle_counts) < 100
    assert dict(
        lake.table("gold", "enriched").read().groupBy("log_count").count().collect()
    ) == {1: 1_999, 2: 1}


@pytest.fixture
def merge_target(spark, lake):
    """Create a bucketed table of 90,000 rows, where a third share one hot key and a third have a null key."""
    key = (
        when(col("id") % 3 == 0, 7)
        .when(col("id") % 3 == 1, col("id") + 10)
        .alias("key")
    )
    df = spark.range(0, 90_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    df = with_bucket(
        df.withColumn("change", lit(None).cast("long")), "key", "change", BucketSpec(4)
    )
    table = lake.table("silver", "numbers").create_if_absent(
        df.schema, BucketSpec(4).column
    )
    table.commit(table.snapshot(), ChangeType.REWRITE, df, rebalance=False)
    return table


def test_single_key_merge_scans_only_its_bucket(spark, merge_target, monkeypatch):
    scan, scanned = merge_target.scan, []
    monkeypatch.setattr(
        merge_target,
        "scan",
        lambda base, folders: scanned.extend(folders) or scan(base, folders),
    )
    with counting_shuffled_rows(spark) as shuffle_counts:
        merge_changes(
            merge_target,
            spark.sql("SELECT 11L AS key, 0L AS payload, 1L AS change"),
            "key",
            "change",
        )
    assert len(scanned) == 1
    assert sum(shuffle_counts) < 10


def test_large_merge_shuffles_non_null_keys_once_and_splits_hot_key(
    spark, configure, merge_target
):
    configure(SMALL_LIMITS | {"spark.sql.files.maxPartitionBytes": "512k"})
    changes = spark.range(500).select(
        nullif("id", lit(0)).alias("key"), col("id").alias("payload"), "id"
    )
    with counting_shuffled_rows(spark) as shuffle_counts:
        merge_changes(
            merge_target, changes.withColumnRenamed("id", "change"), "key", "change"
        )
    assert 60_000 < sum(shuffle_counts) < 63_000
    hot_rows_per_file = (
        merge_target.read()
        .filter("key = 7 AND change = 7")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert hot_rows_per_file.agg(F.sum("count"), F.max("count") < 15_000).first() == (
        30_000,
        True,
    )


def test_restatement_aggregates_only_affected_windows(spark, dataset):
    rows = [
        {"customer_id": n // 2, "transaction_id": n, "amount": 1.0, "event_time": 0}
        for n in range(10_000)
    ]
    rows.append(rows[0] | {"transaction_id": None})
    changes = [
        rows[0] | {"change_id": 1, "customer_id": 1},
        rows[-1] | {"change_id": 2, "amount": 8.0},
    ]
    data_dir = dataset(raw_transactions=rows, transaction_updates=changes)
    with counting_shuffled_rows(spark) as shuffle_counts:
        restated = (
            corrections.silver_restate_after_updates(spark, data_dir)
            .drop("window_start")
            .collect()
        )
    assert sorted(restated) == [(0, 3.0, 10.0, 2, 1), (1, 2.0, 3.0, 2, 3)]
    assert 0 < sum(shuffle_counts) < 50


def test_erasure_rewrites_partitions_once_without_shuffling_other_customers(
    spark, dataset, lake
):
    # Synthetic customers, all active on three days. Rows with a null customer ID use customer 1's email address.
    users = [
        (None, "1@x.test"),
        *((customer_id, f"{customer_id}@x.test") for customer_id in range(1_000)),
    ]
    dates = [
        {feed.business_date: date(2024, 1, day) for feed in FEEDS} for day in (1, 2, 3)
    ]
    rows = [
        {"customer_id": n, "customer_email": email, "event_time": 0, **day}
        for n, email in users
        for day in dates
    ]
    tables = layers.set_up_lakehouse(
        lake,
        read_history(spark, dataset(**{f"raw_{feed.name}": rows for feed in FEEDS})),
    )
    with counting_shuffled_rows(spark) as shuffle_counts:
        erased_counts = erasure.erase(tables, [1]).collect()
    assert [row.rows_erased for row in erased_counts] == [6, 6, 6, 6, 6, 2, 9]
    assert 0 < sum(shuffle_counts) < 500
    partition_versions = {
        folder.partition: folder.version
        for folder in tables["bronze", "logs"].snapshot().folders
    }
    assert partition_versions == {"2024-01-01": 3, "2024-01-02": 2, "2024-01-03": 2}


def test_corrections_over_broadcast_threshold_avoid_full_table_shuffle(
    spark, configure, dataset, lake, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    monkeypatch.setattr(type(lake), "scratch", lambda _: lake)
    rows = [
        {"customer_id": n, "transaction_id": n, "amount": 1.0, "event_time": 0}
        for n in range(10_000)
    ]
    changes = [
        rows[n] | {"change_id": n, "customer_id": n + 1, "amount": 2.0}
        for n in range(0, 600, 2)
    ]
    lakehouse_apply_corrections(
        spark, dataset(**{f"raw_{feed.name}": rows for feed in FEEDS})
    )
    data_dir = dataset(transaction_updates=changes)
    with counting_shuffled_rows(spark) as shuffle_counts:
        enriched = lakehouse_apply_corrections(spark, data_dir)
    assert_matches_sql(enriched, CORRECTED_GOLD_SQL, data_dir)
    assert 0 < max(shuffle_counts) < 2_500


def test_gold_distributes_window_with_many_purchases_across_tasks(
    spark, configure, dataset
):
    configure(SMALL_LIMITS)
    rows = [
        {"customer_id": 7, "customer_email": str(n), "event_time": 0}
        for n in range(500)
    ]
    data_dir = dataset(
        **{
            f"raw_{feed.name}": rows if feed is TRANSACTIONS else rows[:99]
            for feed in FEEDS
        }
    )
    enriched = gold.enrich(silver.aggregate_all(read_history(spark, data_dir)))
    assert enriched.count() == 500 * 99 * 99
    assert largest_task_share(enriched) < 0.25


def test_gold_distributes_window_with_many_logs_and_posts_across_tasks(
    spark, configure, dataset
):
    configure(SMALL_LIMITS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        {"customer_id": 7, "customer_email": str(n), "event_time": 0}
        for n in range(500)
    ]
    data_dir = dataset(
        **{
            f"raw_{feed.name}": rows[:2] if feed is TRANSACTIONS else rows
            for feed in FEEDS
        }
    )
    enriched = gold.enrich(silver.aggregate_all(read_history(spark, data_dir)))
    assert enriched.count() == 2 * 500 * 500
    assert largest_task_share(enriched) < 0.25


def test_timeline_operators_distribute_hot_key_across_tasks(spark, configure):
    configure(SMALL_LIMITS | {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(30_000).selectExpr(
        "7 AS key", "timestamp_seconds(id) AS time", "id AS value"
    )
    for result in (
        asof_join(df.drop("value"), df, "key", "time", "value", DAY).filter(
            "matched_time = time"
        ),
        build_validity_periods(df, "key", "time", "value"),
    ):
        assert result.count() == 30_000
        assert largest_task_share(result) < 0.1


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    changes = get_latest_changes(
        read_table(spark, small_dir, "transaction_updates"),
        "transaction_id",
        "change_id",
    )
    for result in (changes, purchases.top_customers_per_day(spark, small_dir)):
        assert re.search(r"WindowGroupLimit .* Partial", final_plan(result))


@pytest.mark.parametrize(
    "job", [activity.gold_all_activity, purchases.transaction_log_outcomes]
)
def test_feeds_are_combined_in_one_shuffle_without_a_join(spark, small_dir, job):
    plan = final_plan(job(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
    assert "customer_email" not in plan


def test_message_body_is_parsed_once_for_all_fields(spark, small_dir):
    assert (
        final_plan(message_quality.event_rule_violations(spark, small_dir)).count(
            "from_json"
        )
        == 1
    )


def test_customer_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(customer_id,29)" in final_plan(
        serving.serve_gold_customer(spark, small_dir)
    )


def test_date_filter_on_catalog_table_prunes_partitions(spark, awkward_dir, lake):
    table = layers.store_bronze(
        lake, TRANSACTIONS, read_table(spark, awkward_dir, "raw_transactions")
    )
    catalog.register(table)
    df = spark.sql(
        f"SELECT * FROM {table.name} WHERE last_transaction_date BETWEEN '2023-11-14' AND '2024-01-14'"
    )
    assert re.search(
        r"PartitionFilters: \[.*last_transaction_date#\d+ >= 2023-11-14", final_plan(df)
    )
    assert len(df.inputFiles()) == 2


def test_date_range_without_matching_partitions_reads_no_files(spark, small_dir):
    result = serving.serve_transactions_date_range(
        spark, small_dir, date(1990, 1, 1), date(1990, 12, 31)
    )
    assert (result.inputFiles(), result.count()) == ([], 0)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
