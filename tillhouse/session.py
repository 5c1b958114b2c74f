"""Spark session configuration and concurrent execution of independent jobs."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column costs more than processing a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Unlike Spark's default, this timestamp type has statistics that allow row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A small micro-batch still writes one file per date, so avoid coalescing it into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    # With the 4 MB default, small files from old dates fill most tasks and one task gets all the recent dates.
    "spark.sql.files.openCostInBytes": "256k",
    # Listing a few months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "200",
    # Above that threshold, each task lists several folders.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Coalesce small partitions and split skewed ones in cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str = "tillhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``settings`` override the library defaults. Jobs also work with any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def estimate_task_slots(spark: SparkSession) -> int:
    """Estimate task slots. Autoscaling clusters start with few cores, so the shuffle partition count is a floor."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def with_isolated_session(
    df: DataFrame, settings: Mapping[str, str | int]
) -> DataFrame:
    """Rebind a batch or stream to a copy of its session with ``settings`` applied, leaving the original unchanged."""
    spark = df.sparkSession
    view_name = f"handover_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **settings}.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item concurrently, so one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
