"""Fault injection helpers for tests."""

from itertools import count

import pytest
from pyspark.sql import SparkSession

from tillhouse.storage.table import Table


def crash_after_one_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail after the first table commits its micro-batch, before other tables or the checkpoint are updated."""
    original_commit = Table.commit
    call_counter = count()

    def commit_and_crash(*args, **kwargs):
        if next(call_counter) == 0:
            original_commit(*args, **kwargs)
        raise RuntimeError("crash made up by the test")

    monkeypatch.setattr(Table, "commit", commit_and_crash)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks, as happens when every executor is replaced."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def simulate_executor_loss_before_each_commit(
    monkeypatch: pytest.MonkeyPatch, spark: SparkSession
) -> None:
    original_commit = Table.commit

    def commit_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_commit(*args, **kwargs)

    monkeypatch.setattr(Table, "commit", commit_after_executor_loss)
