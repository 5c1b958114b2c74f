"""Arrival order, batch boundaries, crashes, restarts and lost executors change no stream's result."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.comparison import assert_matches_sql
from tests.failures import (
    crash_after_one_commit,
    simulate_executor_loss_before_each_commit,
)
from tests.test_results import EXPECTED
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.streaming import (
    bronze,
    corrections,
    customers,
    gold,
    ingest,
    monitors,
    pipeline,
    purchases,
    silver,
)

BUS = ["bus_messages"]
HISTORY = ["raw_transactions", "raw_logs", "raw_posts"]

STREAMED_TABLES = {
    pipeline.lakehouse_end_to_end: BUS,
    ingest.ingest_quarantine: BUS,
    ingest.stream_dedup_messages: BUS,
    ingest.stream_live_preview: BUS,
    bronze.stream_bronze_posts: BUS,
    silver.stream_silver_transactions: ["raw_transactions"],
    gold.stream_gold_enriched: HISTORY,
    gold.stream_gold_conformed: HISTORY,
    corrections.stream_merge_transactions: ["transaction_updates"],
    corrections.lakehouse_apply_corrections: ["transaction_updates"],
    customers.stream_history_plus_live_totals: BUS,
    customers.stream_customer_sessions: HISTORY,
    customers.stream_unusual_amounts: BUS,
    purchases.stream_sliding_revenue: ["raw_transactions"],
    purchases.stream_unlogged_transactions: ["raw_transactions", "raw_logs"],
    monitors.stream_error_rate_alerts: ["raw_logs"],
    monitors.bus_partition_progress: BUS,
}


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_a_stream_resumes_after_a_crash(spark, dataset, lake, monkeypatch, job):
    monkeypatch.setattr(Lakehouse, "scratch", lambda _: lake)
    tables = samples.make_edge_case_tables(seed=1)
    streamed = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    for rows in streamed.values():
        random.Random(1).shuffle(rows)

    def deliver(third: int) -> str:
        return dataset(
            **{
                n: r[len(r) * third // 3 : len(r) * (third + 1) // 3]
                for n, r in streamed.items()
            }
        )

    dataset(**tables)
    job(spark, deliver(0))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up by the test"
    ):
        crash_after_one_commit(patch)
        job(spark, deliver(1))
    simulate_executor_loss_before_each_commit(monkeypatch, spark)
    data_dir = deliver(2)
    assert_matches_sql(job(spark, data_dir), EXPECTED[job], data_dir)
