"""Gold with bounded lateness: each window is emitted once, when final, and then evicted from state.

This trades completeness for an append-only table and bounded state. Rows that arrive too late are dropped
and counted; use ``tillhouse.plans.audits.lateness`` to preview the data loss at each lateness threshold.
"""

import logging
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.events import FEEDS, Feed
from tillhouse.functions.times import shift_time, utc_date
from tillhouse.plans import activity, gold
from tillhouse.plans.silver import (
    CUSTOMER_WINDOW_KEY,
    WINDOW_DATE_COLUMN,
    WINDOW_START_SQL,
    alias_expressions,
    window_date,
    window_end,
)
from tillhouse.sources.datasets import stream_history
from tillhouse.storage.lakehouse import GOLD, OPERATIONS, SILVER, Lakehouse
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import MicroBatch, ChangeType
from tillhouse.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    await_streams,
    start_stream,
)

FINAL_WINDOWS = (GOLD, "final_windows")
OPEN_WINDOWS = (SILVER, "open_windows")
STATUS_COUNTS = (OPERATIONS, "verdict_counts")
ALLOWED_LATENESS = timedelta(hours=1)
RECORD_STATUSES = ("kept", "no_customer", "no_time", "ahead", "too_late")

_FEED_BY_LATEST_COLUMN = {f"latest_of_{feed.name}": feed for feed in FEEDS}

_log = logging.getLogger(__name__)


def start(
    lake: Lakehouse,
    bronze: Mapping[Feed, DataFrame],
    schedule: Schedule = AVAILABLE_NOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each customer window present in all three feeds, once every feed is ``lateness`` past its end.

    Each row is validated against its own ``landed_at``, so batch boundaries don't affect the result and producer clock
    skew cannot close windows early. The only state is a table of open windows. Each feed's latest event is always in
    an open window, so the watermark is recovered on restart.

    Each feed's micro-batches must arrive in ``landed_at`` order, as they do from bronze. Out-of-order rows for a
    closed window cannot be added to it and are dropped with a warning.
    """
    valid_df = activity.get_valid_records(
        {
            feed: df.filter(_classify_record(lateness) == "kept")
            for feed, df in bronze.items()
        }
    )
    max_event_times = {
        name: F.max(when(col("feed") == feed.name, col("event_time")))
        for name, feed in _FEED_BY_LATEST_COLUMN.items()
    }
    aggregations = {name: F.sum(name) for name in (*gold.MEASURES, "rows")}
    aggregations |= {
        name: F.max(name)
        for name in (*activity.PRESENCE_COLUMNS, *_FEED_BY_LATEST_COLUMN)
    }

    def aggregate_windows(df: DataFrame) -> DataFrame:
        return activity.aggregate_customer_windows(
            df, rows=count("*"), **max_event_times
        )

    def select_complete_windows(closed_df: DataFrame) -> DataFrame:
        columns = (*CUSTOMER_WINDOW_KEY, window_end(), *gold.MEASURES, window_date())
        return closed_df.filter(activity.is_in_all_feeds()).select(*columns)

    state_table = lake.table(*OPEN_WINDOWS).create_if_absent(
        aggregate_windows(valid_df).schema
    )
    final_table = lake.table(*FINAL_WINDOWS).create_if_absent(
        select_complete_windows(aggregate_windows(valid_df)).schema, WINDOW_DATE_COLUMN
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        base_snapshot = state_table.snapshot()
        state_df = state_table.scan(base_snapshot, base_snapshot.folders)
        was_closed = _is_closed(state_df, lateness)
        with cached(
            state_df.unionByName(aggregate_windows(batch_df))
            .groupBy(*CUSTOMER_WINDOW_KEY)
            .agg(*alias_expressions(aggregations))
        ) as merged_df:
            is_closed = _is_closed(merged_df, lateness)
            if (
                out_of_order_count := merged_df.filter(was_closed)
                .agg(F.sum("rows"))
                .first()[0]
            ):
                _log.warning(
                    "The final windows leave out %d rows that came after rows that landed later",
                    out_of_order_count,
                )
            # Commit the state table last, so that a replay after a crash starts from the same open windows.
            final_table.append(
                select_complete_windows(merged_df.filter(is_closed & ~was_closed)),
                batch,
            )
            open_windows_df = merged_df.filter(~is_closed).hint("rebalance")
            state_table.commit(
                base_snapshot,
                ChangeType.REWRITE,
                open_windows_df,
                replaces=base_snapshot.folders,
                batch=batch,
            )

    return start_stream(
        lake,
        "final_windows",
        valid_df,
        write_batch,
        [final_table, state_table],
        schedule,
    )


def start_verdict_counts(
    lake: Lakehouse,
    bronze: Mapping[Feed, DataFrame],
    schedule: Schedule = AVAILABLE_NOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Count the rows that ``start`` keeps or drops, by feed, ingestion date and status.

    The counts are written to a table, because streaming metrics double-count retried tasks and are lost after the run.
    """
    landed_date = utc_date("landed_at").alias("landed_date")
    classified_df = activity.union_feeds(bronze).select(
        "feed", landed_date, _classify_record(lateness).alias("verdict")
    )
    table = lake.table(*STATUS_COUNTS).create_if_absent(
        classified_df.groupBy(classified_df.columns).count().schema
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table.append(batch_df.groupBy(batch_df.columns).count(), batch)

    return start_stream(
        lake, "verdict_counts", classified_df, write_batch, [table], schedule
    )


def left_out(counts: DataFrame) -> DataFrame:
    """Pivot the stored ``counts`` to one row per feed, with a row count for each of ``RECORD_STATUSES``."""
    feeds_df = counts.sparkSession.range(1).select(
        explode(lit([feed.name for feed in FEEDS])).alias("feed")
    )
    aggregations = {
        status: F.sum(when(col("verdict") == status, col("count")).otherwise(0))
        for status in RECORD_STATUSES
    }
    return (
        counts.unionByName(feeds_df, allowMissingColumns=True)
        .groupBy("feed")
        .agg(*alias_expressions(aggregations))
    )


def stream_gold_bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history with one hour of allowed lateness and return the finalized windows.

    Dropped row counts are stored and logged.
    """
    lake = Lakehouse.scratch(spark)
    history = stream_history(spark, data_dir)
    await_streams(start(lake, history), start_verdict_counts(lake, history))
    for feed, kept_count, *dropped_counts in left_out(
        lake.table(*STATUS_COUNTS).read()
    ).collect():
        dropped_by_reason = dict(zip(RECORD_STATUSES[1:], dropped_counts, strict=True))
        _log.warning(
            "The final windows keep %d %s and leave out %d: %s",
            kept_count,
            feed,
            sum(dropped_counts),
            dropped_by_reason,
        )
    return lake.table(*FINAL_WINDOWS).read().drop(WINDOW_DATE_COLUMN)


def stream_gold_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the history with one hour of allowed lateness and return kept and dropped row counts per feed."""
    lake = Lakehouse.scratch(spark)
    await_streams(start_verdict_counts(lake, stream_history(spark, data_dir)))
    return left_out(lake.table(*STATUS_COUNTS).read())


def _classify_record(lateness: timedelta) -> Column:
    return (
        when(col("customer_id").isNull(), "no_customer")
        .when(col("event_time").isNull(), "no_time")
        .when(col("event_time") > col("landed_at"), "ahead")
        .when(shift_time("event_time", lateness) < col("landed_at"), "too_late")
        .otherwise("kept")
    )


def _is_closed(windows_df: DataFrame, lateness: timedelta) -> Column:
    """Return whether a window ends at or before the watermark: the slowest feed's latest event time minus ``lateness``."""
    max_event_micros = windows_df.agg(
        *(unix_micros(F.max(name)) for name in _FEED_BY_LATEST_COLUMN)
    ).first()
    if None in tuple(max_event_micros):
        return lit(False)
    return window_end() <= shift_time(
        timestamp_micros(lit(min(max_event_micros))), -lateness
    )


_RECORD_STATUSES_SQL = f"""
SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN event_time IS NULL THEN 'no_time'
               WHEN event_time > landed_at THEN 'ahead'
               WHEN event_time < landed_at - INTERVAL 1 HOUR THEN 'too_late' ELSE 'kept' END AS verdict
FROM ({activity.UNION_FEEDS_SQL})
"""
STATUS_COUNTS_SQL = f"""
SELECT feed, {", ".join(f"count(*) FILTER (verdict = '{name}') AS {name}" for name in RECORD_STATUSES)}
FROM (SELECT unnest(['transactions', 'logs', 'posts']) AS feed) LEFT JOIN ({_RECORD_STATUSES_SQL}) USING (feed)
GROUP BY feed
"""
FINAL_WINDOWS_SQL = f"""
WITH kept AS (SELECT *, {WINDOW_START_SQL} AS window_start FROM ({_RECORD_STATUSES_SQL}) WHERE verdict = 'kept'),
newest AS (SELECT max(event_time) AS event_time FROM kept GROUP BY feed)
SELECT customer_id, window_start, window_start + INTERVAL 30 MINUTE AS window_end, {activity.MEASURES_SQL}
FROM kept WHERE window_start + INTERVAL 90 MINUTE <= (SELECT min(event_time) FROM newest)
GROUP BY customer_id, window_start HAVING count(DISTINCT feed) = 3
"""
