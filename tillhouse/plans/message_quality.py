"""Data quality reports on raw bus messages, since decoding masks producer errors as nulls."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count_if,
    explode,
    expr,
    from_json,
    get,
    inline,
    json_object_keys,
    lit,
    lower,
    map_contains_key,
    struct,
    unix_micros,
    when,
)

from tillhouse.events import EVENT_FIELDS, WIRE_KEYS
from tillhouse.functions.times import period_start, utc_date
from tillhouse.functions.wire import (
    DECODED_MESSAGES_SQL,
    decode_body,
    decode,
    is_json_object,
)
from tillhouse.operators.ranks import exact_percentiles
from tillhouse.sources.datasets import read_table
from tillhouse.storage.scratch import materialize

# The producers' data contract. A rule evaluates to null, and is skipped, if any field it references is null.
VALIDATION_RULES = {
    "amount_range": "amount BETWEEN 10 AND 500",
    "known_status": "log_status IN ('INFO', 'WARNING', 'ERROR')",
    "log_date_matches": "log_date = last_transaction_date",
    "post_date_matches": "post_date = last_transaction_date",
    "not_future": "event_time <= enqueued_at",
}
_RULE_FIELDS = (
    "amount",
    "log_status",
    "last_transaction_date",
    "log_date",
    "post_date",
    "event_time",
)


def compute_field_quality(messages: DataFrame) -> DataFrame:
    """Count the well-formed messages in which each wire key is valid, absent, null or invalid."""
    raw_fields = col("members")
    events = decode(messages).withColumn(
        "members",
        when(col("well_formed"), from_json(decode_body(), "map<string, string>")),
    )
    field_stats = []
    for field in EVENT_FIELDS:
        present_count = count_if(map_contains_key(raw_fields, field.wire_key))
        non_null_count = F.count(raw_fields[field.wire_key])
        valid_count = F.count(field.name)
        field_stats.append(
            struct(
                lit(field.wire_key).alias("wire_key"),
                valid_count.alias("valid_count"),
                (F.count(raw_fields) - present_count).alias("absent_count"),
                (present_count - non_null_count).alias("null_count"),
                (non_null_count - valid_count).alias("invalid_count"),
            )
        )
    return events.agg(array(*field_stats).alias("fields")).select(inline("fields"))


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Report top-level JSON keys not in the schema, with any case-insensitive wire key match in ``resembles``."""
    known_keys = lit(list(WIRE_KEYS.values()))
    text = col("text")
    return (
        messages.select("enqueued_at", decode_body().alias("text"))
        .withColumn(
            "json_key", explode(array_except(json_object_keys(text), known_keys))
        )
        # json_object_keys parses leniently, so also strictly validate the few bodies with an unknown key.
        .filter(when(col("json_key").isNotNull(), is_json_object(text)))
        .groupBy("json_key")
        .agg(
            F.count("*").alias("messages"),
            F.min("enqueued_at").alias("first_seen"),
            F.max("enqueued_at").alias("last_seen"),
        )
        .withColumn(
            "resembles",
            get(F.filter(known_keys, lambda key: lower(key) == lower("json_key")), 0),
        )
    )


def count_rule_violations(messages: DataFrame) -> DataFrame:
    """Count checked events and violations per enqueue date and validation rule."""
    rule_stats = [
        struct(
            lit(name).alias("rule_name"),
            F.count(expr(rule)).alias("checked"),
            count_if(~expr(rule)).alias("violations"),
        )
        for name, rule in VALIDATION_RULES.items()
    ]
    events_by_date = decode(messages, _RULE_FIELDS).groupBy(
        utc_date("enqueued_at").alias("bus_date")
    )
    return events_by_date.agg(array(*rule_stats).alias("rules")).select(
        "bus_date", inline("rules")
    )


def compute_delivery_lag(messages: DataFrame) -> DataFrame:
    """Summarize the lag from event time to enqueue time, in microseconds, per bus partition and arrival hour.

    Clock skew is not corrected, so a lag may be negative or decades long.
    """
    keys = ["bus_partition", "hour_start"]
    lag = col("value")
    count = col("count")
    lags = decode(messages, ["event_time"]).select(
        "bus_partition",
        period_start("enqueued_at", timedelta(hours=1)).alias("hour_start"),
        (unix_micros("enqueued_at") - unix_micros("event_time")).alias("value"),
    )
    lag_counts = materialize(lags.groupBy(*keys, "value").count())
    totals = lag_counts.groupBy(*keys).agg(
        F.sum(count).alias("messages"),
        F.sum(when(lag.isNotNull(), count).otherwise(0)).alias("timed_messages"),
        F.sum(when(lag < 0, count).otherwise(0)).alias("early_messages"),
        F.min(lag).alias("min_lag_micros"),
        F.max(lag).alias("max_lag_micros"),
    )
    percentiles = {"p50_lag_micros": 50, "p95_lag_micros": 95}
    report = totals.join(
        exact_percentiles(lag_counts.filter(lag.isNotNull()), keys, percentiles),
        keys,
        "left",
    )
    return report.select(*totals.columns[:-1], *percentiles, "max_lag_micros")


def bus_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag from event time to message arrival per bus partition and hour."""
    return compute_delivery_lag(read_table(spark, data_dir, "bus_messages"))


def ingest_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each schema field decodes to null, and why."""
    return compute_field_quality(read_table(spark, data_dir, "bus_messages"))


def ingest_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys that producers send but the fixed schema drops, and when each first appeared."""
    return detect_schema_drift(read_table(spark, data_dir, "bus_messages"))


def event_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily violations of the validation rules for amounts, statuses, dates and timestamps."""
    return count_rule_violations(read_table(spark, data_dir, "bus_messages"))


_EVENTS_CTE_SQL = f"WITH events AS MATERIALIZED ({DECODED_MESSAGES_SQL})"
FIELD_QUALITY_SQL = _EVENTS_CTE_SQL + "UNION ALL".join(f"""
    SELECT '{key}' AS wire_key, count({name}) AS valid_count, count(*) FILTER (kind IS NULL) AS absent_count,
           count(*) FILTER (kind = 'NULL') AS null_count,
           count(*) FILTER (kind <> 'NULL' AND {name} IS NULL) AS invalid_count
    FROM (SELECT {name}, json_type(doc, '$.{key}') AS kind FROM events WHERE doc IS NOT NULL)
    """ for name, key in WIRE_KEYS.items())
SCHEMA_DRIFT_SQL = f"""{_EVENTS_CTE_SQL}, known AS (SELECT unnest({list(WIRE_KEYS.values())}) AS wire_key)
SELECT json_key, count(*) AS messages, min(enqueued_at) AS first_seen, max(enqueued_at) AS last_seen,
       any_value(wire_key) AS resembles
FROM (SELECT enqueued_at, unnest(json_keys(doc)) AS json_key FROM events)
LEFT JOIN known ON lower(json_key) = lower(wire_key)
WHERE json_key IS DISTINCT FROM wire_key GROUP BY json_key
"""
RULE_VIOLATIONS_SQL = _EVENTS_CTE_SQL + "UNION ALL".join(f"""
    SELECT enqueued_at::DATE AS bus_date, '{name}' AS rule_name, count({rule}) AS checked,
           count(*) FILTER (NOT ({rule})) AS violations
    FROM events GROUP BY ALL
    """ for name, rule in VALIDATION_RULES.items())
DELIVERY_LAG_SQL = f"""
SELECT bus_partition, date_trunc('hour', enqueued_at) AS hour_start, count(*) AS messages, count(lag) AS timed_messages,
       count(*) FILTER (lag < 0) AS early_messages, min(lag) AS min_lag_micros,
       list_sort(list(lag))[(50 * count(lag) + 99) // 100] AS p50_lag_micros,
       list_sort(list(lag))[(95 * count(lag) + 99) // 100] AS p95_lag_micros, max(lag) AS max_lag_micros
FROM (SELECT *, epoch_us(enqueued_at) - epoch_us(event_time) AS lag FROM ({DECODED_MESSAGES_SQL})) GROUP BY ALL
"""
