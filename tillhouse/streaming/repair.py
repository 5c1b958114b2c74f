"""Recover quarantined messages with known producer errors: incorrect key case, string IDs or day-first timestamps."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lpad,
    map_contains_key,
    map_keys,
    map_values,
    regexp_extract,
    schema_of_variant,
    size,
    struct,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from tillhouse.events import EVENT_FIELDS, Field
from tillhouse.functions.wire import (
    DECODED_MESSAGES_SQL,
    VALUE_SQL,
    decode_body,
    decode,
    cast_to_field_type,
)
from tillhouse.sources import bus
from tillhouse.storage import catalog
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.scratch import cached
from tillhouse.storage.table import ChangeType, collect_partitions
from tillhouse.streaming.ingest import (
    ACCEPTED_EVENTS,
    QUARANTINE,
    SUMMARY_FIELDS,
    start_quarantine,
)
from tillhouse.streaming.runner import await_streams

_DAY_FIRST_TIME_PATTERN = r"^(\d\d)/(\d\d)/(\d{4}) (\d?\d)h(\d\d)\z"


def decode_with_repairs(messages: DataFrame) -> DataFrame:
    """Decode and repair messages, flagging as ``recovered`` those that end up with a customer ID and an event time.

    A missing key falls back to its case-insensitive match, if unique. IDs may be digit strings, and timestamps
    may use the day-first UTC format ``05/03/2024 8h07``. Valid values are never changed.
    """
    json_members = try_variant_get(
        try_parse_json(decode_body()), "$", "map<string, variant>"
    )
    lowercase_keys = transform(map_keys("_members"), _ascii_lower)
    events = (
        decode(messages)
        .withColumn("_members", when(col("well_formed"), json_members))
        .withColumn("_keys", lowercase_keys)
    )
    events = events.withColumn(
        "_values",
        struct(
            *(
                _get_field_case_insensitive(field).alias(field.name)
                for field in EVENT_FIELDS
            )
        ),
    )
    repairs = {
        field.name: _repair_value(col("_values")[field.name], field)
        for field in EVENT_FIELDS
    }
    events = events.withColumns(
        {name: coalesce(name, repair) for name, repair in repairs.items()}
    )
    is_recovered = col("customer_id").isNotNull() & col("event_time").isNotNull()
    return events.drop("_members", "_keys", "_values").withColumn(
        "recovered", is_recovered
    )


def replay_quarantine(lake: Lakehouse) -> None:
    """Move recoverable messages from quarantine to the accepted events table. Stop the quarantine stream first.

    Events not already accepted are appended before their messages are removed from quarantine, so the replay is
    idempotent: an interrupted or repeated run causes no data loss or duplicates.
    """
    quarantine = lake.table(*QUARANTINE)
    accepted = lake.table(*ACCEPTED_EVENTS)
    snapshot = quarantine.snapshot()
    with cached(
        decode_with_repairs(quarantine.scan(snapshot, snapshot.folders))
    ) as repaired:
        recovered = repaired.filter("recovered")
        if days := collect_partitions(recovered, "bus_date"):
            new_events = recovered.join(
                accepted.read(days).filter("recovered"), "message_id", "left_anti"
            )
            accepted.append(new_events.select(accepted.snapshot().schema.names))
            folders = snapshot.folders_of(days)
            remaining = quarantine.scan(snapshot, folders).join(
                recovered, "message_id", "left_anti"
            )
            quarantine.commit(snapshot, ChangeType.COMPACT, remaining, replaces=folders)
    for table in (accepted, quarantine):
        catalog.register(table)


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the bus stream, replay repairable messages, and return every originally quarantined message."""
    lake = Lakehouse.scratch(spark)
    await_streams(start_quarantine(lake, bus.read_captured_messages(spark, data_dir)))
    replay_quarantine(lake)
    columns = ["message_id", "recovered", *SUMMARY_FIELDS]
    recovered = lake.table(*ACCEPTED_EVENTS).read().filter("recovered")
    return recovered.select(columns).union(
        decode_with_repairs(lake.table(*QUARANTINE).read()).select(columns)
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _get_field_case_insensitive(field: Field) -> Column:
    """Look up a field by its exact key, falling back to a case-insensitive match if there is exactly one."""
    json_members = col("_members")
    matches = F.filter(
        map_values(json_members),
        lambda _, index: col("_keys")[index] == field.wire_key.lower(),
    )
    exact_match = when(
        map_contains_key(json_members, field.wire_key), json_members[field.wire_key]
    )
    return exact_match.when(size(matches) == 1, matches[0])


def _repair_value(value: Column, field: Field) -> Column:
    dtype, text = schema_of_variant(value), try_variant_get(value, "$", "string")
    if field.data_type == "int":
        return when(
            (dtype == "BIGINT") | ((dtype == "STRING") & text.rlike(r"^[0-9]+\z")),
            text.try_cast("int"),
        )
    if field.data_type == "float":
        return cast_to_field_type(
            when(dtype.rlike("^(BIGINT|DECIMAL|DOUBLE)"), text.try_cast("float")), field
        )
    if field.data_type == "timestamp":
        day, month, year, hour, minute = (
            regexp_extract(text, _DAY_FIRST_TIME_PATTERN, group)
            for group in range(1, 6)
        )
        iso_timestamp = format_string(
            "%s-%s-%sT%s:%s:00", year, month, day, lpad(hour, 2, "0"), minute
        )
        text = when(day != "", iso_timestamp).otherwise(text)
    return cast_to_field_type(when(dtype == "STRING", text), field)


_SUMMARY_EVENT_FIELDS = [
    field for name in SUMMARY_FIELDS for field in EVENT_FIELDS if field.name == name
]
_PATHS_SQL = ",\n".join(
    f"""[key FOR key IN json_keys(doc) IF key ~ '[[:ascii:]]*' AND lower(key) = '{field.wire_key.lower()}']
        AS {field.name}_keys,
    '$.' || if(len({field.name}_keys) = 1, {field.name}_keys[1], '{field.wire_key}') AS {field.name}_path"""
    for field in _SUMMARY_EVENT_FIELDS
)
_REPAIR_SQL_BY_TYPE = {
    "int": "CASE WHEN json_type(doc, {0}) = 'VARCHAR' AND (doc ->> {0}) ~ '[0-9]+' "
    "THEN TRY_CAST(doc ->> {0} AS INTEGER) END",
    "float": "NULL",
    "timestamp": r"CASE WHEN (doc ->> {0}) ~ '\d\d/\d\d/\d{{4}} \d?\dh\d\d' "
    "THEN try_strptime(doc ->> {0}, '%d/%m/%Y %-Hh%M')::TIMESTAMPTZ END",
}
_REPAIRED_FIELDS_SQL = ",\n".join(
    f"coalesce({VALUE_SQL[f.data_type]}, {_REPAIR_SQL_BY_TYPE[f.data_type]}) AS {f.name}".format(
        f"{f.name}_path"
    )
    for f in _SUMMARY_EVENT_FIELDS
)
REPAIRED_MESSAGES_SQL = f"""
SELECT message_id, customer_id IS NOT NULL AND event_time IS NOT NULL AS recovered, {", ".join(SUMMARY_FIELDS)}
FROM (
    SELECT message_id, {_REPAIRED_FIELDS_SQL}
    FROM (
        SELECT message_id, doc, {_PATHS_SQL}
        FROM ({DECODED_MESSAGES_SQL}) WHERE customer_id IS NULL OR event_time IS NULL))
"""
