"""Field-level tests for the wire format. Message bodies are synthetic, and many are deliberately malformed."""

import json
from datetime import date

from tests.comparison import collect_rows, run_sql
from tests.samples import MALFORMED_BODIES, message, utc
from tillhouse.events import EVENT_COLUMNS, WIRE_KEYS
from tillhouse.functions.times import utc_date, utc_iso, utc_monday, window_start
from tillhouse.functions.values import to_cents
from tillhouse.functions.wire import decode
from tillhouse.plans import publishing
from tillhouse.sources.bus import normalize_kafka_records
from tillhouse.sources.datasets import read_table

VALUES = [
    ("customer_id", "2147483647", 2147483647),
    ("customer_id", "-2147483648", -2147483648),
    ("customer_id", "2147483648", None),
    ("customer_id", "99999999999999999999999", None),
    ("customer_id", '"7"', None),
    ("customer_id", "7.0", None),
    ("customer_id", "true", None),
    ("customer_id", '{"customerID": 7}', None),
    ("amount", "12", 12.0),
    ("amount", "-1.25e2", -125.0),
    ("amount", "0.1", 0.10000000149011612),
    ("amount", '"12.5"', None),
    ("amount", '"NaN"', None),
    ("amount", '"-Infinity"', None),
    ("amount", "[1, [2]]", None),
    ("log_date", '"2024-02-29"', date(2024, 2, 29)),
    ("log_date", '"2023-02-29"', None),
    ("log_date", '"2024-02"', None),
    ("log_date", '"2024-02-29T10:00:00"', None),
    ("log_date", '"0000-01-01"', None),
    ("event_time", '"2024-02-26T10:00:00"', utc("2024-02-26 10:00")),
    ("event_time", '"2024-02-26T10:00:00.5Z"', utc("2024-02-26 10:00:00.5")),
    (
        "event_time",
        '"2024-02-26T01:00:00.000001+05:30"',
        utc("2024-02-25 19:30:00.000001"),
    ),
    (
        "event_time",
        '"1969-12-31T23:59:59.999999-01:00"',
        utc("1970-01-01 00:59:59.999999"),
    ),
    ("event_time", '"2024-02-26T24:00:00"', None),
    ("event_time", '"2024-02-26T10:00:61"', None),
    ("event_time", '"2024-02-26 10:00:00"', None),
    ("event_time", '"2024-02-26"', None),
    ("event_time", '"now"', None),
    ("post_content", '""', ""),
    ("post_content", '" \\"a\\"\\n\\u00e9\\ud83d\\ude1e "', ' "a"\né\U0001f61e '),
    ("post_content", "null", None),
]


def decoded(spark, dataset, bodies):
    data_dir = dataset(
        bus_messages=[
            message(message_id, body) for message_id, body in enumerate(bodies)
        ]
    )
    return collect_rows(
        decode(read_table(spark, data_dir, "bus_messages")).orderBy("message_id")
    )


def test_invalid_value_nulls_only_its_own_field(spark, dataset):
    bodies = [
        f'{{"logID": 1, "{WIRE_KEYS[name]}": {text}, "postID": 2}}'.encode()
        for name, text, _ in VALUES
    ]
    for event, (name, text, expected) in zip(
        decoded(spark, dataset, bodies), VALUES, strict=True
    ):
        assert (
            event[name],
            event["log_id"],
            event["post_id"],
            event["well_formed"],
        ) == (expected, 1, 2, True), text


def test_malformed_body_decodes_to_null_fields(spark, dataset):
    for event, body in zip(
        decoded(spark, dataset, MALFORMED_BODIES), MALFORMED_BODIES, strict=True
    ):
        assert event["well_formed"] is False, body
        assert {event[name] for name in EVENT_COLUMNS} == {None}, body


def test_decode_is_case_sensitive_and_ignores_nested_keys(spark, dataset):
    [event] = decoded(
        spark,
        dataset,
        [b'\n {"customerId": 1,\r\n "device": {"logID": 2}, "postID": 3} '],
    )
    assert {name: event[name] for name in EVENT_COLUMNS if event[name] is not None} == {
        "post_id": 3
    }


def test_published_messages_contain_exactly_the_fields_of_non_null_structs(
    spark, awkward_dir
):
    published = {
        row["record_id"]: row
        for row in collect_rows(publishing.publish_events_json(spark, awkward_dir))
    }
    outbox = run_sql("FROM outbox_records", awkward_dir).to_pylist()
    assert len(published) == len(outbox)
    for record in outbox:
        fields = (
            (record["purchase"] or {})
            | (record["log_entry"] or {})
            | (record["post"] or {})
        )
        if fields.get("event_time"):
            fields["event_time"] = fields["event_time"].replace(tzinfo=None)
        expected = {
            WIRE_KEYS[name]: v.isoformat() if isinstance(v, date) else v
            for name, v in fields.items()
        }
        actual = published[record["record_id"]]
        assert json.loads(actual["body"]) == expected
        assert actual["key_count"] == len(expected)


def test_publish_to_folder_writes_one_line_per_message(spark, awkward_dir, tmp_path):
    outbox_df = read_table(spark, awkward_dir, "outbox_records")
    publishing.publish_to_folder(outbox_df, str(tmp_path))
    lines = [
        line.decode()
        for file in tmp_path.glob("part-*")
        for line in file.read_bytes().splitlines()
    ]
    assert sorted(lines) == sorted(
        row["body"] for row in collect_rows(publishing.messages(outbox_df))
    )


def test_normalized_kafka_records_match_bus_message_schema(spark, awkward_dir):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = spark.createDataFrame(
        [(b"7", b"{}", partition, 5, utc("2024-02-26")) for partition in (0, 1)], schema
    )
    messages_df = normalize_kafka_records(kafka_df)
    assert messages_df.dtypes == read_table(spark, awkward_dir, "bus_messages").dtypes
    assert messages_df.select("message_id").distinct().count() == 2


def test_periods_use_utc_with_inclusive_start(spark):
    cases = [
        (
            "2024-01-07T23:59:59.999999",
            "2024-01-07 23:30",
            date(2024, 1, 7),
            date(2024, 1, 1),
        ),
        ("2024-01-08T00:00:00", "2024-01-08 00:00", date(2024, 1, 8), date(2024, 1, 8)),
        (
            "2024-09-29T03:00:00.000120",
            "2024-09-29 03:00",
            date(2024, 9, 29),
            date(2024, 9, 23),
        ),
        (
            "1969-12-31T23:59:59.999999",
            "1969-12-31 23:30",
            date(1969, 12, 31),
            date(1969, 12, 29),
        ),
    ]
    times_df = spark.createDataFrame(
        [(utc(case[0]),) for case in cases], "time timestamp"
    )
    result_df = times_df.select(
        *(
            f("time").alias(f.__name__)
            for f in (utc_iso, window_start, utc_date, utc_monday)
        )
    )
    assert [tuple(row.values()) for row in collect_rows(result_df)] == [
        (iso, utc(w), *days) for iso, w, *days in cases
    ]


def test_to_cents_rounds_half_away_from_zero(spark):
    amounts_df = spark.createDataFrame(
        [(0.125,), (-0.125,), (37.02,), (0.0,), (3e9,), (None,)], "amount float"
    )
    assert [row[0] for row in amounts_df.select(to_cents()).collect()] == [
        13,
        -13,
        3702,
        0,
        300_000_000_000,
        None,
    ]
