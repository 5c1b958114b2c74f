"""Serialize and deserialize the wire format (one JSON object per event) with Spark's built-in JSON functions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    try_parse_json,
    try_validate_utf8,
    when,
)

from tillhouse.events import EVENT_COLUMNS, EVENT_FIELDS, WIRE_KEYS, Field
from tillhouse.functions.times import utc_iso

_DAY = r"(?!0000)\d{4}-\d{2}-\d{2}"
_DATE_PATTERN = rf"^{_DAY}\z"
_LOCAL_TIME = rf"^{_DAY}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?"
_UTC_TIME_PATTERN = rf"{_LOCAL_TIME}\z"
_ZONED_TIME_PATTERN = rf"{_LOCAL_TIME}(Z|[+-]\d{{2}}:\d{{2}})\z"

_CORRUPT_RECORD_COLUMN = "_flawed_text"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def decode_body(body: str = "body") -> Column:
    """Decode a message body to a string, returning null for invalid UTF-8."""
    return try_validate_utf8(col(body).cast("string"))


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a single well-formed JSON object. Never returns null."""
    return when(text.rlike(r"^\s*\{"), try_parse_json(text).isNotNull()).otherwise(
        False
    )


def decode(messages: DataFrame, columns: Iterable[str] = EVENT_COLUMNS) -> DataFrame:
    """Parse each message's ``body``, adding the requested event ``columns`` and a ``well_formed`` flag.

    Malformed input never drops a row or raises an error. A missing or invalid value nulls only that field.
    If the body is not a JSON object, all event fields are null and ``well_formed`` is false.
    """
    requested_columns = set(columns)
    fields = [field for field in EVENT_FIELDS if field.name in requested_columns]
    schema = ", ".join(
        [
            *(f"`{f.wire_key}` {_parsed_type(f)}" for f in fields),
            f"{_CORRUPT_RECORD_COLUMN} string",
        ]
    )
    parsed = col("_parsed")
    # Spark marks both invalid values and malformed JSON as corrupt. Reparse only those records to distinguish them.
    corrupt_record = parsed[_CORRUPT_RECORD_COLUMN]
    well_formed = when(corrupt_record.isNull(), parsed.isNotNull()).otherwise(
        is_json_object(corrupt_record)
    )
    return (
        messages.withColumn(
            "_parsed", from_json(decode_body(), schema, _PARSER_OPTIONS)
        )
        .withColumn("well_formed", well_formed)
        .withColumns(
            {
                f.name: when(
                    col("well_formed"), cast_to_field_type(parsed[f.wire_key], f)
                )
                for f in fields
            }
        )
        .drop("_parsed")
    )


def encode(fields: Mapping[str, Column]) -> Column:
    """Serialize exactly the given event ``fields``, keyed by column name, to a JSON message body."""
    members = {
        WIRE_KEYS[name]: utc_iso(value) if name == "event_time" else value
        for name, value in fields.items()
    }
    return to_json_line(members)


def to_json_line(members: Mapping[str, Column]) -> Column:
    """Serialize ``members`` to a single-line JSON object, including null values."""
    record = struct(*(value.alias(key) for key, value in members.items()))
    return to_json(record, {"ignoreNullFields": "false"})


def merge_json_objects(lines: Iterable[Column]) -> Column:
    """Merge the JSON objects in ``lines``, skipping nulls. The objects must be non-empty and have disjoint keys."""
    # JSON lines contain no newlines, so this pattern only matches the boundaries between objects.
    joined = replace(concat_ws("\n", *lines), lit("}\n{"), lit(","))
    return regexp_replace(joined, r"\A\z", "{}")


def _parsed_type(field: Field) -> str:
    """Return the type to parse a field as. Dates and timestamps use string, as Spark is laxer than the wire format."""
    return "string" if field.data_type in ("date", "timestamp") else field.data_type


def cast_to_field_type(value: Column, field: Field) -> Column:
    """Cast a parsed value to its field's type, returning null if it violates the wire format."""
    if field.data_type == "date":
        return when(value.rlike(_DATE_PATTERN), value.try_cast("date"))
    if field.data_type == "timestamp":
        utc_value = when(value.rlike(_UTC_TIME_PATTERN), concat(value, lit("Z")))
        return utc_value.when(value.rlike(_ZONED_TIME_PATTERN), value).try_cast(
            "timestamp"
        )
    if field.data_type == "float":
        return when(F.abs(value) < float("inf"), value)
    return value


VALUE_SQL = {
    "int": "CASE WHEN json_type(doc, {0}) LIKE '%BIGINT' THEN TRY_CAST(doc ->> {0} AS INTEGER) END",
    "float": "CASE WHEN json_type(doc, {0}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN TRY_CAST(TRY_CAST(doc ->> {0} AS DOUBLE) AS FLOAT) END",
    "string": "(doc ->> {0})",
    "date": r"CASE WHEN (doc ->> {0}) ~ '\d{{4}}-\d\d-\d\d' THEN TRY_CAST(doc ->> {0} AS DATE) END",
    "timestamp": r"CASE WHEN (doc ->> {0}) ~ '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?"
    r"(Z|[+-]\d\d:\d\d)?' THEN TRY_CAST(doc ->> {0} AS TIMESTAMPTZ) END",
}
_FIELDS_SQL = ",\n".join(
    VALUE_SQL[field.data_type].format(f"'$.{field.wire_key}'") + f" AS {field.name}"
    for field in EVENT_FIELDS
)
DECODED_MESSAGES_SQL = f"""
SELECT *, {_FIELDS_SQL}
FROM (
    SELECT *, CASE WHEN TRY(json_type(TRY(decode(body)))) = 'OBJECT' THEN TRY(decode(body)) END AS doc
    FROM bus_messages
)
"""
