"""Small test datasets. All names, addresses, texts and malformed messages are synthetic."""

import json
import random
import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.events import FEEDS, TRANSACTIONS, WIRE_KEYS
from tillhouse.sources.datasets import SCHEMAS

MALFORMED_BODIES = [
    None,
    b"",
    b"  ",
    b"not json",
    b"null",
    b"42",
    b'"text"',
    b'[{"customerID": 1}]',
    b'{"customerID": 1, "logID": 2',
    b'{"customerID": 1, "extra": "cut of',
    b'{"customerID": 1, "type": "bad escape \\x}',
    b'{"customerID": 1, "extra": "raw\nline break"}',
    b'{"customerID": 1, "extra": "\xff\xfe"}',
    b"\x1f\x8b\x08\x00",
]

_VALUES = {
    "customer_id": [None, -5, 1, 2, 7, 7, 7, 7, 29, 29],
    "customer_email": [
        None,
        "",
        " ",
        "a@x.test",
        " A@X.test ",
        "b@x.test",
        "no-address@shop.invalid",
    ],
    "customer_first_name": [None, "", "Zoë", "Zoë"],
    "customer_last_name": [None, "Ａrk", "\U0001d4d0rk"],
    "transaction_id": [None, None, -3, 0, *range(1, 30)],
    "amount": [None, 0.0, -0.125, 0.125, 9.75, 10.0, 20.5, 500.0, -64.25, 1e6],
    "transaction_type": [None, "", "refund", " Refund ", "Étoffes"],
    "log_id": [None, 1, 2],
    "log_status": [
        None,
        "INFO",
        "ERROR",
        " error ",
        "Warning",
        "WARNING",
        "DEBUG",
        "ERROR\t",
    ],
    "log_message": [
        None,
        "",
        "txn=1 ok",
        "txn=01 ok",
        "txn=1",
        "txn=-3 ok",
        "txn=-0 ok",
        "txn=+2 ok",
        " txn=2 ok",
    ],
    "post_id": [None, 1, 2, 3],
    "pseudonym": [None, "", "wool", "\U0001f9f6"],
    "post_content": [
        None,
        "",
        'said "so"\r\nand \\ left',
        "\U0001f61e ",
        "long " * 500,
    ],
}
_DATES = [
    None,
    date(1969, 12, 31),
    date(2023, 11, 14),
    date(2024, 1, 14),
    date(2024, 1, 15),
]
_BASE_TIMES = [
    "1970-01-01",
    "2024-01-29",
    "2024-01-31",
    "2024-02-01",
    "2024-02-01",
    "2024-02-05",
    "2024-02-26",
]
_INVALID = {
    "customerID": ["7", 2**31, 1.0, True],
    "logID": [-(2**31) - 1, [1], ""],
    "amount": ["12.5", "NaN", {"customerID": 3}],
    "logDate": ["2023-02-29", "14/01/2024", ""],
    "timestamp": ["2024-02-30T10:00:00", "2024-02-01T24:00:00", "unset"],
    "customerId": [4, None],
    "device": [{"status": "INFO"}],
    "réduction": [True],
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Append one Parquet file to each of ``tables``; missing columns are null. Other tables are created empty."""
    for name, ddl in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(StructType.fromDDL(ddl))
            )
            temp_path = table_dir / f".{uuid.uuid4().hex}.parquet"
            pq.write_table(arrow_table, temp_path)
            temp_path.rename(table_dir / temp_path.name[1:])
    return str(data_dir)


def message(
    message_id: int, body: bytes | dict | None, enqueued_at: str = "2024-02-26"
) -> dict:
    return {
        "message_id": message_id,
        "bus_partition": 0,
        "sequence_number": message_id,
        "enqueued_at": utc(enqueued_at),
        "body": json.dumps(body).encode() if isinstance(body, dict) else body,
    }


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate low-cardinality tables so that nulls, ties, duplicates and boundary timestamps occur together."""
    rng = random.Random(seed)

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[: len(rows) // 8], len(rows) + len(rows) // 8)

    def make_raw_row(columns: tuple[str, ...]) -> dict:
        event = _random_event(rng)
        delay = timedelta(minutes=rng.choice([-5, 0, 5, 10, 60, 60, 61, 1500]))
        return {
            **{name: event[name] for name in columns},
            "landed_at": (event["event_time"] or _random_time(rng)) + delay,
        }

    tables = {
        f"raw_{feed.name}": with_duplicates(
            [make_raw_row(feed.columns) for _ in range(240)]
        )
        for feed in FEEDS
    }
    changes = [
        make_raw_row(TRANSACTIONS.columns)
        | {
            "change_id": index,
            "transaction_id": rng.choice([None, -3, 1, 2, 3, 4, 90, 91, 92]),
            "landed_at": utc("2024-02-26") + timedelta(days=rng.randrange(5)),
        }
        for index in range(32)
    ]
    tables["transaction_updates"] = with_duplicates(changes)

    bodies = [*MALFORMED_BODIES, b"{}", *(_random_body(rng) for _ in range(160))]
    tables["bus_messages"] = [
        message(index, body, rng.choice(_BASE_TIMES[1:]))
        | {
            "bus_partition": rng.randrange(3),
            "sequence_number": rng.randrange(-70, 140),
        }
        for index, body in enumerate(with_duplicates(bodies))
    ]
    tables["outbox_records"] = [
        _random_outbox_record(rng, index) for index in range(64)
    ]
    tables["stored_silver_transactions"] = [
        row
        | {
            "row_id": index,
            "total_amount": row["amount"],
            "transaction_count": rng.choice([1, 1, 1, 0]),
        }
        for index, row in enumerate(
            with_duplicates(_with_window_start(tables["raw_transactions"])[30:])
        )
    ]
    tables["recent_transactions"] = [
        make_raw_row(TRANSACTIONS.columns) for _ in range(40)
    ] + tables["raw_transactions"][:20]
    return tables


def _with_window_start(rows: list[dict]) -> list[dict]:
    timed_rows = ((row, row["event_time"]) for row in rows if row["event_time"])
    return [
        row
        | {"window_start": time - (time - utc("1970-01-01")) % timedelta(minutes=30)}
        for row, time in timed_rows
    ]


def _random_time(rng: random.Random) -> datetime:
    offset = timedelta(
        minutes=rng.choice([-10, 0, 0, 10, 30, 60]),
        microseconds=rng.choice([-1, 0, 0, 1, 2]),
    )
    return utc(rng.choice(_BASE_TIMES)) + offset


def _random_event(rng: random.Random) -> dict:
    event = {name: rng.choice(values) for name, values in _VALUES.items()}
    event |= {feed.business_date: rng.choice(_DATES) for feed in FEEDS}
    return event | {"event_time": _random_time(rng) if rng.random() < 0.95 else None}


def _random_body(rng: random.Random) -> bytes:
    payload = {
        WIRE_KEYS[name]: value
        for name, value in _random_event(rng).items()
        if rng.random() < 0.95
    }
    payload |= {
        key: rng.choice(values)
        for key, values in _INVALID.items()
        if rng.random() < 0.06
    }
    json_options = {"ensure_ascii": rng.random() < 0.5, "indent": rng.choice([None, 1])}
    return json.dumps(
        payload, default=lambda value: value.isoformat(), **json_options
    ).encode()


def _random_outbox_record(rng: random.Random, record_id: int) -> dict:
    struct_fields = {
        "purchase": TRANSACTIONS.columns,
        "log_entry": ("log_id", "log_status", "log_message", "log_date"),
        "post": ("post_id", "customer_email", "post_content", "post_date", "pseudonym"),
    }
    record = {"record_id": record_id}
    for bit, (name, fields) in enumerate(struct_fields.items()):
        event = _random_event(rng)
        record[name] = (
            {field: event[field] for field in fields} if record_id >> bit & 1 else None
        )
    return record
