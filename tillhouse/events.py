"""The data model: the 17-field event schema and the three feeds that events are split into."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """An event field's column name, JSON message key and Spark data type."""

    name: str
    wire_key: str
    data_type: str


# The wire format used by producers.
EVENT_FIELDS = (
    Field("transaction_id", "transactionID", "int"),
    Field("customer_id", "customerID", "int"),
    Field("customer_email", "customerEmail", "string"),
    Field("customer_first_name", "customerFirstName", "string"),
    Field("customer_last_name", "customerLastName", "string"),
    Field("amount", "amount", "float"),
    Field("last_transaction_date", "lastTransactionDate", "date"),
    Field("transaction_type", "type", "string"),
    Field("log_id", "logID", "int"),
    Field("log_status", "status", "string"),
    Field("log_message", "message", "string"),
    Field("log_date", "logDate", "date"),
    Field("post_id", "postID", "int"),
    Field("pseudonym", "pseudonym", "string"),
    Field("post_content", "content", "string"),
    Field("post_date", "postDate", "date"),
    Field("event_time", "timestamp", "timestamp"),
)
EVENT_COLUMNS = tuple(field.name for field in EVENT_FIELDS)
WIRE_KEYS = {field.name: field.wire_key for field in EVENT_FIELDS}


@dataclass(frozen=True)
class Feed:
    """A record type within an event, and the schema of its bronze and silver tables.

    ``columns`` are the event fields stored in bronze, which is partitioned by ``business_date``. Silver groups
    by customer, window and ``attributes``, and stores the count of ``record_id`` in ``count_column``.
    """

    name: str
    columns: tuple[str, ...]
    business_date: str
    attributes: tuple[str, ...]
    record_id: str
    count_column: str

    @property
    def bronze_columns(self) -> tuple[str, ...]:
        """The event fields and ``landed_at``, the timestamp of the micro-batch that appended the row."""
        return (*self.columns, "landed_at")


TRANSACTIONS = Feed(
    name="transactions",
    columns=(
        "customer_id",
        "customer_email",
        "customer_first_name",
        "customer_last_name",
        "transaction_id",
        "amount",
        "last_transaction_date",
        "transaction_type",
        "event_time",
    ),
    business_date="last_transaction_date",
    attributes=(
        "customer_email",
        "customer_first_name",
        "customer_last_name",
        "last_transaction_date",
    ),
    record_id="transaction_id",
    count_column="transaction_count",
)
LOGS = Feed(
    name="logs",
    columns=(
        "customer_id",
        "customer_email",
        "log_id",
        "log_status",
        "log_message",
        "log_date",
        "event_time",
    ),
    business_date="log_date",
    attributes=("customer_email", "log_date"),
    record_id="log_id",
    count_column="log_count",
)
POSTS = Feed(
    name="posts",
    columns=(
        "customer_id",
        "customer_email",
        "pseudonym",
        "post_id",
        "post_content",
        "post_date",
        "transaction_type",
        "event_time",
    ),
    business_date="post_date",
    attributes=("customer_email",),
    record_id="post_id",
    count_column="post_count",
)
FEEDS = (TRANSACTIONS, LOGS, POSTS)
