"""Column expressions for normalizing text and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, signum, trim


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase ``text`` to handle inconsistent formatting from producers."""
    return lower(trim(text))


def has_status(status: str) -> Column:
    """Check whether ``log_status`` matches ``status``, ignoring case and surrounding spaces."""
    return normalize_text("log_status") == status.lower()


def to_cents(amount: str = "amount") -> Column:
    """Convert an amount to integer cents, rounding half away from zero, so sums are exact and can be ranked."""
    scaled = col(amount).cast("double") * 100
    return (scaled + signum(scaled) / 2).cast("bigint")
