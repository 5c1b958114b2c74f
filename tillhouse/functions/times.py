"""Column expressions for UTC windows, days and weeks.

All calculations use epoch microseconds, so results don't depend on the session time zone and
timestamps before 1970 are assigned to the correct period.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
WINDOW = timedelta(minutes=30)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_time(time: Column | str, offset: timedelta) -> Column:
    """Shift ``time`` by exactly ``offset``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + to_micros(offset))


def period_start(time: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned period of length ``duration`` containing ``time``."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(duration)))


def period_number(time: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned period of length ``duration`` containing ``time``; negative before 1970."""
    epoch_micros = unix_micros(time)
    return call_function(
        "div",
        epoch_micros - pmod(epoch_micros, to_micros(duration)),
        lit(to_micros(duration)),
    )


def window_start(time: Column | str = "event_time") -> Column:
    """Return the start of the 30-minute tumbling window containing ``time``."""
    return period_start(time, WINDOW)


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_monday(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``time``."""
    return trunc(utc_date(time), "week")


def utc_month(time: Column | str) -> Column:
    """Return the first day of the UTC month containing ``time``."""
    return trunc(utc_date(time), "month")


def utc_iso(time: Column | str) -> Column:
    """Format ``time`` as ISO 8601 in UTC without an offset, with six fractional digits unless all are zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    whole_seconds = timestamp_add("SECOND", period_number(time, SECOND), epoch).cast(
        "string"
    )
    micros = pmod(unix_micros(time), to_micros(SECOND))
    fraction_suffix = when(micros == 0, "").otherwise(
        concat(lit("."), lpad(micros, 6, "0"))
    )
    return concat(replace(whole_seconds, lit(" "), lit("T")), fraction_suffix)
