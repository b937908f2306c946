"""Publication date helpers, all independent of the session time zone.

A valid date is a real calendar date in ``YYYY-MM-DD`` format, optionally followed by a time and a UTC offset.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.functions.text import non_empty

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_OFFSET = rf"Z|[+-]{_HOUR_MINUTE}"
_ISO = (
    rf"\A((?!0000)\d{{4}}-\d\d-\d\d)"
    rf"(?:[T ]({_HOUR_MINUTE})(?::([0-5]\d)(?:\.(\d+))?)?({_OFFSET})?)?\z"
)


def parse_local_date(text: Column) -> Column:
    """Parse the calendar date in the post's own UTC offset; return null if invalid."""
    return F.when(text.rlike(_ISO), F.substring(text, 1, 10).try_cast("date"))


def normalize_iso_datetime(text: Column) -> Column:
    """Normalize a date to ``YYYY-MM-DDTHH:MM:SS[.ffffff][+HH:MM]``, leaving invalid input unchanged."""
    day, hour_minute, second, fraction, offset = (
        F.regexp_extract(text, _ISO, n) for n in range(1, 6)
    )
    normalized = F.concat(
        day,
        F.lit("T"),
        F.rpad(hour_minute, 5, "00:00"),
        F.lit(":"),
        F.rpad(second, 2, "0"),
        F.replace(F.concat(F.lit("."), F.rpad(fraction, 6, "0")), F.lit(".000000")),
        F.regexp_replace(offset, "Z|-00:00", "+00:00"),
    )
    return F.when(F.isnotnull(parse_local_date(text)), normalized).otherwise(text)


def parse_utc_timestamp(text: Column) -> Column:
    """Parse text to a ``timestamp_ntz`` in UTC, assuming UTC if it has no offset; return null if invalid."""
    local_ts = F.regexp_replace(text, rf"(?:{_OFFSET})\z", "").try_cast("timestamp_ntz")
    offset_text = non_empty(F.regexp_extract(text, rf"([+-]{_HOUR_MINUTE})\z", 1))
    offset = F.coalesce(offset_text, F.lit("00:00")).cast("interval hour to minute")
    # Applying the offset can push a boundary date outside years 1-9999, which other systems cannot represent.
    overflows = F.substring(text, 1, 4).isin("0001", "9999") & ~F.year(
        local_ts - offset
    ).between(1, 9999)
    return F.when(text.rlike(_ISO) & ~overflows, local_ts - offset)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def month_label(timestamp: Column) -> Column:
    """Format the timestamp's month as ``YYYY-MM``."""
    return F.date_format(month_start(timestamp), "yyyy-MM")


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(timestamp.cast("date"), "week")
