"""Date and timestamp expressions. All results are independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, lit, when

from strayfinder.functions.columns import quoted, text_literal

# Month abbreviations used in web server logs, in calendar order.
LOG_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# [dd/Mon/yyyy:HH:mm:ss +hhmm], with an optional space before an offset of at most 18 hours.
LOG_TIME_PATTERN = (
    rf"\A\[\d\d/(?:{'|'.join(LOG_MONTHS)})/(?!0000)\d{{4}}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r" ?[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)\]\z"
)

# yyyy-MM-dd.
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_log_timestamp(col_name: str) -> Column:
    """Parse a column of bracketed log timestamps such as ``[21/Apr/2019:10:02:41 +0200]`` to UTC.

    Returns null unless the value is a valid timestamp in exactly that format.
    """
    text = quoted(col_name)
    month = f"(instr('{''.join(LOG_MONTHS)}', substr({text}, 5, 3)) + 2) div 3"
    local_time = (
        f"try_make_timestamp_ntz(int(substr({text}, 9, 4)), int({month}), int(substr({text}, 2, 2)), "
        f"int(substr({text}, 14, 2)), int(substr({text}, 17, 2)), int(substr({text}, 20, 2)))"
    )
    offset_minutes = f"if(substr({text}, -6, 1) = '-', -1, 1) * (60 * int(substr({text}, -5, 2)) + int(substr({text}, -3, 2)))"
    return expr(
        f"CASE WHEN {text} RLIKE {text_literal(LOG_TIME_PATTERN)} "
        f"THEN {local_time} - INTERVAL 1 MINUTE * ({offset_minutes}) END"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd string, returning null for other formats and invalid dates."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def month_name(date: Column) -> Column:
    """Return the full English month name of a date."""
    return date_format(date, "MMMM")


def in_period(timestamp: Column, start: str, end: str) -> Column:
    """Check whether a date or TIMESTAMP_NTZ is between the ISO-formatted ``start`` and ``end``, inclusive.

    A date-only ``end`` includes that entire day.
    """
    return (timestamp >= period_start(start)) & (timestamp <= period_end(end))


def period_start(start: str) -> Column:
    """Return the inclusive lower bound of a period starting at an ISO date or timestamp."""
    return _timestamp_literal(dt.datetime.fromisoformat(start))


def period_end(end: str) -> Column:
    """Return the inclusive upper bound of a period ending at an ISO date or timestamp."""
    if len(end) == len("yyyy-MM-dd"):
        return _timestamp_literal(
            dt.datetime.combine(dt.date.fromisoformat(end), dt.time.max)
        )
    return _timestamp_literal(dt.datetime.fromisoformat(end))


def _timestamp_literal(timestamp: dt.datetime) -> Column:
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
