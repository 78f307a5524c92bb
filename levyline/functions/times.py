"""Timestamp and local time (UTC+08:00) helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from levyline.functions.parsing import ISO_DATE_PATTERN

LOCAL_OFFSET = "+08:00"

_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"


def open_end_timestamp() -> Column:
    """Return the sentinel ``effective_end`` that marks a record's current version."""
    return F.expr(f"TIMESTAMP_LTZ'2262-04-11 00:00:00{LOCAL_OFFSET}'")


def parse_instant(text: str) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Malformed input and invalid dates become null."""
    return F.expr(rf"""
        try_cast(
            CASE WHEN {text} RLIKE r'\A{ISO_DATE_PATTERN}{_TIME_PATTERN}(?:Z|[+-]\d\d:\d\d)\z' THEN {text}
                 WHEN {text} RLIKE r'\A{ISO_DATE_PATTERN}{_TIME_PATTERN}\z' THEN concat({text}, 'Z')
                 WHEN {text} RLIKE r'\A{ISO_DATE_PATTERN}\z' THEN concat({text}, 'T00:00:00Z')
            END AS timestamp_ltz)""")


def midnight_utc(date: str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.expr(f"timestamp_seconds(unix_date({date}) * 86400L)")


def utc_month(instant: str) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    return F.expr(f"trunc(date({_local_timestamp_sql(instant, 0)}), 'month')")


def local_date(instant: str) -> Column:
    """Return the local date of a timestamp."""
    return F.expr(f"date({_local_timestamp_sql(instant)})")


def local_text(instant: str) -> Column:
    """Format a timestamp in local time, e.g. ``2024-03-01T02:10:07.400000+08:00``."""
    return _format_local(instant, f"%04d-%02d-%02dT%02d:%02d:%02d.%06d{LOCAL_OFFSET}")


def run_id(instant: str) -> Column:
    """Build a run ID from the run's start timestamp, e.g. ``run_20260101T000000+0800``."""
    return _format_local(instant, "run_%04d%02d%02dT%02d%02d%02d+0800")


def _local_timestamp_sql(instant: str, offset_hours: int = 8) -> str:
    epoch = f"TIMESTAMP_NTZ'1970-01-01 {offset_hours:02d}:00:00'"
    return f"timestampadd(MICROSECOND, unix_micros({instant}), {epoch})"


def _format_local(instant: str, template: str) -> Column:
    # Avoid date_format, which converts through the session time zone and mishandles times in its DST gaps.
    units = ("year", "month", "day", "hour", "minute", "second")
    parts = ", ".join(f"{unit}({_local_timestamp_sql(instant)})" for unit in units)
    formatted = (
        f"format_string('{template}', {parts}, pmod(unix_micros({instant}), 1000000))"
    )
    return F.expr(f"if({instant} IS NULL, NULL, {formatted})")
