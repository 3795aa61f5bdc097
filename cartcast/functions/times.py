"""UTC date and time expressions that are independent of the session time zone."""

from cartcast.functions.sql import matches

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATETIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
UTC_SECONDS_PATTERN = _DATETIME_PATTERN + "Z"
ISO_TIMESTAMP_PATTERN = _DATETIME_PATTERN + r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})"


def window_start(timestamp: str, window_seconds: int) -> str:
    """Return the start of the tumbling window that contains the timestamp."""
    micros = f"unix_micros({timestamp})"
    return f"timestamp_micros({micros} - pmod({micros}, {window_seconds * 1_000_000}L))"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int(unix_seconds({window_start(timestamp, DAY)}) div {DAY}))"


def utc_week_start(timestamp: str) -> str:
    """Return the Monday of the timestamp's UTC week."""
    return f"date_sub({utc_date(timestamp)}, weekday({utc_date(timestamp)}))"


def parse_timestamp(value: str, pattern: str) -> str:
    """Parse a timestamp string, returning null if it is invalid or does not match `pattern`."""
    return f"if({matches(value, pattern)}, try_cast({value} AS timestamp), NULL)"
