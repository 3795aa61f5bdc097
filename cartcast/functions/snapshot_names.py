"""Prediction snapshot file names: `predictions_<UTC yyyyMMddHHmmss>_<8 hex digits>.csv`."""

import re
import secrets
from datetime import UTC, datetime

from cartcast.errors import InvalidDataError
from cartcast.functions.sql import matches, text

_SNAPSHOT_NAME_PATTERN = r"predictions_([0-9]{14})_([0-9a-f]{8})\.csv"
_TIME_FORMAT = "%Y%m%d%H%M%S"

HAS_VALID_SNAPSHOT_NAME = matches("snapshot_file", _SNAPSHOT_NAME_PATTERN)
RUN_DIGITS = f"if({HAS_VALID_SNAPSHOT_NAME}, regexp_extract(snapshot_file, {text(_SNAPSHOT_NAME_PATTERN)}, 1), NULL)"
RUN_HASH = f"if({HAS_VALID_SNAPSHOT_NAME}, regexp_extract(snapshot_file, {text(_SNAPSHOT_NAME_PATTERN)}, 2), NULL)"
RUN_AT = (
    f"try_cast(regexp_replace({RUN_DIGITS}, '(....)(..)(..)(..)(..)(..)', '$1-$2-$3T$4:$5:$6Z')"
    " AS timestamp)"
)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).strftime(_TIME_FORMAT)


def new_run_id(started_at: datetime | None = None) -> str:
    """Generate a time-sortable run ID with a random suffix to avoid same-second collisions."""
    return f"{format_timestamp(started_at or datetime.now(UTC))}_{secrets.token_hex(4)}"


def parse_run_start_time(run_id: str) -> datetime:
    try:
        return datetime.strptime(run_id.partition("_")[0], _TIME_FORMAT).replace(
            tzinfo=UTC
        )
    except ValueError as error:
        raise InvalidDataError(
            f"the run id {run_id!r} does not begin with a time"
        ) from error


def build_snapshot_name(run_id: str) -> str:
    return validate_snapshot_name(f"predictions_{run_id}.csv")


def is_valid_snapshot_name(name: str) -> bool:
    return bool(re.fullmatch(_SNAPSHOT_NAME_PATTERN, name))


def validate_snapshot_name(name: str) -> str:
    if not is_valid_snapshot_name(name):
        raise InvalidDataError(
            f"{name!r} is not named predictions_<14 digits>_<8 hex>.csv"
        )
    return name
