"""Event-time expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, when

from driftcut.functions.text import trimmed

MICROS_PER_SECOND = 1_000_000

# Accepted ISO 8601 formats: date, time with up to six fractional digits, optional offset up to 18 hours.
LOCAL_TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
ZONE_OFFSET_PATTERN = r"(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))"


def parse_time(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input yields null.

    The format is validated first because a plain cast also accepts fragments such as ``2025`` or ``12:30``.
    """
    time_str = trimmed(text)
    with_offset = when(
        time_str.rlike(rf"\A{LOCAL_TIME_PATTERN}\z"), concat(time_str, lit("Z"))
    ).when(time_str.rlike(rf"\A{LOCAL_TIME_PATTERN}{ZONE_OFFSET_PATTERN}\z"), time_str)
    return with_offset.try_cast("timestamp")


def interval_number(ts_col: str, seconds: int) -> Column:
    """Return the index of the epoch-aligned interval of length ``seconds`` that contains ``ts_col``."""
    width_micros = seconds * MICROS_PER_SECOND
    return expr(
        f"(unix_micros({ts_col}) - pmod(unix_micros({ts_col}), {width_micros})) div {width_micros}"
    )


def interval_end(index_col: str, seconds: int) -> Column:
    """Return the exclusive end timestamp of the interval whose index is in ``index_col``."""
    return expr(f"timestamp_seconds(({index_col} + 1) * {seconds})")
