"""Time arithmetic in UTC, independent of the session time zone. Arguments are column names or SQL expressions."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_MAX_EPOCH_MS = (2**63 - 1) // 1000 - DAY_US
# The range of epoch milliseconds that can be stored as a timestamp.
VALID_EPOCH_MS_RANGE = range(-_MAX_EPOCH_MS, _MAX_EPOCH_MS + 1)


def from_millis(millis: str) -> Column:
    """Convert epoch milliseconds to a timestamp.

    Values outside ``VALID_EPOCH_MS_RANGE`` are clamped, so that one bad message cannot fail a stream. A change that
    would write such a value is rejected as ``time_out_of_range``.
    """
    clamped = f"least(greatest({millis}, -{_MAX_EPOCH_MS}), {_MAX_EPOCH_MS})"
    return F.expr(f"timestamp_millis(if(({millis}) IS NULL, NULL, {clamped}))")


def millis_or_default(millis: str, fallback: str) -> str:
    """Return SQL for ``millis``, or ``fallback`` if it is null or 0. Producers send either for an unknown time."""
    return f"if({millis} <> 0, {millis}, {fallback})"


def effective_event_time() -> Column:
    """Return a change's event time, falling back to its arrival time if the producer sent none."""
    return F.coalesce(from_millis(millis_or_default("event_ms", "NULL")), "arrived_at")


def floor_timestamp(timestamp: str, unit_us: int) -> Column:
    """Round ``timestamp`` down to a UTC minute, hour or day boundary."""
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit_us}))"
    )


def ceil_timestamp(timestamp: str, unit_us: int) -> Column:
    """Round ``timestamp`` up to a UTC minute, hour or day boundary."""
    return F.expr(
        f"timestamp_micros(unix_micros({timestamp}) + pmod(-unix_micros({timestamp}), {unit_us}))"
    )


def utc_date(timestamp: str) -> Column:
    micros = f"unix_micros({timestamp})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {DAY_US})) div {DAY_US}))"
    )


def millis_between(start: str, end: str) -> Column:
    return F.expr(f"(unix_micros({end}) - unix_micros({start})) div 1000")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def instant(timestamp: datetime) -> str:
    """Return a SQL expression for ``timestamp``, which must be timezone-aware."""
    return f"timestamp_micros({to_micros(timestamp - EPOCH)})"
