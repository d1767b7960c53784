"""Helpers for ISO 8601 source strings and UTC timestamps.

All functions are independent of the session time zone, and malformed strings never raise an error.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    substring,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from yieldmart.functions.columns import ColumnLike, as_column

SECONDS_PER_DAY = 86_400
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_DATE_TIME = (
    rf"{_DATE}(?:T{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,9}})?(?:Z|[+-]{_HOUR_MINUTE})?)?\z"
)


def day_of(ts: ColumnLike) -> Column:
    """Parse the date prefix without time zone conversion. Return null if there is no valid date prefix."""
    return when(as_column(ts).rlike(_DATE), substring(ts, 1, 10).try_cast("date"))


def is_well_formed(ts: ColumnLike) -> Column:
    """Check for a valid date, or a valid datetime with optional fractional seconds and offset. Never null."""
    ts = as_column(ts)
    return (
        ts.isNotNull()
        & ts.rlike(_DATE_TIME)
        & substring(ts, 1, 10).try_cast("date").isNotNull()
    )


def whole_seconds(ts: ColumnLike) -> Column:
    """Truncate a valid UTC timestamp string to ``yyyy-MM-ddTHH:mm:ssZ``. Return null for any other string."""
    ts = as_column(ts)
    return when(
        ts.endswith("Z") & is_well_formed(ts), concat(substring(ts, 1, 19), lit("Z"))
    )


def unix_day(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a UTC date. Return null if the value is out of range."""
    days = as_column(seconds) / SECONDS_PER_DAY
    return date_from_unix_date(when(F.abs(days) < 2**31 - 1, floor(days).cast("int")))


def utc_day(moment: ColumnLike) -> Column:
    """Return the UTC date of a timestamp."""
    return unix_day(unix_seconds(moment))


def is_day_in(days: Iterable[date]) -> Column:
    """Check whether the ``day`` column is in ``days``. Uses SQL because ``isin`` makes a JVM call per value."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return expr(f"day IN ({literals})") if literals else lit(False)


def timestamp_literal(moment: datetime) -> Column:
    """Build a timestamp literal. A naive ``moment`` is interpreted as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return timestamp_micros(lit((aware_dt - _EPOCH) // timedelta(microseconds=1)))


def hours_between(start_ts: ColumnLike, end_ts: ColumnLike) -> Column:
    return (unix_micros(end_ts) - unix_micros(start_ts)) / 3.6e9
