"""Time arithmetic that does not depend on the session time zone.

UTC dates and clock fields are computed from epoch microseconds, so results
are the same whatever ``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def instant(text: str) -> dt.datetime:
    """Parse an ISO-8601 instant (``Z`` or offset) into an aware datetime literal."""
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value


def ts_lit(text: str) -> Column:
    return F.lit(instant(text))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """Instant of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def month_start(ts: str | Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def hours_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional days from ``earlier`` to ``later``."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_DAY))


def local_clock(ts: str | Column, tz: str) -> tuple[Column, Column]:
    """(hour, minute) of an instant on the wall clock of zone ``tz``."""
    seconds = F.unix_seconds(F.from_utc_timestamp(col(ts), tz))
    hour = F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int")
    minute = F.pmod(F.floor(seconds / 60), F.lit(60)).cast("int")
    return hour, minute


def parse_instant(c: str | Column) -> Column:
    """ISO-8601 text to an instant; unparsable text gives NULL."""
    return F.try_to_timestamp(col(c))
