"""Time helpers that give the same answer whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Text form of a post's creation time as the search service writes it.
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
ISO_MILLIS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_wall_clock(ts: str | Column) -> Column:
    """The instant as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def iso_millis(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of an instant, in UTC."""
    return F.date_format(utc_wall_clock(ts), ISO_MILLIS_FORMAT)


def parse_iso_millis(text: str | Column) -> Column:
    """Instant named by ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text; NULL when NULL or not of that form."""
    t = _col(text)
    return F.when(
        t.rlike(ISO_MILLIS_PATTERN),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )


def instant(value: dt.datetime | str) -> Column:
    """A TIMESTAMP literal for a UTC instant, exact to the microsecond.

    Naive datetimes and strings are read as UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)
