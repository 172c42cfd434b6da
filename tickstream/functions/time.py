"""Calendar helpers that give UTC results whatever the session time zone is.

They work on epoch microseconds, so a job returns the same days, hours and
months on every cluster, with no dependence on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def utc_month(ts: Column | str) -> Column:
    """``YYYY-MM`` of the UTC date of a timestamp."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def epoch_seconds_date(seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds (fractions allowed)."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86_400)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as DOUBLE, with microseconds."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def parse_utc_instant(text: Column | str) -> Column:
    """Parse text of the exact form ``YYYY-MM-DDTHH:MM:SSZ`` as a UTC instant; else NULL."""
    t = _col(text)
    exact = t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$")
    return F.when(exact, F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def parse_iso_date(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` text as a DATE; NULL when it is not one."""
    t = _col(text)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
