"""Creation-time texts of the tracker and the instants they name.

The tracker writes times as ``yyyy-MM-dd'T'HH:mm:ss.SSS`` followed by a ``+hhmm`` or ``-hhmm``
offset. Anything else (defaults such as ``No Created Date``, empty strings, other layouts and
impossible dates) has no instant and sorts after every real instant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a tracker time text: date, 'T', time with milliseconds, then a four-digit offset.
TIME_TEXT_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}[+-][0-9]{4}$"
# Spark datetime pattern for the same text; Z reads a +hhmm / -hhmm offset.
TIME_TEXT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_text_instant(c: Column | str) -> Column:
    """The instant a tracker time text names, or NULL when the text has another shape or names an
    impossible date or time. The offset in the text is applied, so the result does not depend on the
    session time zone."""
    c = as_column(c)
    return F.when(c.rlike(TIME_TEXT_REGEX), F.try_to_timestamp(c, F.lit(TIME_TEXT_PATTERN)))


def time_text_offset(c: Column | str) -> Column:
    """The ``+hhmm`` / ``-hhmm`` suffix of a parseable time text, else NULL."""
    c = as_column(c)
    return F.when(time_text_instant(c).isNotNull(), F.substring(c, -5, 5))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    ts = as_column(ts)
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def iso_week_monday(d: Column | str) -> Column:
    """Monday of the ISO week that contains date ``d``."""
    d = as_column(d)
    # dayofweek: 1 = Sunday ... 7 = Saturday; days since Monday = (dayofweek + 5) % 7.
    return F.date_sub(d, ((F.dayofweek(d) + F.lit(5)) % F.lit(7)).cast("int"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours as DOUBLE, exact to the microsecond."""
    return (F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))) / F.lit(3_600_000_000.0)
