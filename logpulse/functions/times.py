"""Timestamps as written in the logs.

Two readings are used on purpose:

* ``written_day_of_month`` takes the day exactly as written in the text
  (no time-zone conversion): ``2025-03-01T23:30:00-05:00`` is day 1.  The
  text must start with a valid calendar date followed by end, ``T`` or a
  space; anything else (common-log format, junk, 30 February) is null.
* ``event_time`` reads the text as an instant for event-time windows:
  ISO date-time with an offset or ``Z``; without an offset it is UTC,
  whatever the session time zone; a space may replace ``T``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading calendar date followed by end of text, 'T' or a space.
WRITTEN_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ]|\z)"
# An ISO date and time of day (hours and minutes at least), without white space after it.
ISO_DATE_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?s:.*[0-9Zz])?\z"
# A trailing UTC designator or numeric offset.
HAS_OFFSET = r"(?:[Zz]|[+-][0-9]{2}(?::?[0-9]{2})?)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def written_date(text: Column | str) -> Column:
    text = _col(text)
    return F.when(text.rlike(WRITTEN_DATE), F.substring(text, 1, 10).try_cast("date"))


def written_day_of_month(text: Column | str) -> Column:
    """Day of month (1-31) written at the start of the timestamp text, else null."""
    return F.dayofmonth(written_date(text))


def event_time(text: Column | str) -> Column:
    """The timestamp text read as an instant, null for other forms."""
    text = _col(text)
    with_zone = F.when(text.rlike(HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), with_zone.try_cast("timestamp"))
