"""Fields derived from an event's counts and time.

Hour and weekday are computed from epoch microseconds, so they are UTC values
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts: str | Column = "ts") -> Column:
    """Microseconds since the Unix epoch of a timestamp."""
    return F.unix_micros(_col(ts))


def timestamp_from_micros(micros: int | Column) -> Column:
    """Timestamp of epoch microseconds; a Python int folds into a literal."""
    return F.timestamp_micros(micros if isinstance(micros, Column) else F.lit(micros))


def event_cost(clicks: str | Column = "clicks", bid: str | Column = "bid") -> Column:
    """Pay-per-click spend ``clicks * bid`` as double, computed in 64 bits."""
    return (_col(clicks).cast("long") * _col(bid).cast("long")).cast("double")


def hour_utc(ts: str | Column = "ts") -> Column:
    """Hour of day (0-23) of the timestamp in UTC."""
    in_day = F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY))
    return F.call_function("div", in_day, F.lit(MICROS_PER_HOUR)).cast("int")


def epoch_day_utc(ts: str | Column = "ts") -> Column:
    """Days from 1970-01-01 to the timestamp's UTC date, in 64-bit integers (a double is too coarse for far dates)."""
    micros = epoch_micros(ts)
    return F.call_function("div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY))


def iso_weekday_utc(ts: str | Column = "ts") -> Column:
    """ISO weekday of the timestamp in UTC: Monday 1 to Sunday 7.

    1970-01-01 was a Thursday (ISO 4), hence the offset of 3 days.
    """
    return (F.pmod(epoch_day_utc(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
