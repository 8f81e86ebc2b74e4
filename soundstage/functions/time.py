"""Time expressions over epoch milliseconds, independent of the session time zone.

Event times are epoch milliseconds (as integers or ``decimal(13,0)``).  They
become ``timestamp_ntz`` values by adding milliseconds to the NTZ epoch, which
keeps the milliseconds and never consults the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """1970-01-01 00:00:00 plus ``ms`` milliseconds, as ``timestamp_ntz``; NULL stays NULL."""
    return F.timestamp_add("MILLISECOND", _col(ms).cast("bigint"), F.expr(EPOCH_NTZ))


def epoch_ms_to_date(ms: Column | str) -> Column:
    """Calendar date of ``epoch_ms_to_timestamp(ms)``."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Calendar parts of a ``timestamp_ntz``, all ``smallint``.

    ``week`` is the ISO-8601 week beside the calendar year (2025-12-29 is week 1
    of year 2025) and ``weekday`` runs from 0 on Sunday to 6 on Saturday.
    """
    t = _col(ts)
    return {
        "hour": F.hour(t).cast("smallint"),
        "day": F.dayofmonth(t).cast("smallint"),
        "week": F.weekofyear(t).cast("smallint"),
        "month": F.month(t).cast("smallint"),
        "year": F.year(t).cast("smallint"),
        "weekday": (F.dayofweek(t) - 1).cast("smallint"),
    }


def week_start(d: Column | str) -> Column:
    """The Monday on or before date ``d``."""
    return F.date_trunc("week", _col(d)).cast("date")
