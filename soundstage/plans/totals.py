"""Stored daily listening totals, brought up to date day by day.

The distinct events lie in ``daily_events`` and their totals in ``daily_totals``, both
laid out by date.  A delivery is compared only with the events of its own dates, and
only dates that gain an event are counted and written again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.time import epoch_ms_to_date
from ..session import materialize
from . import storage
from .warehouse import Warehouse

DAY = "event_date"
EVENTS, TOTALS = "daily_events", "daily_totals"
PLAY_PAGE = "NextSong"


def count_days(events: DataFrame) -> DataFrame:
    """Plays, distinct listeners and seconds of music per ``event_date`` of distinct events."""
    play = F.col("page") == PLAY_PAGE
    return events.groupBy(DAY).agg(
        F.count_if(play).alias("plays"),
        F.countDistinct(F.when(play, F.col("userId"))).alias("listeners"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0)).cast("decimal(20,6)").alias("listened_seconds"),
    ).select("plays", "listeners", "listened_seconds", DAY)


def create_totals(warehouse: Warehouse) -> None:
    """Create both tables if absent."""
    events = ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in S.STAGING_EVENTS)
    for name, cols in (
        (EVENTS, events), (TOTALS, "plays bigint, listeners bigint, listened_seconds decimal(20,6)"),
    ):
        warehouse.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {warehouse.qualified(name)} ({cols}, {DAY} date) USING parquet PARTITIONED BY ({DAY})"
        )


def refresh(warehouse: Warehouse, delivered: DataFrame) -> list[_dt.date]:
    """Add delivered events to the totals; returns the dates that changed.

    ``delivered`` has the eighteen staging columns.  Events that are stored already and
    those without a time change nothing.  The events themselves are stored last, in one step,
    so a refresh that stops before it is done again in full by the next one.
    """
    day = epoch_ms_to_date("ts").alias(DAY)
    events = delivered.where(F.col("ts").isNotNull()).select(*S.EVENT_FIELDS, day)
    stored = warehouse.table(EVENTS).where(storage.on_dates(DAY, storage.dates_of(events, DAY)))
    new = materialize(events.subtract(stored))
    dates = storage.dates_of(new, DAY)
    if dates:
        there = warehouse.table(EVENTS).where(storage.on_dates(DAY, dates))
        storage.replace_dates(warehouse.qualified(TOTALS), count_days(there.unionByName(new)), DAY, dates)
        storage.append_by_date(warehouse.qualified(EVENTS), new, DAY)
    return dates
