"""Candidate rows of the five star tables, built from staged data.

Each builder is a pure DataFrame function.  Candidates are distinct: the
warehouse appends only those it does not hold yet (``operators.setops``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_ms_to_timestamp, time_parts
from ..operators.lookup import rounded_lookup

PAYLOAD = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent"]


def match_events(staged_events: DataFrame, staged_songs: DataFrame, song_cols=("song_id", "artist_id")) -> DataFrame:
    """Events left-joined to catalog rows by exact title and duration rounded to
    three decimals (one row per event and matching catalog row)."""
    return rounded_lookup(
        staged_events,
        staged_songs,
        exact=("song", "title"),
        rounded=("length", "duration"),
        right_cols=tuple(song_cols),
    )


def played(staged_events: DataFrame, *more: str) -> DataFrame:
    """What events say about themselves in the fact table, with the song and length to match by
    and any ``more`` columns of the events."""
    return staged_events.select(
        "song",
        "length",
        epoch_ms_to_timestamp("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        "level",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
        *more,
    )


def build_songplays(staged_events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Fact candidates: every staged event (all pages, anonymous ones too) with
    its matched song and artist, one row per distinct eight-column payload."""
    return facts_of(played(staged_events), staged_songs)


def facts_of(plays: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """``build_songplays`` for rows of ``played``."""
    return repeated_facts_of(plays, staged_songs).distinct()


def repeated_facts_of(plays: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """``facts_of`` with its repeats, for a step that drops them itself."""
    # Catalog repeats cannot add distinct facts, so collapse them before the join.
    songs = staged_songs.select("title", "duration", "song_id", "artist_id").distinct()
    return match_events(plays, songs).select(*PAYLOAD)


def unmatched_facts(plays: DataFrame) -> DataFrame:
    """The distinct facts that rows of ``played`` give when they match no song."""
    none = F.lit(None).cast("string")
    return plays.withColumns({"song_id": none, "artist_id": none}).select(*PAYLOAD).distinct()


def build_users(staged_events: DataFrame) -> DataFrame:
    """User versions: distinct attributes of events with a known user."""
    return staged_events.where(F.col("userId").isNotNull()).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    ).distinct()


def build_songs(staged_songs: DataFrame) -> DataFrame:
    """Song versions, unfiltered."""
    return staged_songs.select("song_id", "title", "artist_id", "year", "duration").distinct()


def build_artists(staged_songs: DataFrame) -> DataFrame:
    """Artist versions, unfiltered."""
    return staged_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def build_times(songplays: DataFrame) -> DataFrame:
    """Calendar rows for the distinct non-NULL fact start times."""
    starts = songplays.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    parts = time_parts(F.col("start_time"))
    return starts.select("start_time", *[c.alias(n) for n, c in parts.items()])


def build_star(staged_events: DataFrame, staged_songs: DataFrame) -> dict[str, DataFrame]:
    """All five candidate tables of one load into an empty warehouse."""
    songplays = build_songplays(staged_events, staged_songs)
    return {
        "songs": build_songs(staged_songs),
        "songplays": songplays,
        "users": build_users(staged_events),
        "artists": build_artists(staged_songs),
        "times": build_times(songplays),
    }
