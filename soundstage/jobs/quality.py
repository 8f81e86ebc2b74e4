"""Data-quality reports: catalog matching, repeats, lateness, profiles and
catalog deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.time import epoch_ms_to_timestamp
from . import star as star_jobs
from .ingest import accepted_songs
from .reports import PLAY_PAGE, _top, as_ntz, event_date, listen_log


def _catalog_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (title, duration rounded to 3 places) keys of the catalog, with
    the number of distinct songs under each key."""
    songs = star_jobs.staged_songs(spark, folder).where(
        F.col("title").isNotNull() & F.col("duration").isNotNull()
    )
    return songs.groupBy(
        F.col("title").alias("song"), F.round("duration", 3).alias("rounded_length")
    ).agg(F.countDistinct("song_id").alias("candidate_songs"))


def _play_keys(spark: SparkSession, folder: str, by_date: bool = False) -> DataFrame:
    """Staged plays counted per (title, rounded length) and optionally per day.

    Counting before joining to the catalog means a title played millions of
    times reaches the join as one row.
    """
    plays = star_jobs.staged_events(spark, folder).where(F.col("page") == PLAY_PAGE)
    keys = [F.col("song"), F.round("length", 3).alias("rounded_length")]
    if by_date:
        plays = plays.where(F.col("ts").isNotNull())
        keys = [event_date().alias("event_date")] + keys
    return plays.groupBy(*keys).agg(F.count("*").alias("plays"))


def match_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: plays, plays the catalog match resolves, and their ratio."""
    plays = _play_keys(spark, folder, by_date=True)
    keys = _catalog_keys(spark, folder).select("song", "rounded_length", F.lit(True).alias("hit"))
    joined = plays.join(keys, ["song", "rounded_length"], "left")
    daily = joined.groupBy("event_date").agg(
        F.sum("plays").alias("plays"),
        F.coalesce(F.sum(F.when(F.col("hit"), F.col("plays"))), F.lit(0)).alias("matched_plays"),
    )
    return daily.select(
        "event_date", F.col("plays").cast("bigint").alias("plays"),
        F.col("matched_plays").cast("bigint").alias("matched_plays"),
        (F.col("matched_plays") / F.col("plays")).cast("double").alias("match_rate"),
    )


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty titles most often played without a catalog match."""
    plays = _play_keys(spark, folder).where(F.col("song").isNotNull())
    keys = _catalog_keys(spark, folder).select("song", "rounded_length")
    missing = plays.join(keys, ["song", "rounded_length"], "left_anti")
    per_title = missing.groupBy("song").agg(F.sum("plays").cast("bigint").alias("plays"))
    return _top(per_title, [F.desc("plays"), F.asc("song")], 20, ["song", "plays"])


def ambiguous_matches(spark: SparkSession, folder: str) -> DataFrame:
    """(title, rounded length) pairs that match several catalog songs, with the
    plays that each yield several facts."""
    keys = _catalog_keys(spark, folder).where(F.col("candidate_songs") > 1)
    plays = _play_keys(spark, folder)
    return plays.join(keys, ["song", "rounded_length"]).select(
        "song", "rounded_length", F.col("candidate_songs").cast("bigint"), F.col("plays").cast("bigint")
    )


def duplicate_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: rows, distinct events, repeated rows and events landed
    more than once at different times."""
    log = listen_log(spark, folder)
    per_event = log.groupBy(*S.LOG_EVENT_FIELDS).agg(
        F.count("*").alias("copies"), F.countDistinct("landed_at").alias("landings")
    )
    daily = per_event.groupBy(event_date().alias("event_date")).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("events"),
        F.count_if(F.col("landings") > 1).alias("redelivered_events"),
    )
    return daily.select(
        "event_date", F.col("rows").cast("bigint"), "events",
        (F.col("rows") - F.col("events")).cast("bigint").alias("repeated_rows"), "redelivered_events",
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: rows, rows landing two or more days after it, and the
    greatest landing lag in whole seconds."""
    log = listen_log(spark, folder).where(F.col("ts").isNotNull())
    landed = as_ntz(F.col("landed_at"), dict(log.dtypes)["landed_at"])
    d = event_date()
    deadline = F.timestamp_add("DAY", F.lit(2), d.cast("timestamp_ntz"))
    lag_us = F.timestamp_diff("MICROSECOND", epoch_ms_to_timestamp("ts"), landed)
    return log.groupBy(d.alias("event_date")).agg(
        F.count("*").alias("rows"),
        F.count_if(landed >= deadline).alias("late_rows"),
        F.max(F.floor(lag_us / F.lit(1_000_000))).cast("bigint").alias("max_lag_seconds"),
    )


def profile_log_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per column of the landed log: rows, NULLs, empty strings, distinct
    values and the longest text.

    Columns are unpivoted into (column, value) pairs and counted per pair
    first, so each column's frequent values combine map-side.
    """
    log = listen_log(spark, folder)
    types = dict(log.dtypes)
    long = log.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in log.columns
            ])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = long.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    string_cols = [c for c, t in types.items() if t == "string"]
    is_str = F.col("column_name").isin(*string_cols)
    prof = per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(is_str & (F.col("value") == ""), F.col("n"))), F.lit(0)).cast("bigint").alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.when(is_str, F.char_length("value"))).cast("int").alias("max_length"),
    )
    return prof


def catalog_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Each song of the song-document delivery classified against the stored
    catalog as new, changed or unchanged, with its number of delivered versions."""
    version = ["title", "artist_id", "year", "duration", "artist_name", "artist_location",
               "artist_latitude", "artist_longitude"]
    stored = star_jobs.staged_songs(spark, folder).select("song_id", *version).distinct()
    delivered = accepted_songs(spark, folder).where(F.col("song_id").isNotNull()).select("song_id", *version).distinct()
    unseen = delivered.subtract(stored)  # versions not stored (NULL equal to NULL)
    known_ids = stored.select("song_id").distinct().withColumn("known", F.lit(True))
    per_song = delivered.groupBy("song_id").agg(F.count("*").alias("versions"))
    changed = unseen.groupBy("song_id").agg(F.lit(True).alias("has_unseen"))
    out = per_song.join(known_ids, "song_id", "left").join(changed, "song_id", "left")
    status = (
        F.when(F.col("known").isNull(), F.lit("new"))
        .when(F.col("has_unseen"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return out.select("song_id", status.alias("status"), F.col("versions").cast("bigint"))


# Reference SQL (DuckDB dialect) stating what the quality reports return, over
# views named after the input tables.  Used to test the jobs.
_PLAYS_SQL = f"SELECT * FROM ({star_jobs.STAGED_EVENTS_SQL}) WHERE page = 'NextSong'"
_MATCHED = f"""EXISTS (SELECT 1 FROM ({star_jobs.STAGED_SONGS_SQL}) s
                WHERE s.title = p.song AND round(s.duration, 3) = round(p.length, 3))"""

MATCH_RATE_BY_DAY_SQL = f"""
WITH p AS ({_PLAYS_SQL}), m AS (SELECT CAST(make_timestamp(CAST(ts AS BIGINT) * 1000) AS DATE) AS event_date,
                                       {_MATCHED} AS hit FROM p WHERE ts IS NOT NULL)
SELECT event_date, count(*) AS plays, count(*) FILTER (WHERE hit) AS matched_plays,
       (count(*) FILTER (WHERE hit))::DOUBLE / count(*) AS match_rate
FROM m GROUP BY 1
"""

UNMATCHED_TITLES_SQL = f"""
WITH p AS ({_PLAYS_SQL}), u AS (SELECT song, count(*) AS plays FROM p WHERE song IS NOT NULL AND NOT {_MATCHED}
                                GROUP BY song)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song) AS INTEGER) AS rank, song, plays
FROM u ORDER BY plays DESC, song LIMIT 20
"""

AMBIGUOUS_MATCHES_SQL = f"""
WITH p AS ({_PLAYS_SQL}), s AS ({star_jobs.STAGED_SONGS_SQL}),
k AS (SELECT title, round(duration, 3) AS r, count(DISTINCT song_id) AS c FROM s
      WHERE title IS NOT NULL AND duration IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT song_id) > 1)
SELECT p.song, CAST(round(p.length, 3) AS DECIMAL(8,3)) AS rounded_length, k.c AS candidate_songs, count(*) AS plays
FROM p JOIN k ON p.song = k.title AND round(p.length, 3) = k.r GROUP BY 1, 2, 3
"""

DUPLICATE_EVENT_REPORT_SQL = """
WITH g AS (SELECT ts, count(*) AS copies, count(DISTINCT landed_at) AS landings
           FROM listen_log GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId)
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS event_date, sum(copies)::BIGINT AS rows, count(*) AS events,
       (sum(copies) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (WHERE landings > 1) AS redelivered_events
FROM g GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT make_timestamp(ts * 1000) AS t, CAST(make_timestamp(ts * 1000) AS DATE) AS d, landed_at
           FROM listen_log WHERE ts IS NOT NULL)
SELECT d AS event_date, count(*) AS rows, count(*) FILTER (WHERE landed_at >= d + INTERVAL 2 DAY) AS late_rows,
       max(floor((epoch_us(landed_at) - epoch_us(t)) / 1000000))::BIGINT AS max_lag_seconds
FROM e GROUP BY d
"""
