"""Jobs that build the star schema from the landed activity log and catalog.

Each job takes a session and the folder holding the input tables
(``listen_log.parquet``, ``song_meta.parquet``, ...) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import star
from ..session import read_table
from ..sources.ingest import coerce_log, song_meta_staging


def staged_events(spark: SparkSession, folder: str) -> DataFrame:
    """The activity log coerced to staging types (rows that do not fit dropped)."""
    return coerce_log(read_table(spark, folder, "listen_log"))


def staged_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The song catalog as staging songs, repeats kept."""
    return song_meta_staging(read_table(spark, folder, "song_meta"))


def typed_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Activity-log rows coerced to the staging table's types and widths."""
    return staged_events(spark, folder)


def rounded_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged event with each catalog row matching its title and its
    length rounded to three decimals; unmatched events kept once."""
    events = staged_events(spark, folder).select("ts", "userId", "sessionId", "itemInSession", "song", "length")
    songs = staged_songs(spark, folder).select("title", "duration", "song_id", "artist_id")
    matched = star.rounded_lookup(
        events, songs, exact=("song", "title"), rounded=("length", "duration"),
        right_cols=("song_id", "artist_id", "duration"), rounded_alias="rounded_length",
    )
    return matched.select(
        "ts", "userId", "sessionId", "itemInSession", "song", "length",
        "rounded_length", "song_id", "artist_id", "duration",
    )


def fact_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """The songplays fact candidates of one load (distinct payload rows)."""
    return star.build_songplays(staged_events(spark, folder), staged_songs(spark, folder))


def dim_songs(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_songs(staged_songs(spark, folder))


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_users(staged_events(spark, folder))


def dim_artists(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_artists(staged_songs(spark, folder))


def dim_times(spark: SparkSession, folder: str) -> DataFrame:
    return star.build_times(fact_songplays(spark, folder))


def star_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five candidate tables of one load into an empty warehouse."""
    return star.build_star(staged_events(spark, folder), staged_songs(spark, folder))


# Reference SQL (DuckDB dialect) stating what the staging and star jobs return,
# over views named after the input tables.  Used to test the jobs.
STAGED_EVENTS_SQL = """
SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
       TRY_CAST(length AS DECIMAL(10,6)) AS length, level, location, method, page,
       TRY_CAST(registration AS DECIMAL(13,0)) AS registration, CAST(sessionId AS INTEGER) AS sessionId,
       song, CAST(status AS SMALLINT) AS status, CAST(ts AS DECIMAL(13,0)) AS ts, userAgent,
       TRY_CAST(NULLIF(userId, '') AS INTEGER) AS userId
FROM listen_log
WHERE coalesce(itemInSession BETWEEN -2147483648 AND 2147483647, TRUE)
  AND coalesce(sessionId BETWEEN -2147483648 AND 2147483647, TRUE)
  AND coalesce(status BETWEEN -32768 AND 32767, TRUE)
  AND (length IS NULL OR TRY_CAST(length AS DECIMAL(10,6)) IS NOT NULL)
  AND (registration IS NULL OR TRY_CAST(registration AS DECIMAL(13,0)) IS NOT NULL)
  AND (ts IS NULL OR TRY_CAST(ts AS DECIMAL(13,0)) IS NOT NULL)
  AND (NULLIF(userId, '') IS NULL OR TRY_CAST(userId AS INTEGER) IS NOT NULL)
  AND coalesce(length(auth) <= 50, TRUE) AND coalesce(length(firstName) <= 50, TRUE)
  AND coalesce(length(gender) <= 1, TRUE) AND coalesce(length(lastName) <= 50, TRUE)
  AND coalesce(length(level) <= 10, TRUE) AND coalesce(length(location) <= 150, TRUE)
  AND coalesce(length(method) <= 7, TRUE) AND coalesce(length(page) <= 50, TRUE)
"""

STAGED_SONGS_SQL = """
SELECT artist_id, TRY_CAST(artist_latitude AS DECIMAL(8,6)) AS artist_latitude, artist_location,
       TRY_CAST(artist_longitude AS DECIMAL(9,6)) AS artist_longitude, artist_name,
       TRY_CAST(duration AS DECIMAL(10,6)) AS duration, CAST(num_songs AS SMALLINT) AS num_songs,
       song_id, title, CAST(year AS SMALLINT) AS year
FROM song_meta
"""

FACT_SONGPLAYS_SQL = f"""
WITH e AS ({STAGED_EVENTS_SQL}), s AS ({STAGED_SONGS_SQL})
SELECT DISTINCT make_timestamp(CAST(e.ts AS BIGINT) * 1000) AS start_time, e.userId AS user_id, e.level,
       s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM e LEFT JOIN s ON e.song = s.title AND round(e.length, 3) = round(s.duration, 3)
"""

ROUNDED_LOOKUP_SQL = f"""
WITH e AS ({STAGED_EVENTS_SQL}), s AS ({STAGED_SONGS_SQL})
SELECT e.ts, e.userId, e.sessionId, e.itemInSession, e.song, e.length,
       CAST(round(e.length, 3) AS DECIMAL(8,3)) AS rounded_length, s.song_id, s.artist_id, s.duration
FROM e LEFT JOIN s ON e.song = s.title AND round(e.length, 3) = round(s.duration, 3)
"""

DIM_USERS_SQL = f"""
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM ({STAGED_EVENTS_SQL}) WHERE userId IS NOT NULL
"""

DIM_SONGS_SQL = f"SELECT DISTINCT song_id, title, artist_id, year, duration FROM ({STAGED_SONGS_SQL})"

DIM_ARTISTS_SQL = f"""
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM ({STAGED_SONGS_SQL})
"""

DIM_TIMES_SQL = f"""
SELECT DISTINCT start_time, CAST(hour(start_time) AS SMALLINT) AS hour, CAST(day(start_time) AS SMALLINT) AS day,
       CAST(weekofyear(start_time) AS SMALLINT) AS week, CAST(month(start_time) AS SMALLINT) AS month,
       CAST(year(start_time) AS SMALLINT) AS year, CAST(dayofweek(start_time) AS SMALLINT) AS weekday
FROM ({FACT_SONGPLAYS_SQL}) WHERE start_time IS NOT NULL
"""

TYPED_COERCION_SQL = STAGED_EVENTS_SQL
