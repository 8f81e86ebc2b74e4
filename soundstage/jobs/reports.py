"""Analytics reports over the landed activity log and the star schema.

Every report is a declarative DataFrame plan: grouped aggregates with
map-side combining, equi-joins of pre-aggregated sides and ordered windows
that are bucketed so that no single listener or session lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.time import EPOCH_NTZ, epoch_ms_to_date, epoch_ms_to_timestamp, week_start
from ..operators.sequence import gap_sessions, running_count, with_previous
from ..session import materialize, read_table
from . import star as star_jobs

SESSION_GAP_MS = 1_800_000  # thirty minutes
HOUR_MS = 3_600_000
PLAY_PAGE = "NextSong"
CANCEL_PAGE = "CancelConfirmed"


# -- shared inputs -----------------------------------------------------------------
def listen_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listen_log")


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per logged event: the eighteen log fields, NULL equal to NULL,
    whatever the copies' landing times."""
    return log.select(*S.LOG_EVENT_FIELDS).distinct()


def known_user(col: str = "userId") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def event_date(ts: str = "ts") -> Column:
    return epoch_ms_to_date(ts)


def as_ntz(c: Column, dtype: str) -> Column:
    """A timestamp column as ``timestamp_ntz`` holding its UTC wall clock,
    whatever the session time zone."""
    if dtype == "timestamp_ntz":
        return c
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(EPOCH_NTZ))


def _top(df: DataFrame, order: list[Column], n: int, cols: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with their ``rank`` from 1.

    The limit runs as a per-task top-n merged on one task, so only ``n`` rows
    per task move; the rank window then sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


# -- star-schema reports -------------------------------------------------------------
def plays_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Matched plays and distinct listeners per hour of day, from songplays
    joined to the calendar dimension."""
    t = star_jobs.star_tables(spark, folder)
    plays = t["songplays"].where(F.col("song_id").isNotNull() & F.col("start_time").isNotNull())
    joined = plays.join(t["times"].select("start_time", "hour"), "start_time")
    return joined.groupBy("hour").agg(
        F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


def session_song_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of each catalog song in each logged session, with the session's
    total plays and distinct songs: what a similarity job needs instead of pairs."""
    facts = star_jobs.fact_songplays(spark, folder).where("session_id IS NOT NULL AND song_id IS NOT NULL")
    plays = facts.groupBy("session_id", "song_id").agg(F.count("*").alias("plays"))
    session = Window.partitionBy("session_id")
    return plays.select(
        "session_id", "song_id", "plays",
        F.sum("plays").over(session).alias("session_plays"), F.count("*").over(session).alias("session_songs"),
    )


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played catalog songs in the fact table."""
    facts = star_jobs.fact_songplays(spark, folder).where(F.col("song_id").isNotNull())
    per_song = facts.groupBy("song_id").agg(
        F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners")
    )
    return _top(per_song, [F.desc("plays"), F.asc("song_id")], 10, ["song_id", "plays", "listeners"])


def top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played artists, with how many of their songs were played."""
    facts = star_jobs.fact_songplays(spark, folder).where(F.col("artist_id").isNotNull())
    per_artist = facts.groupBy("artist_id").agg(
        F.count("*").alias("plays"), F.countDistinct("song_id").alias("songs")
    )
    return _top(per_artist, [F.desc("plays"), F.asc("artist_id")], 10, ["artist_id", "plays", "songs"])


def region_code(location: str) -> Column:
    """The text after a location's last ', '; NULL without one."""
    return F.when(F.locate(", ", F.col(location)) > 0, F.substring_index(location, ", ", -1))


def plays_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Matched plays and distinct listeners per region code: the text after the
    last ', ' of the listener's location."""
    facts = star_jobs.fact_songplays(spark, folder).where(F.col("song_id").isNotNull())
    return facts.groupBy(region_code("location").alias("region")).agg(
        F.count("*").alias("plays"), F.countDistinct("user_id").alias("listeners")
    )


# -- activity-log reports ------------------------------------------------------------
def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct active users per day and how many of them were on the paid level."""
    log = listen_log(spark, folder).where(F.col("ts").isNotNull() & known_user())
    return log.groupBy(event_date().alias("event_date")).agg(
        F.countDistinct("userId").alias("active_users"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("userId"))).alias("paid_users"),
    )


def paid_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each day's plays made on the paid level, each event once."""
    plays = distinct_events(listen_log(spark, folder)).where(
        (F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull()
    )
    daily = plays.groupBy(event_date().alias("event_date")).agg(
        F.count("*").alias("plays"), F.count_if(F.col("level") == "paid").alias("paid_plays")
    )
    return daily.withColumn("paid_share", (F.col("paid_plays") / F.col("plays")).cast("double"))


def page_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """App events and distinct known users per day and page."""
    log = listen_log(spark, folder).where(F.col("ts").isNotNull())
    return log.groupBy(event_date().alias("event_date"), "page").agg(
        F.count("*").alias("events"),
        F.countDistinct(F.when(known_user(), F.col("userId"))).alias("users"),
    )


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per logged session: its user, first and last event, events, plays and
    seconds of music."""
    ev = distinct_events(listen_log(spark, folder)).where(F.col("ts").isNotNull())
    is_play = F.col("page") == PLAY_PAGE
    return ev.groupBy("sessionId").agg(
        F.max(F.when(known_user(), F.col("userId"))).try_cast("int").alias("user_id"),
        epoch_ms_to_timestamp(F.min("ts")).alias("start_time"),
        epoch_ms_to_timestamp(F.max("ts")).alias("end_time"),
        F.count("*").alias("events"),
        F.count_if(is_play).alias("plays"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).cast("double").alias("listened_seconds"),
    )


def user_sessions(log: DataFrame) -> DataFrame:
    """Gap-based sessions of known users: user_id, session_no, start_time,
    end_time and events, from distinct events with a time."""
    ev = distinct_events(log).where(F.col("ts").isNotNull() & known_user()).select("userId", "ts")
    numbered = gap_sessions(ev, "userId", "ts", SESSION_GAP_MS, bucket_ms=HOUR_MS)
    return numbered.groupBy("userId", "session_no").agg(
        epoch_ms_to_timestamp(F.min("ts")).alias("start_time"),
        epoch_ms_to_timestamp(F.max("ts")).alias("end_time"),
        F.count("*").alias("events"),
    ).select(F.col("userId").try_cast("int").alias("user_id"), "session_no", "start_time", "end_time", "events")


def sessionize_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Each known user's sessions rebuilt from event times, split at gaps of
    more than thirty minutes."""
    return user_sessions(listen_log(spark, folder))


def level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a known user's level between consecutive events."""
    ev = (
        listen_log(spark, folder)
        .where(F.col("ts").isNotNull() & known_user())
        .select("userId", "ts", "level")
        .distinct()
    )
    bucket = F.floor(F.col("ts") / F.lit(HOUR_MS * 24))
    prev = with_previous(ev, ["userId"], ["ts", "level"], bucket, ["level"])
    changed = prev.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
    return changed.select(
        F.col("userId").try_cast("int").alias("user_id"),
        epoch_ms_to_timestamp("ts").alias("changed_at"),
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
    )


def churned_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users who confirmed a cancellation: when, their level then, and how many
    songs they played before."""
    ev = distinct_events(listen_log(spark, folder)).where(F.col("ts").isNotNull() & known_user())
    cancels = ev.where(F.col("page") == CANCEL_PAGE).groupBy("userId").agg(
        F.min(F.struct("ts", "level")).alias("c")
    ).select("userId", F.col("c.ts").alias("cancel_ts"), F.col("c.level").alias("level"))
    plays = ev.where(F.col("page") == PLAY_PAGE).select("userId", "ts")
    # Count plays per user and time first, so the join sees one row per
    # (user, ts) instead of every event of a heavy listener.
    plays = plays.groupBy("userId", "ts").agg(F.count("*").alias("n"))
    before = plays.join(cancels.select("userId", "cancel_ts"), "userId").where(F.col("ts") < F.col("cancel_ts"))
    counts = before.groupBy("userId").agg(F.sum("n").alias("plays_before"))
    return cancels.join(counts, "userId", "left").select(
        F.col("userId").try_cast("int").alias("user_id"),
        epoch_ms_to_timestamp("cancel_ts").alias("cancelled_at"),
        "level",
        F.coalesce(F.col("plays_before"), F.lit(0)).cast("bigint").alias("plays_before"),
    )


def next_song_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often one title follows another within a listening session."""
    plays = (
        listen_log(spark, folder)
        .where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull())
        .select("sessionId", "itemInSession", "song")
        .distinct()
    )
    bucket = F.floor(F.col("itemInSession") / F.lit(256))
    prev = with_previous(plays, ["sessionId"], ["itemInSession", "song"], bucket, ["song"])
    pairs = prev.where(F.col("prev_song").isNotNull())
    return pairs.groupBy(F.col("prev_song").alias("from_song"), F.col("song").alias("to_song")).agg(
        F.count("*").alias("transitions")
    )


def listening_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each known user's longest run of consecutive days with a play."""
    days = (
        listen_log(spark, folder)
        .where((F.col("page") == PLAY_PAGE) & F.col("ts").isNotNull() & known_user())
        .select("userId", event_date().alias("d"))
        .distinct()
    )
    # A user has at most one row per day, so the per-user window stays small.
    w = Window.partitionBy("userId").orderBy("d")
    island = F.date_sub(F.col("d"), F.row_number().over(w).cast("int"))
    runs = days.withColumn("island", island).groupBy("userId", "island").agg(
        F.count("*").alias("n"), F.min("d").alias("start")
    )
    best = runs.groupBy("userId").agg(F.min(F.struct((-F.col("n")).alias("neg_n"), "start")).alias("b"))
    return best.select(
        F.col("userId").try_cast("int").alias("user_id"),
        (-F.col("b.neg_n")).cast("int").alias("longest_streak_days"),
        F.col("b.start").alias("streak_start"),
    )


def weekly_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Of users first seen in a week, how many are active in each later week."""
    weeks = (
        listen_log(spark, folder)
        .where(F.col("ts").isNotNull() & known_user())
        .select("userId", week_start(event_date()).alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("userId").agg(F.min("week").alias("cohort_week"))
    joined = weeks.join(cohorts, "userId")
    offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return joined.groupBy("cohort_week", offset.alias("week_offset")).agg(F.count("*").alias("users"))


def user_listening_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per known user: plays, seconds listened, distinct titles, first and last activity."""
    ev = distinct_events(listen_log(spark, folder)).where(F.col("ts").isNotNull() & known_user())
    is_play = F.col("page") == PLAY_PAGE
    return ev.groupBy("userId").agg(
        F.count_if(is_play).alias("plays"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).cast("double").alias("listened_seconds"),
        F.countDistinct(F.when(is_play, F.col("song"))).alias("distinct_songs"),
        epoch_ms_to_timestamp(F.min("ts")).alias("first_seen"),
        epoch_ms_to_timestamp(F.max("ts")).alias("last_seen"),
    ).select(F.col("userId").try_cast("int").alias("user_id"), "plays", "listened_seconds",
             "distinct_songs", "first_seen", "last_seen")



USER_ATTRIBUTES = ("firstName", "lastName", "gender", "level")


def user_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """The user dimension with validity intervals: per known user, each run of
    consecutive events (in time order) with the same name, gender and level
    is one version, valid from its first event until the next version starts.

    This turns the append-only ``users`` table, whose versions carry no time,
    into a type-2 history that facts can join by time.
    """
    attrs = list(USER_ATTRIBUTES)
    day = F.floor(F.col("ts") / F.lit(HOUR_MS * 24)).alias("day")
    ev = listen_log(spark, folder).where(F.col("ts").isNotNull() & known_user()).select("userId", day, "ts", *attrs)

    def new_version(window) -> Column:
        same = [F.col(a).eqNullSafe(F.lag(a).over(window)) for a in attrs]
        return ~reduce(Column.__and__, same) | (F.row_number().over(window) == 1)

    # Each day of a user is first reduced to its runs of equal attributes.  Repeated events
    # stand side by side there, so they are dropped without a shuffle of their own.
    in_day = Window.partitionBy("userId", "day").orderBy("ts", *attrs)
    marked = ev.select("*", new_version(in_day).alias("_new"), F.lag("ts").over(in_day).alias("_before"))
    runs = marked.select("*", F.count_if("_new").over(in_day).alias("run")).groupBy("userId", "day", "run", *attrs).agg(
        F.min("ts").alias("from_ts"),
        F.count_if(F.col("_new") | (F.col("ts") != F.col("_before"))).alias("events"),
    )
    # A user has few runs more than versions, so the per-user windows stay small.
    by_run = Window.partitionBy("userId").orderBy("day", "run")
    numbered = runs.select("*", new_version(by_run).alias("_new")).select(
        "*", F.count_if("_new").over(by_run).alias("version_no")
    )
    versions = numbered.groupBy("userId", "version_no", *attrs).agg(
        F.min("from_ts").alias("from_ts"), F.sum("events").alias("events")
    )
    nxt = F.lead("from_ts").over(Window.partitionBy("userId").orderBy("version_no"))
    return versions.select(
        F.col("userId").try_cast("int").alias("user_id"),
        F.col("version_no").cast("int").alias("version_no"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        epoch_ms_to_timestamp("from_ts").alias("valid_from"),
        epoch_ms_to_timestamp(nxt).alias("valid_to"),
        "events",
    )


# Reference SQL (DuckDB dialect) stating what the reports return, over views
# named after the input tables.  Used to test the jobs.
_EVENTS_SQL = "SELECT DISTINCT * EXCLUDE (landed_at) FROM listen_log"
_DATE = "CAST(make_timestamp(ts * 1000) AS DATE)"
_TS = "make_timestamp({} * 1000)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {_DATE} AS event_date, count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_users
FROM listen_log WHERE ts IS NOT NULL AND userId <> '' GROUP BY 1
"""

PAID_SHARE_BY_DAY_SQL = f"""
SELECT {_DATE} AS event_date, count(*) AS plays, count(*) FILTER (WHERE level = 'paid') AS paid_plays,
       (count(*) FILTER (WHERE level = 'paid'))::DOUBLE / count(*) AS paid_share
FROM ({_EVENTS_SQL}) WHERE page = 'NextSong' AND ts IS NOT NULL GROUP BY 1
"""

PAGE_COUNTS_BY_DAY_SQL = f"""
SELECT {_DATE} AS event_date, page, count(*) AS events,
       count(DISTINCT userId) FILTER (WHERE userId <> '') AS users
FROM listen_log WHERE ts IS NOT NULL GROUP BY 1, 2
"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId, TRY_CAST(max(userId) FILTER (WHERE userId <> '') AS INTEGER) AS user_id,
       {_TS.format('min(ts)')} AS start_time, {_TS.format('max(ts)')} AS end_time, count(*) AS events,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0)::DOUBLE AS listened_seconds
FROM ({_EVENTS_SQL}) WHERE ts IS NOT NULL GROUP BY sessionId
"""

SESSIONIZE_BY_GAP_SQL = f"""
WITH e AS (SELECT userId, ts FROM ({_EVENTS_SQL}) WHERE ts IS NOT NULL AND userId <> ''),
f AS (SELECT userId, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) <= 1800000
                             THEN 0 ELSE 1 END AS starts FROM e),
n AS (SELECT userId, ts, sum(starts) OVER (PARTITION BY userId ORDER BY ts
                                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM f)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, CAST(session_no AS INTEGER) AS session_no,
       {_TS.format('min(ts)')} AS start_time, {_TS.format('max(ts)')} AS end_time, count(*) AS events
FROM n GROUP BY userId, session_no
"""

LEVEL_CHANGES_SQL = f"""
WITH e AS (SELECT DISTINCT userId, ts, level FROM listen_log WHERE ts IS NOT NULL AND userId <> ''),
p AS (SELECT *, lag(level) OVER (PARTITION BY userId ORDER BY ts, level) AS prev FROM e)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, {_TS.format('ts')} AS changed_at, prev AS from_level, level AS to_level
FROM p WHERE prev IS NOT NULL AND prev <> level
"""

CHURNED_USERS_SQL = f"""
WITH e AS (SELECT * FROM ({_EVENTS_SQL}) WHERE ts IS NOT NULL AND userId <> ''),
c AS (SELECT userId, min(ts) AS cts FROM e WHERE page = 'CancelConfirmed' GROUP BY userId),
l AS (SELECT c.userId, c.cts, min(e.level) AS level FROM c JOIN e ON e.userId = c.userId AND e.ts = c.cts
      AND e.page = 'CancelConfirmed' GROUP BY c.userId, c.cts)
SELECT TRY_CAST(l.userId AS INTEGER) AS user_id, {_TS.format('l.cts')} AS cancelled_at, l.level,
       (SELECT count(*) FROM e WHERE e.userId = l.userId AND e.page = 'NextSong' AND e.ts < l.cts) AS plays_before
FROM l
"""

NEXT_SONG_TRANSITIONS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, song FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL),
t AS (SELECT lag(song) OVER (PARTITION BY sessionId ORDER BY itemInSession, song) AS from_song, song AS to_song FROM p)
SELECT from_song, to_song, count(*) AS transitions FROM t WHERE from_song IS NOT NULL GROUP BY 1, 2
"""

LISTENING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT userId, {_DATE} AS d FROM listen_log
           WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''),
g AS (SELECT userId, d, d - CAST(row_number() OVER (PARTITION BY userId ORDER BY d) AS INTEGER) AS island FROM d),
r AS (SELECT userId, count(*) AS n, min(d) AS start FROM g GROUP BY userId, island),
b AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY n DESC, start) AS k FROM r)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, CAST(n AS INTEGER) AS longest_streak_days, start AS streak_start
FROM b WHERE k = 1
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', {_DATE}) AS DATE) AS week FROM listen_log
           WHERE ts IS NOT NULL AND userId <> ''),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS users
FROM w JOIN c USING (userId) GROUP BY 1, 2
"""

USER_LISTENING_TOTALS_SQL = f"""
SELECT TRY_CAST(userId AS INTEGER) AS user_id, count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0)::DOUBLE AS listened_seconds,
       count(DISTINCT song) FILTER (WHERE page = 'NextSong') AS distinct_songs,
       {_TS.format('min(ts)')} AS first_seen, {_TS.format('max(ts)')} AS last_seen
FROM ({_EVENTS_SQL}) WHERE ts IS NOT NULL AND userId <> '' GROUP BY userId
"""

_FACTS_SQL = f"SELECT * FROM ({star_jobs.FACT_SONGPLAYS_SQL})"

SESSION_SONG_COUNTS_SQL = f"""
WITH g AS (SELECT session_id, song_id, count(*) AS plays FROM ({_FACTS_SQL})
           WHERE session_id IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL),
     s AS (SELECT session_id, CAST(sum(plays) AS BIGINT) AS session_plays, count(*) AS session_songs FROM g GROUP BY 1)
SELECT session_id, song_id, plays, session_plays, session_songs FROM g JOIN s USING (session_id)
"""

TOP_SONGS_SQL = f"""
WITH g AS (SELECT song_id, count(*) AS plays, count(DISTINCT user_id) AS listeners
           FROM ({_FACTS_SQL}) WHERE song_id IS NOT NULL GROUP BY song_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays, listeners
FROM g ORDER BY plays DESC, song_id LIMIT 10
"""

TOP_ARTISTS_SQL = f"""
WITH g AS (SELECT artist_id, count(*) AS plays, count(DISTINCT song_id) AS songs
           FROM ({_FACTS_SQL}) WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id, plays, songs
FROM g ORDER BY plays DESC, artist_id LIMIT 10
"""

PLAYS_BY_REGION_SQL = f"""
SELECT CASE WHEN strpos(location, ', ') > 0 THEN regexp_extract(location, '.*, (.*)$', 1) END AS region,
       count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ({_FACTS_SQL}) WHERE song_id IS NOT NULL GROUP BY 1
"""

PLAYS_BY_HOUR_SQL = f"""
SELECT CAST(hour(start_time) AS SMALLINT) AS hour, count(*) AS plays, count(DISTINCT user_id) AS listeners
FROM ({_FACTS_SQL}) WHERE song_id IS NOT NULL AND start_time IS NOT NULL GROUP BY 1
"""

USER_DIMENSION_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT userId, ts, firstName, lastName, gender, level FROM listen_log
           WHERE ts IS NOT NULL AND userId <> ''),
p AS (SELECT *, lag(ts) OVER w AS pts, lag(firstName) OVER w AS pf, lag(lastName) OVER w AS pl,
             lag(gender) OVER w AS pg, lag(level) OVER w AS pv
      FROM e WINDOW w AS (PARTITION BY userId ORDER BY ts, firstName NULLS FIRST, lastName NULLS FIRST,
                                         gender NULLS FIRST, level NULLS FIRST)),
f AS (SELECT *, CASE WHEN pts IS NULL OR firstName IS DISTINCT FROM pf OR lastName IS DISTINCT FROM pl
                      OR gender IS DISTINCT FROM pg OR level IS DISTINCT FROM pv THEN 1 ELSE 0 END AS n FROM p),
v AS (SELECT *, sum(n) OVER (PARTITION BY userId ORDER BY ts, firstName NULLS FIRST, lastName NULLS FIRST,
                                         gender NULLS FIRST, level NULLS FIRST) AS version_no FROM f),
g AS (SELECT userId, version_no, min(ts) AS from_ts, min(firstName) AS first_name, min(lastName) AS last_name,
             min(gender) AS gender, min(level) AS level, count(*) AS events FROM v GROUP BY userId, version_no)
SELECT TRY_CAST(userId AS INTEGER) AS user_id, CAST(version_no AS INTEGER) AS version_no, first_name, last_name,
       gender, level, make_timestamp(from_ts * 1000) AS valid_from,
       make_timestamp(lead(from_ts) OVER (PARTITION BY userId ORDER BY version_no) * 1000) AS valid_to, events
FROM g
"""
