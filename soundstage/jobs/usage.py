"""Reports on how accounts are used and where the catalog match falls short."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import epoch_ms_to_timestamp
from ..operators.lookup import without_match
from ..operators.sequence import running_sum
from . import star

DAY_MS = 86_400_000
PLAY_PAGE = "NextSong"


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """How many sessions of each known user were open at once at most, and when first;
    an account that several people share shows more than one.

    A sweep over the sessions' starts and ends: each start adds one, each end takes one
    away a millisecond later.  The running sum is carried from day to day, so an
    account with very many sessions is summed by many tasks.
    """
    events = star.staged_events(spark, folder).where(F.col("ts").isNotNull() & F.col("userId").isNotNull())
    sessions = events.groupBy("userId", "sessionId").agg(
        F.min("ts").cast("bigint").alias("opened"), F.max("ts").cast("bigint").alias("closed")
    )
    changes = sessions.select("userId", F.inline(F.array(
        F.struct(F.col("opened").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct((F.col("closed") + 1).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("starts")),
    )))
    moments = changes.groupBy("userId", "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    day = F.floor(F.col("at") / DAY_MS)
    swept = running_sum(moments, ["userId"], ["at"], day, F.col("change"), "open")
    peak = F.max(F.struct("open", (-F.col("at")).alias("before")))
    return swept.groupBy(F.col("userId").alias("user_id")).agg(
        F.sum("starts").alias("sessions"), peak.alias("peak")
    ).select(
        "user_id", "sessions", F.col("peak.open").alias("peak_sessions"),
        epoch_ms_to_timestamp(-F.col("peak.before")).alias("peak_at"),
    )


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """When free listeners first opened the upgrade page, then submitted the upgrade,
    then played as paying listeners; a step that was not reached is NULL.

    Each step is the first event of its kind after the step before it, so the next
    step needs one grouped minimum over that step's events alone.
    """
    events = star.staged_events(spark, folder).where(F.col("ts").isNotNull() & F.col("userId").isNotNull())
    events = events.select(F.col("userId").alias("user_id"), "page", "level", F.col("ts").cast("bigint").alias("ts"))
    steps = (
        ("opened", (F.col("page") == "Upgrade") & (F.col("level") == "free")),
        ("submitted", F.col("page") == "SubmitUpgrade"),
        ("paid_play", (F.col("page") == PLAY_PAGE) & (F.col("level") == "paid")),
    )
    name, wanted = steps[0]
    reached = events.where(wanted).groupBy("user_id").agg(F.min("ts").alias(name))
    for (before, _), (name, wanted) in zip(steps, steps[1:]):
        later = events.where(wanted).join(reached.select("user_id", before), "user_id").where(F.col("ts") > F.col(before))
        reached = reached.join(later.groupBy("user_id").agg(F.min("ts").alias(name)), "user_id", "left")
    return reached.select("user_id", *[epoch_ms_to_timestamp(n).alias(f"{n}_at") for n, _ in steps])


def recover_missed_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog songs that unmatched plays most likely meant: the same title but for
    case and outer spaces, and a length at most a millisecond away.

    Plays are counted by title and length first.  A tolerance is no equality, so
    lengths are cut into steps of one millisecond and each song stands in the step of its
    duration and in both neighbours; the join then compares titles and steps.
    """
    events = star.staged_events(spark, folder).distinct()
    plays = events.where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull() & F.col("length").isNotNull())
    plays = plays.groupBy("song", "length").agg(F.count("*").alias("plays"))
    catalog = star.staged_songs(spark, folder).select("title", "duration", "song_id").distinct()
    missed = without_match(plays, catalog, exact=("song", "title"), rounded=("length", "duration"))
    step = F.floor(F.col("duration") * 1000).cast("bigint")
    songs = catalog.select(
        "song_id", "duration", _folded("title").alias("name"),
        F.explode(F.array(step - 1, step, step + 1)).alias("step"),
    )
    missed = missed.select("*", _folded("song").alias("name"), F.floor(F.col("length") * 1000).cast("bigint").alias("step"))
    near = missed.join(songs, ["name", "step"]).where(F.abs(F.col("length") - F.col("duration")) <= F.lit("0.001").cast("decimal(10,6)"))
    return near.select("song", "length", "song_id", "plays").distinct()


def _folded(title: str):
    return F.upper(F.trim(title))


# Reference SQL (DuckDB dialect) stating what the reports return, over views named
# after the input tables.  Used to test the jobs.
PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH s AS (SELECT userId, sessionId, min(ts) AS a, max(ts) AS b FROM ({star.STAGED_EVENTS_SQL})
           WHERE ts IS NOT NULL AND userId IS NOT NULL GROUP BY ALL),
n AS (SELECT s.userId, s.a, count(*) AS open FROM s JOIN s o ON s.userId = o.userId AND s.a BETWEEN o.a AND o.b
      GROUP BY s.userId, s.sessionId, s.a)
SELECT userId AS user_id, (SELECT count(*) FROM s WHERE s.userId = n.userId) AS sessions, max(open) AS peak_sessions,
       make_timestamp(CAST(arg_max(a, (open, -a)) AS BIGINT) * 1000) AS peak_at
FROM n GROUP BY userId
"""

UPGRADE_FUNNEL_SQL = f"""
WITH e AS (SELECT userId, CAST(ts AS BIGINT) AS ts, page, level FROM ({star.STAGED_EVENTS_SQL})
           WHERE ts IS NOT NULL AND userId IS NOT NULL),
o AS (SELECT userId, min(ts) AS t FROM e WHERE page = 'Upgrade' AND level = 'free' GROUP BY userId),
s AS (SELECT userId, t, (SELECT min(ts) FROM e WHERE e.userId = o.userId AND page = 'SubmitUpgrade' AND ts > t) AS u FROM o)
SELECT userId AS user_id, make_timestamp(t * 1000) AS opened_at, make_timestamp(u * 1000) AS submitted_at,
       make_timestamp(1000 * (SELECT min(ts) FROM e WHERE e.userId = s.userId AND page = 'NextSong'
                              AND level = 'paid' AND ts > u)) AS paid_play_at
FROM s
"""
