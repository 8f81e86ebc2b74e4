"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) with 2^14
buckets, a relative standard error of about 0.8%; small sets are kept as
exact hash lists inside the sketch, so small daily counts are exact.  Each
task keeps one bounded sketch per group and sketches merge across tasks.  Quantiles use the
Greenwald-Khanna summary of ``percentile_approx`` with a rank error of
1/``QUANTILE_ACCURACY`` of the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .reports import PLAY_PAGE, distinct_events, event_date, known_user, listen_log

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_HITTER_SHARE = 0.01


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per day."""
    log = listen_log(spark, folder).where(F.col("ts").isNotNull() & known_user())
    return log.groupBy(event_date().alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", HLL_LG_K)).cast("double").alias("approx_users")
    )


def approx_distinct_listeners_per_song(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct known listeners per song title (titles as stored)."""
    plays = listen_log(spark, folder).where(
        (F.col("page") == PLAY_PAGE) & F.col("song").isNotNull() & known_user()
    )
    return plays.groupBy("song").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", HLL_LG_K)).cast("double").alias("approx_listeners")
    )


def approx_session_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of events per logged session."""
    ev = distinct_events(listen_log(spark, folder)).where(F.col("ts").isNotNull())
    per_session = ev.groupBy("sessionId").agg(F.count("*").alias("events"))
    q = per_session.agg(
        F.percentile_approx("events", list(QUANTILES), QUANTILE_ACCURACY).alias("v")
    )
    return q.select(
        F.explode(
            F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("quantile"), F.col("v").alias("events"))
        ).alias("z")
    ).select(F.col("z.quantile").cast("double").alias("quantile"), F.col("z.events").cast("bigint").alias("events"))


def approx_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Titles holding at least 1% of all plays, with their play counts.

    Play counts per title are combined map-side, so each task sends one
    partial count per title it saw; the counts reported are exact, which is
    within any stated error, and the share threshold uses the exact total.
    """
    plays = listen_log(spark, folder).where((F.col("page") == PLAY_PAGE) & F.col("song").isNotNull())
    per_title = plays.groupBy("song").agg(F.count("*").alias("n"))
    total = plays.count()
    return per_title.where(F.col("n") >= F.lit(total * HEAVY_HITTER_SHARE)).select(
        "song", F.col("n").cast("double").alias("est_plays")
    )
