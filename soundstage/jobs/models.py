"""Model-backed listener analytics with Spark ML: churn risk, song
recommendations and listening segments.

Per-user features are grouped aggregates of the log; models train and score
as distributed Spark ML jobs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keys import with_surrogate_key
from ..session import materialize
from . import star as star_jobs
from .reports import PLAY_PAGE, distinct_events, known_user, listen_log

# Pages whose share of a listener's events describes their behaviour.
BEHAVIOUR_PAGES = (
    "NextSong", "Home", "Like", "Dislike", "AddToPlaylist", "AddFriend", "Advert", "Logout",
    "Settings", "SaveSettings", "Help", "About", "Upgrade", "SubmitUpgrade", "Downgrade",
    "SubmitDowngrade", "Error",
)
CANCEL_PAGES = ("Cancel", "CancelConfirmed")
HOLDOUT_MODULUS = 5  # users whose id is divisible by this are held out of training
SEED = 7


def user_features(log: DataFrame) -> DataFrame:
    """One row per known user: shares of their events per page, paid share,
    events per session and distinct titles per play.

    Cancellation pages are left out, and no feature depends on when a user
    was last seen, so the cancellation itself does not leak into them.  The rows
    are stored, because every step of a model's training reads them again.
    """
    ev = distinct_events(log).where(known_user() & ~F.col("page").isin(*CANCEL_PAGES))
    n = F.count("*")
    aggs = [(F.count_if(F.col("page") == p) / n).alias(f"share_{p}") for p in BEHAVIOUR_PAGES]
    aggs += [
        (F.count_if(F.col("level") == "paid") / n).alias("paid_share"),
        (n / F.countDistinct("sessionId")).alias("events_per_session"),
        (F.countDistinct(F.when(F.col("page") == PLAY_PAGE, F.col("song")))
         / F.greatest(F.count_if(F.col("page") == PLAY_PAGE), F.lit(1))).alias("title_variety"),
        F.avg(F.when(F.col("page") == PLAY_PAGE, F.col("length"))).alias("mean_length"),
    ]
    feats = ev.groupBy("userId").agg(*aggs)
    # Every known user gets a row, even one whose only events are cancellations.
    users = log.where(known_user()).select("userId").distinct()
    feats = users.join(feats, "userId", "left").fillna(0.0)
    return materialize(feats.withColumn("user_id", F.col("userId").try_cast("int")).drop("userId"))


def _feature_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("user_id", "label")]


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Each known user's risk of cancelling (0-1), from a logistic regression
    trained on users outside the held-out fifth."""
    log = listen_log(spark, folder)
    feats = user_features(log)
    churned = (
        log.where(known_user() & (F.col("page") == "CancelConfirmed"))
        .select(F.col("userId").try_cast("int").alias("user_id"))
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    data = feats.join(churned, "user_id", "left").fillna(0.0, subset=["label"])
    cols = _feature_cols(feats)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=100),
    ])
    train = data.where(F.col("user_id") % HOLDOUT_MODULUS != 0)
    model = pipeline.fit(train)
    scored = model.transform(data)
    return scored.select("user_id", vector_to_array("probability")[1].alias("churn_score"))


def listener_segments(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Users grouped into ``k`` listening-behaviour segments by k-means over
    standardised per-user features."""
    feats = user_features(listen_log(spark, folder))
    cols = _feature_cols(feats)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select("user_id", F.col("segment").cast("int").alias("segment"))


def song_recommendations(spark: SparkSession, folder: str, n: int = 10, rank: int = 16) -> DataFrame:
    """Ten songs per user that they have not played, ranked by an implicit-
    feedback ALS factor model fitted to matched play counts."""
    facts = star_jobs.fact_songplays(spark, folder).where(
        F.col("song_id").isNotNull() & F.col("user_id").isNotNull()
    )
    # Stored, because the model and every group of users below read them again.
    plays = materialize(facts.groupBy("user_id", "song_id").agg(F.count("*").alias("plays")))
    songs = with_surrogate_key(plays.select("song_id").distinct(), "item", 0)
    ratings = plays.join(songs, "song_id").select(
        "user_id", F.col("item").cast("int").alias("item"), F.col("plays").cast("float").alias("plays")
    )
    als = ALS(
        userCol="user_id", itemCol="item", ratingCol="plays", implicitPrefs=True, rank=rank,
        regParam=0.1, alpha=10.0, maxIter=10, seed=SEED, coldStartStrategy="drop",
    )
    model = als.fit(ratings)
    # A user who played p songs needs n + p ranked songs to keep n unplayed
    # ones.  Users are grouped by the power of two at or above p, and each
    # group asks for n + 2^b songs, so a heavy listener never raises the
    # ranking depth of everyone else.  The groups are at most ~31.
    played = plays.groupBy("user_id").agg(F.count("*").alias("p")).withColumn(
        "b", F.ceil(F.log2(F.col("p") + 1)).cast("int")
    )
    groups = sorted(r.b for r in played.select("b").distinct().collect())
    parts = [
        model.recommendForUserSubset(played.where(F.col("b") == b).select("user_id"), n + 2**b)
        for b in groups
    ]
    recs = reduce(DataFrame.unionByName, parts)
    flat = recs.select("user_id", F.posexplode("recommendations").alias("pos", "r")).select(
        "user_id", "pos", F.col("r.item").alias("item"), F.col("r.rating").alias("score")
    )
    unplayed = flat.join(ratings.select("user_id", "item"), ["user_id", "item"], "left_anti")
    ranked = unplayed.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy("pos")))
    return ranked.where(F.col("rank") <= n).join(songs, "item").select(
        "user_id", F.col("rank").cast("int"), "song_id", F.col("score").cast("double")
    )
