"""Model-backed jobs: held-out quality, recommendation rules, segment coverage."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from soundstage.jobs import models, star

from .conftest import data_root


def test_churn_scores_rank_held_out_users(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scores = models.churn_prediction(spark, folder)
    log = spark.read.parquet(os.path.join(folder, "listen_log.parquet"))
    known = log.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    labels = known.where(F.col("page") == "CancelConfirmed").select(
        F.col("userId").cast("int").alias("user_id")
    ).distinct().withColumn("label", F.lit(1.0))
    scored = scores.join(labels, "user_id", "left").fillna(0.0, subset=["label"])
    assert scored.count() == known.select("userId").distinct().count()
    assert scored.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0
    held = scored.where(F.col("user_id") % 5 == 0)
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(held)
        assert auc >= 0.75


def test_recommendations_are_unplayed_and_ranked(spark, folders):
    folder = folders["sf0.01"]
    recs = models.song_recommendations(spark, folder)
    facts = star.fact_songplays(spark, folder).where(F.col("song_id").isNotNull())
    played = facts.select("user_id", "song_id").distinct()
    assert recs.join(played, ["user_id", "song_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(
        F.count("*").alias("n"), F.countDistinct("song_id").alias("d"), F.collect_set("rank").alias("r")
    ).collect()
    assert per_user and all(r.n == r.d == 10 and sorted(r.r) == list(range(1, 11)) for r in per_user)


def test_every_known_user_gets_one_segment(spark, folders):
    seg = models.listener_segments(spark, folders["sf0.01"])
    assert seg.count() == seg.select("user_id").distinct().count()
    assert seg.where((F.col("segment") < 0) | (F.col("segment") >= 4)).count() == 0


def test_listener_features_are_computed_once(spark, tmp_path):
    # Events made up for the test.
    rows = [(str(u), s, "NextSong", "paid", f"song {s}", 200.0 + s) for u in range(5) for s in range(3)]
    log = spark.createDataFrame(rows, "userId string, sessionId long, page string, level string, song string, length double")
    for name, kind in (("artist", "string"), ("auth", "string"), ("firstName", "string"), ("gender", "string"), ("itemInSession", "long"),
                       ("lastName", "string"), ("location", "string"), ("method", "string"), ("registration", "double"),
                       ("status", "long"), ("ts", "long"), ("userAgent", "string")):
        log = log.withColumn(name, F.lit(None).cast(kind))
    log.write.parquet(str(tmp_path / "log"))
    features = models.user_features(spark.read.parquet(str(tmp_path / "log")))
    assert features.count() == 5
    assert features.inputFiles() == []  # training reads the stored rows, not the log


def test_churn_scores_read_stored_features(spark, folders):
    assert models.churn_prediction(spark, folders["sf0.01"]).inputFiles() == []


def test_recommendations_read_stored_play_counts(spark, folders):
    assert models.song_recommendations(spark, folders["sf0.01"]).inputFiles() == []
