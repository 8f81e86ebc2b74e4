"""What leaves the company: artist payouts and facts for outside analysts."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from . import star
from .reports import region_code


def artist_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's fees of paying listeners, shared among the artists they played.

    A listener pays one fee a month, whatever the number of plays, and each artist
    gets the part that their plays have in it.
    """
    facts = star.fact_songplays(spark, folder).where(
        (F.col("level") == "paid") & F.col("start_time").isNotNull() & F.col("user_id").isNotNull() & F.col("artist_id").isNotNull()
    )
    month = F.trunc(F.to_date("start_time"), "month").alias("month")
    plays = facts.groupBy(month, "user_id", "artist_id").agg(F.count("*").alias("plays"))
    fees = plays.groupBy("month", "user_id").agg(F.sum("plays").alias("all_plays"))
    return plays.join(fees, ["month", "user_id"]).groupBy("month", "artist_id").agg(
        F.sum("plays").alias("plays"), F.count("*").alias("listeners"), F.sum(F.col("plays") / F.col("all_plays")).alias("fee_share")
    )


def pseudonymous_songplays(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Facts with listeners under pseudonyms, days for times and regions for places,
    written to a folder of their own under the checkpoint folder.

    A pseudonym is a keyed digest (HMAC-SHA-256) of the user id: the same ``secret``
    gives the same ones in every run, and without it nobody can tell them from an id.
    Without a ``secret``, a new one is drawn and forgotten, so that no later
    publication can be linked to this one.
    """
    key = secrets.token_bytes(32) if secret is None else secret.encode()

    # A function of Python's, as the key would stand in the query plan, and so in event logs, if SQL computed the digest.
    @F.pandas_udf("string")
    def pseudonym(users: pd.Series) -> pd.Series:
        known = {u: hmac.new(key, str(int(u)).encode(), hashlib.sha256).hexdigest() for u in users.dropna().unique()}
        return users.map(known).astype(object).where(users.notna(), None)

    published = star.fact_songplays(spark, folder).select(
        pseudonym("user_id").alias("listener"), F.to_date("start_time").alias("play_date"), "level", "song_id", "artist_id",
        region_code("location").alias("region"),
    )
    return stored(published, "published-songplays")


ARTIST_PAYOUTS_SQL = f"""
WITH p AS (SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, user_id, artist_id, count(*) AS plays
           FROM ({star.FACT_SONGPLAYS_SQL})
           WHERE level = 'paid' AND start_time IS NOT NULL AND user_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL),
s AS (SELECT *, plays / sum(plays) OVER (PARTITION BY month, user_id) AS part FROM p)
SELECT month, artist_id, sum(plays)::BIGINT AS plays, count(*) AS listeners, sum(part) AS fee_share FROM s GROUP BY ALL
"""
