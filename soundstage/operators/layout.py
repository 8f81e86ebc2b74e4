"""Physical layout: co-bucketed tables and replicated dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as a Parquet table bucketed and sorted by ``key``.

    Two tables bucketed by the same key into the same number of buckets join
    bucket by bucket, without shuffling either side.
    """
    df.write.format("parquet").bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return df.sparkSession.table(table)


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left outer join of facts to a dimension on ``key``.

    Spark replicates the dimension to every task when its size in bytes is under
    ``spark.sql.autoBroadcastJoinThreshold``, also when that shows only at run
    time; a larger dimension is joined by shuffling both sides.  Facts with a
    NULL or unknown key keep one row with NULL dimension columns; a key with k
    dimension rows repeats its facts k times.
    """
    return fact.join(dim, key, "left")


def join_one_version(fact: DataFrame, dim: DataFrame, keys: list[str], attributes: list[str]) -> DataFrame:
    """Left outer join of facts to one row of a dimension that holds several versions
    of a key, so that every fact stays one row.

    The version with the greatest ``attributes`` in column order is taken, whole.  Facts
    with a NULL key get NULL attributes.  They are spread over all tasks: on its own, an
    outer join would hash them all to one.
    """
    known = [F.col(k).isNotNull() for k in keys]
    present = known[0]
    for k in known[1:]:
        present = present & k
    chosen = dim.where(present).groupBy(*keys).agg(F.max(F.struct(*attributes)).alias("_chosen"))
    # The length of a key's text is never negative, so this is 0, which Spark can't tell in advance.
    chosen = chosen.withColumn("_spread", F.least(F.length(F.col(keys[0]).cast("string")), F.lit(0)))
    spread = F.when(present, F.lit(0)).otherwise(F.pmod(F.xxhash64(*fact.columns), F.lit(1_000_000)).cast("int") + 1)
    joined = fact.withColumn("_spread", spread).join(chosen, [*keys, "_spread"], "left")
    return joined.select(*fact.columns, *[F.col("_chosen")[a].alias(a) for a in attributes])
