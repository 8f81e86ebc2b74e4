"""Mixing document sources to target weights by temperature.

Every source's share of the tokens is raised to one exponent and the results are
normalised.  The exponent is found by bisection, so that the mixture reaches a
wanted entropy or repeats no source more than a limit allows.  The weights then
become a token budget for each source, filled by passes over its documents in
blocks, whose order is permuted anew in each pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundstage.session import materialize

#: Tokens are words: runs of characters that aren't white space.
WORD = r"\S+"


def temperature(shares: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, steps: int = 40) -> float:
    """The largest exponent in [0, 1] that meets the target, for sources with positive `tokens`.

    1 keeps the natural shares, 0 makes all sources equal.  With `entropy` (in
    nats) the weights must have at least that entropy; if even equal weights
    don't, the exponent is 0.  Otherwise the exponent is the smallest at which the
    most repeated source is read at most `max_repeats` times as often as the
    least repeated one.
    """
    row = shares.agg(F.sum("tokens").alias("all"), F.min("tokens").alias("least"), F.max("tokens").alias("most")).first()
    if not row["all"]:
        return 1.0
    p = F.col("tokens") / F.lit(float(row["all"]))

    def flat_enough(a: float) -> bool:
        if entropy is None:
            return (row["most"] / row["least"]) ** (1 - a) > max_repeats
        z, s = shares.agg(F.sum(F.pow(p, F.lit(a))), F.sum(F.pow(p, F.lit(a)) * F.log(p))).first()
        return math.log(z) - a * s / z >= entropy

    low, high = 0.0, 1.0
    if flat_enough(high):
        return high
    if not flat_enough(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return high if entropy is None else low


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, block_tokens: int = 1_000_000) -> DataFrame:
    """One row for each time that the mixture reads a document: its columns, `pass` and `position`.

    The source that repeats least is read exactly once, so no document is lost;
    the others repeat in proportion to their weight, the last pass in part, up to
    less than one document beyond the token budget.  Sorting by `position`
    (0 to 1) interleaves the sources in their target proportions.  A null source
    is a source of its own.  Rows without tokens are read once in each full pass;
    sources without any token, once.  Columns `pass` and `position` of the input
    are replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("pass", "position")])
    # Other columns step aside while the schedule is worked out, whatever their names.
    own = [c if c.lower() in ("doc_id", "source", "text") else f"__own{i}" for i, c in enumerate(docs.columns)]
    names, docs = docs.columns, docs.toDF(*own)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row_key = F.xxhash64("doc_id", "text")
    counted = docs.agg(F.sum(words)).first()[0] or 0
    blocks = max(1, math.ceil(counted / block_tokens))
    block = F.pmod(F.xxhash64(F.lit(11), row_key), F.lit(blocks))

    # One small row for each source and block, from here on in place of the documents.
    by_block = materialize(docs.groupBy(F.col("source").alias("from"), block.alias("block")).agg(F.sum(words).alias("tokens")))
    sources = by_block.groupBy("from").agg(F.sum("tokens").alias("source_tokens"))
    positive = sources.where("source_tokens > 0").withColumnRenamed("source_tokens", "tokens")
    a = temperature(positive, max_repeats, entropy)
    most = positive.agg(F.max("tokens")).first()[0] or 1
    # weight / share, scaled so that the largest source has exactly 1.
    repeats = F.when(F.col("source_tokens") > 0, F.pow(F.col("source_tokens") / F.lit(float(most)), F.lit(a - 1))).otherwise(1.0)
    sources = sources.withColumn("repeats", repeats).withColumn("whole", F.floor(F.col("repeats") + 1e-9))
    sources = sources.withColumn("rest", F.greatest(F.lit(0.0), (F.col("repeats") - F.col("whole")) * F.col("source_tokens")))

    ordered = Window.partitionBy("from").orderBy(F.xxhash64(F.lit(13), "block"), "block")
    plan = (
        by_block.join(sources.withColumnRenamed("from", "of"), F.col("from").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("before", F.sum("tokens").over(ordered) - F.col("tokens"))
        .withColumn("room", F.col("rest") - F.col("before"))
        .select("from", "block", "repeats", "whole", "tokens", "room")
    )
    plan = materialize(plan)
    keyed = docs.withColumn("__block", block).withColumn("__tokens", words)
    here = F.col("source").eqNullSafe(F.col("from")) & (F.col("__block") == F.col("block"))

    full = keyed.join(plan.where("room <= 0 or room >= tokens"), here).withColumn("__last", F.col("room") > 0)
    # At most one block of each source ends within the budget; only its rows are summed one by one.
    split = keyed.join(plan.where("room > 0 and room < tokens"), here)
    inside = Window.partitionBy("from", "block").orderBy(F.xxhash64(F.lit(17), row_key), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    split = split.withColumn("__last", F.coalesce(F.sum("__tokens").over(inside), F.lit(0)) < F.col("room"))

    drawn = full.unionByName(split).withColumn("pass", F.explode(F.sequence(F.lit(1), (F.col("whole") + F.col("__last").cast("int")).cast("int"))))
    return drawn.withColumn("position", _position(row_key)).select(
        *[F.col(c).alias(name) for c, name in zip(own, names)], "pass", "position"
    )


def _position(row_key: Column) -> Column:
    """Where in its source's schedule a document is read: by pass, then permuted block, then permuted row."""
    unit = lambda *key: F.pmod(F.xxhash64(*key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    within = (unit(F.lit(19), "pass", "block") * 1023 + unit(F.lit(23), "pass", row_key)) / 1024
    return F.least((F.col("pass") - 1 + within) / F.greatest("repeats", F.lit(1.0)), F.lit(1.0))
