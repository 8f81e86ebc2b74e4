"""Generic operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from soundstage.operators.keys import with_surrogate_key
from soundstage.operators.lookup import rounded_lookup
from soundstage.operators.setops import new_rows


def test_surrogate_keys_are_dense_and_unique(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 3).alias("v"))
    keyed = with_surrogate_key(df, "k", start=100).collect()
    assert sorted(r.k for r in keyed) == list(range(100, 5100))
    assert sorted(r.v for r in keyed) == [i * 3 for i in range(5000)]


def test_new_rows_treat_null_as_equal(spark):
    cands = spark.createDataFrame([(1, None), (1, None), (2, "b"), (3, None)], "a int, b string")
    stored = spark.createDataFrame([(1, None), (2, "b")], "a int, b string")
    assert sorted(new_rows(cands, stored).collect()) == [(3, None)]


def test_new_rows_shuffle_each_row_once(spark):
    cands = spark.createDataFrame([(1, None), (2, "b"), (2, "b")], "a int, b string")
    stored = spark.createDataFrame([(1, None)], "a int, b string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        new = new_rows(cands, stored)
        assert new._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
        assert new.collect() == [(2, "b")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rounded_lookup_keeps_unmatched_and_null_keys(spark):
    left = spark.createDataFrame(
        [("x", 1.0004), ("x", 1.0005), (None, 1.0), ("y", None)], "k string, m double"
    ).select("k", F.col("m").cast("decimal(10,6)").alias("m"))
    right = spark.createDataFrame([("x", 1.001, "A"), ("x", 1.0005, "B")], "t string, d double, id string").select(
        "t", F.col("d").cast("decimal(10,6)").alias("d"), "id"
    )
    out = sorted(
        repr((r.k, str(r.m), r.id)) for r in rounded_lookup(left, right, ("k", "t"), ("m", "d"), ("id",)).collect()
    )
    assert out == sorted(repr(x) for x in [
        ("x", "1.000400", None), ("x", "1.000500", "A"), ("x", "1.000500", "B"),
        (None, "1.000000", None), ("y", "None", None),
    ])


def _brute_sessions(times, gap):
    out, prev, n = {}, None, 0
    for t in sorted(times):
        if prev is None or t - prev > gap:
            n += 1
        out.setdefault(n, []).append(t)
        prev = t
    return {k: (min(v), max(v), len(v)) for k, v in out.items()}
