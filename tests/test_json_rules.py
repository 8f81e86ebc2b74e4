"""Strict JSON acceptance and text extraction on made-up records."""

from __future__ import annotations

from pyspark.sql import functions as F

from soundstage.functions import json as J


def test_single_object_rules(spark):
    texts = ['{"a":1}', '{"a":1}{"b":2}', '[1]', '{"a":1},{"b":2}', '{"a":1,"a":2}', '{bad', '"s"', ' {"a": [1, {"b": 2}]} ']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    ok = [r[0] for r in df.select(J.parse_single_object("t").isNotNull()).collect()]
    assert ok == [True, False, False, False, False, False, False, True]


def test_value_text_keeps_numbers_as_written(spark):
    text = '{"a":10000.0,"b":"x\\u00e9","c":true,"d":{"e" : 1},"f":null,"g":1.50,"h":1e5}'
    df = spark.createDataFrame([(text,)], "t string").select("t", J.parse_single_object("t").alias("o"))
    row = df.select(*[J.text_at(F.col("o"), J.parse_as_written("t"), J.key_path(k)).alias(k) for k in "abcdfghz"]).first()
    assert row.asDict() == {"a": "10000.0", "b": "xé", "c": "true", "d": '{"e":1}', "f": None,
                            "g": "1.50", "h": "1e5", "z": None}


def test_text_files_keep_numbered_lines(spark, tmp_path):
    from soundstage.sources.ingest import read_text_files

    (tmp_path / "x" / "y").mkdir(parents=True)
    (tmp_path / "x" / "y" / "a.json").write_text('{"a":1}\n\n')
    (tmp_path / "b.json").write_text('{"a":1}\n{"b":2}')
    got = sorted((r.file_path, r.line_no, r.line) for r in read_text_files(spark, str(tmp_path)).collect())
    assert got == [("b.json", 1, '{"a":1}'), ("b.json", 2, '{"b":2}'),
                   ("x/y/a.json", 1, '{"a":1}'), ("x/y/a.json", 2, "")]
