"""Records that almost look right are refused, and values are reported as written.

All records here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundstage.functions import json as J
from soundstage.functions.coerce import typed_value
from soundstage.schemas import Column
from soundstage.sources.ingest import read_documents

ACCEPTED = ['{"ts":1}', ' {"ts":1} ', '{"a":"]"}', '{"a":[1,{"b":2}]}', "{}"]
REFUSED = ['{"ts":1}]', '{"ts":2}] trailing rubbish', '{"ts":3}],[{"ts":4}', '{"ts":3},{"ts":4}', '{"ts":5}{"ts":6}', '[{"ts":1}]', '"end"', '{"ts":1},"end"', '{"ts":1},"end"],{"ts":2}', '{"ts":', "7", '{"a":1,"a":2}']


@pytest.mark.parametrize(("texts", "expected"), [(ACCEPTED, True), (REFUSED, False)])
def test_only_exactly_one_object_is_a_record(spark, texts, expected):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", J.parse_single_object(F.col("t")).isNotNull().alias("ok")).collect()
    assert {r.t: r.ok for r in rows} == dict.fromkeys(texts, expected)


def test_integers_need_plain_number_text(spark):
    expected = {"39": 39, "39.0": 39, "-4": -4, "1e2": 100, "39d": None, "39f": None, "0x1p5": None, " 39 ": None, "NaN": None, "": None, "39.5": None}
    typed = typed_value("t", T.StringType(), Column("n", T.IntegerType()))
    rows = spark.createDataFrame([(t,) for t in expected], "t string").select("t", typed.alias("n")).collect()
    assert {r.t: r.n for r in rows} == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [('{"old":{"year":2000.0},"year":2000}', "2000"), ('{"old":{"year":1979.0},"year":"1979"}', "1979"), ('{"year":1.50}', "1.50"), ('{"a":[{"year":7.0}],"year":7}', "7"),
     ('{"title":"a {","year":1.50,"b":"}"}', "1.50"), ('{"t":"\\"year\\":3","year":-1.0E+2}', "-1.0E+2")],
)
def test_top_level_values_are_reported_as_written(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(J.text_at(J.parse_single_object("t"), J.parse_as_written("t"), "$['year']")).first()
    assert row[0] == expected


def test_file_names_are_not_escaped(spark, tmp_path):
    root = tmp_path / "landing zone"
    for name in ("2018 x/a.json", "b%20+é.json"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("{}")
    assert {r.path for r in read_documents(spark, str(root)).collect()} == {"2018 x/a.json", "b%20+é.json"}
