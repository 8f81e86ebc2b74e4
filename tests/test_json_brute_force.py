"""JSON-derived jobs against a plain-Python reading of the same small tables.

Python's json module, with a hook that refuses repeated keys and numbers
kept as written, gives an independent version of the acceptance and text
rules.
"""

from __future__ import annotations

import collections
import json

import pyarrow.parquet as pq
import pytest

from soundstage import schemas as S
from soundstage.jobs import ingest, sources


class _Repeated(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Repeated()
    return dict(pairs)


def _refuse(_):
    raise ValueError("not JSON")


def parse(text):
    """The object of a record that is exactly one JSON object, else None."""
    try:
        obj = json.loads(
            text, object_pairs_hook=_pairs, parse_constant=_refuse,
            parse_int=lambda s: ("INT", s), parse_float=lambda s: ("NUM", s),
        )
    except (ValueError, _Repeated):
        return None
    return obj if isinstance(obj, dict) else None


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, tuple):
        return "integer" if v[0] == "INT" else "number"
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "string"


def text(v):
    k = kind(v)
    if k == "null":
        return None
    if k in ("integer", "number"):
        return v[1]
    if k == "boolean":
        return "true" if v else "false"
    if k == "string":
        return v
    return None  # nested values are not compared


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_json_path_mapping(spark, folders, scale):
    want = {}
    for r in _table(folders[scale], "song_docs"):
        obj = parse(r["body"])
        if obj is not None:
            want[r["path"]] = tuple(text(obj.get(k)) for k in S.SONG_FIELDS)
    got = {}
    for r in ingest.json_path_mapping(spark, folders[scale]).collect():
        obj = parse(next(d["body"] for d in _table(folders[scale], "song_docs") if d["path"] == r.path))
        got[r.path] = tuple(
            None if kind(obj.get(k)) in ("object", "array") else r[k] for k in S.SONG_FIELDS
        )
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nested_paths(spark, folders, scale):
    """Values under nested paths, nested containers compared by content."""
    want, nested = collections.Counter(), 0
    for r in _table(folders[scale], "log_lines"):
        obj = parse(r["line"])
        if obj is None:
            continue
        test = obj.get("experiment") if isinstance(obj.get("experiment"), dict) else {}
        values = [obj.get(k) for k in ("ts", "userId", "song", "length")] + [test.get("arm"), test.get("bucket")]
        nested += test != {}
        want[(r["file_path"], r["line_no"], *map(text, values))] += 1
    assert nested and collections.Counter(map(tuple, ingest.custom_json_paths(spark, folders[scale]).collect())) == want


def test_paths_need_names(spark):
    records = spark.createDataFrame([(1, '{"a":{"b":2.50,"c":[1.0]},"b":"x"}')], "id int, t string")
    row = ingest.extract_paths(records, "t", ["$['a']['b']", "$['a']['c']", "$['b']['c']"], ["n", "list", "none"]).first()
    assert (row.id, row.n, json.loads(row.list), row.none) == (1, "2.50", [1.0], None)
    with pytest.raises(ValueError):
        ingest.extract_paths(records, "t", ["$['a']"], [])


def _infer(records):
    stats = collections.defaultdict(lambda: collections.Counter())
    for obj in records:
        for k, v in obj.items():
            stats[k]["n"] += 1
            stats[k][kind(v)] += 1
    out = {}
    for k, c in stats.items():
        present = c["n"] - c["null"]
        if present == 0:
            t = "string"
        elif c["integer"] == present:
            t = "bigint"
        elif c["integer"] + c["number"] == present:
            t = "double"
        elif c["boolean"] == present:
            t = "boolean"
        elif c["object"] == present:
            t = "struct"
        elif c["array"] == present:
            t = "array"
        else:
            t = "string"
        out[k] = (t, c["n"], c["null"])
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_inference(spark, folders, scale):
    lines = [parse(r["line"]) for r in _table(folders[scale], "log_lines")]
    docs = [parse(r["body"]) for r in _table(folders[scale], "song_docs")]
    want_lines = _infer([o for o in lines if o is not None])
    want_docs = _infer([o for o in docs if o is not None])
    got_lines = {r.field: (r.json_type, r.lines, r.nulls) for r in sources.infer_log_schema(spark, folders[scale]).collect()}
    got_docs = {r.field: (r.json_type, r.docs, r.nulls) for r in sources.infer_song_schema(spark, folders[scale]).collect()}
    assert got_lines == want_lines
    assert got_docs == want_docs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_drift(spark, folders, scale):
    want = collections.Counter()
    for r in _table(folders[scale], "log_lines"):
        obj = parse(r["line"])
        if obj is None:
            continue
        for k in set(obj) - set(S.EVENT_FIELDS):
            want[(r["file_path"], k, "extra")] += 1
        for k in set(S.EVENT_FIELDS) - set(obj):
            want[(r["file_path"], k, "missing")] += 1
    got = {(r.file_path, r.field, r.kind): r.lines for r in sources.event_schema_drift(spark, folders[scale]).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_load_summary_partitions_lines(spark, folders, scale):
    lines = _table(folders[scale], "log_lines")
    blank = collections.Counter(r["file_path"] for r in lines if not r["line"].strip())
    malformed = collections.Counter(
        r["file_path"] for r in lines if r["line"].strip() and parse(r["line"]) is None
    )
    total = collections.Counter(r["file_path"] for r in lines)
    for r in ingest.file_load_summary(spark, folders[scale]).collect():
        assert r.lines == total[r.file_path] == r.blank + r.accepted + r.rejected
        assert r.blank == blank[r.file_path]
        assert r.rejected >= malformed[r.file_path]
