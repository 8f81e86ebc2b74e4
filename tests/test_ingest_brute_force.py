"""Staging of both raw deliveries against a plain-Python version of the rules."""

from __future__ import annotations

import collections
import decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from soundstage import schemas as S
from soundstage.sources import ingest as I

from .compare import rows
from .test_json_brute_force import kind, parse, text

INT_RANGE = {T.IntegerType: 2**31, T.ShortType: 2**15}


def coerce(value, spec):
    """(typed value, reason) for one JSON value under one staging column."""
    k = kind(value)
    if k == "null":
        return None, None
    raw = text(value) if k not in ("object", "array") else "<nested>"
    if isinstance(spec.dtype, T.StringType):
        if spec.width is not None and len(raw) > spec.width:
            return None, "too_long"
        return raw, None
    if raw == "":
        return None, None
    try:
        d = decimal.Decimal(raw.strip()) if k != "boolean" else None
    except decimal.InvalidOperation:
        d = None
    if d is None or not d.is_finite():
        return None, "invalid_value"
    if isinstance(spec.dtype, T.DecimalType):
        q = d.quantize(decimal.Decimal(1).scaleb(-spec.dtype.scale), rounding=decimal.ROUND_HALF_UP)
        if abs(q) >= decimal.Decimal(10) ** (spec.dtype.precision - spec.dtype.scale):
            return None, "invalid_value"
        return q, None
    limit = INT_RANGE[type(spec.dtype)]
    if d != d.to_integral_value() or not (-limit <= d < limit):
        return None, "invalid_value"
    return int(d), None


raw_values: dict = {}


def stage(records, specs):
    staged, reasons = [], collections.Counter()
    for key, body in records:
        if not body.strip():
            continue
        obj = parse(body)
        if obj is None:
            reasons[(key, None, "malformed_json")] += 1
            raw_values[(key, None)] = body
            continue
        typed, bad = [], []
        for spec in specs:
            v, why = coerce(obj.get(spec.name), spec)
            typed.append(v)
            if why:
                bad.append((key, spec.name, why))
                raw_values[(key, spec.name)] = text(obj.get(spec.name))
        if bad:
            reasons.update(bad)
        else:
            staged.append((*key, *typed))
    return staged, reasons


def _got_reasons(checked, key_len):
    errs = checked.errors("t", None).collect()
    return collections.Counter(
        ((r.file_path, r.line_no)[:key_len] if key_len == 2 else (r.file_path,), r.column_name, r.reason) for r in errs
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_song_documents(spark, folders, scale):
    docs = pq.read_table(f"{folders[scale]}/song_docs.parquet").to_pylist()
    want, want_reasons = stage([((d["path"],), d["body"]) for d in docs], S.STAGING_SONGS)
    checked = I.check_song_documents(spark.read.parquet(f"{folders[scale]}/song_docs.parquet").select("path", "body"))
    assert rows(checked.staged.collect()) == rows(want)
    assert _got_reasons(checked, 1) == collections.Counter({((k[0],), c, r): n for (k, c, r), n in want_reasons.items()})


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_log_lines(spark, folders, scale):
    lines = pq.read_table(f"{folders[scale]}/log_lines.parquet").to_pylist()
    want, want_reasons = stage([((r["file_path"], r["line_no"]), r["line"]) for r in lines], S.STAGING_EVENTS)
    checked = I.check_event_lines(spark.read.parquet(f"{folders[scale]}/log_lines.parquet"))
    assert rows(checked.staged.collect()) == rows(want)
    assert _got_reasons(checked, 2) == want_reasons


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_values_are_reported_as_written(spark, folders, scale):
    lines = pq.read_table(f"{folders[scale]}/log_lines.parquet").to_pylist()
    raw_values.clear()
    stage([((r["file_path"], r["line_no"]), r["line"]) for r in lines], S.STAGING_EVENTS)
    checked = I.check_event_lines(spark.read.parquet(f"{folders[scale]}/log_lines.parquet"))
    got = {((r.file_path, r.line_no), r.column_name): r.raw_value for r in checked.errors("t", None).collect()}
    want = {k: v for k, v in raw_values.items() if v is not None}
    assert {k: got[k] for k in want} == want
