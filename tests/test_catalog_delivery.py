"""Jobs over a new song delivery, against the plain-Python staging rules and
DuckDB for the rest."""

from __future__ import annotations

import collections
import decimal
import os

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

from soundstage import schemas as S
from soundstage.jobs import quality, star, warehouse

from .compare import TABLES, rows
from .test_ingest_brute_force import stage

VERSION = ("title", "artist_id", "year", "duration", "artist_name", "artist_location",
           "artist_latitude", "artist_longitude")


def _delivered(folder):
    docs = pq.read_table(os.path.join(folder, "song_docs.parquet")).to_pylist()
    staged, _ = stage([((d["path"],), d["body"]) for d in docs], S.STAGING_SONGS)
    names = ["path", *S.SONG_FIELDS]
    return [dict(zip(names, r)) for r in staged]


def _dec(x, scale):
    if x is None:
        return None
    return decimal.Decimal(repr(x)).quantize(decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP)


def _stored(folder):
    out = []
    for r in pq.read_table(os.path.join(folder, "song_meta.parquet")).to_pylist():
        out.append({
            **r,
            "duration": _dec(r["duration"], 6),
            "artist_latitude": _dec(r["artist_latitude"], 6),
            "artist_longitude": _dec(r["artist_longitude"], 6),
        })
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_delta(spark, folders, scale):
    delivered = [d for d in _delivered(folders[scale]) if d["song_id"] is not None]
    stored = collections.defaultdict(set)
    for r in _stored(folders[scale]):
        stored[r["song_id"]].add(tuple(r[k] for k in VERSION))
    versions = collections.defaultdict(set)
    for d in delivered:
        versions[d["song_id"]].add(tuple(d[k] for k in VERSION))
    want = {}
    for song, vs in versions.items():
        if song not in stored:
            status = "new"
        elif vs <= stored[song]:
            status = "unchanged"
        else:
            status = "changed"
        want[song] = (status, len(vs))
    got = {r.song_id: (r.status, r.versions) for r in quality.catalog_delta(spark, folders[scale]).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_catalog_reload(spark, folders, scale):
    folder = folders[scale]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    late = pd.DataFrame(_delivered(folder), columns=["path", *S.SONG_FIELDS]).astype(object)
    con.register("late_raw", late)
    con.execute("""CREATE VIEW late AS SELECT CAST(title AS VARCHAR) AS title,
                   CAST(duration AS DECIMAL(10,6)) AS duration, CAST(song_id AS VARCHAR) AS song_id,
                   CAST(artist_id AS VARCHAR) AS artist_id FROM late_raw""")
    both = f"""
WITH e AS ({star.STAGED_EVENTS_SQL}),
s AS (SELECT title, duration, song_id, artist_id FROM ({star.STAGED_SONGS_SQL}) UNION ALL SELECT * FROM late)
SELECT DISTINCT make_timestamp(CAST(e.ts AS BIGINT) * 1000) AS start_time, e.userId AS user_id, e.level,
       s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM e LEFT JOIN s ON e.song = s.title AND round(e.length, 3) = round(s.duration, 3)"""
    sql = f"SELECT * FROM ({both}) EXCEPT SELECT * FROM ({star.FACT_SONGPLAYS_SQL})"
    want = rows(con.execute(sql).fetchall())
    assert rows(warehouse.late_catalog_reload(spark, folder).collect()) == want
