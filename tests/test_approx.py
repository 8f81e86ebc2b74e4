"""Approximate queries stay within their stated error bounds."""

from __future__ import annotations

import math

import pytest

from soundstage.jobs import approx

from .compare import duckdb_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_daily_active_users_within_five_percent(spark, folders, scale):
    exact = dict(duckdb_rows(folders[scale], """
        SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT userId) FROM listen_log
        WHERE ts IS NOT NULL AND userId <> '' GROUP BY 1""").keys())
    got = {r.event_date.isoformat(): r.approx_users for r in approx.approx_daily_active_users(spark, folders[scale]).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_listeners_per_title_within_five_percent(spark, folders, scale):
    exact = dict(duckdb_rows(folders[scale], """
        SELECT song, count(DISTINCT userId) FROM listen_log
        WHERE page = 'NextSong' AND song IS NOT NULL AND userId <> '' GROUP BY 1""").keys())
    got = {r.song: r.approx_listeners for r in approx.approx_distinct_listeners_per_song(spark, folders[scale]).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


@pytest.mark.parametrize("scale", SCALES)
def test_session_length_quantiles_rank_error(spark, folders, scale):
    counts = sorted(r[0] for r in duckdb_rows(folders[scale], """
        SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM listen_log WHERE ts IS NOT NULL)
        GROUP BY sessionId""").elements())
    n = len(counts)
    got = sorted((r.quantile, r.events) for r in approx.approx_session_length_quantiles(spark, folders[scale]).collect())
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for q, v in got:
        first = counts.index(v) + 1
        last = n - counts[::-1].index(v)
        target = math.ceil(q * n)
        assert first - 0.01 * n <= target <= last + 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitter_titles(spark, folders, scale):
    counts = dict(duckdb_rows(folders[scale], """
        SELECT song, count(*) FROM listen_log WHERE page = 'NextSong' AND song IS NOT NULL GROUP BY 1""").keys())
    total = sum(counts.values())
    got = {r.song: r.est_plays for r in approx.approx_top_songs(spark, folders[scale]).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.009 * total and abs(got[s] - counts[s]) <= 0.001 * total for s in got)
