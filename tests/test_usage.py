"""Account and catalog reports, totals and merges against independent versions."""

from __future__ import annotations

import collections
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from soundstage.jobs import star, usage, warehouse
from soundstage.plans import totals
from soundstage.plans.warehouse import Warehouse
from soundstage.session import read_table
from soundstage.sources.ingest import check_event_lines, check_song_documents

from .compare import diff, duckdb_rows, rows

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
@pytest.mark.parametrize("job, sql", [
    (usage.peak_concurrent_sessions, usage.PEAK_CONCURRENT_SESSIONS_SQL),
    (usage.upgrade_funnel, usage.UPGRADE_FUNNEL_SQL),
])
def test_reports_match_reference_sql(spark, folders, scale, job, sql):
    got, want = rows(job(spark, folders[scale]).collect()), duckdb_rows(folders[scale], sql)
    assert got and got == want, diff(got, want)


@SCALES
def test_missed_matches(spark, folders, scale):
    events = star.staged_events(spark, folders[scale]).distinct().where("page = 'NextSong' AND song IS NOT NULL AND length IS NOT NULL")
    plays = collections.Counter((r.song, r.length) for r in events.select("song", "length").collect())
    songs = {(r.title, r.duration, r.song_id) for r in star.staged_songs(spark, folders[scale]).collect()}
    by_title = collections.defaultdict(set)
    for title, duration, song_id in songs:
        by_title[title.strip(" ").upper()].add((title, duration, song_id))

    def cut(x):  # rounded half away from zero, as the catalog match does
        return x.quantize(Decimal("0.001"), "ROUND_HALF_UP")

    want = set()
    for (song, length), n in plays.items():
        near = by_title[song.strip(" ").upper()]
        if not any(t == song and cut(d) == cut(length) for t, d, _ in near):
            want |= {(song, length, i, n) for t, d, i in near if abs(d - length) <= Decimal("0.001")}
    assert want and {tuple(r) for r in usage.recover_missed_matches(spark, folders[scale]).collect()} == want


def test_titles_fold_in_full(spark):
    # Titles made up for this test.
    folded = spark.createDataFrame([(" Straße ",), ("STRASSE",), ("Éa",), ("Ea",)], "t string").select(usage._folded("t"))
    assert [r[0] for r in folded.collect()] == ["STRASSE", "STRASSE", "ÉA", "EA"]


@SCALES
def test_refreshed_totals_equal_totals_built_anew(spark, folders, scale):
    old = star.staged_events(spark, folders[scale]).where("ts IS NOT NULL").distinct()
    new = check_event_lines(read_table(spark, folders[scale], "log_lines")).staged.select(*old.columns).where("ts IS NOT NULL")
    day = totals.epoch_ms_to_date("ts").alias(totals.DAY)
    everything = old.union(new).distinct().select("*", day)
    changed = {r[0] for r in new.subtract(old).select(day).distinct().collect()}
    want = {r.event_date: (r.plays, r.listeners, r.listened_seconds, r.event_date in changed) for r in totals.count_days(everything).collect()}
    got = {r[0]: tuple(r)[1:] for r in warehouse.refresh_daily_totals(spark, folders[scale]).collect()}
    assert got == want and any(r[3] for r in want.values()) and not all(r[3] for r in want.values())


def test_repeating_a_refresh_writes_nothing(spark, folders):
    events = star.staged_events(spark, folders["odd"])
    wh = Warehouse.fresh(spark, "totals")
    totals.create_totals(wh)
    assert totals.refresh(wh, events.where("ts < 1767225600000")) and totals.refresh(wh, events)
    assert totals.refresh(wh, events) == [] == totals.refresh(wh, events.limit(0))


@SCALES
def test_merged_catalog(spark, folders, scale):
    docs = {r["path"]: r["modified_at"] for r in pq.read_table(f"{folders[scale]}/song_docs.parquet").to_pylist()}
    latest = {}
    for r in check_song_documents(read_table(spark, folders[scale], "song_docs").select("path", "body")).staged.collect():
        key = (docs[r.path], r.path.encode())
        if r.song_id is not None and (r.song_id not in latest or key > latest[r.song_id][0]):
            latest[r.song_id] = (key, r)
    stored = pq.read_table(f"{folders[scale]}/song_meta.parquet").to_pylist()
    cols = list(stored[0])
    want = {tuple(r[c] for c in cols) + ("stored",) for r in stored if r["song_id"] not in latest}
    want |= {tuple(float(v) if isinstance(v := r[c], Decimal) else v for c in cols) + ("delivered",) for _, r in latest.values()}
    assert rows(warehouse.merge_song_catalog(spark, folders[scale]).collect()) == rows(want)
