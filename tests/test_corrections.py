"""Stored facts change as corrections say, also when a correction stops half-way."""

from __future__ import annotations

import collections
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from soundstage.jobs import star, warehouse
from soundstage.jobs.ingest import accepted_songs
from soundstage.plans import corrections, storage
from soundstage.plans.warehouse import Warehouse
from soundstage.session import read_table
from soundstage.sources.ingest import check_event_lines

from .compare import rows


class Stopped(RuntimeError):
    pass


def stop_after(monkeypatch, statements):
    """Let a replacement change this many dates in the catalog, then fail."""
    left = [statements]
    run = type(storage.SparkSession.builder.getOrCreate()).sql

    def sql(self, text, *args, **kwargs):
        if " PARTITION (" in text:
            left[0] -= 1
            if left[0] < 0:
                raise Stopped
        return run(self, text, *args, **kwargs)

    monkeypatch.setattr(storage.SparkSession, "sql", sql)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def log(spark, folders, request):
    folder = folders[request.param]
    return folder, star.staged_events(spark, folder), star.staged_songs(spark, folder)


def loaded(spark, log):
    wh = Warehouse.fresh(spark, "corrected")
    wh.load(log[1], log[2])
    return wh


def test_late_songs_replace_unmatched_facts_even_after_a_stop(spark, log, monkeypatch):
    folder, events, songs = log
    wh, late = loaded(spark, log), accepted_songs(spark, folder)
    before = rows(wh.table("songplays").collect())
    with monkeypatch.context() as patch:
        stop_after(patch, 3)
        with pytest.raises(Stopped):
            corrections.rematch(wh, events, songs, late)
    corrections.rematch(wh, events, songs, late)
    after = rows(wh.table("songplays").collect())
    everything = songs.unionByName(late.select(*songs.columns))
    want = rows(star.star.build_songplays(events, everything).collect())
    assert rows(wh.table("songplays").drop("songplay_id").collect()) == want
    assert all(r[4] is None and r[5] is None for r in before - after)  # only unmatched facts went
    assert min(r[0] for r in after - before) > max(r[0] for r in before)  # new facts have new ids
    assert len({r[0] for r in after}) == sum(after.values())
    assert [df.count() for df in corrections.rematch(wh, events, songs, late)] == [0, 0]
    starts = wh.table("songplays").select("start_time").where("start_time is not null").distinct()
    assert wh.table("times").select("start_time").exceptAll(starts).count() == 0
    assert starts.exceptAll(wh.table("times").select("start_time")).count() == 0


def test_erased_users_stay_away_even_after_a_stop(spark, log, monkeypatch):
    _, events, songs = log
    wh = loaded(spark, log)
    before = rows(wh.table("songplays").collect())
    gone = [r[0] for r in events.where(F.col("userId").isNotNull()).select("userId").distinct().orderBy("userId").limit(3).collect()]
    users = spark.createDataFrame([(u,) for u in gone] + [(None,)], "user_id int")
    with monkeypatch.context() as patch:
        stop_after(patch, 1)
        with pytest.raises(Stopped):
            corrections.erase_users(wh, users)
    corrections.erase_users(wh, users)
    assert set(wh.load(events, songs).rows_added.values()) == {0}
    after = rows(wh.table("songplays").collect())
    assert after == {r: n for r, n in before.items() if r[2] not in gone}
    assert wh.table("users").where(F.col("user_id").isin(gone)).count() == 0
    assert corrections.erase_users(wh, users) == {"songplays": 0, "users": 0}
    wh.reset()
    assert set(wh.row_counts().values()) == {0}


def test_covered_days_are_replaced_and_others_kept(spark, log):
    folder, events, songs = log
    lines = check_event_lines(read_table(spark, folder, "log_lines")).staged
    days = {r[0].rsplit("/", 1)[-1][:10] for r in lines.select("file_path").distinct().collect()}
    first = rows(star.fact_songplays(spark, folder).collect())
    new = rows(star.star.build_songplays(lines, songs).collect())
    want = {r for r in first if r[0] is None or r[0][:10] not in days} | set(new)
    assert rows(warehouse.replace_log_days(spark, folder).collect()) == dict.fromkeys(want, 1)


def test_every_fact_has_one_wide_row_with_whole_versions(spark, log):
    folder = log[0]
    wide = warehouse.songplay_details(spark, folder).collect()
    assert rows(r[:8] for r in wide) == rows(star.fact_songplays(spark, folder).collect())
    users = {tuple(r) for r in star.dim_users(spark, folder).collect()}
    songs = {(r.song_id, r.title, r.duration) for r in star.dim_songs(spark, folder).collect()}
    artists = {(r.artist_id, r.name) for r in star.dim_artists(spark, folder).collect()}
    for r in wide:
        assert (r.user_id, r.first_name, r.last_name, r.gender, r.level) in users or r.user_id is None and r.first_name is None
        assert (r.song_id, r.title, r.duration) in songs or r.song_id is None and r.title is None
        assert (r.artist_id, r.artist_name) in artists or r.artist_id is None and r.artist_name is None
        assert r.start_time is None or (r.hour, r.weekday) == (r.start_time.hour, r.start_time.isoweekday() % 7)


def test_plays_keep_only_their_own_artists_songs(spark, log, monkeypatch):
    _, events, songs = log
    wh = loaded(spark, log)
    before = rows(wh.table("songplays").collect())
    half_up = lambda x: x.quantize(Decimal("0.001"), ROUND_HALF_UP)
    catalog = collections.defaultdict(set)
    for s in songs.where("title IS NOT NULL AND duration IS NOT NULL").collect():
        catalog[s.title, half_up(Decimal(s.duration))].add((s.song_id, s.artist_id, s.artist_name))
    want = set()
    for e in star.star.played(events, "artist").distinct().collect():
        found = catalog.get((e.song, half_up(Decimal(e.length))), set()) if e.song is not None and e.length is not None else set()
        own = {m for m in found if e.artist is not None and m[2] == e.artist}
        for song_id, artist_id, _ in own or found or {(None, None, None)}:
            fact = e.asDict() | {"song_id": song_id, "artist_id": artist_id}
            want.add(tuple(fact[c] for c in star.star.PAYLOAD))
    with monkeypatch.context() as patch:
        stop_after(patch, 0)
        with pytest.raises(Stopped):
            corrections.resolve_double_matches(wh, events, songs)
    removed = corrections.resolve_double_matches(wh, events, songs).count()
    after = rows(wh.table("songplays").collect())
    assert removed and rows(r[1:] for r in after) == rows(want)
    assert not after - before and sum(before.values()) - sum(after.values()) == removed
    assert set(wh.load(events, songs).rows_added.values()) == {0}
    assert corrections.resolve_double_matches(wh, events, songs).count() == 0
    days = [d for d in storage.dates_of(wh.table("songplays"), F.to_date("start_time")) if d is not None]
    assert [df.count() for df in corrections.replace_days(wh, events, songs, days)] == [0, 0]
