"""A small hand-written delivery exercising every ingestion and load rule.

The songs and events below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from soundstage.jobs.ingest import ingest_event_files, ingest_song_files
from soundstage.plans.warehouse import Warehouse

SONGS = [
    '{"song_id":"S1","title":"Alpha","duration":200.12345,"year":2001,"artist_id":"A1","artist_name":"Ann","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75}',
    '{"song_id":"S1","title":"Alpha","duration":200.12345,"year":2001,"artist_id":"A1","artist_name":"Ann","artist_location":"Oslo","artist_latitude":59.91,"artist_longitude":10.75}',
    '{"song_id":"S2","title":"Beta","duration":100.0005,"year":0,"artist_id":"A1","artist_name":"Ann and Bo","artist_location":""}',
    '{"song_id":"S3","title":"Twin","duration":50.0,"year":1999,"artist_id":"A2","artist_name":"Cy"}',
    '{"song_id":"S4","title":"Twin","duration":50.0004,"year":1999,"artist_id":"A3","artist_name":"Di"}',
]

EVENTS = [
    '{"ts":1541903636796,"userId":"1","firstName":"Una","level":"free","sessionId":10,"itemInSession":0,"page":"NextSong","song":"Alpha","length":200.1231,"registration":1540919166796.0}',
    '{"ts":1541903636796,"userId":"1","firstName":"Una","level":"free","sessionId":10,"itemInSession":1,"page":"NextSong","song":"Alpha","length":200.1231}',
    '{"ts":1541990036001,"userId":1,"firstName":"Una","level":"paid","sessionId":11,"page":"NextSong","song":"Beta","length":100.001}',
    '{"ts":1541990036002,"userId":1,"firstName":"Una","level":"paid","sessionId":11,"page":"NextSong","song":"Beta","length":100.0004}',
    '{"ts":1542412800000,"userId":2,"firstName":"Vic","level":"free","sessionId":20,"page":"NextSong","artist":"Cy","song":"Twin","length":50.0}',
    '{"ts":1542412800000,"userId":"","level":"free","sessionId":30,"page":"Home"}',
    '{"ts":1546214400000,"userId":2,"firstName":"Vic","level":"free","sessionId":21,"page":"NextSong","song":"alpha","length":200.12345}',
    "",
    "   ",
]

BAD_EVENTS = {
    "{broken": ("malformed_json", None),
    '{"ts":1}{"ts":2}': ("malformed_json", None),
    "[1]": ("malformed_json", None),
    '{"ts":1},{"ts":2}': ("malformed_json", None),
    '{"ts":1,"ts":2}': ("malformed_json", None),
    '{"ts":1,"userId":"abc"}': ("invalid_value", "abc"),
    '{"ts":1,"length":10000.0}': ("invalid_value", "10000.0"),
    '{"ts":1,"level":"abcdefghijk"}': ("too_long", "abcdefghijk"),
}


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


@pytest.fixture(scope="module")
def delivery():
    root = tempfile.mkdtemp(prefix="delivery-")
    for i, song in enumerate(SONGS):
        _write(os.path.join(root, "song_data", "A", "B", chr(ord("C") + i), f"TR{i}.json"), song)
    _write(os.path.join(root, "song_data", "A", "B", "Z", "pretty.json"),
           '{\n  "song_id": "S5",\n  "title": "Gamma",\n  "duration": 10.5\n}\n')
    _write(os.path.join(root, "log_data", "2018", "11", "events.json"), "\n".join(EVENTS) + "\n")
    _write(os.path.join(root, "log_data", "2018", "11", "bad.json"), "\n".join(BAD_EVENTS) + "\n")
    return root


@pytest.fixture(scope="module")
def loaded(spark, delivery):
    wh = Warehouse.fresh(spark, "edge")
    events = ingest_event_files(spark, os.path.join(delivery, "log_data"), wh)
    songs = ingest_song_files(spark, os.path.join(delivery, "song_data"), wh)
    staged = (events.drop("file_path", "line_no"), songs.drop("path"))
    first = wh.load(*staged)
    return wh, staged, first


def test_staging_reads_nested_files_and_documents(loaded):
    _, (events, songs), _ = loaded
    assert events.count() == 7  # blank lines skipped, bad lines rejected
    assert songs.count() == 6  # five files plus one pretty-printed document


def test_rejections_have_reasons_and_raw_values(loaded):
    wh, _, _ = loaded
    errors = {(r.raw_value if r.column_name is None else r.raw_value, r.reason, r.column_name)
              for r in wh.table("load_errors").collect()}
    for line, (reason, raw) in BAD_EVENTS.items():
        if reason == "malformed_json":
            assert (line, reason, None) in errors
        else:
            assert any(e[0] == raw and e[1] == reason for e in errors), (line, errors)


def test_star_counts(loaded):
    wh, _, first = loaded
    assert first.rows_added == {"songs": 5, "songplays": 7, "users": 3, "artists": 5, "times": 5}


def test_rounding_fanout_and_case(loaded):
    wh, _, _ = loaded
    facts = {(r.start_time, r.song_id) for r in wh.table("songplays").collect()}
    t = dt.datetime
    assert (t(2018, 11, 11, 2, 33, 56, 796000), "S1") in facts
    assert (t(2018, 11, 12, 2, 33, 56, 1000), "S2") in facts  # 100.0005 rounds up to 100.001
    assert (t(2018, 11, 12, 2, 33, 56, 2000), None) in facts  # 100.0004 rounds down
    assert (t(2018, 11, 17), "S3") in facts and (t(2018, 11, 17), "S4") in facts
    assert (t(2018, 12, 31), None) in facts  # titles are case-sensitive


def test_calendar_parts(loaded):
    wh, _, _ = loaded
    times = {r.start_time.date(): r for r in wh.table("times").collect()}
    assert times[dt.date(2018, 11, 11)].weekday == 0
    assert times[dt.date(2018, 11, 12)].weekday == 1
    assert times[dt.date(2018, 11, 17)].weekday == 6
    dec31 = times[dt.date(2018, 12, 31)]
    assert (dec31.week, dec31.year, dec31.weekday) == (1, 2018, 1)


def test_second_load_adds_nothing(loaded):
    wh, staged, _ = loaded
    again = wh.load(*staged)
    assert set(again.rows_added.values()) == {0}
    ids = [r.songplay_id for r in wh.table("songplays").collect()]
    assert sorted(ids) == list(range(len(ids)))
