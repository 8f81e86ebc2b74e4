"""Payouts add up and published facts hide who listened."""

from __future__ import annotations

import collections
import os

import pytest

from soundstage.jobs import sharing, star

from .compare import diff, duckdb_rows, rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_payouts_share_one_fee_for_each_listener(spark, folders, scale):
    got = sharing.artist_payouts(spark, folders[scale]).collect()
    want = duckdb_rows(folders[scale], sharing.ARTIST_PAYOUTS_SQL)
    assert got and rows(got) == want, diff(rows(got), want)
    listeners, fees = collections.defaultdict(set), collections.Counter()
    for f in star.fact_songplays(spark, folders[scale]).where("level = 'paid' AND artist_id IS NOT NULL").collect():
        if f.start_time and f.user_id is not None:
            listeners[f.start_time.date().replace(day=1)].add(f.user_id)
    for r in got:
        fees[r.month] += r.fee_share
    assert fees == {month: pytest.approx(len(users)) for month, users in listeners.items()}


def test_pseudonyms_follow_the_secret(spark, folders):
    facts = star.fact_songplays(spark, folders["odd"]).collect()
    secret = "made up for this test"
    first = sharing.pseudonymous_songplays(spark, folders["odd"], secret)
    again, other = (sharing.pseudonymous_songplays(spark, folders["odd"], s) for s in (secret, None))
    assert rows(first.collect()) == rows(again.collect())
    names = [{r.listener for r in df.collect()} - {None} for df in (first, other)]
    assert len(names[0]) == len(names[1]) == len({f.user_id for f in facts} - {None})
    assert not names[0] & names[1]
    region = lambda place: place.rsplit(", ", 1)[1] if place and ", " in place else None
    want = collections.Counter((f.user_id is None, f.start_time and f.start_time.date(), f.level, f.song_id, f.artist_id, region(f.location)) for f in facts)
    assert collections.Counter((r.listener is None, *r[1:]) for r in first.collect()) == want
    for path in first.inputFiles():
        with open(path.removeprefix("file://"), "rb") as f:
            assert secret.encode() not in f.read()
    assert first.inputFiles() and secret not in os.path.dirname(first.inputFiles()[0])
