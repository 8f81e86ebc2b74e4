"""Facts that a warehouse already holds are recognised by their ids and values."""

from __future__ import annotations

import pytest

from soundstage import schemas as S
from soundstage.jobs import warehouse
from soundstage.plans import star
from soundstage.plans.warehouse import Warehouse
from soundstage.session import materialize


@pytest.fixture
def store(spark):
    """A new warehouse and a function that stores facts with these locations and agents."""
    wh, types = Warehouse.fresh(spark, "stored"), dict(S.STAR_TABLES["songplays"])

    def add(*facts):
        texts = spark.createDataFrame(list(facts), "location string, user_agent string")
        empty = {c: f"CAST(NULL AS {types[c]}) AS {c}" for c in star.PAYLOAD} | {c: c for c in texts.columns}
        wh.append(wh.with_new_ids(materialize(texts.selectExpr(*empty.values())), len(facts)), "songplays")

    return wh, add


def test_facts_before_an_id_are_read_without_a_shuffle(store):
    wh, add = store
    add(("a", "x"), ("b", "x"))
    first_new = wh.next_id()
    add(("c", "x"))
    old = wh.facts_before(first_new)
    assert sorted(r.location for r in old.collect()) == ["a", "b"]
    assert "Exchange" not in old._jdf.queryExecution().executedPlan().toString()


def test_prints_tell_facts_apart_by_every_value(store):
    wh, add = store
    add(("a", None), (None, "a"), ("a", "a"), ("a", None))
    prints = [r["print"] for r in warehouse._fact_prints(wh).orderBy("songplay_id").collect()]
    assert len(set(prints)) == 3
