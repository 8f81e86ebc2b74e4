"""Connected components against a plain search, in one task and in many."""

from __future__ import annotations

import random

import pytest

from soundstage.llm import graph


@pytest.mark.parametrize("task_links", [4_000_000, 40])
def test_components(spark, monkeypatch, task_links):
    monkeypatch.setattr(graph, "TASK_LINKS", task_links)
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1080), 80)
    links = list(zip(chain, chain[1:])) + [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    links += [(500, i) for i in range(501, 560)] + [(7, 7), links[0]]
    neighbours = {}
    for a, b in links:
        if a != b:
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)
    want = {}
    for node in sorted(neighbours):
        todo = [] if node in want else [node]
        while todo:
            at = todo.pop()
            if at not in want:
                want[at] = node
                todo += neighbours[at]
    got = graph.components(spark.createDataFrame(links, "a long, b long").repartition(6)).collect()
    assert len(got) == len(want) and {r.node: r.component for r in got} == want
    assert graph.components(spark.createDataFrame([], "a long, b long")).count() == 0
