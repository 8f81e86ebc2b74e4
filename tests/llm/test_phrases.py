"""Collocations against counting every phrase in plain Python.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from soundstage.llm import phrases


def brute_force(docs, minimum, top, cover):
    counts, total = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= minimum}
    covered = {p for q, f in frequent.items() if len(q) == 4 for p in (q[:3], (q[0], *q[2:])) if 100 * f >= cover * counts[p]}
    rows = []
    for p, a in frequent.items():
        if p in covered:
            continue
        cuts = []
        for k in range(1, len(p) - 1):
            l, r = counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        rows.append((p[0], -score, -a, " ".join(p[1:]).encode(), l, r))
    out = []
    for lang in total:
        for rank, (_, score, a, phrase, l, r) in enumerate(sorted(r for r in rows if r[0] == lang)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def some_texts(seed, n=150):
    random.seed(seed)
    words = ["the", "The", "hot", "dog", "é", "日本", "a", "b", "c d", "x" * 300, "=", "new", "york", "city"]
    weights = [30, 5, 8, 8, 3, 2, 20, 9, 2, 1, 6, 5, 5, 5]
    breaks = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "?! "]
    out = [("".join(w + random.choice(breaks) for w in random.choices(words, weights, k=random.randint(0, 60))), random.choice(["en", "en", "de", None, "und"])) for _ in range(n)]
    return out + [(None, "en"), ("", "fr"), (" .\n", "fr"), ("new york city " * 400, "en"), out[0]]


@pytest.mark.parametrize("wide", [20, 500_000])
def test_equals_counting_every_phrase(spark, wide, monkeypatch):
    docs = some_texts(wide)
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "text string, lang string, a int, phrase string")
    for minimum, top, cover in ((10, 2000, 50), (3, 7, 90)):
        got = phrases.collocations(table, minimum, top, cover, wide)
        assert sorted(map(tuple, got.collect())) == brute_force(docs, minimum, top, cover)


def test_no_texts_give_no_phrases(spark):
    for rows in ([], [(None, None)], [("a b", "en")]):
        assert phrases.collocations(spark.createDataFrame(rows, "text string, lang string")).collect() == []


def test_quicksort_counts_prefixes(monkeypatch):
    monkeypatch.setattr(phrases, "SMALL", 5)
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, 6, 3000).astype(np.int32) for _ in range(3)]
    weights = rng.integers(1, 4, 3000)
    want = Counter()
    for a, b, c, n in zip(*(k.tolist() for k in keys), weights.tolist()):
        want[a, b] += n
        want[a, b, c] += n
    got = Counter()
    for depth, at, counts in phrases.frequent_prefixes(keys, weights, 30):
        got.update({tuple(int(k[i]) for k in keys[:depth]): int(n) for i, n in zip(at, counts)})
    assert got == {p: n for p, n in want.items() if n >= 30}


def test_words_take_little_memory_beside_their_text():
    text = "several words of a long text " * 150_000
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    phrases._words(batch.slice(0, 1))  # fills the caches
    tracemalloc.start()
    _, start, _, keys, _ = phrases._words(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(start) == 900_000 and len(np.unique(keys)) == 6
    assert peak < 22 * len(text)
