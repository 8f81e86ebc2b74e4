"""Repeated strings are found exactly: compared with a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from soundstage.llm import suffix_dedup
from soundstage.llm.suffix_dedup import common_prefixes, remove_repeats, suffix_array


def brute_force(texts: list[str | None], length: int) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        out.append((len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def invented_texts(seed: int) -> list[str | None]:
    """Texts made up for the test, with shared passages, copies, small edits and periodic stretches."""
    r = random.Random(seed)
    prose = lambda n: "".join(r.choice("abcdé \n") for _ in range(n))
    passage, base = prose(90), prose(300)
    texts: list[str | None] = [None, "", "x", prose(40), "a" * 200, "ab" * 120, passage, base, base]
    texts += [prose(r.randrange(120)) + passage + prose(r.randrange(120)) for _ in range(8)]
    for _ in range(10):
        edited = list(base)
        for _ in range(3):
            edited[r.randrange(len(edited))] = "#"
        texts.append("".join(edited))
    texts.append(prose(50) + passage + passage + prose(5))
    return texts


@pytest.mark.parametrize(("seed", "shard_bytes"), [(1, 4_000_000), (2, 900)])
def test_removes_what_a_dictionary_of_windows_finds(spark, seed, shard_bytes):
    texts = invented_texts(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = remove_repeats(docs, 48, shard_bytes).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows] == brute_force(texts, 48)


def test_suffixes_are_sorted_and_share_what_they_should():
    text = np.frombuffer(("banana" * 9 + "bandana" * 5).encode(), dtype=np.uint8)
    order = suffix_array(text)
    suffixes = [text[i:].tobytes() for i in order]
    assert suffixes == sorted(suffixes)
    shared = common_prefixes(text, order, 40)
    for k in range(1, len(order)):
        a, b = suffixes[k - 1], suffixes[k]
        same = next((i for i in range(min(len(a), len(b))) if a[i] != b[i]), min(len(a), len(b)))
        assert min(shared[k], 40, same) == min(same, 40)


def test_empty_table_and_own_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, N_BYTES string")
    assert remove_repeats(docs).columns == ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert remove_repeats(docs).count() == 0


def test_strings_that_occur_once_are_not_stored(spark, monkeypatch):
    rows = []

    def counted(keep):
        def run(df, *label):
            kept = keep(df, *label)
            rows.append(kept.count())
            return kept
        return run

    for name in ("stored", "materialize"):
        monkeypatch.setattr(suffix_dedup, name, counted(getattr(suffix_dedup, name)))
    r = random.Random(5)
    texts = ["".join(r.choice("abcdefgh ") for _ in range(900)) for _ in range(20)]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [x.n_removed for x in remove_repeats(docs, 100).collect()] == [0] * 20
    assert rows and not any(rows)
