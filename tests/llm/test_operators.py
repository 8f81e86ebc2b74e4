"""Training-text operators against brute force, held-out labels and odd rows.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from soundstage.llm import fingerprints, graph, minhash, mixing, neighbours, ngram, quality, suffix_dedup, toxicity

WORDS = ["river", "stone", "window", "garden", "table", "morning", "paper", "silver", "letter", "forest", "of", "the", "and", "in"]
DOCS = "doc_id long, text string, source string"


def prose(r: random.Random, n: int) -> str:
    return " ".join(r.choice(WORDS) for _ in range(n))


def test_toxic_texts_are_told_apart_and_odd_rows_are_scored(spark):
    r = random.Random(1)
    rows, labels = [], []
    for i in range(240):
        toxic = i % 3 == 0
        words = prose(r, 60).split()
        for _ in range(3 if toxic else 0):
            words.insert(r.randrange(60), r.choice(["blockhead", "nincompoop"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "x")], "doc_id long, text string").withColumn("SCORE", F.lit("old"))
    known = spark.createDataFrame([*labels[:160], (5000, None), (None, 1)], "doc_id long, toxic int")
    scores = {row.doc_id: row.score for row in toxicity.score_toxicity(docs, known).collect()}
    assert len(scores) == 243 and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.5) == bool(t) for i, t in labels[160:])
    assert right >= 0.9 * 80
    assert toxicity.drop_toxic(docs, known).columns == docs.columns


def test_quality_without_labels_is_undecided(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [row.score for row in quality.score_quality(docs, none).collect()] == [0.5, 0.5]


def test_neighbours_match_brute_force(spark):
    x = np.random.default_rng(2).normal(size=(600, 12)).round(2)
    x[50:90] = x[50]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(700, None), (701, [0.0] * 12), (702, [float("nan")] * 12), (703, [1.0, None]), (None, [1.0] * 12), (704, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 25 = 0"), 5, shard_rows=250).collect()
    hits = 0
    for q in range(0, 600, 25):
        d = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        expected = [i for _, i in sorted((v, i) for i, v in enumerate(d) if i != q)[:5]]
        got = sorted((row for row in found if row.query_id == q), key=lambda row: row.rank)
        assert [row.rank for row in got] == [1, 2, 3, 4, 5]
        assert all(math.isclose(row.score, d[row.vec_id], abs_tol=1e-12) for row in got)
        hits += len({row.vec_id for row in got} & set(expected))
    assert hits >= 0.95 * 24 * 5
    copies = sorted((row for row in found if row.query_id == 50), key=lambda row: row.rank)
    assert [row.vec_id for row in copies] == [51, 52, 53, 54, 55]


def test_mixture_reads_everything_once_and_small_sources_more(spark):
    r = random.Random(3)
    rows = [(i, prose(r, 20), "large" if i % 10 else "small") for i in range(600)] + [(900, "a b", None), (901, None, "large"), (902, "", "empty")]
    docs = spark.createDataFrame(rows, DOCS)
    for block_tokens in (10**6, 700):
        drawn = mixing.mix_sources(docs, 2.0, block_tokens=block_tokens).collect()
        assert {row.doc_id for row in drawn} == {row[0] for row in rows}
        assert sum(row.source == "large" and row.text is not None for row in drawn) == 540
        share = sum(row.source == "small" for row in drawn)
        assert 60 < share <= 121
        assert all(0 <= row.position <= 1 for row in drawn)
    shares = spark.createDataFrame([(900,), (90,), (10,)], "tokens long")
    a = mixing.temperature(shares, entropy=0.9)
    w = np.array([0.9, 0.09, 0.01]) ** a
    w /= w.sum()
    assert math.isclose(-(w * np.log(w)).sum(), 0.9, abs_tol=1e-6)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_fingerprint_differences_are_exact(spark):
    r = random.Random(4)
    lines = [prose(r, 6) for _ in range(400)]
    pairs = [("", ""), ("a", ""), ("x", "x")]
    for n, changed in ((10, 1), (40, 8), (300, 200), (400, 3)):
        other = lines[:n]
        for i in r.sample(range(n), changed):
            other[i] = prose(r, 7)
        pairs.append(("\n".join(lines[:n]), "\n".join(other)))
    df = spark.createDataFrame(pairs, "x string, y string").select(fingerprints.paragraphs(F.col("x")).alias("a"), fingerprints.paragraphs(F.col("y")).alias("b"))
    found = fingerprints.differences(F.col("a"), F.col("b"), fingerprints.table(F.col("a")), fingerprints.table(F.col("b")))
    for row in df.select("a", "b", found.alias("found")).collect():
        assert sorted(row.found) == sorted(set(row.a) ^ set(row.b))


def test_next_document_crosses_gaps_and_wraps_around(spark):
    ids = [3, 1, 5000, 1 << 40, 7, (1 << 31) + 5, 1025]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    found = {row.doc_id: row.next.text for row in fingerprints.with_next(docs, ["text"]).collect()}
    down = sorted(ids, reverse=True)
    assert found == {i: f"t{k}" for i, k in zip(down, down[1:] + down[:1], strict=True)}


def components_of(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    r = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(r.randrange(200, 260), r.randrange(200, 260)) for _ in range(40)]
    links = [(a, b) for a, b in links if a != b]
    found = {row.node: row.component for row in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == components_of({n for link in links for n in link}, links)


@pytest.mark.parametrize("block", [2048, 7])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", block)
    r = random.Random(6)
    texts: list[str | None] = [None, "", " \n", "one", "One", "one two", "one two", "a b c"]
    for _ in range(8):
        base = [f"w{r.randrange(5000)}" for _ in range(r.randrange(30, 120))]
        for _ in range(6):
            copy = list(base)
            for _ in range(r.randrange(5)):
                copy[r.randrange(len(copy))] = f"e{r.randrange(5000)}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    expected = components_of(range(len(sets)), links)
    rows = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85).collect()
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert all(row.n_shingles == len(sets[row.doc_id]) and row.kept == (expected[row.doc_id] == row.doc_id) for row in rows)


def test_one_copy_of_a_repeated_row_outlives_deduplication(spark):
    r = random.Random(9)
    texts = [" ".join(f"w{r.randrange(10**6)}" for _ in range(90)) for _ in range(5)]
    same, nameless, both, alone, other = texts
    rows = [(1, same)] * 3 + [(None, nameless)] * 3 + [(None, both), (8, both), (7, both)] + [(5, alone), (5, other), (6, None), (6, None)]
    kept = minhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    left = [(1, same), (None, nameless), (7, both), (5, alone), (5, other), (6, None), (6, None)]
    assert sorted(map(str, kept.collect())) == sorted(str(Row(doc_id=i, text=t)) for i, t in left)
    cut = suffix_dedup.remove_repeats(kept).where("text <> ''").collect()
    assert sorted(row.text for row in cut) == sorted(texts)


def test_word_model_learns_which_words_follow(spark):
    r = random.Random(7)
    ordered = lambda: " ".join(w for _ in range(12) for w in r.choice([("red", "Fox"), ("blue", "bird"), ("old", "tree")]))
    docs = spark.createDataFrame([(i, ordered()) for i in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    rows = ngram.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    held_out = [row for row in rows if row.doc_id % 5 == 0 and row.doc_id < 900]
    assert sum(row.score for row in held_out) > 0.8 * sum(row.base_score for row in held_out)
    assert {row.n_tokens for row in rows if row.doc_id >= 900} == {1}
    model = ngram.fit(docs)
    likely, unlikely, unknown = model.score(pa.array(["Red fox", "red bird", "red xyz"]))[3]
    assert likely > max(unlikely, unknown) + 3  # a thousand times
    assert min(unlikely, unknown) > -20


def test_word_model_looks_two_words_back(spark):
    r = random.Random(10)
    phrases = ["red fox ran", "blue fox slept", "old tree fell", "red tree grew", "a b", "the"]
    texts = [" ".join(r.choice(phrases) if r.random() < 0.9 else r.choice(WORDS) for _ in range(r.randrange(12))) for _ in range(150)]
    model = ngram.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    ran, slept = model.score(pa.array(["red fox ran", "red fox slept"]))[3]
    assert ran > slept + 1  # ten times

    padded = lambda text: ["<", "<", *text.split(), ">"]
    triples = Counter(t for text in texts for t in zip(padded(text), padded(text)[1:], padded(text)[2:]))
    pairs, words = Counter(), Counter()
    for (_, v, w), n in triples.items():
        pairs[v, w] += n if v == "<" else 1
    words.update(w for _, w in pairs)
    levels = []
    for counts in (words, pairs, triples):
        often = Counter(counts.values())
        discount = (0, *ngram._discounts([often[k] for k in (1, 2, 3, 4)]))
        total, held = defaultdict(int), defaultdict(float)
        for key, n in counts.items():
            context = key[:-1] if counts is not words else ()
            total[context] += n
            held[context] += discount[min(n, 3)]
        levels.append((counts, discount, total, held))

    def chance(key):
        p = 1 / (len(words) + 1)
        for k, (counts, discount, total, held) in enumerate(levels):
            n, context = counts[key[2 - k :] if k else key[2]], key[2 - k : 2]
            if total[context]:
                p = (n - discount[min(n, 3)] + held[context] * p) / total[context]
        return p

    asked = [*texts[:20], "red fox slept", "fox xyz the river", "", "tree"]
    expected = [sum(math.log10(chance(t)) for t in zip(padded(a), padded(a)[1:], padded(a)[2:])) for a in asked]
    assert np.allclose(model.score(pa.array(asked))[3], expected)


def test_word_model_gives_the_same_scores_however_many_tasks_share_it(spark, monkeypatch, tmp_path):
    r = random.Random(11)
    rows = [(i, " ".join(r.choice(WORDS) if r.random() < 0.7 else f"w{r.randrange(3000)}" for _ in range(60))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, "the river"), (7, None)], "doc_id long, text string")
    monkeypatch.setattr(ngram, "shared_folder", lambda *_: tempfile.mkdtemp(dir=tmp_path))
    found = []
    for tokens in (10**6, 1000):
        monkeypatch.setattr(ngram, "BUCKET", tokens)
        found.append(sorted(ngram.score_texts(docs, F.col("doc_id") % 7 != 2).collect(), key=str))
    one, many = found
    assert len(one) == 402 and [row[:5] for row in one] == [row[:5] for row in many]
    assert np.allclose([row.score for row in one], [row.score for row in many], rtol=1e-12)
    # A task reads its own tokens, not everybody's counts: with one bucket there are no more than these files.
    stored = [f for f in tmp_path.rglob("tokens-*-data.npy")]
    assert len(stored) > 10 and sum(f.stat().st_size for f in stored) < 2 * 8 * 61 * 402 + 200 * len(stored)
