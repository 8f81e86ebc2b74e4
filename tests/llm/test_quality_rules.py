"""Rule measures against plain Python, and the learned rule on held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from soundstage.llm import quality_rules, queries
from soundstage.session import read_table


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_measures_of_odd_texts():
    random.seed(3)
    parts = ["a", "b", "é", "日本", "#", "a|b", " ", "  ", "\n", "\n\n", "\r\n", "\t", "a b c", " ", "x\n", "x\n"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 80))) for _ in range(300)]
    texts += [None, "", "\n", "a", "\n\n\n", "a a a a", "one\none", "x " * 9000, *texts[:5], "a\n", "a"]
    got = quality_rules.measures(pa.array(texts))
    assert list(zip(*(got[m].tolist() for m in quality_rules.MEASURES))) == [brute_force(t) for t in texts]
    assert all(len(v) == 0 for v in quality_rules.measures(pa.array([], pa.string())).values())


def test_a_score_does_not_depend_on_the_other_texts(spark):
    model = quality_rules.QualityModel(quality_rules.np.linspace(-9, 9, quality_rules.FEATURES), 1.0, 0.1)
    texts = ["One two two İ", None, "", "日本 go", "x" * 50]
    together = model.scores(pa.array(texts))
    assert all(abs(model.scores(pa.array([t], pa.string()))[0] - s) < 1e-12 for t, s in zip(texts, together))


def test_held_out_labels_are_told_apart(spark, folders):
    judged = queries.documents_by_quality_rules(spark, folders["sf0.01"])
    labels = read_table(spark, folders["sf0.01"], "labels").where(F.col("quality").isNotNull())
    rows = judged.where("held_out").join(labels, "doc_id").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    pairs = [(g > b) + (g == b) / 2 for g in good for b in bad]
    assert len(good) > 10 and len(bad) > 10 and sum(pairs) / len(pairs) > 0.95


def test_rows_without_labels_text_or_id(spark):
    docs = spark.createDataFrame([(1, None, "u", 5), (1, None, "u", 5), (None, " ".join(map(str, range(60))), "v", 6)], "doc_id long, text string, Kept string, n_words int")
    model = quality_rules.fit(docs, spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int"))
    rows = quality_rules.apply_rules(docs, model).select("doc_id", "n_words", "base_failed", "kept").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 0, True, False), (1, 0, True, False), (None, 60, False, True)]
    assert quality_rules.apply_rules(docs.limit(0), model).count() == 0
