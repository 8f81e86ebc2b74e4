"""The whole chain from documents to token ids, on texts made up for the test."""

from __future__ import annotations

import os
import random

import sentencepiece

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in ("a", "e", "io", "u") for c in ("n", "r", "lt", "sk")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = " ".join(words[:70])  # over 50 words, in documents that otherwise differ
    rows = {i: text(120) for i in range(60)}
    rows |= {100 + i: f"{text(90)} {passage} {text(90)}" for i in range(3)}
    rows |= {200: rows[0], 201: rows[1] + " more"}
    rows |= {300 + i: " ".join(rng.choices([*words, "vexwort", "zornling"], [1] * len(words) + [40, 40], k=100)) for i in range(40)}
    docs = [(i, t, "en", "web" if i % 5 else "book", len(t), i, "u", 0.5) for i, t in rows.items()] + [(400, None, None, None, 0, 1, None, None)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, tokens long, block string, score double"
    spark.createDataFrame(docs, columns).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i >= 300)) for i in rows if i < 60 or i >= 300]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r for r in out}
    assert len([i for i in kept if 300 <= i < 400]) < 4
    assert len(set(range(60)) - set(kept)) < 4 and not {200, 201} & set(kept)
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in out:
        assert (r.tokens, r.n_chars) == (r.doc_id, len(r.text)) if r.text else (1, None)
        assert " ".join(words[20:50]) not in (r.text or "")
        assert list(r.piece_ids) == pieces.encode(r.text or "")
    assert {100, 101, 102} <= set(kept)
