"""Segmentation is the best of all ways or the library's merges, and decoding gives the text back."""

from __future__ import annotations

import io
import random

from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

from soundstage.llm.pieces import LONG_MERGE, LONGEST_WORD, SPACE, PieceTable, decode, encode, encode_and_decode, segment

PIECES = ["▁", "a", "b", "c", "ab", "bc", "▁a", "abc", "▁▁", "ca", "é"]
TABLE = PieceTable([(300 + i, p, -1.0 - 0.37 * ((i * 7) % 11)) for i, p in enumerate(PIECES)], list(range(256)))


def best_score(word: str) -> float:
    """The best score over every segmentation, tried recursively."""
    if not word:
        return 0.0
    found = [TABLE.unknown + best_score(word[1:])]
    found += [score + best_score(word[len(p) :]) for _, p, score in TABLE.pieces if word.startswith(p)]
    return max(found)


def test_words_get_their_best_pieces(spark):
    r = random.Random(5)
    words = sorted({SPACE * r.randrange(3) + "".join(r.choice("abcxé") for _ in range(r.randrange(1, 8))) for _ in range(60)})
    score = {i: s for i, _, s in TABLE.pieces}
    text = {i: p for i, p, _ in TABLE.pieces}
    rows = segment(spark.createDataFrame(list(enumerate(words)), "key long, word string"), TABLE).collect()
    assert sorted(r.key for r in rows) == list(range(len(words)))
    for row in rows:
        assert "".join(text[i] if i > 0 else chr(-i) for i in row.ids) == words[row.key]
        assert abs(sum(score.get(i, TABLE.unknown) for i in row.ids) - best_score(words[row.key])) < 1e-9


def test_texts_survive_a_round_trip(spark):
    texts = ["", None, " ", "a", "  abc  ca\n\tb ", "é日本x", "abc" * 200, "x" * (LONGEST_WORD + 1), "a b " * 500, "日" * 120, "a\u0000b"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, PIECE_IDS string")
    rows = decode(encode(docs, TABLE), TABLE).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    assert encode_and_decode(docs, TABLE).orderBy("doc_id").collect() == rows
    assert encode(docs.limit(0), TABLE).count() == 0


def test_merged_pieces_are_those_of_the_library(spark, tmp_path):
    # The words are made up for the test.
    r = random.Random(8)
    stems = ["".join(r.choice("aeinorst") for _ in range(r.randrange(2, 7))) for _ in range(300)]
    texts = [" ".join(r.choice(stems) + r.choice(["", "s", "ing", ", ", "\n"]) for _ in range(40)) for _ in range(200)]
    model = io.BytesIO()
    SentencePieceTrainer.train(
        sentence_iterator=iter(texts), model_writer=model, model_type="bpe", vocab_size=700, byte_fallback=True,
        normalization_rule_name="identity", remove_extra_whitespaces=False, minloglevel=2,
    )
    path = tmp_path / "merges.model"
    path.write_bytes(model.getvalue())
    texts += ["", "  thin  ", "a\0b", "é日本 x", "tins\u2581tin", "\r\n\t"]
    # Runs without any space, shorter and longer than those that are merged together.
    texts += ["".join(r.choice(stems) for _ in range(k)) for k in (15, 40, LONG_MERGE)] + ["s" * 200, "s" * 999, "tin" * 90]
    rows = encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), PieceTable.load(str(path))).collect()
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert {row.doc_id: row.piece_ids for row in rows} == dict(enumerate(expected))
