"""Token files return what the tokenizer gives for whole texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from soundstage.llm.token_files import WaveletMatrix, read_documents, write_tokens

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(3).integers(0, 70_000, 500) % 37 * 1900
    matrix = WaveletMatrix.build(ids)
    assert matrix.all().tolist() == ids.tolist()
    assert [matrix.access(i) for i in range(len(ids))] == ids.tolist()
    for value in (0, 1900, 36 * 1900, 5, 1 << 20):
        assert matrix.count(value, 20, 300) == (ids[20:300] == value).sum()
        assert matrix.occurrences(value, 20, 300).tolist() == (np.flatnonzero(ids[20:300] == value) + 20).tolist()


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR has no tokenizer file")
def test_files_hold_every_text_in_order(spark):
    from tokenizers import Tokenizer

    texts = ["The cat's hat,  isn't\tÉtÉ!", None, "", " \n ", "a" * 300, "<|endoftext|> é 1234", "the the the", "word " * 900, "日本語 text", "Don't.stop,it's a.'s x.<|endoftext|>,y", "...a!!b?c a.1,b2:c", "é,É.×;÷ ß$$$e\u0301,=\u0338x &'s'&s re-é's_(ü)"]
    docs = spark.createDataFrame([(100 - i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = sorted(read_documents(write_tokens(docs, TOKENIZER, file_tokens=50)).collect(), key=lambda r: r.doc_id)
    whole, start = Tokenizer.from_file(TOKENIZER), 0
    for row, text in zip(rows, reversed(texts), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
