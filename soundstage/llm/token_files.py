"""Token ids in wavelet-matrix files.

A file holds the ids of many documents in order.  Its bit planes, from the
highest bit to the lowest, are each sorted by the plane before; together with
counts of the ones they answer which id stands somewhere, how often an id occurs
in a range, and where.  Planes are compressed with zstandard.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundstage.llm.shared_files import shared_folder
from soundstage.llm.text import prefix_hashes, span_hashes, steps, utf8, word_spans

MAGIC = b"WVLT0001"
#: Ids in a file, about; a longer document has a file of its own.
FILE_TOKENS = 4_000_000
#: Distinct words that a worker remembers the ids of.
CACHE = 2_000_000
#: Words that the tokenizer gets as one text.
TOGETHER = 256

_LETTER, _MARK, _ACCENTED = (np.zeros(256, dtype=bool) for _ in range(3))
_LETTER[[*range(65, 91), *range(97, 123)]] = True
# Neither the apostrophe, which belongs to contractions, nor what special tokens are written with.
_MARK[list(b'!"#$%&()*+,-./:;=?@[]^_`{}~')] = True
# The second bytes of the letters from U+00C0 to U+00FF; the first is 0xC3.
_ACCENTED[0x80:0xC0] = True
_ACCENTED[[0x97, 0xB7]] = False


class WaveletMatrix:
    """A sequence of ids as bit planes with rank and select."""

    def __init__(self, planes: list[np.ndarray], size: int):
        self.size = size
        self.planes = planes  # packed bits, the highest plane first
        self.bits = [np.unpackbits(p, count=size).view(bool) for p in planes]
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids, planes = ids.astype(np.uint16 if width <= 16 else np.uint32), []
        for shift in range(width - 1, -1, -1):
            bit = (ids >> ids.dtype.type(shift)) & ids.dtype.type(1) != 0
            planes.append(np.packbits(bit))
            ids = np.concatenate((ids[~bit], ids[bit]))
        return cls(planes, len(ids))

    @property
    def ones(self) -> list[np.ndarray]:
        """Per plane the number of ones before each position."""
        if self._ones is None:
            self._ones = [np.concatenate(([0], np.cumsum(b))) for b in self.bits]
        return self._ones

    def all(self) -> np.ndarray:
        """Every id in order, undoing the planes' sorting from the lowest up."""
        ids = np.zeros(self.size, dtype=np.uint16 if len(self.bits) <= 16 else np.uint32)
        for shift, bit in enumerate(reversed(self.bits)):
            zeros = self.size - int(np.count_nonzero(bit))
            before = np.empty_like(ids)
            before[~bit] = ids[:zeros]
            before[bit] = ids[zeros:] | ids.dtype.type(1 << shift)
            ids = before
        return ids

    def access(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for bit, ones in zip(self.bits, self.ones, strict=True):
            value = value * 2 + int(bit[at])
            at = self.size - int(ones[-1]) + int(ones[at]) if bit[at] else at - int(ones[at])
        return value

    def _range(self, value: int, low: int, high: int) -> tuple[int, int]:
        for k, ones in enumerate(self.ones):
            if value >> (len(self.bits) - 1 - k) & 1:
                zeros = self.size - int(ones[-1])
                low, high = zeros + int(ones[low]), zeros + int(ones[high])
            else:
                low, high = low - int(ones[low]), high - int(ones[high])
        return low, high

    def count(self, value: int, low: int = 0, high: int | None = None) -> int:
        """How often an id occurs in [low, high)."""
        if value >> len(self.bits):
            return 0
        low, high = self._range(value, low, self.size if high is None else high)
        return high - low

    def occurrences(self, value: int, low: int = 0, high: int | None = None) -> np.ndarray:
        """Where an id occurs in [low, high), in order."""
        if value >> len(self.bits):
            return np.zeros(0, dtype=np.int64)
        at = np.arange(*self._range(value, low, self.size if high is None else high))
        for k, (bit, ones) in reversed(list(enumerate(zip(self.bits, self.ones, strict=True)))):
            if value >> (len(self.bits) - 1 - k) & 1:
                at = np.searchsorted(ones, at - (self.size - int(ones[-1])) + 1) - 1
            else:
                at = np.flatnonzero(~bit)[at]
        return at


def write_file(path: str, matrix: WaveletMatrix, doc_ids: list[int | None], lengths: list[int]) -> None:
    """Write the ids of some documents; the file appears complete or not at all."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = [compress(p) for p in matrix.planes]
    head = json.dumps({"size": matrix.size, "doc_ids": doc_ids, "lengths": lengths, "planes": [len(p) for p in planes]}).encode()
    with open(new := f"{path}.{uuid.uuid4().hex}.tmp", "wb") as f:
        f.writelines([MAGIC, struct.pack("<Q", len(head)), head, *planes])
    os.replace(new, path)


def read_file(path: str) -> tuple[WaveletMatrix, list[int | None], list[int]]:
    """What `write_file` was given."""
    with open(path, "rb") as f:
        if f.read(8) != MAGIC:
            raise ValueError(f"{path} isn't a token file")
        head = json.loads(f.read(struct.unpack("<Q", f.read(8))[0]))
        planes = [np.frombuffer(zstandard.decompress(f.read(n)), dtype=np.uint8) for n in head["planes"]]
    return WaveletMatrix(planes, head["size"]), head["doc_ids"], head["lengths"]


class WordEncoder:
    """Ids of texts by a tokenizer that drops white space and never joins letters to punctuation.

    Words are cut where Latin letters meet a full stop, comma or the like.  Every
    distinct part is encoded once and remembered.  The tokenizer gets many parts at
    once, with a special token between them that it never joins to its neighbours.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = self.tokenizer.get_added_tokens_decoder().items()
        self.between = next(((i, t.content) for i, t in special if t.special and not (t.lstrip or t.rstrip or t.single_word or t.normalized)), None)
        # Of the known words: sorted hashes, how many ids each has, and where they begin in `ids`.
        self.keys, self.ids = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint32)
        self.size, self.place = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many belong to each."""
        mark, text = self.between or (-1, "")
        together = TOGETHER
        if not text or any(text in w for w in words):  # such a word would be taken for several
            mark, together = -1, 1
        texts = [text.join(words[k : k + together]) for k in range(0, len(words), together)]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array([*e.ids, mark], dtype=np.int64) for e in encoded])
        size = np.diff(np.concatenate(([-1], np.flatnonzero(ids == mark)))) - 1
        return ids[ids != mark].astype(np.uint32), size

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids and how many belong to each."""
        data, offsets = utf8(column)
        start, end, _ = word_spans(data, offsets)
        mark, ends = _MARK[data], _LETTER[data]
        begins = ends.copy()
        accented = (data[:-1] == 0xC3) & _ACCENTED[data[1:]]
        begins[:-1] |= accented
        ends[1:] |= accented
        meets = (ends[:-1] & mark[1:]) | (mark[:-1] & begins[1:])
        meets[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        cuts = np.flatnonzero(meets) + 1
        start, end = np.sort(np.concatenate((start, cuts))), np.sort(np.concatenate((end, cuts)))
        words = np.searchsorted(start, offsets)
        hashes, first, back = np.unique(span_hashes(prefix_hashes(data), start, end), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, hashes)
        known = np.append(self.keys, np.uint64(0))[at] == hashes
        known &= at < len(self.keys)
        size, place = np.zeros((2, len(hashes)), dtype=np.int64)
        size[known], place[known] = self.size[at[known]], self.place[at[known]]
        ids, new = self.ids, np.flatnonzero(~known)
        if len(new):
            raw = data.tobytes()
            fresh, size[new] = self._encode([raw[a:b].decode() for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist(), strict=True)])
            place[new] = len(ids) + np.cumsum(size[new]) - size[new]
            ids = np.concatenate((ids, fresh))
            if len(self.keys) + len(new) <= CACHE:
                self.keys, self.size, self.place = (np.insert(old, at[new], x[new]) for old, x in ((self.keys, hashes), (self.size, size), (self.place, place)))
                self.ids = ids
        size = size[back]
        ends = np.cumsum(size)
        take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(place[back] - (ends - size), size)
        return ids[take], np.diff(np.concatenate(([0], ends))[words])


_encoders: dict[str, WordEncoder] = {}


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int = 1, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode every text, append `end_id`, and write the ids to files in ascending doc_id order.

    `tokenizer` is the path of a tokenizers file whose pre-tokenizer drops white
    space and parts letters from punctuation.  Null texts count as empty.  Null doc_ids come first.  Returns the files
    as (part, number, path, n_tokens); ordered by part and number they hold all
    documents in order.
    """
    folder = shared_folder(docs.sparkSession, "tokens")
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoders.setdefault(tokenizer, None) or WordEncoder(tokenizer)
        _encoders[tokenizer] = encode
        held, doc_ids, lengths, number, part = [], [], [], 0, 0

        def flush() -> pa.RecordBatch:
            path = os.path.join(folder, f"{part:06d}-{number:06d}.wvlt")
            ids = np.concatenate(held)
            write_file(path, WaveletMatrix.build(ids), doc_ids, lengths)
            return pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "path": [path], "n_tokens": [len(ids)]})

        for batch in steps(batches, "text", 4 << 20):
            part = batch.column("part")[0].as_py()
            ids, size = encode(batch.column("text"))
            held.append(np.insert(ids, np.cumsum(size), end_id))
            doc_ids += batch.column("doc_id").to_pylist()
            lengths += (size + 1).tolist()
            if sum(map(len, held)) >= file_tokens:
                yield flush()
                held, doc_ids, lengths, number = [], [], [], number + 1
        if held:
            yield flush()

    return ordered.mapInArrow(run, "part int, number int, path string, n_tokens long")


def read_documents(files: DataFrame) -> DataFrame:
    """For each document in the files: doc_id, start (the ids before it), n_tokens and ids_crc32 of its ids as 32-bit integers."""
    # One small row for each file, so that the running sum stays small too.
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(order), F.lit(0))).select("path", "start")
    placed = placed.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start")), strict=True):
                matrix, doc_ids, lengths = read_file(path)
                ids = memoryview(matrix.all().astype("<u4")).cast("B")
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
