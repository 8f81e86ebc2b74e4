"""SentencePiece encoding and decoding as a relational lattice.

Only distinct words are segmented.  Every short substring of a word is joined to
the piece table; the matches are the edges of the word's lattice.  If the model was
built by merging, a word's neighbouring pieces are merged, the best pair first, while
the lattice has an edge over both; otherwise a fold over its positions keeps the best
way to reach each.  The words' pieces are stored as sorted arrays in the shared
folder, which workers map into memory to encode texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundstage.llm.shared_files import SortedStore, shared_folder
from soundstage.llm.text import prefix_hashes, span_hashes, steps

SPACE = "▁"
#: Characters of a word that are looked up in one row; a longer word takes several.
ROW = 48
#: Characters after which a word without a space is cut if the model has probabilities.
LONGEST_WORD = 48
#: Characters from which a word is merged by itself.
LONG_MERGE = 256
#: Edges of lattices that are merged at once.
EDGES = 1 << 19
#: Stands for no piece.
_NONE = np.iinfo(np.int32).min


@dataclass
class PieceTable:
    """The pieces of a model: id, text and score; the ids of single bytes; and whether scores rank merges."""

    pieces: list[tuple[int, str, float]]
    byte_ids: list[int]
    merges: bool = False

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """Read a SentencePiece model file with byte fallback.

        A model that was built by merging has the order of its merges, as whole
        numbers, in place of log probabilities.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = [model.get_score(i) for i in plain]
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        return cls([(i, model.id_to_piece(i), s) for i, s in zip(plain, scores, strict=True)], byte_ids, all(s == int(s) for s in scores))

    @property
    def unknown(self) -> float:
        """The score of a character spelt in bytes: worse than any piece."""
        return min(s for _, _, s in self.pieces) - 10

    @property
    def joined(self) -> np.ndarray:
        """Which byte follows which inside some piece."""
        out = np.zeros((256, 256), dtype=bool)
        for _, piece, _ in self.pieces:
            text = np.frombuffer(piece.replace(SPACE, " ").encode(), dtype=np.uint8)
            out[text[:-1], text[1:]] = True
        return out


def _words(column: pa.Array, joined: np.ndarray, cut: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, each after a space, the starts and ends of their words, and the len + 1 offsets of each text's words.

    A word ends where no piece reaches across, so cutting there costs nothing; with
    `cut`, a longer one ends after LONGEST_WORD characters too.  An empty text has no
    word.  U+2581 counts as a space.
    """
    texts = [(" " + t.replace(SPACE, " ")).encode() if t else b"" for t in column.to_pylist()]
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~joined[data[:-1], data[1:]]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(begins)
    end = np.append(start[1:], len(data))[: len(start)]
    long = np.flatnonzero(end - start > LONGEST_WORD)
    if cut and len(long):
        characters = np.cumsum((data & 0xC0) != 0x80)
        cuts = [start]
        for s, e in zip(start[long], end[long], strict=True):
            nth = characters[s:e] - characters[s]
            cuts.append(s + np.flatnonzero((nth % LONGEST_WORD == 0) & (nth > 0) & ((data[s:e] & 0xC0) != 0x80)))
        start = np.sort(np.concatenate(cuts))
        end = np.append(start[1:], len(data))
    return data, start, end, np.searchsorted(start, offsets)


def _whole_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of batches sorted by key, about EDGES rows at once, with all rows of a key together."""
    held, size, enough = [], 0, EDGES
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        size += len(batch)
        if size >= enough:
            columns = [np.concatenate(c) for c in zip(*held, strict=True)]
            last = int(np.searchsorted(columns[0], columns[0][-1]))
            if last:
                yield [c[:last] for c in columns]
            held, size = [[c[last:] for c in columns]], size - last
            enough = max(EDGES, 2 * size)
    if size:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def _merge_long(known: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Where pieces begin after merging in one long word; its pairs wait in a heap."""
    n, heap = len(known), []
    end, before, begins = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n

    def offer(first: int) -> None:
        second = end[first]
        if second < n and end[second] - first < known.shape[1]:
            piece = known[first, end[second] - first]
            if piece != _NONE:
                heappush(heap, (int(rank[piece]), first, second, end[second]))

    for first in range(n):
        offer(first)
    while heap:
        _, first, second, last = heappop(heap)
        if begins[first] and begins[second] and end[first] == second and end[second] == last:
            begins[second], end[first] = False, last
            if last < n:
                before[last] = first
            offer(first)
            if first:
                offer(before[first])
    return np.array(begins)


def _merge(known: np.ndarray, size: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Where pieces begin after merging, in words of `size` characters that follow each other.

    `known` has the piece that begins at a character (row) and has a length (column).
    In each step every word merges its pair of least rank, the first of equal ones.
    """
    ends = np.cumsum(size)
    word = np.repeat(np.arange(len(size)), size)
    begins = np.ones(len(word), dtype=bool)
    long = size > LONG_MERGE
    for start, end in zip((ends - size)[long], ends[long], strict=True):
        begins[start:end] = _merge_long(known[start:end], rank)
    at = np.flatnonzero(~long[word])
    while len(at) > 1:
        pair = np.flatnonzero(word[at[:-1]] == word[at[1:]])
        end = np.minimum(np.append(at, (len(word), len(word)))[pair + 2], ends[word[at[pair]]])
        length = end - at[pair]
        short = length < known.shape[1]
        pair, piece = pair[short], known[at[pair[short]], length[short]]
        pair, piece = pair[piece != _NONE], piece[piece != _NONE]
        if not len(pair):
            break
        own = word[at[pair]]
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        best = np.minimum.reduceat(rank[piece] * len(at) + pair, first) % len(at)
        begins[at[best + 1]] = False
        active = np.zeros(len(size), dtype=bool)
        active[own] = True
        at = at[active[word[at]] & begins[at]]
    return begins


def _merged(edges: DataFrame, table: PieceTable, longest: int, finish: Callable | None, schema: str) -> DataFrame:
    """Each word's pieces by merging, from the edges of its lattice: what `finish` makes of key and ids."""
    rank = np.zeros(max(i for i, _, _ in table.pieces) + 1, dtype=np.int64)
    rank[[i for i, _, _ in table.pieces]] = np.unique([-s for _, _, s in table.pieces], return_inverse=True)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, start, length, piece in _whole_words(batches):
            first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            size = np.add.reduceat((length == 1).astype(np.int64), first)
            place = np.repeat(np.cumsum(size) - size, np.diff(np.append(first, len(key)))) + start
            known = np.full((size.sum(), longest + 1), _NONE, dtype=np.int32)
            known[place, length] = piece
            begins = np.flatnonzero(_merge(known, size, rank))
            ids = known[begins, np.diff(np.append(begins, len(known)))]
            offsets = np.searchsorted(begins, np.concatenate(([0], np.cumsum(size)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(key[first]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))], names=["key", "ids"])

    return edges.select("key", "start", "length", "id").sortWithinPartitions("key").mapInArrow(lambda batches: finish(run(batches)) if finish else run(batches), schema)


def segment(words: DataFrame, table: PieceTable, finish: Callable | None = None, schema: str = "key long, ids array<int>") -> DataFrame:
    """The pieces of each `word` (spaces as U+2581), by the word's own number `key`: key and ids.

    A character that is in no piece appears as its negative code point.  Without
    merges, the way with the best sum of scores wins, and of equal ones that with the
    longer last piece.  All rows of a key must be in one partition.  `finish` may turn
    the Arrow batches of the result into others of `schema` before they leave the worker.
    """
    spark = words.sparkSession
    # NUL has no negative code point, so it is spelt here.
    pieces = [(p, i, s) for i, p, s in table.pieces] + [("\0", table.byte_ids[0], table.unknown)]
    pieces = spark.createDataFrame(pieces, "piece string, id int, score double")
    longest = max(len(p) for _, p, _ in table.pieces)
    # A row has the pieces that begin in its first ROW characters, so that a long word isn't copied for each of its own.
    row = lambda at: F.struct(at.alias("at"), F.substring("word", at + 1, F.lit(ROW + longest - 1)).alias("row"))
    rows = words.where("word <> ''").select("key", F.inline(F.transform(F.sequence(F.lit(0), F.length("word") - 1, F.lit(ROW)), row)))
    size = F.length("row")
    parts = rows.select("*", F.explode(F.sequence(F.lit(0), F.least(size, F.lit(ROW)) - 1)).alias("own"))
    parts = parts.select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), size - F.col("own")))).alias("length"))
    parts = parts.select("key", (F.col("at") + F.col("own")).alias("start"), "length", F.substring("row", F.col("own") + 1, F.col("length")).alias("piece"))
    # The piece table is a model's vocabulary: bounded whatever the texts.  Spark finds whole numbers faster than strings.
    pieces = pieces.select(F.xxhash64("piece").alias("hash"), F.col("piece").alias("known"), "id", "score")
    edges = parts.join(F.broadcast(pieces), F.xxhash64("piece") == F.col("hash"), "left").where("piece = known OR length = 1")
    if table.merges:
        return _merged(edges.withColumn("id", F.coalesce("id", -F.ascii("piece"))), table, longest, finish, schema)
    edge = F.struct(
        (F.col("start") + F.col("length")).alias("end"), "start",
        F.coalesce("score", F.lit(table.unknown)).alias("score"), F.coalesce("id", -F.ascii("piece")).alias("id"),
    )
    lattice = edges.groupBy("key").agg(F.sort_array(F.collect_list(edge)).alias("edges"))

    def extend(best, edge):
        before, known = F.get(best, edge["start"]), F.get(best, edge["end"])
        score = before["score"] + edge["score"]
        reached = F.array(F.struct(score.alias("score"), F.concat(before["ids"], F.array(edge["id"])).alias("ids")))
        better = F.when(score > known["score"], F.concat(F.slice(best, F.lit(1), edge["end"]), reached)).otherwise(best)
        return F.when(known.isNull(), F.concat(best, reached)).otherwise(better)

    nothing = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")))
    found = lattice.select("key", F.aggregate("edges", nothing, extend, lambda best: F.element_at(best, -1)["ids"]).alias("ids"))
    return found.mapInArrow(finish, schema) if finish else found


def _bytes_of(ids: np.ndarray, size: np.ndarray, byte_ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Replace negative code points by the ids of their UTF-8 bytes."""
    unknown = np.flatnonzero(ids < 0)
    if not len(unknown):
        return ids, size
    spelt = [[byte_ids[b] for b in chr(-i).encode()] for i in ids[unknown].tolist()]
    counts = np.ones(len(ids), dtype=np.int64)
    counts[unknown] = [len(s) for s in spelt]
    out = np.repeat(ids, counts)
    out[out < 0] = [i for s in spelt for i in s]
    return out, np.add.reduceat(counts, np.cumsum(size) - size)


def store_words(docs: DataFrame, table: PieceTable) -> SortedStore:
    """Segment every distinct word of `docs` and write its pieces to the shared folder."""
    spark: SparkSession = docs.sparkSession
    buckets = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    store = SortedStore(shared_folder(spark, "pieces"), "words", buckets)
    joined, cut = table.joined, not table.merges

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, dtype=np.uint64)
        for batch in steps(batches, "text"):
            data, start, end, _ = _words(batch.column("text"), joined, cut)
            hashes, at = np.unique(span_hashes(prefix_hashes(data), start, end), return_index=True)
            place = np.searchsorted(seen, hashes)
            new = np.append(seen, np.uint64(0))[place] != hashes
            new |= place == len(seen)
            if len(seen) < 1_000_000:  # the rest may come again; Spark drops repeats anyway
                seen = np.insert(seen, place[new], hashes[new])
            raw = data.tobytes()
            words = [raw[a:b].decode().replace(" ", SPACE) for a, b in zip(start[at[new]].tolist(), end[at[new]].tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"key": hashes[new].view(np.int64), "word": pa.array(words, pa.string())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            size = np.diff(batch.column("ids").offsets.to_numpy()).astype(np.int64)
            ids, size = _bytes_of(batch.column("ids").flatten().to_numpy(), size, table.byte_ids)
            ends, bucket = np.cumsum(size), store.bucket(keys)
            rows = []
            for b in np.unique(bucket):
                own = np.flatnonzero(bucket == b)
                rows.append({"bucket": int(b), "keys": keys[own].tobytes(), "size": size[own].tobytes(), "ids": np.concatenate([ids[ends[i] - size[i] : ends[i]] for i in own]).astype(np.int32).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int64()), ("keys", pa.binary()), ("size", pa.binary()), ("ids", pa.binary())]))

    def write(rows: pa.Table) -> pa.Table:
        keys, size, ids = (np.frombuffer(b"".join(rows.column(c).to_pylist()), dtype=t) for c, t in (("keys", np.uint64), ("size", np.int64), ("ids", np.int32)))
        order = np.argsort(keys)
        store.write(rows.column("bucket")[0].as_py(), keys[order], place=(np.cumsum(size) - size)[order], size=size[order], ids=ids)
        return pa.table({"words": [len(keys)]})

    texts = docs.select(F.col("text").cast("string").alias("text")).where("text <> ''")
    # Dealt by key once; neither dropping repeats nor grouping edges moves words again.
    words = texts.mapInArrow(distinct, "key long, word string").repartition("key").distinct()
    segment(words, table, pack, "bucket long, keys binary, size binary, ids binary").groupBy("bucket").applyInArrow(write, "words long").agg(F.sum("words")).collect()
    return store


def _encoder(store: SortedStore, table: PieceTable, column: str) -> Callable:
    """A function that adds the piece ids of `text` to Arrow batches."""
    joined, cut = table.joined, not table.merges

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            data, start, end, words = _words(batch.column("text").cast(pa.string()), joined, cut)
            keys, back = np.unique(span_hashes(prefix_hashes(data), start, end), return_inverse=True)
            place, size = store.find(keys, "place", "size")
            bucket = store.bucket(keys)
            pool, shift = [], np.zeros(len(keys), dtype=np.int64)
            for b in np.unique(bucket):
                own = np.flatnonzero(bucket == b)
                ends = np.cumsum(size[own])
                take = np.arange(ends[-1]) + np.repeat(place[own] - (ends - size[own]), size[own])
                shift[own] = sum(map(len, pool)) + ends - size[own]
                pool.append(np.asarray(store.array(int(b), "ids")[take]))
            size = size[back]
            ends = np.cumsum(size)
            ids = np.concatenate(pool or [np.zeros(0, np.int32)])[np.arange(ends[-1] if len(ends) else 0) + np.repeat(shift[back] - (ends - size), size)]
            offsets = np.concatenate(([0], ends))[words].astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32()))], names=[*batch.schema.names, column])

    return run


def _decoder(table: PieceTable, column: str, text: str) -> Callable:
    """A function that adds the text of piece ids to Arrow batches."""
    content = {i: p.replace(SPACE, " ").encode() for i, p, _ in table.pieces} | {i: bytes([b]) for b, i in enumerate(table.byte_ids)}
    content = [content.get(i, b"") for i in range(max(content) + 1)]
    pool = np.frombuffer(b"".join(content), dtype=np.uint8)
    length = np.array([len(c) for c in content])
    place = np.cumsum(length) - length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 256) for b in batches for k in range(0, len(b), 256)):
            texts = []
            for ids in batch.column(column):
                ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, dtype=np.int32)
                size = length[ids]
                ends = np.cumsum(size)
                take = np.arange(size.sum()) + np.repeat(place[ids] - (ends - size), size)
                texts.append(pool[take].tobytes()[1:].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text])

    return run


def _without(docs: DataFrame, *names: str) -> DataFrame:
    """`docs` without the columns of these names, in any case."""
    return docs.drop(*[c for c in docs.columns if c.lower() in {n.lower() for n in names}])


def encode(docs: DataFrame, table: PieceTable, column: str = "piece_ids") -> DataFrame:
    """`docs` with the piece ids of each whole text; none for null and empty texts.

    An existing column of that name, in any case, is replaced.
    """
    docs = _without(docs, column)
    schema = docs.select("*", F.array().cast("array<int>").alias(column)).schema
    return docs.mapInArrow(_encoder(store_words(docs, table), table, column), schema)


def decode(docs: DataFrame, table: PieceTable, column: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """`docs` with the text that piece ids stand for; null ids give an empty text."""
    docs = _without(docs, text)
    return docs.mapInArrow(_decoder(table, column, text), docs.select("*", F.lit("").alias(text)).schema)


def encode_and_decode(docs: DataFrame, table: PieceTable, column: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """What `decode` makes of `encode`, in one pass through the workers."""
    docs = _without(docs, column, text)
    schema = docs.select("*", F.array().cast("array<int>").alias(column), F.lit("").alias(text)).schema
    encoded, decoded = _encoder(store_words(docs, table), table, column), _decoder(table, column, text)
    return docs.mapInArrow(lambda batches: decoded(encoded(batches)), schema)
