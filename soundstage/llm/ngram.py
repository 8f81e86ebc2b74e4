"""A word model with interpolated modified Kneser-Ney smoothing.

The order is three: a word's probability depends on the two before it.  Shorter
sequences count by how many different words they follow, so that a word seen in many
places is likely in new ones.

Texts are counted and scored together.  Every token is dealt, with the two before it, to
the bucket of the word before it, where all counts that its probability needs are at
hand.  A bucket's task counts the learned tokens, gives each token its probability and
returns sums for each text; no task searches counts of the whole collection.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundstage.llm.shared_files import SortedStore, shared_folder, write_arrays
from soundstage.llm.text import mix, steps, word_hashes
from soundstage.session import materialize

#: Stands for a text's end, which is a token.
END = np.uint64(0xE1D0000000000001)
#: Numbers of words that learning has not met, and of a text's start, which is only a context.  Other words follow.
UNKNOWN, START, FIRST = 0, 1, 2
#: Tokens that a task holds before it passes them on, and about how many a bucket has.
CHUNK, BUCKET = 3_000_000, 2_000_000
_LOW, _HALF = np.uint64(0xFFFFFFFF), np.uint64(32)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens and the index of each text's first one."""
    words, offsets = word_hashes(column)
    return np.insert(words, offsets[1:], END), offsets[:-1] + np.arange(len(column))


def _after(right: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What stands before each token, given the tokens or what stands before them."""
    left = np.concatenate(([START], right[:-1])).astype(np.uint32)[: len(right)]
    left[first] = START
    return left


def _joint(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << _HALF | low.astype(np.uint64)


def _spot(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((mix(keys.astype(np.uint64)) >> _HALF) * np.uint64(buckets) >> _HALF).astype(np.int64)


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of 32-bit numbers, compressed with their upper bytes apart."""
    planes = b"".join(np.ascontiguousarray(c, dtype="<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for c in columns)
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, columns: int, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=4 * columns * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 4, n).transpose(0, 2, 1)).view("<u4")[:, :, 0]


def _parts(bucket: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The indexes of each bucket that has any, in their order."""
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(edges[1:] > edges[:-1]):
        yield int(b), order[edges[b] : edges[b + 1]]


def _stats(of: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """For each of `n` contexts, all that follows it, and how many different words follow once, twice and more often."""
    total = np.bincount(of, weights=count, minlength=n).astype(np.int64)
    return np.stack([total, *(np.bincount(of[seen], minlength=n) for seen in (count == 1, count == 2, count > 2))])


def _discounted(count: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    return np.where(count > 0, count - np.array((0.0, *discounts))[np.minimum(count, 3)], 0.0)


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """The three discounts from how many counts are 1, 2, 3 and 4."""
    if not all(n):
        return 0.5, 0.75, 0.75  # too little text to estimate them
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k + 1 - (k + 2) * y * n[k + 1] / n[k], 0.05), k + 0.95) for k in range(3))


def _chance(count: np.ndarray, stats: np.ndarray, discounts: tuple[float, float, float], shorter: np.ndarray) -> np.ndarray:
    """Probabilities from counts, their contexts' statistics and the probabilities under a shorter context."""
    total = np.maximum(stats[0], 1)
    rest = np.where(stats[0] > 0, np.array(discounts) @ stats[1:] / total, 1.0)
    return _discounted(count, discounts) / total + rest * shorter


class Tally:
    """The counts of one bucket's tokens: only learned ones count, the others have their places."""

    def __init__(self, far: np.ndarray, left: np.ndarray, right: np.ndarray, learned: np.ndarray):
        self.history, at = np.unique(_joint(left, far), return_inverse=True)
        triple, self.of_token = np.unique(_joint(at, right), return_inverse=True)
        self.count = np.bincount(self.of_token[learned], minlength=len(triple))
        self.of_history = (triple >> _HALF).astype(np.int64)
        before = self.history[self.of_history] >> _HALF
        pair, self.of_pair = np.unique(_joint(before, triple & _LOW), return_inverse=True)
        # Nothing but the start comes before a text's first word, so there every occurrence counts.
        self.types = np.bincount(self.of_pair, weights=np.where(before == START, self.count, self.count > 0), minlength=len(pair)).astype(np.int64)
        self.right = pair & _LOW
        self.context, self.of_context = np.unique(pair >> _HALF, return_inverse=True)
        self.histories = _stats(self.of_history, self.count, len(self.history))
        self.contexts = _stats(self.of_context, self.types, len(self.context))

    def shared(self, spread: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
        """The histories that other buckets have too, by the part that adds up their statistics."""
        at = np.flatnonzero(np.isin((self.history >> _HALF).astype(np.int64), spread))
        for part, own in _parts(_spot(self.history[at], parts), parts):
            yield part, at[own]


def _columns(rows: list[dict], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    fields = [c.split() for c in schema.split(", ")]
    return pa.table({name: pa.array([r.get(name) for r in rows], kinds[kind]) for name, kind in fields})


def _place(left: np.ndarray, right: np.ndarray, spread: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's bucket, and what names the word before it within that bucket."""
    apart = np.isin(left, spread)
    return np.where(apart, right, left) % buckets, np.where(apart, np.searchsorted(spread, left), len(spread) + left // buckets)


def _tokens_of(folder: str, bucket: int, spread: np.ndarray, buckets: int) -> tuple[np.ndarray, ...]:
    """A bucket's stored tokens: two before, one before, token, whether it is learned from, its text's index in its chunk, its chunk's index; and the chunks."""
    sizes, data = (np.load(os.path.join(folder, f"tokens-{bucket}-{name}.npy"), mmap_mode="r") for name in ("sizes", "data"))
    ends = np.cumsum(sizes[:, 2])
    far, name, right, step = np.concatenate([_unpack(data[end - size : end].tobytes(), 4, n) for (_, n, size), end in zip(sizes, ends, strict=True)], axis=1)
    left = np.where(name < len(spread), spread[np.minimum(name, len(spread) - 1)], (name.astype(np.int64) - len(spread)) * buckets + bucket)
    text = np.concatenate([np.cumsum(s, dtype=np.uint32) for s in np.split(step, np.cumsum(sizes[:-1, 1]))])
    return far, left, right, text % 2 == 1, text // 2, np.repeat(np.arange(len(sizes)), sizes[:, 1]), sizes[:, 0]


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Every row's doc_id and the log10 probability of its whole text under a model of the rows where `learn` holds.

    Adds n_tokens, n_known, train_tokens and base_score, the score of add-one word
    frequencies.  A-Z count as a-z; a null text is an empty one, a single end token.
    Perplexity is 10 ** (-score / n_tokens).
    """
    spark = docs.sparkSession
    folder = shared_folder(spark, "ngrams")
    parts = max(2, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    words = SortedStore(folder, "words", parts)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[np.ndarray]) -> pa.RecordBatch:
            keys, count = np.unique(np.concatenate(held), return_counts=True)
            rows = [{"part": b, "keys": keys[at].tobytes(), "count": _pack(count[at])} for b, at in _parts(words.bucket(keys), parts)]
            return pa.RecordBatch.from_pylist(rows)

        held = []
        for batch in steps(batches, "text"):
            held.append(tokens(batch.column("text"))[0])
            if sum(map(len, held)) >= CHUNK:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    word_schema = "tokens long, distinct long, top array<long>, top_count array<long>"

    def merge_words(table: pa.Table) -> pa.Table:
        part = table.column("part")[0].as_py()
        keys = [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]
        count = np.concatenate([_unpack(c, 1, len(k))[0] for k, c in zip(keys, table.column("count").to_pylist(), strict=True)])
        keys, at = np.unique(np.concatenate(keys), return_inverse=True)
        count = np.bincount(at, weights=count).astype(np.int64)
        rank = np.empty(len(keys), dtype=np.int64)
        rank[np.argsort(-count, kind="stable")] = np.arange(len(keys))
        number = FIRST + rank * parts + part  # frequent words have small numbers, which compress well
        words.write(part, keys, count=count, number=number)
        top = np.flatnonzero(count * 64 > count.sum())
        return _columns([{"tokens": int(count.sum()), "distinct": len(keys), "top": number[top], "top_count": count[top]}], word_schema)

    merged = docs.where("learn").select("text").mapInArrow(count_words, "part long, keys binary, count binary").groupBy("part")
    merged = merged.applyInArrow(merge_words, word_schema).collect()
    total, distinct = sum(r.tokens for r in merged), sum(r.distinct for r in merged)
    buckets = 1 + total // BUCKET
    merges = 1 + buckets // 4  # tasks that add up what several buckets have
    before = SortedStore(folder, "before", merges)
    # Tokens after a word with a large part of a bucket's tokens are dealt by themselves, not by that word.
    frequent = [k for r in merged for k, n in zip(r.top, r.top_count, strict=True) if n * 4 * buckets > total]
    spread = np.array(sorted({UNKNOWN, START, *frequent}), dtype=np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(chunk: int, held: list[np.ndarray], texts: list[pa.RecordBatch]) -> pa.RecordBatch:
            far, left, right, text = np.concatenate(held, axis=1)
            bucket, name = _place(left, right, spread, buckets)
            rows = [{"bucket": b, "chunk": chunk, "n": len(at), "data": _pack(far[at], name[at], right[at], np.diff(text[at], prepend=np.uint32(0)))} for b, at in _parts(bucket, buckets)]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, texts[0].schema) as writer:
                writer.write_table(pa.Table.from_batches(texts))
            rows.append({"bucket": chunk % buckets, "chunk": chunk, "n": 0, "data": sink.getvalue().to_pybytes()})
            return pa.RecordBatch.from_pylist(rows)

        chunk, held, texts, size, seen = TaskContext.get().partitionId() << 32, [], [], 0, 0
        for batch in steps(batches, "text", 4 << 20):
            hashes, first = tokens(batch.column("text"))
            word, back = np.unique(hashes, return_inverse=True)
            count, number = words.find(word, "count", "number")
            n = np.diff(np.append(first, len(hashes)))
            base = np.log10((count + 1) / (total + distinct + 1))
            sums = (n, np.add.reduceat((count > 0).astype(np.int64)[back], first), np.add.reduceat(base[back], first))
            texts.append(pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, sums)], names=["doc_id", "n_tokens", "n_known", "base_score"]))
            right = number.astype(np.uint32)[back]
            left = _after(right, first)
            text = 2 * np.arange(seen, seen + len(batch)) + batch.column("learn").to_numpy(zero_copy_only=False)
            held.append(np.stack([_after(left, first), left, right, np.repeat(text.astype(np.uint32), n)]))
            size, seen = size + len(right), seen + len(batch)
            if size >= CHUNK:
                yield packed(chunk, held, texts)
                chunk, held, texts, size, seen = chunk + 1, [], [], 0, 0
        if held:
            yield packed(chunk, held, texts)

    schema = "kind string, bucket long, part long, chunk long, n long, data binary, sizes array<long>"

    def count_bucket(table: pa.Table) -> pa.Table:
        rows = table.sort_by("chunk").to_pylist()
        out = [{"kind": "texts"} | r for r in rows if not r["n"]]
        rows = [r for r in rows if r["n"]]
        if not rows:
            return _columns(out, schema)
        b = rows[0]["bucket"]
        sizes = np.array([(r["chunk"], r["n"], len(r["data"])) for r in rows])
        write_arrays(os.path.join(folder, f"tokens-{b}"), sizes=sizes, data=np.frombuffer(b"".join(r["data"] for r in rows), np.uint8))
        tally = Tally(*_tokens_of(folder, b, spread, buckets)[:4])
        out.append({"kind": "bucket", "bucket": b, "sizes": [int((c == k).sum()) for c in (tally.count, tally.types) for k in (1, 2, 3, 4)] + [int((tally.types > 0).sum())]})
        follow, types = np.unique(tally.right[tally.types > 0], return_counts=True)
        out += [{"kind": "before", "part": p, "n": len(at), "data": _pack(follow[at], types[at])} for p, at in _parts(before.bucket(mix(follow)), merges)]
        out += [{"kind": "context", "part": int(tally.context[k]), "sizes": tally.contexts[:, k]} for k in np.flatnonzero(np.isin(tally.context.astype(np.int64), spread))]
        for p, at in tally.shared(spread, merges):
            history = tally.history[at]
            out.append({"kind": "history", "bucket": b, "part": p, "n": len(at), "data": _pack(history >> _HALF, history & _LOW, *tally.histories[:, at])})
        return _columns(out, schema)

    dealt = docs.mapInArrow(deal, "bucket long, chunk long, n long, data binary")
    counted = materialize(dealt.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(count_bucket, schema))
    sizes = counted.where("kind = 'bucket'").select(*[F.coalesce(F.sum(F.col("sizes")[k]), F.lit(0)) for k in range(9)]).first()
    triple_discounts, pair_discounts, pair_types = _discounts(sizes[:4]), _discounts(sizes[4:8]), sizes[8]
    often = counted.where("kind = 'context'").groupBy("part").agg(*[F.sum(F.col("sizes")[k]) for k in range(4)]).collect()
    often = {r[0]: r[1:] for r in often}

    def merge_before(table: pa.Table) -> pa.Table:
        follow, types = np.concatenate([_unpack(r["data"], 2, r["n"]) for r in table.to_pylist()], axis=1)
        keys, at = np.unique(mix(follow.astype(np.uint64)), return_inverse=True)
        types = np.bincount(at, weights=types).astype(np.int64)
        before.write(table.column("part")[0].as_py(), keys, count=types)
        return pa.table({name: [int((types == k).sum())] for k, name in enumerate(("one", "two", "three", "four"), 1)} | {"all": [len(keys)]})

    types = counted.where("kind = 'before'").select("part", "n", "data").groupBy("part")
    types = types.applyInArrow(merge_before, "one long, two long, three long, four long, all long").groupBy().sum().first()
    types = [n or 0 for n in types]
    word_discounts = _discounts(types[:4])
    held_back = np.dot(word_discounts, (types[0], types[1], types[4] - types[0] - types[1]))
    word_rest = held_back / pair_types if pair_types else 1.0

    def merge_histories(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        left, far, *stats = np.concatenate([_unpack(r["data"], 6, r["n"]) for r in rows], axis=1)
        _, at = np.unique(_joint(left, far), return_inverse=True)
        stats = [np.bincount(at, weights=s).astype(np.int64)[at] for s in stats]
        ends = np.cumsum([r["n"] for r in rows])
        return _columns([{"bucket": r["bucket"], "part": r["part"], "n": r["n"], "data": _pack(*(s[end - r["n"] : end] for s in stats))} for r, end in zip(rows, ends, strict=True)], "bucket long, part long, n long, data binary")

    def score_bucket(table: pa.Table) -> pa.Table:
        b = table.column("bucket")[0].as_py()
        far, left, right, learned, text, chunk, chunks = _tokens_of(folder, b, spread, buckets)
        tally = Tally(far, left, right, learned)
        whole = {r["part"]: _unpack(r["data"], 4, r["n"]) for r in table.to_pylist() if r["data"] is not None}
        for p, at in tally.shared(spread, merges):
            tally.histories[:, at] = whole[p]
        for k in np.flatnonzero(np.isin(tally.context.astype(np.int64), spread)):
            tally.contexts[:, k] = often[int(tally.context[k])]

        word, back = np.unique(mix(tally.right), return_inverse=True)
        (types,) = before.find(word, "count")
        p = (_discounted(types, word_discounts) / max(1, pair_types) + word_rest / (distinct + 1))[back]
        p = _chance(tally.types, tally.contexts[:, tally.of_context], pair_discounts, p)
        p = _chance(tally.count, tally.histories[:, tally.of_history], triple_discounts, p[tally.of_pair])
        first = np.flatnonzero(np.diff(_joint(chunk, text), prepend=~np.uint64(0)))
        sums, text, chunk = np.add.reduceat(np.log10(p)[tally.of_token], first), text[first], chunk[first]
        rows = [{"chunk": int(chunks[c]), "bucket": b, "n": len(at), "data": _pack(text[at]) + sums[at].tobytes()} for c, at in _parts(chunk, len(chunks))]
        return _columns(rows, "chunk long, bucket long, n long, data binary")

    shared = counted.where("kind = 'history'").select("bucket", "part", "n", "data").groupBy("part")
    shared = shared.applyInArrow(merge_histories, "bucket long, part long, n long, data binary")
    asked = counted.where("kind = 'bucket'").select("bucket", "part", "n", "data").unionByName(shared)
    scored = asked.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(score_bucket, "chunk long, bucket long, n long, data binary")

    def join_texts(table: pa.Table) -> pa.Table:
        rows = table.sort_by("bucket").to_pylist()
        texts = next(pa.ipc.open_stream(r["data"]).read_all() for r in rows if not r["n"])
        score = np.zeros(len(texts))
        for r in rows:
            if r["n"]:
                cut = len(r["data"]) - 8 * r["n"]
                score[_unpack(r["data"][:cut], 1, r["n"])[0]] += np.frombuffer(r["data"][cut:])
        return texts.append_column("score", pa.array(score))

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = counted.where("kind = 'texts'").select("chunk", "bucket", "n", "data").unionByName(scored).groupBy("chunk")
    scored = scored.applyInArrow(join_texts, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long")).select("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


@dataclass
class KneserNey:
    """A model of every text of `docs`, which are counted together with the texts to score."""

    docs: DataFrame

    def score(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """For each text: tokens, tokens known from learning, unigram and model log10 probability."""
        asked = self.docs.sparkSession.createDataFrame(list(enumerate(column.to_pylist())), "doc_id long, text string")
        both = self.docs.select(F.lit(None).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).unionByName(asked)
        rows = score_texts(both, F.col("doc_id").isNull()).where("doc_id IS NOT NULL").orderBy("doc_id")
        return tuple(np.array(x) for x in zip(*rows.select("n_tokens", "n_known", "base_score", "score").collect(), strict=True))


def fit(docs: DataFrame) -> KneserNey:
    """A model of every text of `docs`; null counts as an empty text, which is one end token."""
    return KneserNey(docs)
