"""Removal of long byte strings that occur more than once in a corpus.

Every window of LENGTH bytes is keyed by the least hash of the short strings in
it, so equal windows have equal keys wherever they stand.  Runs of windows with
one key are short strings of text.  Strings that occur twice are repeated as a
whole; others that share their key with something else go to shards.  Each shard
sorts its suffixes by Larsson-Sadakane refinement and compares neighbours by
Kasai's common prefixes.  A key with more text than a shard takes is split, and
the parts' windows are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundstage.llm.text import INVERSE, mix, powers, prefix_hashes, span_hashes, steps, utf8
from soundstage.session import materialize, stored

#: Bytes of the short strings whose hashes key a window.
GRAM = 32
#: Windows in a run at most, so that no string of text grows with its document.
RUN = 4096
SHARD_BYTES = 2_000_000


def sliding(least: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """np.minimum or np.maximum over every `width` neighbours."""
    n = len(x) - width + 1
    blocks = np.concatenate((x, np.repeat(x[-1:], -len(x) % width))).reshape(-1, width)
    ahead = least.accumulate(blocks, axis=1).ravel()
    behind = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return least(behind[:n], ahead[width - 1 : width - 1 + n])


def window_runs(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one key: first window, number of windows, key, hash of the run's text, whether its key recurs in the text."""
    if len(text) < length:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    gram = min(GRAM, length)
    prefix = prefix_hashes(text)
    grams = mix((prefix[gram:] - prefix[:-gram]) * powers(INVERSE, len(prefix))[:-gram])
    width = length - gram + 1
    keys = sliding(np.minimum, grams, width)
    start = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
    count = np.diff(np.append(start, len(keys)))
    if count.max() > RUN:
        pieces = -(-count // RUN)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, rest = np.repeat(start, pieces) + piece * RUN, np.repeat(count, pieces) - piece * RUN
        count = np.minimum(rest, RUN)
    # Where the short strings that serve as keys stand: those equal to the greatest key around them.
    around = np.concatenate((np.zeros(width - 1, dtype=np.uint64), keys, np.zeros(width - 1, dtype=np.uint64)))
    serving = np.sort(grams[grams == sliding(np.maximum, around, width)])
    twice = serving[1:][serving[1:] == serving[:-1]]
    return start, count, keys[start], span_hashes(prefix, start, start + count - 1 + length), np.isin(keys[start], twice)


def _eight(text: np.ndarray, room: int) -> np.ndarray:
    """The eight bytes from each position on as a number that sorts like them; zeros follow the end."""
    padded = np.concatenate((text, np.zeros(room + 8, dtype=np.uint8))).astype(np.uint64)
    out = np.zeros(len(text) + room, dtype=np.uint64)
    for k in range(8):
        out |= padded[k : k + len(out)] << np.uint64(56 - 8 * k)
    return out


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Positions sorted by the text from there on.

    Starts from eight bytes and triples the sorted length, or doubles it where three
    ranks don't fit into 64 bits; only groups that are still equal are sorted again.
    """
    first = _eight(text, 0)
    order = np.argsort(first)
    new = np.concatenate(([True], first[order][1:] != first[order][:-1]))
    rank = np.zeros(len(text), dtype=np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    sorted_length, ranks = 8, 3 if (len(text) + 1) ** 3 < 1 << 63 else 2
    while True:
        single = new & np.append(new[1:], True)
        at = np.flatnonzero(~single)
        if not len(at):
            break
        rows = order[at]
        key = rank[rows]
        for k in range(1, ranks):
            beyond = rows + k * sorted_length
            key = key * (len(text) + 1) + np.where(beyond < len(text), rank[np.minimum(beyond, len(text) - 1)] + 1, 0)
        again = np.argsort(key)
        rows, key = rows[again], key[again]
        order[at] = rows
        new[at] = np.concatenate(([True], key[1:] != key[:-1]))
        rank[rows] = at[np.maximum.accumulate(np.where(new[at], np.arange(len(at)), 0))]
        sorted_length *= ranks
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix in `order` the bytes, up to about `depth`, that it shares with the one before.

    By Kasai's rule the next position in the text shares at most one byte less, so
    nothing is compared twice.  Stretches of the text advance side by side.
    """
    n = len(text)
    eight = _eight(text, depth + 24)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, dtype=np.int64)
    stretch = max(64, int(n**0.5))
    at = np.arange(0, n, stretch)
    end = np.minimum(at + stretch, n)
    h = np.zeros(len(at), dtype=np.int64)
    bytes_used = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    # In each round a stretch either compares eight more bytes or goes on to its next position.
    while len(at):
        other = before[at]
        differ = eight[at + h] ^ eight[np.maximum(other, 0) + h]
        same = 8 - np.searchsorted(bytes_used, differ, side="right")
        h = np.where(other < 0, 0, h + same)
        done = (same < 8) | (other < 0) | (h >= depth)
        shared[at[done]] = h[done]
        h, at = np.where(done, np.maximum(h - 1, 0), h), at + done
        going = at < end
        if not going.all():
            at, end, h = at[going], end[going], h[going]
    return shared[order]


def repeated_windows(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows at `starts` equal another of them."""
    order = suffix_array(text)
    group = np.zeros(len(text), dtype=np.int64)
    group[order] = np.cumsum(common_prefixes(text, order, length) < length)
    return np.bincount(group[starts], minlength=1)[group[starts]] > 1


def _stretches(row: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """Sorted windows of documents as stretches [low, high)."""
    new = np.concatenate(([True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1))) if len(row) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1
    return {"row": row[first], "low": at[first], "high": at[last] + 1 if len(row) else at}


def repeated_stretches(docs: DataFrame, length: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """For each `row` of docs (row, text) the stretches [low, high) of window starts whose `length` bytes occur elsewhere too."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            found = [window_runs(data[a:b], length) for a, b in zip(offsets, offsets[1:], strict=False)]
            row = np.repeat(batch.column("row").to_numpy(), [len(f[0]) for f in found])
            start, count, key, digest, again = (np.concatenate([f[k] for f in found]) for k in range(5))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (row, start, count, key.view(np.int64), digest.view(np.int64), again)], names=["row", "start", "count", "key", "digest", "again"])

    every = docs.mapInArrow(runs, "row long, start long, count long, key long, digest long, again boolean")
    # Dealt by key once: equal strings and all strings of a key are then counted without moving them again.
    ends = (Window.unboundedPreceding, Window.unboundedFollowing)
    string, of_key = Window.partitionBy("key", "digest").orderBy("row", "start"), Window.partitionBy("key")
    strings = every.repartition("key").select(
        "*", F.count("*").over(string.rowsBetween(*ends)).alias("copies"), (F.row_number().over(string) == 1).alias("one")
    )
    strings = strings.select(
        "row", "start", "count", "key", "digest", "copies", "one",
        ((F.count("*").over(of_key) > F.col("copies")) | F.max("again").over(of_key)).alias("crowded"),
        F.sum(F.when(F.col("one"), F.col("count") + length)).over(of_key).alias("bytes"),
    )
    strings = stored(strings.where("copies > 1 or crowded"), "repeated-strings")
    whole = strings.where("copies > 1").select("row", F.col("start").alias("low"), (F.col("start") + F.col("count")).alias("high"))

    open_ = strings.where("one and crowded").withColumn("parts", F.ceil(F.col("bytes") / shard_bytes))
    volume = open_.agg(F.sum(F.col("count") + length)).first()[0] or 0
    shards = max(1, -(-2 * volume // shard_bytes))
    part = F.when(F.col("parts") > 1, F.pmod("digest", "parts") + 1).otherwise(0)
    shard = F.when(F.col("parts") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(shards)))
    wanted = open_.withColumn("part", part).withColumn("shard", shard).groupBy("row").agg(F.collect_list(F.struct("start", "count", "shard", "part")).alias("strings"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            out = [
                (row, s["start"], s["count"], s["shard"], s["part"], data[o + s["start"] : o + s["start"] + s["count"] - 1 + length].tobytes())
                for row, o, strings in zip(batch.column("row").to_pylist(), offsets, batch.column("strings").to_pylist(), strict=False) for s in strings
            ]
            columns = list(zip(*out, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.binary())], names=["row", "start", "count", "shard", "part", "bytes"])

    texts = docs.join(wanted, "row").mapInArrow(pieces, "row long, start long, count long, shard long, part long, bytes binary")

    def sort_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("row", "ascending"), ("start", "ascending")])
        row, start, count = (table.column(c).to_numpy() for c in ("row", "start", "count"))
        text = np.frombuffer(b"".join(table.column("bytes").to_pylist()), dtype=np.uint8)
        offset = np.cumsum(count + length - 1) - (count + length - 1)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        starts, rows, at = np.repeat(offset, count) + within, np.repeat(row, count), np.repeat(start, count) + within
        again = repeated_windows(text, starts, length)
        out = {k: list(v) for k, v in _stretches(rows[again], at[again]).items()}
        out["windows"] = [None] * len(out["row"])
        if table.column("part")[0].as_py():
            # Other parts of this key may hold the rest: their sorted windows are merged by range.
            digest = span_hashes(prefix_hashes(text), starts, starts + length)
            order = np.argsort(digest)
            ranges = (digest[order] >> np.uint64(58)).astype(np.int64)
            for r in np.unique(ranges):
                own = order[ranges == r]
                packed = np.stack((digest[own].view(np.int64), rows[own], at[own])).tobytes()
                for column, value in (("row", table.column("shard")[0].as_py()), ("low", int(r)), ("high", -1), ("windows", packed)):
                    out[column].append(value)
        return pa.table([pa.array(out["row"], pa.int64()), pa.array(out["low"], pa.int64()), pa.array(out["high"], pa.int64()), pa.array(out["windows"], pa.binary())], names=["row", "low", "high", "windows"])

    sorted_ = materialize(texts.groupBy("shard", "part").applyInArrow(sort_shard, "row long, low long, high long, windows binary"))

    def merge(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(b, dtype=np.int64).reshape(3, -1) for b in table.column("windows").to_pylist()]
        found = []
        for i, (digest, row, at) in enumerate(parts):
            again = np.zeros(len(digest), dtype=bool)
            for k, other in enumerate(parts):
                if k != i:
                    sought = other[0].view(np.uint64)
                    place = np.minimum(np.searchsorted(sought, digest.view(np.uint64)), len(sought) - 1)
                    again |= sought[place] == digest.view(np.uint64)
            found.append(np.stack((row[again], at[again])))
        row, at = np.concatenate(found, axis=1)
        order = np.lexsort((at, row))
        return pa.table(_stretches(row[order], at[order]))

    merged = sorted_.where("high < 0").groupBy("row", "low").applyInArrow(merge, "row long, low long, high long")
    return whole.unionByName(sorted_.where("high >= 0").select("row", "low", "high")).unionByName(merged)


def remove_repeats(docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """`docs` without the bytes covered by `length`-byte strings that also start anywhere else.

    All copies go, in the same document too, and strings are judged on the input.
    `text` becomes what is left; added are n_bytes, n_removed, n_spans (removed
    runs) and kept_sha256 of the bytes left.  Bytes of a character that was cut
    in two are dropped from `text`, not from the digest.  A null text counts as
    empty and stays null.  Added columns replace those of the same name.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept_sha256")
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added])
    row = F.xxhash64("doc_id", "text")
    texts = docs.select(row.alias("row"), F.col("text").cast("string").alias("text"))
    found = repeated_stretches(texts, length, shard_bytes).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("__stretches"))
    joined = docs.withColumn("__row", row).join(found.withColumnRenamed("row", "__row"), "__row", "left").select(*docs.columns, "__stretches")
    schema = docs.select("*", *[F.lit(0).cast("long").alias(c) for c in added[:3]], F.lit("").alias(added[3])).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            texts, figures = [], []
            for i, stretches in enumerate(batch.column("__stretches").to_pylist()):
                text, end, left, spans = data[offsets[i] : offsets[i + 1]].tobytes(), 0, [], 0
                for s in stretches or ():
                    if s["low"] > end or not spans:
                        left.append(text[end : s["low"]])
                        spans += 1
                    end = max(end, s["high"] - 1 + length)
                kept = b"".join([*left, text[end:]])
                texts.append(kept.decode("utf-8", "ignore") if batch.column("text")[i].is_valid else None)
                figures.append((len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            columns = {name: batch.column(name) for name in batch.schema.names if name != "__stretches"}
            columns["text"] = pa.array(texts, pa.string())
            columns |= {name: pa.array([f[k] for f in figures]) for k, name in enumerate(added)}
            yield pa.RecordBatch.from_pydict(columns)

    return joined.mapInArrow(cut, schema)
