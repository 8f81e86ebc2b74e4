"""Phrases whose words stand together far more often than chance would have it.

Words are counted first, for each language.  The frequent ones get numbers, and every
place in the text where two of them follow each other becomes a pointer to a suffix of
up to three words.  The pointers are dealt to tasks by their two leading words and sorted
there by a multikey quicksort that goes three words deep: a partition of equal words is a
phrase and its size is the phrase's count, and a partition too small for a frequent phrase
is abandoned unsorted.  Frequent phrases are then compared with the counts of their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundstage.llm.shared_files import SortedStore, shared_folder
from soundstage.llm.text import STEP_BYTES, mix, prefix_hashes, span_hashes, steps, utf8, word_spans
from soundstage.session import stored

#: Suffixes that one task sorts at a time, and words in one file of the store.
GROUP = 2_000_000
#: Partitions up to this size are sorted at once instead of being split further.
SMALL = 4096

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_CUT = np.zeros(256, dtype=bool)
_CUT[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_FOLD[_CUT] = 32
_LANG_STEP = np.uint64(0x9FB21C651E98DF25)


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the words [start, end), one stretch of text after the other: the sums behind them take many times the text's size."""
    out = np.empty(len(start), dtype=np.uint64)
    edges = np.searchsorted(start, np.arange(0, len(data) + STEP_BYTES, STEP_BYTES))
    for i, j in zip(edges, edges[1:], strict=False):
        if i < j:
            low = start[i]
            out[i:j] = span_hashes(prefix_hashes(data[low : end[j - 1]]), start[i:j] - low, end[i:j] - low)
    return out


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a batch's texts: bytes, starts, ends, keys that differ between
    languages, and whether each word starts a piece of text."""
    raw, offsets = utf8(batch.column("text"))
    data = _FOLD[raw]
    start, end, per_text = word_spans(data, offsets)
    langs = batch.column("lang").dictionary_encode()
    seeds = np.array([xxhash.xxh64_intdigest(x.as_py()) for x in langs.dictionary], dtype=np.uint64)
    seed = np.repeat(seeds[langs.indices.to_numpy()], np.diff(per_text))
    keys = mix(_hashes(data, start, end) * _LANG_STEP + seed)
    cuts = np.cumsum(_CUT[raw], dtype=np.int32)[start] if len(start) else start
    first = np.ones(len(start), dtype=bool)
    first[1:] = cuts[1:] != cuts[:-1]
    first[per_text[:-1][per_text[:-1] < len(start)]] = True
    return data, start, end, keys, first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches, "text", 4 << 20):
        data, start, end, keys, _ = _words(batch)
        per_text = np.searchsorted(start, utf8(batch.column("text"))[1])
        lang = np.repeat(np.arange(len(batch)), np.diff(per_text))
        keys, at, n = np.unique(keys, return_index=True, return_counts=True)
        text = data.tobytes()
        yield pa.RecordBatch.from_arrays([
            batch.column("lang").take(pa.array(lang[at])), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64)),
            pa.array([text[s:e].decode() for s, e in zip(start[at].tolist(), end[at].tolist())], pa.string()),
        ], names=["lang", "key", "n", "word"])


def frequent_prefixes(keys: list[np.ndarray], weights: np.ndarray, minimum: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Multikey three-way quicksort of suffix pointers; yields (depth, pointers, counts) of
    the distinct prefixes of two words or more that weigh at least `minimum`.

    `keys[d]` holds every suffix's word at depth d.  Each pointer stands for a prefix.
    """
    pointers = np.arange(len(weights))
    left = [(0, len(weights), 0)]
    while left:
        low, high, depth = left.pop()
        part = pointers[low:high]
        if weights[part].sum() < minimum:
            continue  # nothing frequent can be in here
        if high - low <= SMALL:
            part = part[np.lexsort([k[part] for k in reversed(keys[depth:])])]
            new = np.arange(len(part)) == 0
            for d in range(depth, len(keys)):
                new[1:] |= keys[d][part[1:]] != keys[d][part[:-1]]
                runs = np.flatnonzero(new)
                counts = np.add.reduceat(weights[part], runs)
                if d:
                    yield d + 1, part[runs[counts >= minimum]], counts[counts >= minimum]
            continue
        words = keys[depth][part]
        pivot = np.sort(words[np.linspace(0, len(words) - 1, 9).astype(np.int64)])[4]
        less, equal, more = part[words < pivot], part[words == pivot], part[words > pivot]
        a, b = low + len(less), low + len(less) + len(equal)
        pointers[low:a], pointers[a:b], pointers[b:high] = less, equal, more
        left += [(low, a, depth), (b, high, depth)]
        count = weights[equal].sum()
        if depth and count >= minimum:
            yield depth + 1, equal[:1], np.array([count])
        if depth + 1 < len(keys):
            left.append((a, b, depth + 1))


def _suffixes(store: SortedStore, groups: int) -> callable:
    """Turns texts into suffixes of frequent words, counted and packed by group."""

    def packed(chunk: list[np.ndarray]) -> pa.RecordBatch:
        a, b, c, wide = np.concatenate(chunk, axis=1)
        chunk.clear()
        # Where both leading words are very frequent, their suffixes are dealt by all three
        # words (marked by a negative second one) and the pair itself is counted apart.
        spread = np.flatnonzero(wide)
        a, b, c = np.append(a, a[spread]), np.append(b, b[spread]), np.append(c, np.zeros(len(spread), c.dtype))
        b[spread] *= -1
        keep = (b > 0) | (c > 0)
        a, b, c = a[keep], b[keep], c[keep]
        order = np.lexsort((c, b, a))
        a, b, c = a[order], b[order], c[order]
        new = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (c[1:] != c[:-1])))[: len(a)])
        n = np.diff(np.append(new, len(a))).astype(np.int64)
        a, b, c = a[new], b[new], c[new]
        lead = a.astype(np.uint64) * _LANG_STEP + b.astype(np.int64).view(np.uint64)
        lead = mix(np.where(b < 0, mix(lead) + c.astype(np.uint64), lead))
        group = (lead % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(groups + 1))
        filled = np.flatnonzero(edges[1:] > edges[:-1])
        n = n.astype(np.int32)
        columns = [[x[order[edges[g] : edges[g + 1]]].tobytes() for g in filled] for x in (a, b, c, n)]
        return pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int64()), *(pa.array(x, pa.binary()) for x in columns)], names=["group", "a", "b", "c", "n"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in steps(batches, "text"):
            *_, keys, first = _words(batch)
            distinct, back = np.unique(keys, return_inverse=True)
            (ids,) = store.find(distinct, "id")
            ids = np.concatenate((ids[back], [0, 0])).astype(np.int32)
            follows = np.concatenate((~first, [False, False]))
            a, b, c = ids[:-2], ids[1:-1] * follows[1:-1], ids[2:] * (follows[1:-1] & follows[2:])
            pair = np.flatnonzero((a != 0) & (b != 0))
            a, b, c = a[pair], b[pair], c[pair]
            chunk.append(np.stack((np.abs(a), np.abs(b), np.abs(c), ((a < 0) & (b < 0)).astype(np.int32))))
            size += len(pair)
            if size >= GROUP:
                yield packed(chunk)
                chunk, size = [], 0
        if size:
            yield packed(chunk)

    return run


def _count_suffixes(minimum: int) -> callable:
    def run(table: pa.Table) -> pa.Table:
        a, b, c, n = (np.frombuffer(b"".join(table.column(x).to_pylist()), dtype=np.int32) for x in "abcn")
        found = [[np.zeros(0, np.int64)] * 4]
        for depth, at, count in frequent_prefixes([a, b, c], n.astype(np.int64), minimum):
            last = c[at] if depth == 3 else np.zeros(len(at), np.int32)
            keep = last > 0 if depth == 3 else b[at] > 0
            found.append([a[at][keep], np.abs(b[at][keep]), last[keep], count[keep]])
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*found)]
        return pa.table(columns, names=["a", "b", "c", "f"])

    return run


def _numbered(words: DataFrame, store: SortedStore, wide: int) -> DataFrame:
    """Write each frequent word's number to the store; returns the words with theirs.

    A number is negative in the store if its word occurs `wide` times or more."""
    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(store.bucket(keys))], names=[*batch.schema.names, "bucket"])

    dealt = words.mapInArrow(bucket, words.select("*", F.lit(0).cast("long").alias("bucket")).schema)
    sizes = dict(dealt.groupBy("bucket").count().collect())  # one number for each file
    before = np.cumsum([0] + [sizes.get(b, 0) for b in range(store.buckets)])

    def write(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        at = table.column("bucket")[0].as_py()
        ids = np.arange(len(keys)) + before[at] + 1
        n = table.column("n").to_numpy()[order]
        store.write(at, keys[order], id=np.where(n >= wide, -ids, ids))
        return table.take(pa.array(order)).select(["lang", "word", "n"]).append_column("id", pa.array(ids, pa.int64()))

    return stored(dealt.groupBy("bucket").applyInArrow(write, "lang string, word string, n long, id long"), "phrase-words")


def collocations(docs: DataFrame, minimum: int = 10, top: int = 2000, cover: int = 50, wide: int = 500_000) -> DataFrame:
    """The strongest phrases of two or three words in each language.

    `docs` has `text` (null: empty) and `lang` (null: und); other columns are ignored.
    Words are runs without space or tab in lower case (A-Z); phrases don't reach across
    `.,;:!?` or line breaks.  With a the phrase's count, and l and r those of its parts
    before and after a cut, its score is floor(1000000 a a / (l r)) at the lowest-scoring
    cut, the earliest of equals.  Phrases need `minimum` occurrences.  A phrase is left out
    if a longer one that holds it has `cover` per cent of its count or more.  Returns lang,
    rank, phrase, a, l, r, n (all words of the language) and score of each language's
    first `top`.  Every text is counted whole; no texts, no rows.

    Suffixes whose two leading words both occur `wide` times or more are dealt by all
    three words, so that no pair of words fills a task.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.mapInArrow(_count_words, "lang string, key long, n long, word string")
    counted = stored(counted.groupBy("lang", "key").agg(F.sum("n").alias("n"), F.min("word").alias("word")), "phrase-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = counted.where(F.col("n") >= minimum)
    sizes = counted.agg(F.sum("n"), F.count_if(F.col("n") >= minimum)).first()
    store = SortedStore(shared_folder(docs.sparkSession, "phrases"), "words", 1 + (sizes[1] or 0) // GROUP)
    words = _numbered(words, store, wide)

    groups = max(16, 1 + (sizes[0] or 0) // GROUP)
    suffixes = docs.mapInArrow(_suffixes(store, groups), "group long, a binary, b binary, c binary, n binary")
    found = suffixes.groupBy("group").applyInArrow(_count_suffixes(minimum), "a long, b long, c long, f long")
    found = stored(found, "phrase-found")
    return _ranked(found, words, totals, top, cover)


def _ranked(found: DataFrame, words: DataFrame, totals: DataFrame, top: int, cover: int) -> DataFrame:
    pairs, triples = found.where("c = 0").select("a", "b", "f"), found.where("c > 0")

    def word(of: str) -> DataFrame:
        return words.select(F.col("id").alias(of), F.col("word").alias(f"w{of}"), F.col("n").alias(f"n{of}"))

    def score(a: str, l: str, r: str) -> str:
        return f"CAST({a} AS DECIMAL(19,0)) * {a} * 1000000 div (CAST({l} AS DECIMAL(19,0)) * {r})"

    lang = words.select(F.col("id").alias("a"), "lang")
    longer = triples.select("a", "b", "f").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "f"))
    longer = longer.groupBy("a", "b").agg(F.max("f").alias("longest"))
    two = pairs.join(longer, ["a", "b"], "left").where(
        F.col("longest").isNull() | (F.col("longest") * 100 < F.col("f") * cover)
    ).join(word("a"), "a").join(word("b"), "b").select(
        "a", F.concat_ws(" ", "wa", "wb").alias("phrase"), "f", F.expr(score("f", "na", "nb")).alias("score"),
        F.col("na").alias("l"), F.col("nb").alias("r"),
    )
    three = (
        triples.join(pairs.withColumnRenamed("f", "ab"), ["a", "b"])
        .join(pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("f").alias("bc")), ["b", "c"])
        .join(word("a"), "a").join(word("b"), "b").join(word("c"), "c")
    )
    cuts = F.least(
        F.struct(F.expr(score("f", "na", "bc")).alias("score"), F.lit(1).alias("k"), F.col("na").alias("l"), F.col("bc").alias("r")),
        F.struct(F.expr(score("f", "ab", "nc")).alias("score"), F.lit(2).alias("k"), F.col("ab").alias("l"), F.col("nc").alias("r")),
    )
    three = three.select("a", F.concat_ws(" ", "wa", "wb", "wc").alias("phrase"), "f", cuts.alias("cut"))
    both = two.unionByName(three.select("a", "phrase", "f", "cut.score", "cut.l", "cut.r"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    best = both.join(lang, "a").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r",
        F.col("total").alias("n"), "score",
    )
