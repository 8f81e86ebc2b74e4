"""Near-duplicate documents: MinHash candidates, verified step by step.

Texts with the same set of shingles are one class.  Classes that share a band of
MinHash values are candidates.  Their signatures are compared in batches, and a
pair is dropped as soon as the posterior probability that it is similar enough
falls below a chosen miss probability.  What is left is compared exactly.

Candidates are never written out as pairs.  A family of candidates is compared
inside tasks of bounded size, which skip what is connected already and return no
more links than they have rows; the links are then joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundstage.llm.graph import components
from soundstage.llm.text import mix, steps, word_hashes
from soundstage.session import materialize, stored

#: Hash functions, and how many of their values make up a band.
HASHES, ROWS = 128, 8
#: Signature values compared between two looks at the posterior.
BATCH = 32
MISS = 1e-9
#: What one task compares at once, at most about twice as much.
BLOCK_ROWS, BLOCK_SHINGLES = 2048, 2_000_000

_random = np.random.default_rng(7)
_FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: 64 bands, as each value serves in four of them.  Texts that merely share a common
#: passage rarely agree in eight values; a pair of similarity 0.85 misses all bands
#: with a probability of about 1e-5, one of 0.8 of about 2e-4.
_BANDS = np.concatenate([_random.permutation(HASHES).reshape(-1, ROWS) for _ in range(4)])
_STEPS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text with fewer words is one shingle, one without any has none."""
    hashes, offsets = word_hashes(column)
    count = np.diff(offsets)
    chained = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(words):
        chained[: len(hashes) - k] = mix(chained[: len(hashes) - k] * _STEPS[0] + hashes[k:] * _STEPS[1] + np.uint64(k))
    out = []
    for i, n in enumerate(count):
        start = offsets[i]
        if n >= words:
            out.append(np.unique(chained[start : start + n - words + 1]))
        elif n:
            value = np.uint64(n)
            with np.errstate(over="ignore"):
                for h in hashes[start : start + n]:
                    value = mix(np.array([value * _STEPS[1] + h]))[0]
            out.append(np.array([value], dtype=np.uint64))
        else:
            out.append(np.zeros(0, dtype=np.uint64))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions over a non-empty set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 512):
        least = np.minimum(least, (shingles[start : start + 512, None] * _FACTORS).min(axis=0))
    return least


def describe(docs: DataFrame, words: int) -> DataFrame:
    """For each row: doc_id, n_shingles, a 128-bit digest of its set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            sizes, digests, bands = [], [], []
            for s in sets:
                sizes.append(len(s))
                digests.append(int(s.sum(dtype=np.uint64)).to_bytes(8, "big") + int(np.bitwise_xor.reduce(mix(s))).to_bytes(8, "big") if len(s) else b"")
                if len(s):
                    least = signature(s)
                    keys = np.arange(len(_BANDS), dtype=np.uint64)
                    for column in mix(least)[_BANDS].T:
                        keys = mix(keys * _STEPS[0] + column)
                    bands.append(keys.view(np.int64))
                else:
                    bands.append(np.zeros(0, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def fewest_matches(similarity: float, miss: float = MISS) -> list[int]:
    """After each batch, the fewest equal values with which a pair may still be similar enough.

    With a uniform prior the posterior of a similarity of at least s after m of n
    matches is the probability of at most m successes in n + 1 trials of chance s.
    One-byte values also match by accident, which only raises the chance.
    """
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        below, m = 0.0, -1
        while below < miss and m < n:
            m += 1
            below += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        out.append(m)
    return out


def similar_pairs(sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough of the pairs of similar sets to connect all sets that such pairs connect.

    Each set is compared with those before it, batch by batch of its signature;
    pairs that stay likely are verified in full, the likeliest first.  A pair whose
    sets are connected already is left out.
    """
    needed = fewest_matches(percent / 100)
    sizes = np.array([len(s) for s in sets])
    group, links = np.arange(len(sets)), []
    for i in range(1, len(sets)):
        small, large = np.minimum(sizes[:i], sizes[i]), np.maximum(sizes[:i], sizes[i])
        alive = np.flatnonzero(small * 100 >= large * percent)
        matches = np.zeros(len(alive), dtype=np.int64)
        for k, least in enumerate(needed):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches += (signatures[alive, part] == signatures[i, part]).sum(axis=1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        alive = alive[np.argsort(-matches, kind="stable")]
        while len(alive):
            j = alive[0]
            shared = np.searchsorted(sets[j], sets[i])
            shared = int((sets[j][np.minimum(shared, sizes[j] - 1)] == sets[i]).sum())
            alive = alive[1:]
            if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                links.append((i, int(j)))
                group[group == group[i]] = group[j]
                alive = alive[group[alive] != group[i]]
    return links


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of `words`-word shingles overlap by `percent` or more of their union.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    such links) and kept (whether that is the document itself), one row for each
    input row.  Null and empty texts and texts without words are linked with
    nothing, as are rows without a doc_id, which have no component and are kept.
    Rows that share a doc_id are one document, linked by any of their texts.
    """
    described = materialize(describe(docs, words))
    usable = described.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("c")).select("digest", "c.*")
    classes = materialize(classes)
    same = usable.select("digest", "doc_id").join(classes.select("digest", F.col("doc_id").alias("b")), "digest").select(F.col("doc_id").alias("a"), "b")

    # Classes that share a band key, each linked with the first of its key: a family.
    keys = classes.select("doc_id", F.explode("bands").alias("key"))
    first = keys.groupBy("key").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("most")).where("b < most").select("key", "b")
    families = components(keys.join(first, "key").select(F.col("doc_id").alias("a"), "b"))
    families = materialize(families.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node"))

    # A family too large for one task is dealt over blocks, and every two blocks meet in one.
    size = families.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = families.join(size, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    other = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1)))
    dealt = dealt.withColumn("other", other).select("node", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    # Only the text that stands for its class is read again.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text"))

    def link(table: pa.Table) -> pa.Table:
        ids, column = table.column("node").to_numpy(), table.column("text").combine_chunks()
        sets = [s for k in range(0, len(ids), 64) for s in shingle_sets(column.slice(k, 64), words)]
        full = [k for k, s in enumerate(sets) if len(s)]
        signatures = np.array([mix(signature(sets[k])).astype(np.uint8) for k in full]).reshape(len(full), HASHES)
        found = similar_pairs([sets[k] for k in full], signatures, percent)
        ends = np.array([(ids[full[i]], ids[full[j]]) for i, j in found], dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    links = dealt.join(texts, "node").groupBy("component", "low", "high").applyInArrow(link, "a long, b long")
    reached = components(links.unionByName(same)).withColumnRenamed("node", "doc_id")
    out = described.select("doc_id", "n_shingles").join(reached, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest doc_id, with the columns of `docs`.

    Rows are compared by their texts alone, so of copies that share a doc_id or have
    none one stays as well; a row without a doc_id only if no other has one.
    """
    # Stored once, as rows could get other numbers when they are computed again.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), words, percent)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
