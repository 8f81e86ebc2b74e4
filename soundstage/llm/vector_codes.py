"""Short codes for vectors: each part of a vector becomes the number of a codebook entry.

Codebooks come from Lloyd's rounds over cover trees.  Every block of vectors gets one tree
for each part position, once.  A tree's node covers a ball around one of its points and knows
the sum of the points below it.  If the ball lies wholly on one entry's side, by the triangle
inequality, all its points go there as one sum; only balls that lie between two entries are
opened, down to exact comparisons.  Tasks send sums, never vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundstage.session import stored

#: Vectors that share a tree, and points that a node holds without being opened further.
BLOCK, LEAF = 4096, 16
#: Components from here on take no part: squared distances would pass 64 bits.
LIMIT = 2.0 ** 15


@dataclass
class CoverTree:
    """Nodes over points kept in tree order, so that each node covers one stretch of them.

    `first` and `children` say where a node's child nodes are; a leaf has none.
    """

    order: np.ndarray
    points: np.ndarray
    sums: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        """Each node's children are points more than half its radius apart that cover
        all its points within that distance."""
        order = np.arange(len(points))
        nodes = [_node(points, order, 0, len(points), 0)]
        at = 0
        while at < len(nodes):
            node = nodes[at]
            center, radius, low, high = node[:4]
            if high - low > LEAF and radius > 0:
                rest, start, node[4] = order[low:high].copy(), low, len(nodes)
                while len(rest):
                    distance = np.sqrt(((points[rest] - points[center]) ** 2).sum(axis=1))
                    near = distance <= radius / 2
                    covered = rest[near]
                    order[start : start + len(covered)] = covered
                    nodes.append([center, distance[near].max(), start, start + len(covered), 0, 0])
                    start += len(covered)
                    rest = rest[~near]
                    center = rest[0] if len(rest) else center
                node[5] = len(nodes) - node[4]
            at += 1
        center, radius, low, high, first, children = (np.array(x) for x in zip(*nodes))
        sums = np.concatenate((np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0)))
        return cls(order, points[order], sums, points[center], radius, low, high, first, children)

    def pack(self) -> list[bytes]:
        return [getattr(self, f.name).tobytes() for f in fields(self)]

    @classmethod
    def unpack(cls, packed: list[bytes]) -> "CoverTree":
        tree = cls(*(np.frombuffer(x, np.float64 if f.name == "radius" else np.int64) for f, x in zip(fields(cls), packed)))
        for name in ("points", "sums", "center"):
            rows = len(tree.order) + 1 if name == "sums" else len(tree.order) if name == "points" else len(tree.low)
            setattr(tree, name, getattr(tree, name).reshape(rows, -1))
        return tree

    def assign(self, book: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """The nearest entry of every point, ties to the lower one: whole stretches as
        (low, high, entry), and single points as (position, entry)."""
        nodes, settled, single = np.zeros(1, np.int64), [], []
        while len(nodes):
            squared = _squared(self.center[nodes], book)
            nearest = squared.argmin(axis=1)
            distance = np.sqrt(np.sort(squared, axis=1)[:, :2])
            gap = distance[:, 1] - distance[:, 0] if len(book) > 1 else np.full(len(nodes), np.inf)
            # A little more than the inequality asks for, against rounding; the rest is compared exactly.
            whole = gap > 2 * self.radius[nodes] * (1 + 1e-9) + 1e-6
            settled.append((self.low[nodes[whole]], self.high[nodes[whole]], nearest[whole]))
            nodes = nodes[~whole]
            leaf = self.children[nodes] == 0
            single.append(_ranges(self.low[nodes[leaf]], self.high[nodes[leaf]]))
            nodes = _ranges(self.first[nodes[~leaf]], self.first[nodes[~leaf]] + self.children[nodes[~leaf]])
        at = np.concatenate(single)
        return tuple(map(np.concatenate, zip(*settled))), (at, _squared(self.points[at], book).argmin(axis=1))

    def totals(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and sum of the points nearest to each entry."""
        (low, high, entry), (at, own) = self.assign(book)
        count, total = np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)
        np.add.at(count, entry, high - low)
        np.add.at(total, entry, self.sums[high] - self.sums[low])
        np.add.at(count, own, 1)
        np.add.at(total, own, self.points[at])
        return count, total

    def codes(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's entry and squared distance from it, in the order the points came in."""
        (low, high, entry), (at, own) = self.assign(book)
        code = np.empty(len(self.order), np.int64)
        code[_ranges(low, high)] = np.repeat(entry, high - low)
        code[at] = own
        error = ((self.points - book[code]) ** 2).sum(axis=1)
        out = np.empty((2, len(code)), np.int64)
        out[:, self.order] = code, error
        return out[0], out[1]


def _node(points: np.ndarray, order: np.ndarray, low: int, high: int, center: int) -> list:
    radius = np.sqrt(((points[order[low:high]] - points[center]) ** 2).sum(axis=1)).max()
    return [center, radius, low, high, 0, 0]


def _squared(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """low[0] .. high[0] - 1, low[1] .. high[1] - 1 and so on."""
    size = high - low
    return np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())


@dataclass(frozen=True)
class Codebooks:
    """`entries[p]` holds the entries of part position p, as integers."""

    entries: tuple[np.ndarray, ...]

    def sha256(self) -> str:
        """A digest of all components in order, as comma-separated decimal numbers."""
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.ravel().tolist()).encode()).hexdigest()


def _integers(vectors: DataFrame, scale: int) -> DataFrame:
    """The vectors that take part, with whole-number components."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LIMIT))
    kept = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & usable)
    return kept.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("parts"))


def encode(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks they refer to.

    `vectors` has vec_id, embedding and label; other columns are ignored.  Components
    become floor(scale * x), and each vector is cut into `parts` equal parts.  Each part position's
    codebook starts with the vectors of the `entries` smallest ids (equal ids: smallest
    vector first) and is refined in `rounds`.  Returns vec_id, label, `codes` (one entry
    number for each part) and `error`, the squared distance of the vector from its entries.

    Vectors that are null or empty, hold null, non-finite or huge components (from
    32768 on), or differ in length from the first one take no part.  Repeated rows are
    coded each.  Without vectors there are no rows and no entries.
    """
    spark = vectors.sparkSession
    whole = _integers(vectors, scale)
    first = whole.select("vec_id", "parts").orderBy("vec_id", "parts").limit(entries).collect()
    width = len(first[0].parts) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    start = np.array([r.parts for r in first if len(r.parts) == width], dtype=np.int64).reshape(-1, width)
    books = Codebooks(tuple(np.split(start, parts, axis=1)))
    label = vectors.schema["label"].dataType.simpleString()
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                block = batch.slice(low, BLOCK)
                points = block.column("parts").flatten().to_numpy().reshape(len(block), width)
                trees = [CoverTree.build(np.ascontiguousarray(p)).pack() for p in np.split(points, parts, axis=1)]
                ids, labels = ([block.column(c)] for c in ("vec_id", "label"))
                yield pa.RecordBatch.from_arrays(
                    [_one_list(ids[0]), _one_list(labels[0]), pa.array([trees], pa.list_(pa.list_(pa.binary())))],
                    names=["ids", "labels", "trees"],
                )

    planted = whole.where(F.size("parts") == width).mapInArrow(
        plant, f"ids array<{kind}>, labels array<{label}>, trees array<array<binary>>"
    )
    planted = stored(planted, "cover-trees")
    for _ in range(rounds if len(start) else 0):
        books = _refined(planted, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, trees in zip(*(batch.column(c) for c in ("ids", "labels", "trees"))):
                found = [CoverTree.unpack(t).codes(b) for t, b in zip(trees.as_py(), books.entries)]
                codes = np.stack([c for c, _ in found], axis=1)
                codes = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * parts, codes.astype(np.int32).ravel())
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, codes, pa.array(sum(e for _, e in found))], names=["vec_id", "label", "codes", "error"]
                )

    return planted.mapInArrow(code, f"vec_id {kind}, label {label}, codes array<int>, error long"), books


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(np.array([0, len(values)], dtype=np.int32), values)


def _refined(planted: DataFrame, books: Codebooks) -> Codebooks:
    """One round: each entry becomes the mean, rounded down, of the parts nearest to it."""
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [(np.zeros(len(b), np.int64), np.zeros(b.shape, np.int64)) for b in books.entries]
        for batch in batches:
            for trees in batch.column("trees"):
                for (count, total), tree, book in zip(sums, trees.as_py(), books.entries):
                    n, t = CoverTree.unpack(tree).totals(book)
                    count += n
                    total += t
        rows = [(p, e, n, t) for p, (count, total) in enumerate(sums) for e, (n, t) in enumerate(zip(count.tolist(), total.tolist())) if n]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], k) for i, k in enumerate((pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())))],
            names=["part", "entry", "n", "total"],
        )

    sums = planted.select("trees").mapInArrow(total, "part int, entry int, n long, total array<long>")
    sums = sums.select("part", "entry", "n", F.posexplode("total").alias("at", "component"))
    means = sums.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("component").alias("total"))
    entries = [b.copy() for b in books.entries]
    for r in means.collect():  # one number for each component of the codebooks
        entries[r.part][r.entry, r.at] = r.total // r.n
    return Codebooks(tuple(entries))
