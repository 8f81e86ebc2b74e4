"""Approximate nearest neighbours through low-dimensional stable projections.

Vectors are dealt over shards of bounded size.  Each shard projects its vectors
onto a few Gaussian directions and puts them into a kd-tree.  A query takes the
tree's leaves in order of projected distance and measures the vectors there
exactly, until a chi-square test says that a closer one would have shown up.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions; even, so that the chi-square distribution has a closed form.
DIRECTIONS = 8
LEAF = 64


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, certainty: float = 0.99, shard_rows: int = 32768) -> DataFrame:
    """The `k` nearest of `vectors` for each of `queries`, by Euclidean distance.

    Both hold vec_id and embedding.  Returns query_id, rank, vec_id, score; the
    distance is exact, ties go to the smaller vec_id, and a query never finds its
    own vec_id.  A neighbour is missed with a probability of at most about
    1 - `certainty`.  Null ids and vectors that are null, empty, zero or hold null
    or non-finite components take no part; neither do vectors of another length
    than the query's.  A vec_id that is repeated counts once, with its least vector.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    data = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("query", F.lit(False))
    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("query", F.lit(True))
    dealt = data.unionByName(asked).withColumn("size", F.size("embedding")).repartition("shard", "size").sortWithinPartitions("shard", "size", "query", "vec_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, index = None, [], None
        for batch in batches:
            ids, shard, size = (np.asarray(batch.column(c)) for c in ("vec_id", "shard", "size"))
            asks = batch.column("query").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(shard) != 0) | (np.diff(size) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if lo == hi:
                    continue
                if key != (shard[lo], size[lo]):
                    key, held, index = (shard[lo], size[lo]), [], None
                x = batch.column("embedding").slice(lo, hi - lo).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(hi - lo, -1)
                if not asks[lo]:
                    held.append((ids[lo:hi], x))
                elif held:
                    index = index or ProjectedTree(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]), k)
                    for start in range(0, hi - lo, 128):
                        found = index.search(ids[lo:hi][start : start + 128], x[start : start + 128], certainty)
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])

    found = dealt.mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0))
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


class ProjectedTree:
    """One shard's distinct vectors in a kd-tree over their projections."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int):
        self.k = k
        order = np.lexsort((ids, *x.T[::-1]))
        ids, x = ids[order], x[order]
        new = np.concatenate(([True], (x[1:] != x[:-1]).any(axis=1)))
        self.first = np.flatnonzero(new)
        #: Of equal vectors only the k + 1 smallest ids can ever be returned.
        self.copies = np.minimum(np.diff(np.append(self.first, len(ids))), k + 1)
        self.ids, x = ids, x[self.first]
        self.directions = np.random.default_rng(x.shape[1]).standard_normal((x.shape[1], DIRECTIONS))
        points = x @ self.directions
        leaves, todo = [], [np.arange(len(x))]
        while todo:
            part = todo.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            axis = np.argmax(np.ptp(points[part], axis=0))
            part = part[np.argpartition(points[part, axis], len(part) // 2)]
            todo += [part[: len(part) // 2], part[len(part) // 2 :]]
        self.low = np.array([points[p].min(axis=0) for p in leaves])
        self.high = np.array([points[p].max(axis=0) for p in leaves])
        self.leaves = np.full((len(leaves), LEAF), -1)
        for row, part in zip(self.leaves, leaves, strict=True):
            row[: len(part)] = part
        self.x = np.vstack((x, np.full((1, x.shape[1]), np.inf)))  # row -1 fills up short leaves

    def search(self, query_ids: np.ndarray, q: np.ndarray, certainty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, found ids and distances: up to k rows for each query."""
        p = (q @ self.directions)[:, None, :]
        gap = np.maximum(np.maximum(self.low[None] - p, p - self.high[None]), 0)
        gap = (gap * gap).sum(axis=2)
        order = np.argsort(gap, axis=1, kind="stable")
        keep = self.k + 1  # one of them may be the query itself
        best = np.full((len(q), keep), np.inf)
        at = np.full((len(q), keep), -1)
        active = np.arange(len(q))
        for step in range(len(self.leaves)):
            nearest_left = gap[active, order[active, step]]
            active = active[~self._settled(nearest_left, best[active, -1], certainty)]
            if not len(active):
                break
            rows = self.leaves[order[active, step]]
            d = self.x[rows] - q[active][:, None, :]
            d = np.concatenate((best[active], np.sqrt((d * d).sum(axis=2))), axis=1)
            rows = np.concatenate((at[active], rows), axis=1)
            top = np.argsort(d, axis=1, kind="stable")[:, :keep]
            best[active], at[active] = np.take_along_axis(d, top, 1), np.take_along_axis(rows, top, 1)
        out: tuple[list, list, list] = ([], [], [])
        for i, own in enumerate(query_ids):
            found = [(d, int(v)) for d, a in zip(best[i], at[i], strict=True) if np.isfinite(d) for v in self.ids[self.first[a] : self.first[a] + self.copies[a]] if v != own]
            for d, v in sorted(found)[: self.k]:
                out[0].append(int(own)), out[1].append(v), out[2].append(float(d))
        return np.array(out[0], np.int64), np.array(out[1], np.int64), np.array(out[2], np.float64)

    @staticmethod
    def _settled(gap: np.ndarray, worst: np.ndarray, certainty: float) -> np.ndarray:
        """Whether a vector closer than `worst` would, with that certainty, project to less than `gap`."""
        with np.errstate(divide="ignore", invalid="ignore"):
            half = np.where(worst > 0, gap / (worst * worst), np.where(gap > 0, np.inf, 0)) / 2
            half = np.minimum(np.nan_to_num(half, nan=0.0, posinf=700.0), 700.0)
        tail = sum(half**i / math.factorial(i) for i in range(DIRECTIONS // 2)) * np.exp(-half)
        return 1 - tail >= certainty
