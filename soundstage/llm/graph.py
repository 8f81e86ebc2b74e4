"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundstage.session import materialize

#: Links that one task joins at a time.
TASK_LINKS = 4_000_000


def components(links: DataFrame) -> DataFrame:
    """For every node of `links` (long columns a, b) its `component`: the smallest node it reaches.

    Each task first joins the links it holds, which leaves one link for each of its nodes.
    If all are in one task of bounded size, that is the result.  Otherwise steps that link each
    node's larger neighbours and then its smaller ones to the smallest neighbour bring
    the tasks' parts together, until nothing changes.  Such a step is a grouping and a join,
    so no component is ever gathered in one place.
    """
    links = materialize(_larger_first(links))
    before = None
    while True:
        tasks = 1 + links.count() // TASK_LINKS
        links = materialize(links.coalesce(tasks).mapInArrow(_joined, "a long, b long"))
        if tasks == 1:
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        links = _larger_first(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.toDF("a", "b")))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.toDF("a", "b"))
        links = materialize(_larger_first(links))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node of a task's links to the smallest node it reaches over them."""
    parts = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches]
    if not parts:
        return
    a, b = (np.concatenate(x) for x in zip(*parts))
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, root = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            break
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    inner = root != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[inner]), pa.array(nodes[root[inner]])], names=["a", "b"])


def _larger_first(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
