"""Files in the shared folder that tasks write and map into memory.

The folder is the one named by spark.checkpoint.dir.  Workers open these files
themselves, so it must be mounted on every machine (a file: path).
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark.sql import SparkSession

from soundstage.session import scratch_path


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder, as a plain path, that all workers can open."""
    url = urlparse(scratch_path(spark, label))
    if url.scheme not in ("", "file"):
        raise ValueError("memory-mapped files need spark.checkpoint.dir on a mounted file system")
    path = unquote(url.path) if url.scheme else url.path
    os.makedirs(path, exist_ok=True)
    return path


def write_arrays(path: str, **arrays: np.ndarray) -> None:
    """Write path-NAME.npy for each array; a task that runs again replaces them with the same content."""
    for name, array in arrays.items():
        new = f"{path}-{name}.{uuid.uuid4().hex}.tmp"
        with open(new, "wb") as f:
            np.save(f, array)
        os.replace(new, f"{path}-{name}.npy")


class SortedStore:
    """Columns by sorted 64-bit keys in `buckets` sets of files, split by the keys' upper bits."""

    def __init__(self, folder: str, name: str, buckets: int):
        self.folder, self.name, self.buckets = folder, name, buckets
        self._open: dict[tuple[int, str], np.ndarray | None] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def bucket(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int64)

    def write(self, bucket: int, keys: np.ndarray, **columns: np.ndarray) -> None:
        write_arrays(os.path.join(self.folder, f"{self.name}-{bucket}"), keys=keys, **columns)

    def array(self, bucket: int, column: str) -> np.ndarray | None:
        """A bucket's column, mapped into memory; None if nothing was written for it."""
        if (bucket, column) not in self._open:
            path = os.path.join(self.folder, f"{self.name}-{bucket}-{column}.npy")
            self._open[bucket, column] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return self._open[bucket, column]

    def find(self, keys: np.ndarray, *columns: str, bucket: np.ndarray | None = None) -> list[np.ndarray]:
        """The numbers that each column holds for `keys`; 0 where a key is absent.

        The keys are sorted, by `bucket` first where the files aren't split by the
        keys themselves.
        """
        edges = np.searchsorted(self.bucket(keys) if bucket is None else bucket, np.arange(self.buckets + 1))
        out = [np.zeros(len(keys), dtype=np.int64) for _ in columns]
        for b in np.flatnonzero(edges[1:] > edges[:-1]):
            known = self.array(int(b), "keys")
            if known is None or not len(known):
                continue
            part = slice(edges[b], edges[b + 1])
            at = np.minimum(np.searchsorted(known, keys[part]), len(known) - 1)
            hit = known[at] == keys[part]
            for values, column in zip(out, columns, strict=True):
                values[part] = np.where(hit, self.array(int(b), column)[at], 0)
        return out
