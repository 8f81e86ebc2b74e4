"""Session helpers: table reading and the shared scratch folder.

Jobs that must cut lineage or keep durable intermediate tables write under the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage; it is read from the session and never invented there.  Only a
local session without one gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_written: dict[str, StructType] = {}  # folders that this run wrote


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory).  A
    local-mode session without one gets a new temporary folder; any other
    session must be configured, because a machine-local folder is not visible
    to executors on other hosts.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        root = os.path.dirname(current) if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="soundstage-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def write_stored(df: DataFrame, label: str) -> str:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    _written[path] = df.schema
    return path


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_stored`` wrote in this run."""
    return spark.read.schema(_written[path]).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read
    it back, so that later steps read only the columns they need."""
    return read_stored(df.sparkSession, write_stored(df, label))


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``write_stored`` made in this run, and nothing else."""
    del _written[path]
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a cached or
    locally checkpointed result.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

