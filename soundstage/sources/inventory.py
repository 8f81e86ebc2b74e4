"""Listing of source files with Spark's ``binaryFile`` source.

Only the path, size and modification time are selected, so file contents are
never read; the listing itself is distributed for large folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ingest import relative_path


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty file under ``root``: ``key`` (path relative to
    ``root``), ``size`` in bytes and ``last_modified``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.where(F.col("length") > 0).select(
        relative_path(F.col("path"), root).alias("key"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("last_modified"),
    )


def inventory_totals(inventory: DataFrame) -> DataFrame:
    """File count and total bytes of an inventory."""
    return inventory.agg(F.count("*").alias("file_count"), F.sum("size").cast("bigint").alias("total_bytes"))
