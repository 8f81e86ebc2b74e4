"""Audits of declared keys that the append-only star does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(c: Column, dtype: str) -> Column:
    """A key value as text; timestamps as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSS")
    return c.cast("string")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, and one row for NULL keys if any.

    Columns: ``key_value`` (text, NULL for the NULL row) and ``row_count``.
    A grouped count with map-side combining, so a hot key costs one partial
    count per task.
    """
    dtype = dict(df.dtypes)[key]
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.where((F.col("row_count") > 1) | F.col(key).isNull()).select(
        key_text(F.col(key), dtype).alias("key_value"), "row_count"
    )


def orphans(fact: DataFrame, dim: DataFrame, fk: str, pk: str) -> DataFrame:
    """Fact rows whose non-NULL ``fk`` appears in no ``dim`` row; NULL is never
    an orphan.  Columns: ``key_value`` and ``fact_rows``.

    Facts are counted per value first, so the anti join sees each value once.
    """
    dtype = dict(fact.dtypes)[fk]
    per_value = fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count("*").alias("fact_rows"))
    keys = dim.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    missing = per_value.join(keys, fk, "left_anti")
    return missing.select(key_text(F.col(fk), dtype).alias("key_value"), "fact_rows")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count``."""
    parts = [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
