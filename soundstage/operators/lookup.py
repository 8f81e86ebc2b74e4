"""Rounded-key enrichment join.

Events are matched to catalog rows on an exact text key and on a decimal
measure rounded half away from zero on both sides.  Rounding is not a
tolerance: both sides are rounded, then compared for equality, so the join
stays an equi-join and Spark can hash or broadcast it.

Rows whose keys are NULL can never match, yet an outer join keeps them, and
hashing would send them all to one task.  Their rounded key is therefore replaced
by a value drawn from the row itself, which spreads them evenly while the NULL text
key still keeps them from matching.  So one join reads the events once.  The catalog
side is broadcast by Spark only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``; otherwise the join shuffles both sides
and adaptive execution splits a hot title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rounded_lookup(
    left: DataFrame,
    right: DataFrame,
    exact: tuple[str, str],
    rounded: tuple[str, str],
    right_cols: tuple[str, ...],
    scale: int = 3,
    rounded_alias: str | None = None,
) -> DataFrame:
    """Left outer join ``left`` to ``right`` where ``left[exact[0]] ==
    right[exact[1]]`` and ``round(left[rounded[0]], scale) ==
    round(right[rounded[1]], scale)``.

    Every left row appears once per matching right row, or once with NULL
    ``right_cols`` when nothing matches.  ``rounded_alias`` names an output
    column holding the left side's rounded value.
    """
    lround = F.round(F.col(rounded[0]), scale)
    extra = [lround.alias(rounded_alias)] if rounded_alias else []
    keyed = left.select("*", *extra, *_left_keys(left, exact[0], rounded[0], scale))
    catalog = _catalog(right, exact[1], rounded[1], scale, right_cols)
    return keyed.join(catalog, _keys_equal(), "left").drop("_lk", "_lr", "_rk", "_rr")


def without_match(
    left: DataFrame, right: DataFrame, exact: tuple[str, str], rounded: tuple[str, str], scale: int = 3
) -> DataFrame:
    """The ``left`` rows that ``rounded_lookup`` would match to nothing."""
    keyed = left.select("*", *_left_keys(left, exact[0], rounded[0], scale))
    catalog = _catalog(right, exact[1], rounded[1], scale, ()).distinct()
    return keyed.join(catalog, _keys_equal(), "left_anti").drop("_lk", "_lr")


def with_match(
    left: DataFrame, right: DataFrame, exact: tuple[str, str], rounded: tuple[str, str], scale: int = 3
) -> DataFrame:
    """The ``left`` rows that match any ``right`` row, each once."""
    keyed = left.select("*", *_left_keys(left, exact[0], rounded[0], scale)).where(F.col("_lk").isNotNull())
    catalog = _catalog(right, exact[1], rounded[1], scale, ()).distinct()
    return keyed.join(catalog, _keys_equal(), "left_semi").drop("_lk", "_lr")


def _keys_equal() -> Column:
    return (F.col("_lk") == F.col("_rk")) & (F.col("_lr") == F.col("_rr"))


def _left_keys(left: DataFrame, text: str, number: str, scale: int) -> tuple[Column, Column]:
    known = F.col(text).isNotNull() & F.col(number).isNotNull()
    rounded = F.round(F.col(number), scale)
    spread = F.pmod(F.xxhash64(*left.columns), F.lit(1_000_000)) / F.lit(1000)
    dtype = left.select(rounded.alias("r")).schema["r"].dataType
    return (
        F.when(known, F.col(text)).alias("_lk"),
        F.when(known, rounded).otherwise(spread.try_cast(dtype)).alias("_lr"),
    )


def _catalog(right: DataFrame, text: str, number: str, scale: int, cols: tuple[str, ...]) -> DataFrame:
    known = right.where(F.col(text).isNotNull() & F.col(number).isNotNull())
    return known.select(F.col(text).alias("_rk"), F.round(F.col(number), scale).alias("_rr"), *cols)
