"""Idempotent appends: keep the candidate rows a table does not hold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STORED = "_stored"


def new_rows(
    candidates: DataFrame,
    existing: DataFrame,
    prune_col: str | None = None,
    bounds: tuple | None = None,
) -> DataFrame:
    """Distinct ``candidates`` rows equal to no row of ``existing``.

    Rows compare whole, column by column with NULL equal to NULL
    (``EXCEPT DISTINCT``); ``existing`` is read with the candidates' columns,
    so extra columns such as a surrogate id are ignored.  One grouping of both finds
    repeated and stored rows together, so each row is shuffled once; ``subtract``
    shuffles the candidates for its join and again to drop repeats.

    When ``prune_col`` and its candidate ``bounds`` (least, greatest) are
    given (as text, cast to the column's type, so no time zone is involved),
    only existing rows in that range or with a NULL value are compared.  This is lossless because the column is part of the comparison,
    and it lets the scan of a large target skip row groups by statistics.
    """
    target = existing.select(*candidates.columns)
    if prune_col is not None and bounds is not None:
        lo, hi = bounds
        c = F.col(prune_col)
        dtype = dict(target.dtypes)[prune_col]
        if lo is None:
            target = target.where(c.isNull())
        else:
            target = target.where(
                c.isNull() | c.between(F.lit(lo).cast(dtype), F.lit(hi).cast(dtype))
            )
    both = candidates.withColumn(_STORED, F.lit(False)).unionByName(target.withColumn(_STORED, F.lit(True)))
    found = both.groupBy(*candidates.columns).agg(F.max(_STORED).alias(_STORED))
    return found.where(~F.col(_STORED)).drop(_STORED)
