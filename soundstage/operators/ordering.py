"""Ordered previews of a DataFrame without sorting it on one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def preview(df: DataFrame, order_by: list[Column | str], n: int = 3) -> DataFrame:
    """The first ``n`` rows in ``order_by``; a per-task top-n merged once."""
    return df.orderBy(*order_by).limit(n)


def nth(df: DataFrame, order_by: list[Column | str], i: int) -> DataFrame:
    """The row at 0-based position ``i`` in ``order_by`` (empty if absent)."""
    return df.orderBy(*order_by).offset(i).limit(1)
