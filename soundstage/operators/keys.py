"""Dense surrogate keys without a global sort.

Rows are first materialised in the reliable checkpoint folder, which fixes
their partitions and their order inside each partition.  Each partition's row
count gives its offset (one number per partition, so the list is bounded by
the partition count), and a row's id is ``start + offset + its index within
the partition``.  No row moves between tasks: there is no single-partition
window and no shuffle of the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def partition_offsets(fixed: DataFrame) -> list[int]:
    """Row counts of each partition of a materialised DataFrame, turned into
    the offset of its first row (one number per partition)."""
    counts = dict(fixed.groupBy(F.spark_partition_id().alias("p")).count().collect())
    offsets, running = [], 0
    for p in range(fixed.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(p, 0)
    return offsets + [running]


def with_surrogate_key(
    df: DataFrame, name: str, start: int | Column = 0, materialized: bool = False
) -> DataFrame:
    """``df`` with a ``bigint`` column ``name`` holding ``start``,
    ``start + 1``, ... ``start + n - 1``, each once, in front of its columns.

    Pass ``materialized=True`` when ``df`` is already a reliable checkpoint
    (its partitions and row order are then fixed).
    """
    fixed = df if materialized else materialize(df)
    offsets = partition_offsets(fixed)
    # One offset per partition: the list is bounded by the partition count.
    table = F.array(*[F.lit(o).cast("bigint") for o in offsets[:-1]]) if len(offsets) > 1 else F.array()
    pid = F.spark_partition_id()
    index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _INDEX_BITS)
    start_col = start if isinstance(start, Column) else F.lit(start)
    key = start_col.cast("bigint") + F.element_at(table, pid + 1) + index
    return fixed.select(key.alias(name), *fixed.columns)
