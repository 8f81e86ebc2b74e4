"""Stored tables whose rows can be replaced, not only appended.

Parquet files never change, so a replacement writes the new content in full to a
folder of its own and then points the catalog at it.  That last step is one
catalog operation: a reader sees either the old rows or the new ones, and a job
that stops before it has changed nothing.  A table that is partitioned by date is
replaced date by date, so only the dates that change are written.

Replaced files stay where they are, for readers that still use them and for going
back.  They lie in the folder ``versions`` of the schema and in the table's own
folder; what is no longer needed is the storage's retention policy to remove.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HOME = "soundstage.home"


def _new_version(spark: SparkSession, table: str) -> str:
    db, name = table.replace("`", "").split(".")
    root = spark.catalog.getDatabase(db).locationUri
    return os.path.join(root, "versions", f"{name}-{uuid.uuid4().hex[:12]}")


def _location(spark: SparkSession, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}")
    return described.where(F.col("col_name") == "Location").first().data_type


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def replace_table(table: str, rows: DataFrame) -> None:
    """Make ``rows`` the whole content of an unpartitioned table.

    ``rows`` may read the table itself; its columns must be the table's, in order.
    """
    spark = rows.sparkSession
    path = _new_version(spark, table)
    rows.write.parquet(path)
    if _HOME not in _properties(spark, table):
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{_HOME}' = '{_location(spark, table)}')")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop a table if it exists, also one whose content was replaced."""
    if not spark.catalog.tableExists(table.replace("`", "")):
        return
    home = _properties(spark, table).get(_HOME)
    if home:  # its first folder must go too, or the name could not be used again
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{home}'")
    spark.sql(f"DROP TABLE IF EXISTS {table}")


def dates_of(rows: DataFrame, day: str | Column) -> list[_dt.date | None]:
    """The distinct dates of ``rows`` (``None`` for NULL), at most one a calendar day."""
    day = F.col(day) if isinstance(day, str) else day
    return [r[0] for r in rows.select(day).distinct().collect()]


def on_dates(day: str | Column, dates: list[_dt.date | None]) -> Column:
    """True for rows whose ``day`` is one of ``dates``, NULL included if listed."""
    day = F.col(day) if isinstance(day, str) else day
    known = [d for d in dates if d is not None]
    among = day.isin(known) if known else F.lit(False)
    return among | day.isNull() if None in dates else among


def append_by_date(table: str, rows: DataFrame, day: str) -> None:
    """Append to a table partitioned by ``day``, its last column, with few files a date.

    The rows are dealt by date, and Spark splits a date that is too large for one task."""
    rows.hint("rebalance", day).write.insertInto(table)


def replace_dates(table: str, rows: DataFrame, day: str, dates: list[_dt.date | None]) -> None:
    """Make ``rows`` the whole content of a table's partitions for ``dates``.

    Each date changes in one step.  If a job stops between dates, some hold their new
    rows and the others their old ones, so run the same replacement again.
    """
    spark = rows.sparkSession
    path = _new_version(spark, table)
    rows.where(on_dates(day, dates)).hint("rebalance", day).write.partitionBy(day).parquet(path)
    filled = set(dates_of(spark.read.schema(rows.schema).parquet(path), day))
    known = {r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for date in dates:
        folder = f"{day}={date or '__HIVE_DEFAULT_PARTITION__'}"
        target = os.path.join(path, folder)
        if date not in filled:  # a place of its own for rows that arrive later
            target = os.path.join(path + "-empty", folder)
            spark.createDataFrame([], rows.drop(day).schema).write.parquet(target)
        spec = f"PARTITION ({day} = " + (f"'{date}')" if date else "null)")
        if folder in known:
            spark.sql(f"ALTER TABLE {table} {spec} SET LOCATION '{target}'")
        else:
            spark.sql(f"ALTER TABLE {table} ADD {spec} LOCATION '{target}'")
    spark.catalog.refreshTable(table)
