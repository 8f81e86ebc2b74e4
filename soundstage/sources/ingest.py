"""Typed ingestion of raw JSON deliveries and of the landed activity log.

Raw deliveries arrive as text: JSON Lines log files (one record per line) and
song files (one JSON document per file).  Each record is checked once, giving
a table with its typed columns, its status (``blank``, ``accepted`` or
``rejected``) and an array of per-field errors.  The accepted rows are the
staging table; the errors, exploded, are the load-error report.

The landed activity log (already read with the log's field names) is coerced
to the same staging types by ``coerce_log``.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions import json as J
from ..functions.coerce import rejection, typed_value
from ..session import stored

STATUS_BLANK = "blank"
STATUS_ACCEPTED = "accepted"
STATUS_REJECTED = "rejected"

_REASON = "struct<column_name:string,reason:string>"


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root`` (nested folders included).

    Columns: ``file_path`` relative to ``root``, ``line_no`` from 1 and
    ``line``.  A large file is read in splits by several tasks; a final line
    break does not make an extra line.
    """
    lines = spark.read.text(root, lineSep="\n", recursiveFileLookup=True)
    return number_lines(lines.select(*line_source(root)))


def line_source(root: str) -> tuple[Column, Column, Column]:
    """``file_path``, ``block`` (where the split that holds a line starts) and
    ``line`` of text read line by line from under ``root``."""
    return (
        relative_path(source_file(), root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, given ``line_source`` columns.

    The lines of one split stand together and in order, so a line's number is
    its distance from the split's first line plus the lines in earlier splits.
    Only one row for each split is gathered to add those up.
    """
    fixed = stored(lines.withColumn("at", F.monotonically_increasing_id()), "lines")
    splits = fixed.groupBy("file_path", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    line_no = (F.col("before") + F.col("at") - F.col("first") + 1).cast("int").alias("line_no")
    return fixed.join(splits, ["file_path", "block"]).select("file_path", line_no, "line")


def read_documents(
    spark: SparkSession, root: str, path_col: str = "path", text_col: str = "body"
) -> DataFrame:
    """One row per file under ``root`` with its path relative to ``root`` and
    its whole text.  Names starting with ``_`` or ``.`` are skipped by Spark."""
    df = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    return df.select(relative_path(source_file(), root).alias(path_col),
                     F.col("value").alias(text_col))


def source_file() -> Column:
    """The path of the file a row was read from, with escaped characters restored."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


def relative_path(full: Column, root: str) -> Column:
    """The part of a file's path after the folder ``root``."""
    base = root.split("://", 1)[-1]
    if base.startswith("file:"):
        base = base[len("file:"):]
    base = base.strip("/") + "/"
    return F.substring(full, F.locate(base, full) + len(base), 1 << 30)


@dataclass
class Checked:
    """Records after checking: typed columns plus ``_status``, ``_reasons``
    and, for rejected records, ``_text``."""

    records: DataFrame
    key_cols: tuple[str, ...]
    columns: tuple[S.Column, ...]

    @property
    def staged(self) -> DataFrame:
        """The accepted records: key columns then the typed staging columns."""
        return self.records.where(F.col("_status") == STATUS_ACCEPTED).select(
            *self.key_cols, *[c.name for c in self.columns]
        )

    def errors(self, table_name: str, load_time: _dt.datetime) -> DataFrame:
        """One row per rejected field (or per malformed record).

        Only rejected records are read here.  Their stored text is parsed
        again to give each bad field's value exactly as written, so the main
        check never carries that work.
        """
        file_col, line_col = (self.key_cols + (None,))[:2]
        line_no = F.col(line_col) if line_col else F.lit(None).cast("int")
        rejected = self.records.where(F.col("_status") == STATUS_REJECTED).select(
            F.col(file_col).alias("file_path"),
            line_no.alias("line_no"),
            "_text",
            J.parse_single_object("_text").alias("_obj"),
            J.parse_as_written("_text").alias("_written"),
            "_reasons",
        ).select("*", F.explode("_reasons").alias("e"))
        name = F.col("e.column_name")
        written = J.text_at(F.col("_obj"), F.col("_written"), J.key_path(name))
        raw = F.when(name.isNull(), F.col("_text")).otherwise(written)
        return rejected.select(
            F.lit(load_time).cast("timestamp").alias("load_time"),
            F.lit(table_name).alias("table_name"),
            "file_path",
            "line_no",
            name.alias("column_name"),
            raw.alias("raw_value"),
            F.col("e.reason").alias("reason"),
        )


def check_json_records(
    df: DataFrame,
    text_col: str,
    key_cols: tuple[str, ...],
    columns: tuple[S.Column, ...],
) -> Checked:
    """Check raw JSON records against a staging specification.

    A blank record is skipped; a record that is not exactly one object with no
    repeated key is rejected as ``malformed_json``; otherwise each field is
    read by exact key and coerced, and any too-long or invalid field rejects
    the record.

    The work is split into successive projections (parse, texts, typed values,
    reasons) so that each expression is evaluated once per record.  The
    result is materialised in the shared checkpoint folder; rejected records
    keep their text so that ``Checked.errors`` can report values as written.
    """
    keys = list(key_cols)
    names = [c.name for c in columns]
    text = F.col(text_col)
    step = df.select(*keys, text_col, J.is_blank(text).alias("_blank"), J.parse_wrapped(text).alias("_w"))
    # Typing needs only the value's text as the variant holds it (a number's
    # value does not depend on how it was written).  The text exactly as
    # written is recovered only for fields that are rejected.
    step = step.select(*keys, text_col, "_blank", J.single_object_texts(F.col("_w"), text, names).alias("_t"))
    step = step.select(
        *keys, text_col, "_blank", F.col("_t").isNull().alias("_malformed"),
        *[F.col("_t")[n].alias(f"_t_{n}") for n in names],
    )
    string = T.StringType()
    step = step.select(
        "*", *[typed_value(f"_t_{c.name}", string, c).alias(c.name) for c in columns]
    )
    step = step.select("*", *[
        rejection(f"_t_{c.name}", c.name, string, c).alias(f"_r_{c.name}") for c in columns
    ])
    none = F.array().cast(f"array<{_REASON}>")
    # Few records are rejected; only they pay for the list of reasons.
    field_reasons = F.when(F.coalesce(*[F.col(f"_r_{n}") for n in names]).isNull(), none).otherwise(
        F.filter(
            F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"_r_{n}").alias("reason")) for n in names]),
            lambda e: e["reason"].isNotNull(),
        )
    )
    malformed = F.array(
        F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(S.MALFORMED_JSON).alias("reason"))
    )
    reasons = (
        F.when(F.col("_blank"), none)
        .when(F.col("_malformed"), malformed)
        .otherwise(field_reasons)
    )
    step = step.select(*keys, text_col, *names, "_blank", reasons.alias("_reasons"))
    status = (
        F.when(F.col("_blank"), F.lit(STATUS_BLANK))
        .when(F.size("_reasons") > 0, F.lit(STATUS_REJECTED))
        .otherwise(F.lit(STATUS_ACCEPTED))
    )
    step = step.select(*keys, text_col, *names, "_reasons", status.alias("_status"))
    # Only rejected records keep their text, for the error report.
    records = step.select(
        *keys, *names, "_reasons", "_status",
        F.when(F.col("_status") == STATUS_REJECTED, F.col(text_col)).alias("_text"),
    )
    # Checked once and stored: the staged rows and the errors both read this,
    # and filters on the status never re-expand the checking expressions.
    return Checked(stored(records, "checked"), key_cols, columns)


def check_event_lines(lines: DataFrame) -> Checked:
    """Check raw log lines (``file_path``, ``line_no``, ``line``)."""
    return check_json_records(lines, "line", ("file_path", "line_no"), S.STAGING_EVENTS)


def check_song_documents(docs: DataFrame) -> Checked:
    """Check raw song documents (``path``, ``body``)."""
    return check_json_records(docs, "body", ("path",), S.STAGING_SONGS)


def coerce_log(log: DataFrame, keep_cols: tuple[str, ...] = ()) -> DataFrame:
    """Coerce the landed activity log to staging types; rows with a too-long
    or non-converting field are dropped, repeated rows are kept.

    ``userId`` of ``""`` becomes NULL.  Extra ``keep_cols`` pass through in
    front of the eighteen staging columns.
    """
    types = {f.name: f.dataType for f in log.schema.fields}
    names = [spec.name for spec in S.STAGING_EVENTS]
    typed = log.select(
        *keep_cols, *[F.col(n).alias(f"_t_{n}") for n in names],
        *[typed_value(spec.name, types[spec.name], spec).alias(spec.name) for spec in S.STAGING_EVENTS],
    )
    reasons = [rejection(f"_t_{spec.name}", spec.name, types[spec.name], spec) for spec in S.STAGING_EVENTS]
    return typed.where(F.coalesce(*reasons).isNull()).select(*keep_cols, *names)


def song_meta_staging(song_meta: DataFrame) -> DataFrame:
    """The song catalog as staging songs: ten typed columns, repeats kept."""
    types = {f.name: f.dataType for f in song_meta.schema.fields}
    return song_meta.select(*[typed_value(c.name, types[c.name], c).alias(c.name) for c in S.STAGING_SONGS])
