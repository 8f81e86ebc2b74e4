"""Jobs that ingest raw JSON deliveries: log lines and song documents.

The functions ending in ``_files`` read real folder trees; the others take
the deliveries as tables (``log_lines``: file_path, line_no, line;
``song_docs``: path, body, modified_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import json as J
from ..functions.time import epoch_ms_to_timestamp
from ..plans.warehouse import LoadResult, Warehouse, load_time_now
from ..session import read_table
from ..sources import ingest as I


def stage_event_lines(lines: DataFrame, warehouse: Warehouse | None = None, load_time=None) -> DataFrame:
    """Check raw log lines once, record rejected lines in ``load_errors`` and
    return the accepted records (file_path, line_no and the typed columns),
    materialised and registered as the view ``staging_events``."""
    checked = I.check_event_lines(lines)
    if warehouse is not None:
        warehouse.record_errors(checked.errors("staging_events", load_time or load_time_now()))
    staged = checked.staged
    staged.createOrReplaceTempView("staging_events")
    return staged


def stage_song_documents(docs: DataFrame, warehouse: Warehouse | None = None, load_time=None) -> DataFrame:
    """Check song documents once, record rejected files and return the accepted
    songs (path and the ten typed columns) as the view ``staging_songs``."""
    checked = I.check_song_documents(docs.select("path", "body"))
    if warehouse is not None:
        warehouse.record_errors(checked.errors("staging_songs", load_time or load_time_now()))
    staged = checked.staged
    staged.createOrReplaceTempView("staging_songs")
    return staged


def ingest_event_files(spark: SparkSession, log_root: str, warehouse: Warehouse) -> DataFrame:
    """Read every JSON Lines file under ``log_root`` (nested folders included)
    and stage the accepted records; rejected lines go to ``load_errors``."""
    return stage_event_lines(I.read_text_files(spark, log_root), warehouse)


def ingest_song_files(spark: SparkSession, song_root: str, warehouse: Warehouse) -> DataFrame:
    """Read every song document under ``song_root``, one document per file,
    and stage the accepted songs; rejected files go to ``load_errors``."""
    return stage_song_documents(I.read_documents(spark, song_root), warehouse)


class RejectedRecords(ValueError):
    """A load was refused because its input holds records that don't fit."""

    def __init__(self, count: int):
        super().__init__(f"{count} records were rejected; see the table load_errors")
        self.count = count


def load_folders(
    spark: SparkSession, log_root: str, song_root: str, warehouse: Warehouse, on_error: str = "fail"
) -> LoadResult:
    """Load the star from a folder of JSON Lines logs and a folder of song documents.

    Nested folders are read too, and absent star tables are created.  Rejected
    records always go to ``load_errors``.  With ``on_error="fail"`` any of them
    raises ``RejectedRecords`` before a star table changes; with ``"skip"`` the
    accepted records are loaded.
    """
    if on_error not in ("fail", "skip"):
        raise ValueError("on_error is 'fail' or 'skip'")
    warehouse.create_tables()
    started = load_time_now()
    events = I.check_event_lines(I.read_text_files(spark, log_root))
    songs = I.check_song_documents(I.read_documents(spark, song_root))
    rejected = 0
    for checked, table in ((events, "staging_events"), (songs, "staging_songs")):
        bad = checked.records.where(F.col("_status") == I.STATUS_REJECTED).count()
        if bad:
            warehouse.record_errors(checked.errors(table, started))
        rejected += bad
    if rejected and on_error == "fail":
        raise RejectedRecords(rejected)
    staged = events.staged.drop("file_path", "line_no"), songs.staged.drop("path")
    result = warehouse.load(*staged, materialize_inputs=False)
    result.rejected = rejected
    return result


def accepted_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs accepted from the ``song_docs`` delivery (path dropped)."""
    checked = I.check_song_documents(read_table(spark, folder, "song_docs").select("path", "body"))
    return checked.staged.drop("path")


def json_path_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Song document fields extracted by ordered JSON paths into text columns,
    before any typing; documents that are not exactly one object give nothing."""
    docs = read_table(spark, folder, "song_docs").select("path", "body")
    return extract_paths(docs, "body", [f"$['{name}']" for name in S.SONG_FIELDS], list(S.SONG_FIELDS))


def extract_paths(records: DataFrame, text_col: str, paths: list[str], names: list[str]) -> DataFrame:
    """Text columns read from raw JSON records by a caller's own JSON paths.

    ``paths`` and ``names`` match by position, in column order.  Keys match
    exactly and only at the path's own level, so ``$['a']['b']`` reads ``b`` inside
    ``a`` and nothing else.  Values come as text, numbers exactly as written;
    no type or width is checked.  Records that are not exactly one object with no
    repeated key give no row.  The other columns of ``records`` stay in front.
    """
    if len(paths) != len(names):
        raise ValueError("every JSON path needs one column name")
    keep = [c for c in records.columns if c != text_col]
    parsed = records.select(
        *keep, J.parse_single_object(text_col).alias("_obj"), J.parse_as_written(text_col).alias("_written")
    ).where(F.col("_obj").isNotNull())
    values = [J.text_at(F.col("_obj"), F.col("_written"), path).alias(name) for path, name in zip(paths, names)]
    return parsed.select(*keep, *values)


#: Where the player's log keeps what an A/B test needs, and the names analysts use.
EXPERIMENT_PATHS = {
    "event_ms": "$['ts']",
    "listener": "$['userId']",
    "track": "$['song']",
    "seconds": "$['length']",
    "arm": "$['experiment']['arm']",
    "bucket": "$['experiment']['bucket']",
}


def custom_json_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Plays with the experiment arm and bucket they ran under, read from raw
    log lines by nested JSON paths, as text."""
    lines = read_table(spark, folder, "log_lines").select("file_path", "line_no", "line")
    return extract_paths(lines, "line", list(EXPERIMENT_PATHS.values()), list(EXPERIMENT_PATHS))


def load_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records of both deliveries, newest load first, kept in a
    durable ``load_errors`` table."""
    wh = Warehouse.fresh(spark, "errors")
    started = load_time_now()
    stage_event_lines(read_table(spark, folder, "log_lines"), wh, started)
    stage_song_documents(read_table(spark, folder, "song_docs"), wh, started)
    return wh.table("load_errors").orderBy(
        F.desc("load_time"), "table_name", "file_path", "line_no", "column_name"
    )


def file_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw log file: lines read, blank, accepted, rejected and the span of
    accepted event times."""
    checked = I.check_event_lines(read_table(spark, folder, "log_lines"))
    r = checked.records
    accepted = F.col("_status") == I.STATUS_ACCEPTED
    ts = F.when(accepted, F.col("ts"))
    return r.groupBy("file_path").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("_status") == I.STATUS_BLANK).alias("blank"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(F.col("_status") == I.STATUS_REJECTED).alias("rejected"),
        epoch_ms_to_timestamp(F.min(ts)).alias("min_ts"),
        epoch_ms_to_timestamp(F.max(ts)).alias("max_ts"),
    )
