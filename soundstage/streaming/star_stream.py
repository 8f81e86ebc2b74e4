"""A star schema kept current while log files and song files land in any order.

Both landing folders feed one stream, so one checkpoint holds the progress of both.
A play whose song has not arrived yet is stored unmatched; when the song comes, the fact
is replaced (``plans.corrections.rematch``).  Every step of a batch adds only what is
missing, so a batch that is repeated after a stop neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas as S
from ..operators.setops import new_rows
from ..plans import corrections
from ..plans.warehouse import Warehouse, load_time_now
from ..session import materialize
from ..sources import ingest as I
from .log_streams import read_text_file_stream, run_stream, write_batch

CATALOG = "staged_catalog"
BATCH_BYTES = 8 << 30


def seed_catalog(warehouse: Warehouse, songs: DataFrame) -> None:
    """Create the stored catalog that plays are matched with and add ``songs`` to it and
    to the star."""
    cols = ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in S.STAGING_SONGS)
    warehouse.create_tables()
    warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {warehouse.qualified(CATALOG)} ({cols}) USING parquet")
    _add_songs(warehouse, materialize(songs.select(*S.SONG_FIELDS).distinct()))


def _add_songs(warehouse: Warehouse, songs: DataFrame) -> None:
    events = warehouse.spark.createDataFrame([], ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in S.STAGING_EVENTS))
    warehouse.load(events, songs, tables=("songs", "artists"), materialize_inputs=False)
    materialize(new_rows(songs, warehouse.table(CATALOG))).write.insertInto(warehouse.qualified(CATALOG))


def start_warehouse(
    spark: SparkSession, log_landing: str, song_landing: str, warehouse: Warehouse, staging: str, checkpoint: str,
    bytes_per_batch: int = BATCH_BYTES, once: bool = True,
) -> StreamingQuery:
    """Load log files and song files as they land.

    Needs ``seed_catalog`` once before the first start.  Accepted log lines stay under
    ``staging``, because a late song can match any of them; rejected lines and
    documents go to the table ``load_errors``.  A batch takes up to ``bytes_per_batch`` of
    each folder, however many files that is: song files are tiny, and each batch looks
    through the stored lines again.
    """
    logs = read_text_file_stream(spark, log_landing, bytes_per_batch=bytes_per_batch).withColumn("is_song", F.lit(False))
    docs = read_text_file_stream(spark, song_landing, whole=True, bytes_per_batch=bytes_per_batch).withColumn("is_song", F.lit(True))

    def load(batch: DataFrame, batch_id: int) -> None:
        batch, started = materialize(batch), load_time_now()
        songs = I.check_song_documents(
            batch.where("is_song").select(F.col("file_path").alias("path"), F.col("line").alias("body"))
        )
        lines = I.check_event_lines(I.number_lines(batch.where("NOT is_song").drop("is_song")))
        warehouse.record_errors(songs.errors("staging_songs", started), once=True)
        warehouse.record_errors(lines.errors("staging_events", started), once=True)
        write_batch(lines.staged, staging, batch_id)

        late = songs.staged.drop("path").distinct()
        if not late.isEmpty():
            known = materialize(warehouse.table(CATALOG))
            _add_songs(warehouse, late)
            corrections.rematch(warehouse, _staged_before(warehouse.spark, staging, batch_id, lines.staged), known, late)
        events = lines.staged.select(*S.EVENT_FIELDS)
        warehouse.load(
            events, warehouse.table(CATALOG), tables=("songplays", "users", "times"), materialize_inputs=False
        )

    return run_stream(logs.unionByName(docs).writeStream.foreachBatch(load), checkpoint, once)


def _staged_before(spark: SparkSession, staging: str, batch_id: int, like: DataFrame) -> DataFrame:
    schema = like.schema.add("batch_id", "long")
    stored = spark.read.schema(schema).parquet(staging)
    return stored.where(F.col("batch_id") < batch_id).select(*S.EVENT_FIELDS)
