"""Jobs that load the durable warehouse and check what it holds.

Every job works in a new warehouse schema under the shared checkpoint folder,
so runs never see each other's tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.time import time_parts
from ..operators import audit
from ..operators.layout import join_dimension, join_one_version, write_bucketed
from ..plans import corrections, star, storage, totals
from ..plans.warehouse import Warehouse, load_time_now
from ..session import materialize, read_table
from . import star as star_jobs
from .ingest import accepted_songs, stage_event_lines, stage_song_documents

FIRST_BATCH_BEFORE_MS = 1768867200000  # 2026-01-20: end of the first batch
SECOND_BATCH_FROM_MS = 1768003200000  # 2026-01-10: start of the overlapping second batch
CANCELLED_PAGE = "CancelConfirmed"
EARLIER_LOAD_BEFORE_MS = 1767225600000  # 2026-01-01: dimensions of an earlier load


def _counts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def warehouse_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the two staging tables and the five star tables after
    one load of the activity log and catalog into an empty warehouse."""
    wh = Warehouse.fresh(spark)
    loaded = wh.load(star_jobs.staged_events(spark, folder), star_jobs.staged_songs(spark, folder))
    return _counts(spark, [*loaded.staged.items(), *wh.row_counts().items()])


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Two incremental loads: the landed log with the catalog, then the raw
    log lines with the song documents (rejected records recorded, skipped).
    One row per load and table: rows added and rows stored after it."""
    wh = Warehouse.fresh(spark)
    out = []
    first = wh.load(star_jobs.staged_events(spark, folder), star_jobs.staged_songs(spark, folder))
    counts = wh.row_counts()
    out += [(1, t, first.rows_added[t], counts[t]) for t in S.LOAD_ORDER]
    started = load_time_now()
    events = stage_event_lines(read_table(spark, folder, "log_lines"), wh, started)
    songs = stage_song_documents(read_table(spark, folder, "song_docs"), wh, started)
    # The staged deliveries are already stored by their checks.
    second = wh.load(events.drop("file_path", "line_no"), songs.drop("path"), materialize_inputs=False)
    counts = wh.row_counts()
    out += [(2, t, second.rows_added[t], counts[t]) for t in S.LOAD_ORDER]
    return spark.createDataFrame(out, "load_no int, table_name string, rows_added bigint, row_count bigint")


def idempotent_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same inputs twice; the second load adds nothing."""
    wh = Warehouse.fresh(spark)
    events, songs = star_jobs.staged_events(spark, folder), star_jobs.staged_songs(spark, folder)
    wh.load(events, songs)
    second = wh.load(events, songs)
    counts = wh.row_counts()
    rows = [(t, second.rows_added[t], counts[t]) for t in S.LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_added bigint, row_count bigint")


def _fact_prints(wh: Warehouse) -> DataFrame:
    """Each stored fact's id with a hash of its values, which shows whether the fact is
    the same later without moving its long texts.  NULLs are hashed by their place."""
    values = [F.col(c) for c in star.PAYLOAD]
    return wh.table("songplays").select(
        "songplay_id", F.xxhash64(*values, *[v.isNull() for v in values]).alias("print")
    )


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """A load stopped after songs and songplays, then rerun in full: the rerun
    completes it without duplicates, and stored ids do not change."""
    wh = Warehouse.fresh(spark)
    events, songs = star_jobs.staged_events(spark, folder), star_jobs.staged_songs(spark, folder)
    wh.load(events, songs, tables=("songs", "songplays"))
    before = materialize(_fact_prints(wh))
    wh.load(events, songs)
    stored = wh.table("songplays")
    kept = before.join(_fact_prints(wh), ["songplay_id", "print"], "left_anti").isEmpty()
    distinct_ids = stored.select("songplay_id").distinct().count() == stored.count()
    counts = wh.row_counts()
    rows = [(t, counts[t], bool(kept and distinct_ids)) for t in S.LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, ids_kept boolean")


def _incremental_batches(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Two overlapping event batches: before 2026-01-20 (and NULL ts), and from
    2026-01-10 on."""
    events = star_jobs.staged_events(spark, folder)
    ts = F.col("ts")
    first = events.where(ts.isNull() | (ts < FIRST_BATCH_BEFORE_MS))
    second = events.where(ts >= SECOND_BATCH_FROM_MS)
    return first, second


def _two_loads(spark: SparkSession, folder: str):
    wh = Warehouse.fresh(spark)
    songs = star_jobs.staged_songs(spark, folder)
    first, second = _incremental_batches(spark, folder)
    wh.load(first, songs)
    result = wh.load(second, songs)
    return wh, result


def incremental_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The songplays rows that a second, overlapping batch appends to a
    warehouse already holding the first."""
    _, result = _two_loads(spark, folder)
    return result.added["songplays"]


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored songplays with their dense ids after two incremental loads."""
    wh, _ = _two_loads(spark, folder)
    return wh.table("songplays")


def late_catalog_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the same events after late song files arrive: the songplays rows
    the reload appends beside the stored unmatched ones."""
    wh = Warehouse.fresh(spark)
    events = star_jobs.staged_events(spark, folder)
    catalog = star_jobs.staged_songs(spark, folder)
    wh.load(events, catalog)
    late = accepted_songs(spark, folder).select(*catalog.columns)
    result = wh.load(events, catalog.unionByName(late), tables=("songplays",))
    return result.added["songplays"]


def _loaded(spark: SparkSession, folder: str) -> tuple[Warehouse, DataFrame, DataFrame]:
    """A warehouse after one load of the activity log and catalog, with both as staged."""
    wh = Warehouse.fresh(spark)
    events, songs = star_jobs.staged_events(spark, folder), star_jobs.staged_songs(spark, folder)
    wh.load(events, songs)
    return wh, events, songs


def rematch_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Repair stored facts after late song files arrive: every fact stored before or
    after, with ``action`` kept, added (now matched) or removed (the unmatched row)."""
    wh, events, songs = _loaded(spark, folder)
    late = materialize(accepted_songs(spark, folder))
    first_new = wh.next_id()
    added, removed = corrections.rematch(wh, events, songs, late)
    kept = wh.facts_before(first_new).select(*star.PAYLOAD)
    parts = (("kept", kept), ("added", added), ("removed", removed))
    return reduce(DataFrame.unionByName, [df.withColumn("action", F.lit(action)) for action, df in parts])


def resolve_double_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Remove facts that credit a play to another artist's song of the same title and
    length: every fact stored before, with ``action`` kept or removed."""
    wh, events, songs = _loaded(spark, folder)
    removed = corrections.resolve_double_matches(wh, events, songs)
    kept = wh.table("songplays").select(*star.PAYLOAD)
    return kept.withColumn("action", F.lit("kept")).unionByName(removed.withColumn("action", F.lit("removed")))


def erase_cancelled_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase everyone who confirmed a cancellation, then load the same log again:
    rows deleted from each table, and rows it holds after the second load."""
    wh, events, songs = _loaded(spark, folder)
    left = events.where(F.col("page") == CANCELLED_PAGE).select(F.col("userId").alias("user_id"))
    deleted = corrections.erase_users(wh, left)
    wh.load(events, songs)
    rows = [(t, deleted.get(t, 0), n) for t, n in wh.row_counts().items()]
    return spark.createDataFrame(rows, "table_name string, rows_deleted bigint, row_count bigint")


def replace_log_days(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the days that a corrected delivery of log files covers, as their names
    say; returns the facts stored afterwards."""
    wh, _, songs = _loaded(spark, folder)
    lines = stage_event_lines(read_table(spark, folder, "log_lines"), wh)
    name = F.regexp_extract("file_path", r"([^/]*)$", 1)
    day = F.when(name.rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring(name, 1, 10).try_cast("date"))
    days = [d for d in storage.dates_of(lines, day) if d is not None]
    corrections.replace_days(wh, lines.drop("file_path", "line_no"), songs, days)
    return wh.table("songplays").select(*star.PAYLOAD)


def refresh_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Bring stored daily totals up to date with a new log delivery; ``refreshed`` marks
    the days that it changed, the only ones written again."""
    wh = Warehouse.fresh(spark, "totals")
    totals.create_totals(wh)
    totals.refresh(wh, star_jobs.staged_events(spark, folder))
    lines = stage_event_lines(read_table(spark, folder, "log_lines"), wh)
    changed = totals.refresh(wh, lines)
    return wh.table(totals.TOTALS).select(
        totals.DAY, "plays", "listeners", "listened_seconds", storage.on_dates(totals.DAY, changed).alias("refreshed")
    )


def merge_song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Merge a delivery of song files into the stored catalog: each delivered song
    replaces all its stored versions; ``source`` says where a row came from."""
    wh = Warehouse.fresh(spark, "catalog")
    stored = read_table(spark, folder, "song_meta")
    stored.distinct().withColumn("source", F.lit("stored")).write.saveAsTable(wh.qualified("song_catalog"))
    docs = read_table(spark, folder, "song_docs")
    delivered = stage_song_documents(docs, wh).join(docs.select("path", "modified_at"), "path")
    merged = corrections.merge_songs(wh.table("song_catalog"), delivered, order=["modified_at", "path"])
    storage.replace_table(wh.qualified("song_catalog"), merged)
    return wh.table("song_catalog")


def songplay_details(spark: SparkSession, folder: str) -> DataFrame:
    """One wide, stored row per fact with the attributes of its user, song, artist and
    start time, so that analysts need no joins.

    Dimensions keep every version of a key.  One whole version is chosen for each key
    before the join, so a fact never turns into several rows.
    """
    wh, _, _ = _loaded(spark, folder)
    facts = wh.table("songplays").drop("songplay_id")
    parts = time_parts("start_time")
    wide = facts.select("*", *[parts[p].alias(p) for p in ("hour", "weekday")])
    users, songs, artists = (wh.table(t) for t in ("users", "songs", "artists"))
    wide = join_one_version(wide, users, ["user_id", "level"], ["first_name", "last_name", "gender"])
    wide = join_one_version(wide, songs, ["song_id"], ["title", "duration"])
    artists = artists.withColumnRenamed("name", "artist_name")
    wide = join_one_version(wide, artists, ["artist_id"], ["artist_name"])
    wide.write.saveAsTable(wh.qualified("songplay_details"))
    return spark.table(wh.qualified("songplay_details"))


def list_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The durable tables of a freshly reset and loaded warehouse schema."""
    wh = Warehouse.fresh(spark)
    wh.reset()
    wh.load(star_jobs.staged_events(spark, folder), star_jobs.staged_songs(spark, folder))
    return wh.list_tables()


def warehouse_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Load the activity log and catalog, then reset the warehouse: all five
    star tables exist again and are empty."""
    wh = Warehouse.fresh(spark)
    wh.load(star_jobs.staged_events(spark, folder), star_jobs.staged_songs(spark, folder))
    wh.reset()
    names = sorted(r.table_name for r in wh.list_tables().collect())
    return _counts(spark, [(t, wh.table(t).count()) for t in names])


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Declared primary keys the append-only dimensions break: repeated keys
    and NULL keys of users, songs, artists and times."""
    tables = star_jobs.star_tables(spark, folder)
    parts = [
        audit.key_violations(tables[name], key).select(F.lit(name).alias("table_name"), "*")
        for name, key in S.PRIMARY_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of the whole log whose user, song, artist or start time has no
    row in dimensions loaded from an earlier batch (events before 2026)."""
    events = star_jobs.staged_events(spark, folder)
    songs = star_jobs.staged_songs(spark, folder)
    earlier = events.where(F.col("ts") < EARLIER_LOAD_BEFORE_MS)
    dims = {
        "users": star.build_users(earlier),
        "times": star.build_times(star.build_songplays(earlier, songs)),
        "songs": star.build_songs(songs),
        "artists": star.build_artists(songs),
    }
    facts = star.build_songplays(events, songs)
    parts = [
        audit.orphans(facts, dims[dim], fk, pk).select(F.lit(fk).alias("fk_column"), "*")
        for fk, dim, pk in S.FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, parts)


def bucketed_time_join(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Facts joined to the calendar on start_time, both stored bucketed by
    start_time into the same number of buckets, so the join reads matching
    buckets without shuffling either table.  Unless given, there are as many buckets as
    the session has shuffle partitions."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = star_jobs.star_tables(spark, folder)
    wh = Warehouse.fresh(spark, "bucketed")
    facts = write_bucketed(tables["songplays"], wh.qualified("songplays_by_time"), "start_time", buckets)
    times = write_bucketed(tables["times"], wh.qualified("times_by_time"), "start_time", buckets)
    return facts.join(times.select("start_time", "hour", "weekday"), "start_time", "inner")


def broadcast_dimension_join(spark: SparkSession, folder: str) -> DataFrame:
    """Facts left-joined to the user dimension (replicated when small), showing
    the fan-out that versioned user rows cause."""
    tables = star_jobs.star_tables(spark, folder)
    users = tables["users"].select(
        "user_id", "first_name", "last_name", "gender", F.col("level").alias("user_level")
    )
    joined = join_dimension(tables["songplays"], users, "user_id")
    return joined.select(*star.PAYLOAD, "first_name", "last_name", "gender", "user_level")


# Reference SQL (DuckDB dialect) stating what the warehouse jobs return, over
# views named after the input tables.  Used to test the jobs.
_E, _S = star_jobs.STAGED_EVENTS_SQL, star_jobs.STAGED_SONGS_SQL
_FACTS = star_jobs.FACT_SONGPLAYS_SQL


def _facts_sql(where: str) -> str:
    return f"""
WITH e AS (SELECT * FROM ({_E}) WHERE {where}), s AS ({_S})
SELECT DISTINCT make_timestamp(CAST(e.ts AS BIGINT) * 1000) AS start_time, e.userId AS user_id, e.level,
       s.song_id, s.artist_id, e.sessionId AS session_id, e.location, e.userAgent AS user_agent
FROM e LEFT JOIN s ON e.song = s.title AND round(e.length, 3) = round(s.duration, 3)
"""


WAREHOUSE_LOAD_COUNTS_SQL = f"""
SELECT 'staging_events' AS table_name, count(*) AS row_count FROM ({_E})
UNION ALL SELECT 'staging_songs', count(*) FROM ({_S})
UNION ALL SELECT 'songs', count(*) FROM ({star_jobs.DIM_SONGS_SQL})
UNION ALL SELECT 'songplays', count(*) FROM ({_FACTS})
UNION ALL SELECT 'users', count(*) FROM ({star_jobs.DIM_USERS_SQL})
UNION ALL SELECT 'artists', count(*) FROM ({star_jobs.DIM_ARTISTS_SQL})
UNION ALL SELECT 'times', count(*) FROM ({star_jobs.DIM_TIMES_SQL})
"""

IDEMPOTENT_RELOAD_SQL = f"""
SELECT table_name, CAST(0 AS BIGINT) AS rows_added, row_count
FROM ({WAREHOUSE_LOAD_COUNTS_SQL}) WHERE table_name NOT LIKE 'staging_%'
"""

PRIMARY_KEY_AUDIT_SQL = f"""
SELECT 'users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM ({star_jobs.DIM_USERS_SQL}) GROUP BY user_id HAVING count(*) > 1 OR user_id IS NULL
UNION ALL
SELECT 'songs', song_id, count(*) FROM ({star_jobs.DIM_SONGS_SQL})
GROUP BY song_id HAVING count(*) > 1 OR song_id IS NULL
UNION ALL
SELECT 'artists', artist_id, count(*) FROM ({star_jobs.DIM_ARTISTS_SQL})
GROUP BY artist_id HAVING count(*) > 1 OR artist_id IS NULL
UNION ALL
SELECT 'times', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM ({star_jobs.DIM_TIMES_SQL})
GROUP BY start_time HAVING count(*) > 1 OR start_time IS NULL
"""

FOREIGN_KEY_AUDIT_SQL = f"""
WITH f AS ({_FACTS}), early AS ({_facts_sql(f"ts < {EARLIER_LOAD_BEFORE_MS}")}),
u AS (SELECT DISTINCT userId AS user_id FROM ({_E}) WHERE ts < {EARLIER_LOAD_BEFORE_MS} AND userId IS NOT NULL),
s AS ({_S})
SELECT 'user_id' AS fk_column, CAST(user_id AS VARCHAR) AS key_value, count(*) AS fact_rows FROM f
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u) GROUP BY user_id
UNION ALL
SELECT 'song_id', song_id, count(*) FROM f
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM s WHERE song_id IS NOT NULL) GROUP BY song_id
UNION ALL
SELECT 'artist_id', artist_id, count(*) FROM f
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM s WHERE artist_id IS NOT NULL)
GROUP BY artist_id
UNION ALL
SELECT 'start_time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), count(*) FROM f
WHERE start_time IS NOT NULL
  AND start_time NOT IN (SELECT start_time FROM early WHERE start_time IS NOT NULL) GROUP BY start_time
"""

BUCKETED_TIME_JOIN_SQL = f"""
SELECT f.*, t.hour, t.weekday FROM ({_FACTS}) f JOIN ({star_jobs.DIM_TIMES_SQL}) t USING (start_time)
"""

BROADCAST_DIMENSION_JOIN_SQL = f"""
SELECT f.*, u.first_name, u.last_name, u.gender, u.level AS user_level
FROM ({_FACTS}) f LEFT JOIN ({star_jobs.DIM_USERS_SQL}) u ON f.user_id = u.user_id
"""

INCREMENTAL_NEW_ROWS_SQL = f"""
SELECT * FROM ({_facts_sql(f"ts >= {SECOND_BATCH_FROM_MS}")})
EXCEPT
SELECT * FROM ({_facts_sql(f"ts IS NULL OR ts < {FIRST_BATCH_BEFORE_MS}")})
"""
