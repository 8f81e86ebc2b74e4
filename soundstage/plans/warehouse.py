"""The durable star-schema warehouse and its incremental load.

A warehouse is one catalog schema of Parquet tables.  A load stages its two
inputs, then for ``songs``, ``songplays``, ``users``, ``artists`` and ``times``
in that order builds the candidate rows, keeps those the table does not hold
yet (whole-row comparison, NULL equal to NULL, ids ignored) and appends them.
``times`` comes from the stored ``songplays`` after this load's facts; the
facts whose start times it already covers are skipped (see ``_append_times``).

The fact table is laid out by the date of its start times.  A load compares its
facts only with those of its own dates, so a load costs what its batch costs,
however much is stored and however old a late event is.

Parquet appends are not transactional, so a load is made safe to rerun
instead: every step appends only rows that are missing, new ``songplays``
rows get ids that were never given out, and a rerun after a stop completes the
load without duplicates and without changing stored ids.  Ids are dense unless an
append itself fails; its ids then stay unused.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.time import epoch_ms_to_date
from ..operators.keys import with_surrogate_key
from ..operators.setops import new_rows
from ..session import discard, materialize, read_stored, scratch_path, write_stored
from . import star, storage


#: The fact table's partition column: the date of ``start_time``.
FACT_DAY = "start_date"
ERASED_USERS = "erased_users"
#: Facts that a correction found wrong and that loads leave out.
WRONG_FACTS = "wrong_songplays"

_NEXT_ID = "soundstage.next_songplay_id"
_TIMES_COVER = "soundstage.times_cover_ids_below"


@dataclass
class LoadResult:
    rows_added: dict[str, int] = field(default_factory=dict)
    added: dict[str, DataFrame] = field(default_factory=dict)
    staged: dict[str, int] = field(default_factory=dict)  # rows read from staging that the load stored
    rejected: int = 0

    def report(self, spark: SparkSession) -> DataFrame:
        """Rows added per table, as a small DataFrame."""
        rows = [(name, n) for name, n in self.rows_added.items()]
        return spark.createDataFrame(rows, "table_name string, rows_added bigint")


class Warehouse:
    """A schema of star tables at a storage location."""

    def __init__(self, spark: SparkSession, db: str, location: str | None = None):
        self.spark = spark
        self.db = db
        self.location = location

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in its own folder under the checkpoint root."""
        db = f"{label}_{uuid.uuid4().hex[:10]}"
        wh = cls(spark, db, scratch_path(spark, db))
        wh.create_tables()
        return wh

    def qualified(self, name: str) -> str:
        return f"`{self.db}`.`{name}`"

    # -- lifecycle -----------------------------------------------------------------
    def create_schema(self) -> None:
        loc = f" LOCATION '{self.location}'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db}`{loc}")

    def create_tables(self) -> None:
        """Create the five star tables if absent."""
        self.create_schema()
        for name, cols in S.STAR_TABLES.items():
            self._create(name, cols)

    def _create(self, name: str, cols) -> None:
        ddl, layout = ", ".join(f"`{c}` {t}" for c, t in cols), ""
        if name == "songplays":
            ddl, layout = f"{ddl}, {FACT_DAY} date", f" PARTITIONED BY ({FACT_DAY})"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({ddl}) USING parquet{layout}")

    def drop_tables(self) -> None:
        """Drop the five star tables if present."""
        for name in ("songplays", "users", "songs", "artists", "times"):
            storage.drop_table(self.spark, self.qualified(name))

    def reset(self) -> None:
        """Drop, then create, the star tables."""
        self.create_schema()
        self.drop_tables()
        self.create_tables()

    def table(self, name: str) -> DataFrame:
        """The stored table, re-listed first: appends made through another
        session (such as a stream's micro-batch session) must be visible."""
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.spark.table(self.qualified(name)).drop(FACT_DAY)

    def facts_on(self, dates: list) -> DataFrame:
        """The stored facts that started on ``dates``; other dates are not read."""
        self.spark.catalog.refreshTable(self.qualified("songplays"))
        facts = self.spark.table(self.qualified("songplays"))
        return facts.where(storage.on_dates(FACT_DAY, dates)).drop(FACT_DAY)

    def replace_facts(self, facts: DataFrame, dates: list) -> None:
        """Make ``facts`` all that is stored for ``dates``; each date changes in one step."""
        storage.replace_dates(self.qualified("songplays"), self._dated(facts), FACT_DAY, dates)

    def list_tables(self) -> DataFrame:
        """The durable tables of this schema, lower case; temporary views left out."""
        shown = self.spark.sql(f"SHOW TABLES IN `{self.db}`")
        return shown.where(~F.col("isTemporary") & (F.col("namespace") == self.db)).select(
            F.lower("tableName").alias("table_name")
        )

    def append(self, df: DataFrame, name: str) -> None:
        cols = [c for c, _ in (S.LOAD_ERRORS if name == "load_errors" else S.STAR_TABLES[name])]
        if name == "songplays":
            storage.append_by_date(self.qualified(name), self._dated(df), FACT_DAY)
        else:
            df.select(*cols).write.insertInto(self.qualified(name))

    def _dated(self, facts: DataFrame) -> DataFrame:
        cols = [c for c, _ in S.STAR_TABLES["songplays"]]
        return facts.select(*cols, F.to_date("start_time").alias(FACT_DAY))

    def record_errors(self, errors: DataFrame, once: bool = False) -> int:
        """Append load errors to the durable ``load_errors`` table, creating
        it on first use.  With ``once``, errors recorded for the same field of the
        same line are left out, so a repeated batch records nothing twice."""
        self.create_schema()
        self._create("load_errors", S.LOAD_ERRORS)
        if once:
            place = ["table_name", "file_path", "line_no", "column_name"]
            known = self.table("load_errors").select(*[F.col(c).alias(f"_{c}") for c in place])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place]
            errors = errors.join(known, reduce(Column.__and__, same), "left_anti")
        errors = materialize(errors)
        n = errors.count()
        if n:
            self.append(errors, "load_errors")
        return n

    def row_counts(self) -> dict[str, int]:
        return {name: self.table(name).count() for name in S.LOAD_ORDER}

    # -- load ----------------------------------------------------------------------
    def load(
        self,
        staged_events: DataFrame,
        staged_songs: DataFrame,
        tables: tuple[str, ...] = S.LOAD_ORDER,
        materialize_inputs: bool = True,
    ) -> LoadResult:
        """Append the new rows of one load to ``tables`` (in load order).

        Staging is stored once as Parquet in the shared checkpoint folder and
        removed after the load, unless the caller passes
        ``materialize_inputs=False`` for inputs that already are stored.  Events
        of erased users (see ``corrections``) are left out.
        """
        result, folders = LoadResult(), []
        if materialize_inputs:
            folders = [write_stored(staged_events, "staging-events"), write_stored(staged_songs, "staging-songs")]
            staged_events, staged_songs = (read_stored(self.spark, folder) for folder in folders)
            result.staged = {"staging_events": staged_events.count(), "staging_songs": staged_songs.count()}
        events, songs = self.without_erased(staged_events, "userId"), staged_songs
        facts = None
        for name in S.LOAD_ORDER:
            if name not in tables:
                continue
            if name == "songs":
                added, n = self.append_new(star.build_songs(songs), name)
            elif name == "songplays":
                dates = storage.dates_of(events, epoch_ms_to_date("ts"))
                added, n = self._append_facts(star.repeated_facts_of(star.played(events), songs), dates)
                facts = added
            elif name == "users":
                added, n = self.append_new(star.build_users(events), name)
            elif name == "artists":
                added, n = self.append_new(star.build_artists(songs), name)
            else:
                added, n = self.append_times(facts)
            result.added[name] = added
            result.rows_added[name] = n
        for folder in folders:
            discard(self.spark, folder)
        return result

    def without_erased(self, rows: DataFrame, user: str) -> DataFrame:
        """``rows`` without those of users on the exclusion list."""
        if not self.spark.catalog.tableExists(f"{self.db}.{ERASED_USERS}"):
            return rows
        erased = self.table(ERASED_USERS).select(F.col("user_id").alias(user)).distinct()
        return rows.join(erased, user, "left_anti").select(*rows.columns)

    def without_wrong(self, facts: DataFrame, dates: list) -> DataFrame:
        """The ``facts``, all from ``dates``, that no correction found wrong."""
        if not self.spark.catalog.tableExists(f"{self.db}.{WRONG_FACTS}"):
            return facts
        wrong = self.table(WRONG_FACTS).where(storage.on_dates(F.to_date("start_time"), dates))
        return facts.select(*star.PAYLOAD).subtract(wrong.select(*star.PAYLOAD))

    def append_new(self, candidates: DataFrame, name: str, **prune) -> tuple[DataFrame, int]:
        """Append the rows that the table lacks; returns them and their number."""
        cols = [c for c, _ in S.STAR_TABLES[name]]
        added = materialize(new_rows(candidates.select(*cols), self.table(name), **prune))
        n = added.count()
        if n:
            self.append(added, name)
        return added, n

    def append_times(self, just_added: DataFrame | None = None) -> tuple[DataFrame, int]:
        """Calendar rows for stored facts whose start time ``times`` may lack.

        ``times`` records the number of ``songplay_id`` values it already covers.
        Ids only grow, so the facts from that id on are the ones appended since.
        Usually those are the facts that this load ``just_added``, which are then
        used as they are; after an interrupted load they are read from the table.
        """
        covered = int(self._property("times", _TIMES_COVER, 0))
        end = self.next_id()
        if end == covered:
            cols = ", ".join(f"`{c}` {t}" for c, t in S.STAR_TABLES["times"])
            return self.spark.createDataFrame([], cols), 0
        if just_added is not None and just_added.count() == end - covered:
            fresh = just_added
        else:
            fresh = self.table("songplays").where(F.col("songplay_id") >= covered)
        # Only stored times within the new facts' range can equal one of theirs.
        bounds = fresh.agg(F.min("start_time").cast("string"), F.max("start_time").cast("string")).first()
        added = self.append_new(star.build_times(fresh), "times", prune_col="start_time", bounds=tuple(bounds))
        self._set_property("times", _TIMES_COVER, end)
        return added

    def _property(self, table: str, key: str, default):
        shown = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        return {r.key: r.value for r in shown}.get(key, default)

    def _set_property(self, table: str, key: str, value) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ('{key}' = '{value}')")

    def next_id(self) -> int:
        """The id that the next new fact gets; all facts stored so far have lower ones."""
        return int(self._property("songplays", _NEXT_ID, 0))

    def facts_before(self, first_new: int) -> DataFrame:
        """The stored facts that are older than the id ``first_new``, an earlier ``next_id``."""
        return self.table("songplays").where(F.col("songplay_id") < first_new)

    def with_new_ids(self, facts: DataFrame, n: int) -> DataFrame:
        """``n`` materialised facts with ids that no fact ever had.  The ids are taken
        before they are used, so not even a deleted fact's id comes back."""
        start = self.next_id()
        self._set_property("songplays", _NEXT_ID, start + n)
        return with_surrogate_key(facts, "songplay_id", start, materialized=True)

    def _append_facts(self, candidates: DataFrame, dates: list) -> tuple[DataFrame, int]:
        candidates = self.without_wrong(candidates, dates)
        added = materialize(new_rows(candidates.select(*star.PAYLOAD), self.facts_on(dates)))
        n = added.count()
        if n:
            self.append(self.with_new_ids(added, n), "songplays")
        return added, n


def load_time_now() -> _dt.datetime:
    """The start time of a load, shared by all its error rows."""
    return _dt.datetime.now().replace(microsecond=0)
