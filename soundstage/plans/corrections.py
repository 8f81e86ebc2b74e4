"""Corrections of what a warehouse already holds: late songs, erased users, double matches.

Appends alone leave an unmatched fact beside the matched one that a late song
brings, and cannot delete.  The steps here replace the fact table's affected dates
(see ``storage``).  Each date changes in one step and what is left to do is worked out
from the stored rows, so a correction that stops part-way is completed by running
it again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.lookup import rounded_lookup, with_match, without_match
from ..session import materialize, stored
from . import star, storage
from .warehouse import ERASED_USERS, WRONG_FACTS, Warehouse

_BY = {"exact": ("song", "title"), "rounded": ("length", "duration")}


def _same(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Rows equal in ``cols``, NULL equal to NULL."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in cols])


def change_facts(warehouse: Warehouse, added: DataFrame, removed: DataFrame) -> None:
    """Take the facts ``removed`` out of the stored ones and put ``added`` in, with new
    ids.  Both are materialised, and only the dates they touch are written."""
    dates = storage.dates_of(added.unionByName(removed), F.to_date("start_time"))
    if not dates:
        return
    there = warehouse.facts_on(dates)
    kept = there.join(removed, _same(there, removed, star.PAYLOAD), "left_anti")
    warehouse.replace_facts(kept.unionByName(warehouse.with_new_ids(added, added.count())), dates)
    warehouse.append_times()


def rematch(warehouse: Warehouse, events: DataFrame, catalog: DataFrame, late: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match stored facts anew after ``late`` songs arrived; returns the facts
    (added, removed).

    ``events`` are the staged events behind the stored facts and ``catalog`` the
    songs known before.  Afterwards the facts are those of ``events`` with all
    songs.  An unmatched fact goes when its event has a match now, unless another
    event without a match gives the same row.  Only events that a late song matches
    are looked at, and only their dates are written.  Kept facts keep their ids.
    """
    plays = star.played(warehouse.without_erased(events, "userId"))
    songs = catalog.select(*late.columns).unionByName(late)
    hits = materialize(with_match(plays, late, **_BY))
    dates = storage.dates_of(hits, F.to_date("start_time"))
    found, bare = warehouse.without_wrong(star.facts_of(hits, songs), dates), star.unmatched_facts(hits)
    # An event without any match may give the same unmatched row, which then stays.
    own = [c for c in star.PAYLOAD if c not in ("song_id", "artist_id")]
    alike = plays.join(bare, _same(plays, bare, own), "left_semi")
    needed = star.unmatched_facts(without_match(alike, songs, **_BY)).unionByName(found)
    there = warehouse.facts_on(dates).select(*star.PAYLOAD)
    removed = materialize(bare.intersect(there).subtract(needed))
    added = materialize(found.subtract(there))
    change_facts(warehouse, added, removed)
    return added, removed


def replace_days(warehouse: Warehouse, events: DataFrame, songs: DataFrame, days: list) -> tuple[DataFrame, DataFrame]:
    """Replace all stored facts of ``days`` by those of a corrected delivery; returns
    the facts (added, removed).

    The delivery's ``events`` from other days are added too, and its new users and
    times.  Facts that are stored already keep their ids, as do all on other days.
    """
    events = warehouse.without_erased(events, "userId")
    facts = materialize(star.build_songplays(events, songs))
    dates = storage.dates_of(facts, F.to_date("start_time"))
    facts = warehouse.without_wrong(facts, dates)
    there = warehouse.facts_on(dates).select(*star.PAYLOAD)
    added = materialize(facts.subtract(there))
    removed = materialize(warehouse.facts_on(days).select(*star.PAYLOAD).subtract(facts))
    change_facts(warehouse, added, removed)
    warehouse.append_new(star.build_users(events), "users")
    return added, removed


def erase_users(warehouse: Warehouse, users: DataFrame) -> dict[str, int]:
    """Delete all facts and user rows of ``users`` (a column ``user_id``) and keep
    them out of later loads; returns the rows deleted from each table.

    The users first go on the warehouse's exclusion list, which every load reads, so
    none comes back even if the deletion stops part-way.  Anonymous facts stay.
    """
    table = warehouse.qualified(ERASED_USERS)
    warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (user_id int) USING parquet")
    users = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    users = materialize(users.subtract(warehouse.table(ERASED_USERS)))
    users.write.insertInto(table)
    erased = warehouse.table(ERASED_USERS).distinct()

    facts = warehouse.table("songplays").join(erased, "user_id", "left_semi")
    per_date = facts.groupBy(F.to_date("start_time").alias("day")).count().collect()
    if per_date:
        dates = [r.day for r in per_date]
        warehouse.replace_facts(warehouse.without_erased(warehouse.facts_on(dates), "user_id"), dates)
    gone = warehouse.table("users").join(erased, "user_id", "left_semi").count()
    if gone:
        storage.replace_table(
            warehouse.qualified("users"), warehouse.without_erased(warehouse.table("users"), "user_id")
        )
    return {"songplays": sum(r["count"] for r in per_date), "users": gone}


def doubtful_matches(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Facts that only matches with another artist's song give, though the event's own
    artist has a matching song too.

    An event whose artist has none, or that names no artist, keeps all its matches.
    """
    key = ["song", "length", "artist"]
    catalog = songs.select("title", "duration", "song_id", "artist_id", "artist_name").distinct()
    plays = star.played(events, "artist").where("song IS NOT NULL AND length IS NOT NULL")
    own = F.coalesce(F.col("artist_name") == F.col("artist"), F.lit(False))
    found = rounded_lookup(plays.select(*key).distinct(), catalog, **_BY, right_cols=("artist_name",))
    # Few songs match their own artist and another one; only events alike to their plays are matched in full.
    mixed = found.groupBy(*key).agg(F.max(own).alias("sure"), F.min(own).alias("only")).where("sure AND NOT only")
    mixed = stored(mixed.select(*key, "sure"), "mixed-matches")
    said = [c for c in star.PAYLOAD if c not in ("song_id", "artist_id")]
    suspects = stored(plays.join(mixed, key, "left_semi").select(*said).distinct(), "suspect-plays")
    plays = plays.join(suspects, _same(plays, suspects, said), "left_semi")
    matches = rounded_lookup(plays, catalog, **_BY, right_cols=("song_id", "artist_id", "artist_name")).join(mixed, key, "left")
    wrong = F.coalesce(F.col("sure") & ~own, F.lit(False))
    # Another event may give the same fact rightly; then it isn't wrong.
    facts = matches.groupBy(*star.PAYLOAD).agg(F.min(wrong).alias("wrong")).where("wrong")
    return facts.select(*star.PAYLOAD)


def resolve_double_matches(warehouse: Warehouse, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Delete the stored facts that are ``doubtful_matches`` of the staged ``events`` and
    ``songs`` behind them; returns these facts.

    They first go on the warehouse's list of wrong facts, which every load reads, so
    loading the same events again doesn't bring them back.  Other facts keep their ids.
    """
    table = warehouse.qualified(WRONG_FACTS)
    doubtful = materialize(doubtful_matches(warehouse.without_erased(events, "userId"), songs))
    dates = storage.dates_of(doubtful, F.to_date("start_time"))
    removed = materialize(warehouse.facts_on(dates).select(*star.PAYLOAD).intersect(doubtful))
    types = ", ".join(f"`{c}` {t}" for c, t in removed.dtypes)
    warehouse.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({types}) USING parquet")
    materialize(warehouse.without_wrong(removed, dates)).write.insertInto(table)
    change_facts(warehouse, removed.limit(0), removed)
    return removed


def merge_songs(stored: DataFrame, delivered: DataFrame, order: list[str]) -> DataFrame:
    """The catalog after a delivery.  A delivered song replaces every stored version of
    its ``song_id`` as a whole, NULLs included; of several deliveries of one song the
    greatest in ``order`` counts.  Other songs keep their distinct versions.

    ``stored`` has the catalog's columns and ``source``; deliveries without an id are left out.
    """
    types = dict(stored.dtypes)
    cols = [c for c in stored.columns if c != "source"]
    version = F.struct(*[F.col(c).cast(types[c]).alias(c) for c in cols])
    latest = delivered.where(F.col("song_id").isNotNull()).groupBy("song_id").agg(
        F.max_by(version, F.struct(*order)).alias("v")
    )
    latest = materialize(latest.select("v.*", F.lit("delivered").alias("source")))
    return stored.join(latest.select("song_id"), "song_id", "left_anti").select(*stored.columns).distinct().unionByName(latest)
