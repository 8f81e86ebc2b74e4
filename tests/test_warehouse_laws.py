"""Laws of incremental loading, checked on the small and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from soundstage.jobs import star, warehouse
from soundstage.plans.warehouse import Warehouse

from .compare import rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overlapping_batches_equal_one_full_load_with_dense_ids(spark, folders, scale):
    folder = folders[scale]
    wh = Warehouse.fresh(spark, "laws")
    songs = star.staged_songs(spark, folder)
    first, second = warehouse._incremental_batches(spark, folder)
    wh.load(first, songs)
    n1 = wh.table("songplays").count()
    ids1 = rows(wh.table("songplays").collect())
    wh.load(second, songs)
    stored = wh.table("songplays")
    payload = rows(stored.drop("songplay_id").collect())
    assert payload == rows(star.fact_songplays(spark, folder).collect())
    ids = sorted(r.songplay_id for r in stored.select("songplay_id").collect())
    assert ids == list(range(len(ids)))
    assert sorted(k[0] for k in ids1) == list(range(n1))
    assert not (ids1 - rows(stored.collect()))  # no stored id changed


def test_rerun_after_stop_completes_the_load(spark, folders):
    out = {r.table_name: r for r in warehouse.resume_interrupted_load(spark, folders["odd"]).collect()}
    full = {r.table_name: r.row_count for r in warehouse.warehouse_load_counts(spark, folders["odd"]).collect()}
    assert all(r.ids_kept for r in out.values())
    assert {t: r.row_count for t, r in out.items()} == {t: full[t] for t in out}


def test_second_identical_load_adds_nothing(spark, folders):
    out = warehouse.idempotent_reload(spark, folders["odd"]).collect()
    assert {r.rows_added for r in out} == {0}


def test_late_catalog_reload_adds_only_matched_facts(spark, folders):
    added = warehouse.late_catalog_reload(spark, folders["sf0.01"])
    # Every added fact matched a delivered song (a delivered song may lack its id).
    assert added.where(F.col("song_id").isNull() & F.col("artist_id").isNull()).count() == 0
    first = rows(star.fact_songplays(spark, folders["sf0.01"]).collect())
    assert not (rows(added.collect()) & first)


def test_load_warehouse_reports_both_loads(spark, folders):
    out = warehouse.load_warehouse(spark, folders["sf0.001"]).collect()
    assert {(r.load_no, r.table_name) for r in out} == {
        (n, t) for n in (1, 2) for t in ("songs", "songplays", "users", "artists", "times")
    }
    by = {(r.load_no, r.table_name): r for r in out}
    for t in ("songs", "songplays", "users", "artists", "times"):
        assert by[(2, t)].row_count == by[(1, t)].row_count + by[(2, t)].rows_added


def test_list_tables_leaves_out_staging(spark, folders):
    names = sorted(r.table_name for r in warehouse.list_warehouse_tables(spark, folders["sf0.001"]).collect())
    assert names == ["artists", "songplays", "songs", "times", "users"]


def test_reset_leaves_five_empty_tables(spark, folders):
    out = {r.table_name: r.row_count for r in warehouse.warehouse_reset(spark, folders["sf0.001"]).collect()}
    assert out == {t: 0 for t in ("artists", "songplays", "songs", "times", "users")}
