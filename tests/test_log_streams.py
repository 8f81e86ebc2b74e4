"""Streams keep what they promise, whatever the order and number of files that land."""

from __future__ import annotations

import os
from soundstage.jobs import star
from soundstage.plans.warehouse import Warehouse
from soundstage.session import read_table, scratch_path
from soundstage.streaming import star_stream


def test_many_small_song_files_are_one_batch(spark, folders):
    logs, songs, staging, checkpoint = (scratch_path(spark, name) for name in ("logs", "songs", "staging", "checkpoint"))
    os.makedirs(logs), os.makedirs(songs)
    for i in range(1100):
        with open(os.path.join(songs, f"{i}.json"), "w") as fh:
            fh.write(" ")
    warehouse = Warehouse.fresh(spark, "stream")
    star_stream.seed_catalog(warehouse, star.staged_songs(spark, folders["sf0.001"]))
    star_stream.start_warehouse(spark, logs, songs, warehouse, staging, checkpoint)
    assert [n for n in os.listdir(os.path.join(checkpoint, "commits")) if n.isdigit()] == ["0"]
