"""File listing and ordered previews on a small made-up folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from soundstage.operators.ordering import nth, preview
from soundstage.sources.inventory import file_inventory, inventory_totals


def test_inventory_lists_nested_non_empty_files(spark):
    root = tempfile.mkdtemp(prefix="inventory-")
    files = {"log_data/2018/11/a.json": "x" * 10, "log_data/2018/11/b.json": "", "song_data/A/B/C/t.json": "y" * 7}
    for rel, body in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, rel)), exist_ok=True)
        with open(os.path.join(root, rel), "w") as fh:
            fh.write(body)
    inv = file_inventory(spark, root)
    assert sorted((r.key, r.size) for r in inv.collect()) == [
        ("log_data/2018/11/a.json", 10), ("song_data/A/B/C/t.json", 7)
    ]
    totals = inventory_totals(inv).first()
    assert (totals.file_count, totals.total_bytes) == (2, 17)


def test_preview_and_nth(spark):
    df = spark.range(0, 1000, numPartitions=5).select((F.col("id") * 7 % 1000).alias("v"))
    assert [r.v for r in preview(df, ["v"], 3).collect()] == [0, 1, 2]
    assert [r.v for r in nth(df, [F.desc("v")], 1).collect()] == [998]
    assert nth(df, ["v"], 5000).count() == 0
