"""Files are read in splits, and folders load strictly unless told otherwise."""

from __future__ import annotations

import pytest

from soundstage.jobs.ingest import RejectedRecords, load_folders
from soundstage.plans.warehouse import Warehouse
from soundstage.sources.ingest import read_text_files


def test_lines_keep_their_numbers_over_several_splits(spark, tmp_path):
    lines = {"long.json": [f'{{"n":{i}}}' + " " * (i % 40) for i in range(3000)], "a b/short.json": ["x", "", "y\r", ""]}
    for name, content in lines.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(content) + "\n", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        blocks = spark.read.text(str(tmp_path / "long.json")).select("_metadata.file_block_start").distinct().count()
        got = {(r.file_path, r.line_no, r.line) for r in read_text_files(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert blocks > 5
    assert got == {(name, i, line) for name, content in lines.items() for i, line in enumerate(content, 1)}


def test_a_strict_load_changes_nothing_when_records_are_bad(spark, tmp_path):
    # Records made up for this test; the second log line and the second song are deliberately broken.
    logs, songs = tmp_path / "logs" / "2018", tmp_path / "songs" / "A"
    logs.mkdir(parents=True), songs.mkdir(parents=True)
    (logs / "day.json").write_text('{"ts":1000,"userId":"7","level":"free","song":"S","length":2.5,"sessionId":1}\n{"ts":2000}]\n\n')
    (songs / "good.json").write_text('{"song_id":"SO1","title":"S","artist_id":"AR1","duration":2.5,"year":0}')
    (songs / "bad.json").write_text('{"song_id":')
    warehouse = Warehouse.fresh(spark, "strict")
    folders = str(tmp_path / "logs"), str(tmp_path / "songs")
    with pytest.raises(RejectedRecords) as refused:
        load_folders(spark, *folders, warehouse)
    assert refused.value.count == 2 and warehouse.table("load_errors").count() == 2
    assert set(warehouse.row_counts().values()) == {0}
    result = load_folders(spark, *folders, warehouse, on_error="skip")
    assert result.rejected == 2 and set(result.rows_added.values()) == {1}
    assert warehouse.table("songplays").first().song_id == "SO1"
