"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import re

import pytest

from soundstage.jobs import quality, reports, star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "fact_songplays": star.fact_songplays,
    "sessionize_by_gap": reports.sessionize_by_gap,
    "level_changes": reports.level_changes,
    "next_song_transitions": reports.next_song_transitions,
    "match_rate_by_day": quality.match_rate_by_day,
    "churned_users": reports.churned_users,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_pair_joins_or_python(spark, folders, name):
    plan = _plan(JOBS[name](spark, folders["sf0.001"]))
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


@pytest.mark.parametrize("name", ["sessionize_by_gap", "level_changes", "next_song_transitions"])
def test_windows_over_events_are_partitioned(spark, folders, name):
    plan = _plan(JOBS[name](spark, folders["sf0.001"]))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(spec.strip() for spec in windows)


def test_scan_reads_only_needed_columns(spark, folders):
    plan = _plan(reports.daily_active_users(spark, folders["sf0.001"]))
    schema = re.search(r"ReadSchema: struct<(.*?)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["level", "ts", "userId"]
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(userId)" in plan


def test_user_history_shuffles_events_once(spark, folders):
    plan = _plan(reports.user_dimension_history(spark, folders["sf0.001"]))
    keys = [re.sub(r"#\d+L?", "", k) for k in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)]
    assert sorted(keys) == ["userId", "userId, day"] and plan.count("FileScan parquet") == 1


def test_only_suspect_plays_are_matched_in_full(spark, folders):
    from soundstage.plans.corrections import doubtful_matches

    events, songs = (staged(spark, folders["sf0.001"]) for staged in (star.staged_events, star.staged_songs))
    assert "suspect-plays" in _plan(doubtful_matches(events, songs))


def test_bucketed_join_needs_no_shuffle(spark, folders):
    from soundstage.jobs import warehouse

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = warehouse.bucketed_time_join(spark, folders["sf0.001"])
        df.count()
        plan = _plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan
