"""Each job with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from soundstage.jobs import quality, reports, sources, star, warehouse

from .compare import diff, duckdb_rows, rows

CASES = {
    "typed_coercion": (star.typed_coercion, star.TYPED_COERCION_SQL),
    "rounded_lookup": (star.rounded_lookup, star.ROUNDED_LOOKUP_SQL),
    "fact_songplays": (star.fact_songplays, star.FACT_SONGPLAYS_SQL),
    "dim_users": (star.dim_users, star.DIM_USERS_SQL),
    "dim_songs": (star.dim_songs, star.DIM_SONGS_SQL),
    "dim_artists": (star.dim_artists, star.DIM_ARTISTS_SQL),
    "dim_times": (star.dim_times, star.DIM_TIMES_SQL),
    "daily_active_users": (reports.daily_active_users, reports.DAILY_ACTIVE_USERS_SQL),
    "paid_share_by_day": (reports.paid_share_by_day, reports.PAID_SHARE_BY_DAY_SQL),
    "page_counts_by_day": (reports.page_counts_by_day, reports.PAGE_COUNTS_BY_DAY_SQL),
    "session_summary": (reports.session_summary, reports.SESSION_SUMMARY_SQL),
    "sessionize_by_gap": (reports.sessionize_by_gap, reports.SESSIONIZE_BY_GAP_SQL),
    "level_changes": (reports.level_changes, reports.LEVEL_CHANGES_SQL),
    "churned_users": (reports.churned_users, reports.CHURNED_USERS_SQL),
    "next_song_transitions": (reports.next_song_transitions, reports.NEXT_SONG_TRANSITIONS_SQL),
    "listening_streaks": (reports.listening_streaks, reports.LISTENING_STREAKS_SQL),
    "weekly_retention_cohorts": (reports.weekly_retention_cohorts, reports.WEEKLY_RETENTION_COHORTS_SQL),
    "user_listening_totals": (reports.user_listening_totals, reports.USER_LISTENING_TOTALS_SQL),
    "top_songs": (reports.top_songs, reports.TOP_SONGS_SQL),
    "user_dimension_history": (reports.user_dimension_history, reports.USER_DIMENSION_HISTORY_SQL),
    "top_artists": (reports.top_artists, reports.TOP_ARTISTS_SQL),
    "plays_by_region": (reports.plays_by_region, reports.PLAYS_BY_REGION_SQL),
    "session_song_counts": (reports.session_song_counts, reports.SESSION_SONG_COUNTS_SQL),
    "plays_by_hour": (reports.plays_by_hour, reports.PLAYS_BY_HOUR_SQL),
    "match_rate_by_day": (quality.match_rate_by_day, quality.MATCH_RATE_BY_DAY_SQL),
    "unmatched_titles": (quality.unmatched_titles, quality.UNMATCHED_TITLES_SQL),
    "ambiguous_matches": (quality.ambiguous_matches, quality.AMBIGUOUS_MATCHES_SQL),
    "duplicate_event_report": (quality.duplicate_event_report, quality.DUPLICATE_EVENT_REPORT_SQL),
    "late_arrival_report": (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "source_inventory": (sources.source_inventory, sources.SOURCE_INVENTORY_SQL),
    "source_preview": (sources.source_preview, sources.SOURCE_PREVIEW_SQL),
    "log_folder_sizes": (sources.log_folder_sizes, sources.LOG_FOLDER_SIZES_SQL),
    "warehouse_load_counts": (warehouse.warehouse_load_counts, warehouse.WAREHOUSE_LOAD_COUNTS_SQL),
    "idempotent_reload": (warehouse.idempotent_reload, warehouse.IDEMPOTENT_RELOAD_SQL),
    "primary_key_audit": (warehouse.primary_key_audit, warehouse.PRIMARY_KEY_AUDIT_SQL),
    "foreign_key_audit": (warehouse.foreign_key_audit, warehouse.FOREIGN_KEY_AUDIT_SQL),
    "bucketed_time_join": (warehouse.bucketed_time_join, warehouse.BUCKETED_TIME_JOIN_SQL),
    "broadcast_dimension_join": (warehouse.broadcast_dimension_join, warehouse.BROADCAST_DIMENSION_JOIN_SQL),
    "incremental_new_rows": (warehouse.incremental_new_rows, warehouse.INCREMENTAL_NEW_ROWS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folders, name, scale):
    job, sql = CASES[name]
    got = rows(job(spark, folders[scale]).collect())
    want = duckdb_rows(folders[scale], sql)
    assert got == want, diff(got, want)
