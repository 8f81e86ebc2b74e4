"""Results do not depend on the session time zone."""

from __future__ import annotations

from soundstage.jobs import quality, reports, star

from .compare import rows


def test_time_parts_and_lateness_ignore_session_zone(spark, folders):
    jobs = (star.dim_times, quality.late_arrival_report, reports.daily_active_users)
    before = {j.__name__: rows(j(spark, folders["sf0.001"]).collect()) for j in jobs}
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        after = {j.__name__: rows(j(spark, folders["sf0.001"]).collect()) for j in jobs}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
