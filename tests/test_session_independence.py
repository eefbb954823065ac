"""Results do not depend on ANSI mode or the session time zone."""

import pytest

from conftest import assert_same_bag, duck
from marquee.plans import catalog_queries as Q
from marquee.plans import feed, genres, ratings

CASES = [
    (Q.run_yearly_genre_prevalence, genres.YEARLY_GENRE_PREVALENCE_SQL),
    (Q.run_parse_added_dates, ratings.PARSE_ADDED_DATES_SQL),
    (feed.run_change_volume_hourly, feed.CHANGE_VOLUME_HOURLY_SQL),
    (feed.run_title_edit_sessions, feed.TITLE_EDIT_SESSIONS_SQL),
    (feed.run_late_changes, feed.LATE_CHANGES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_legacy_mode_and_other_time_zone(spark, odd, run, sql):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = run(spark, odd).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert_same_bag(got, duck(odd).sql(sql).fetchall())
