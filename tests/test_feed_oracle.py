"""Change-feed queries against reference SQL run by DuckDB."""

import pytest

from conftest import assert_same_bag, duck
from marquee.plans import feed

CASES = [
    (feed.run_change_feed_validation, feed.CHANGE_FEED_VALIDATION_SQL),
    (feed.run_catalog_change_merge, feed.CATALOG_CHANGE_MERGE_SQL),
    (feed.run_catalog_as_of, feed.CATALOG_AS_OF_SQL),
    (feed.run_late_changes, feed.LATE_CHANGES_SQL),
    (feed.run_change_volume_hourly, feed.CHANGE_VOLUME_HOURLY_SQL),
    (feed.run_most_edited_titles, feed.MOST_EDITED_TITLES_SQL),
    (feed.run_new_titles_from_feed, feed.NEW_TITLES_FROM_FEED_SQL),
    (feed.run_removed_titles, feed.REMOVED_TITLES_SQL),
    (feed.run_title_history, feed.TITLE_HISTORY_SQL),
    (feed.run_title_edit_sessions, feed.TITLE_EDIT_SESSIONS_SQL),
    (feed.run_title_changes_upsert_stream, feed.TITLE_CHANGES_UPSERT_STREAM_SQL),
    (feed.run_current_catalog_genre_prevalence, feed.CURRENT_CATALOG_GENRE_PREVALENCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, data_root, folder, run, sql):
    tables = f"{data_root}/{folder}"
    assert_same_bag(run(spark, tables).collect(), duck(tables).sql(sql).fetchall())


def test_merge_rerun_gives_same_table(spark, sf001):
    first = feed.run_catalog_change_merge(spark, sf001).collect()
    second = feed.run_catalog_change_merge(spark, sf001).collect()
    assert_same_bag(first, second)


STREAM_CASES = [
    (feed.run_late_changes_stream, feed.LATE_CHANGES_SQL),
    (feed.run_change_volume_hourly_stream, feed.CHANGE_VOLUME_HOURLY_SQL),
    (feed.run_new_titles_from_feed_stream, feed.NEW_TITLES_FROM_FEED_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", STREAM_CASES, ids=lambda x: getattr(x, "__name__", "sql"))
def test_streams_match_reference_sql(spark, data_root, folder, run, sql):
    tables = f"{data_root}/{folder}"
    first = run(spark, tables).collect()
    assert_same_bag(first, duck(tables).sql(sql).fetchall())
    assert_same_bag(run(spark, tables).collect(), first)
