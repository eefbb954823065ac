"""Change-feed streams: any batching and restarts give the batch result."""

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_bag
from marquee.plans import feed
from marquee.sources.tables import read_title_updates
from marquee.streaming import catalog_upserts, feed_monitors


def _split_feed(tables_dir: str, parts: int) -> list[str]:
    """Cut the feed into arrival-ordered files (test input built from the
    feed itself)."""
    table = pq.read_table(os.path.join(tables_dir, "title_updates.parquet")).sort_by("received_at")
    folder = tempfile.mkdtemp(prefix="feed-parts-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _one_file_a_batch_newest_first(paths: list[str]) -> str:
    """A folder whose files are read in the reverse of their arrival."""
    folder = tempfile.mkdtemp(prefix="feed-reversed-")
    for k, p in enumerate(reversed(paths)):
        target = os.path.join(folder, os.path.basename(p))
        pq.write_table(pq.read_table(p), target)
        os.utime(target, (1_700_000_000 + k, 1_700_000_000 + k))
    return folder


def _expected_current(spark, tables_dir):
    from pyspark.sql import functions as F

    decided = feed.deciding_changes(feed.valid_changes(read_title_updates(spark, tables_dir), dedupe=False))
    cols = [c for c in catalog_upserts.CATALOG_COLUMNS]
    return decided.where(F.col("op_norm") == "upsert").select(
        *cols, F.col("change_id").alias("last_change_id"), F.col("changed_at").alias("last_changed_at")
    )


def test_upsert_stream_survives_restart(spark, sf001):
    paths = _split_feed(sf001, 6)
    source = tempfile.mkdtemp(prefix="feed-source-")
    base = tempfile.mkdtemp(prefix="upsert-")
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    for p in paths[:2]:
        os.link(p, os.path.join(source, os.path.basename(p)))
        time.sleep(0.01)
    catalog_upserts.run_upsert_stream(spark, source, table, ckpt, max_files_per_trigger=1)
    assert catalog_upserts.compact(spark, table) >= 1
    for p in paths[2:]:
        os.link(p, os.path.join(source, os.path.basename(p)))
        time.sleep(0.01)
    catalog_upserts.run_upsert_stream(spark, source, table, ckpt, max_files_per_trigger=2)
    catalog_upserts.run_upsert_stream(spark, source, table, ckpt)
    got = catalog_upserts.current_catalog(spark, table)
    assert_same_bag(got.collect(), _expected_current(spark, sf001).collect())
    assert got.select("show_id").distinct().count() == got.count()


def test_upsert_stream_single_batch(spark, sf0001):
    base = tempfile.mkdtemp(prefix="upsert-one-")
    source = feed.stream_source(os.path.join(sf0001, "title_updates.parquet"))
    catalog_upserts.run_upsert_stream(spark, source, f"{base}/t", f"{base}/c")
    assert_same_bag(catalog_upserts.current_catalog(spark, f"{base}/t").collect(), _expected_current(spark, sf0001).collect())


def test_monitors_match_batch(spark, sf001):
    paths = _split_feed(sf001, 4)
    source = os.path.dirname(paths[0])
    out = tempfile.mkdtemp(prefix="monitors-")
    feed_monitors.run_monitors(spark, source, out, max_files_per_trigger=1)
    updates = read_title_updates(spark, sf001)
    assert_same_bag(feed_monitors.late_changes_table(spark, out).collect(), feed.late_changes(updates).collect())
    assert_same_bag(feed_monitors.hourly_volume_table(spark, out).collect(), feed.change_volume_hourly(updates).collect())


def test_title_activity_stream_in_small_batches(spark, sf001):
    from marquee.sources.tables import read_titles

    paths = _split_feed(sf001, 5)
    out = tempfile.mkdtemp(prefix="activity-")
    feed_monitors.run_title_activity_stream(spark, os.path.dirname(paths[0]), out, max_files_per_trigger=1)
    got = feed.new_titles(feed_monitors.title_activity_table(spark, out), read_titles(spark, sf001))
    assert_same_bag(got.collect(), feed.new_titles_from_feed(read_titles(spark, sf001), read_title_updates(spark, sf001)).collect())


def test_no_stream_loses_rows_of_files_out_of_order(spark, sf001):
    from marquee.sources.tables import read_titles

    source = _one_file_a_batch_newest_first(_split_feed(sf001, 4))
    out = tempfile.mkdtemp(prefix="reversed-")
    updates = read_title_updates(spark, sf001)
    feed_monitors.run_monitors(spark, source, out, max_files_per_trigger=1)
    feed_monitors.run_title_activity_stream(spark, source, out, max_files_per_trigger=1)
    catalog_upserts.run_upsert_stream(spark, source, f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    assert_same_bag(feed_monitors.late_changes_table(spark, out).collect(), feed.late_changes(updates).collect())
    assert_same_bag(feed_monitors.hourly_volume_table(spark, out).collect(), feed.change_volume_hourly(updates).collect())
    assert_same_bag(catalog_upserts.current_catalog(spark, f"{out}/t").collect(), _expected_current(spark, sf001).collect())
    got = feed.new_titles(feed_monitors.title_activity_table(spark, out), read_titles(spark, sf001))
    assert_same_bag(got.collect(), feed.new_titles_from_feed(read_titles(spark, sf001), updates).collect())


def test_sessions_from_files_in_any_order_and_a_restart(spark, sf0001):
    """Late changes join sessions that earlier batches kept apart."""
    expected = feed.title_edit_sessions(read_title_updates(spark, sf0001)).collect()
    paths = _split_feed(sf0001, 6)
    source, out = tempfile.mkdtemp(prefix="feed-source-"), tempfile.mkdtemp(prefix="sessions-")
    for some in (paths[3:], paths[:3]):  # the newest half first
        for p in some:
            os.link(p, os.path.join(source, os.path.basename(p)))
        feed_monitors.run_change_log_stream(spark, source, out, max_files_per_trigger=2)
    assert_same_bag(feed_monitors.edit_sessions_table(spark, out).collect(), expected)
    feed_monitors.run_change_log_stream(spark, source, out)  # nothing new
    assert_same_bag(feed_monitors.edit_sessions_table(spark, out).collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_figures_with_corrections_after_a_restart(spark, data_root, folder):
    from pyspark.sql import functions as F

    tables = os.path.join(data_root, folder)
    valid = feed.valid_changes(read_title_updates(spark, tables))
    late = F.expr("unix_micros(received_at) - unix_micros(changed_at) > 24 * 3600000000L")
    expected = valid.groupBy(F.expr("timestamp_micros(unix_micros(changed_at) div 3600000000 * 3600000000)")).agg(
        F.count_if(~late), F.count_distinct(F.when(~late, F.col("show_id"))), F.count("*"), F.count_distinct("show_id")
    )
    source, out = tempfile.mkdtemp(prefix="feed-source-"), tempfile.mkdtemp(prefix="figures-")
    paths, published = _split_feed(tables, 6), None
    for some in (paths[:3], paths[3:], []):
        for p in some:
            os.link(p, os.path.join(source, os.path.basename(p)))
        feed_monitors.run_hourly_figures_stream(spark, source, out, max_files_per_trigger=1)
        published = published or feed_monitors.hourly_figures_table(spark, out, closed_only=True).collect()
    got = feed_monitors.hourly_figures_table(spark, out).collect()
    assert_same_bag(got, expected.collect())
    # What was published halfway is corrected, but its first figures stay.
    final = {r["window_start"]: (r["first_changes"], r["first_titles"]) for r in got}
    on_time = [r for r in published if r["first_changes"]]
    assert 0 < len(on_time) < len(final)
    assert all(final[r["window_start"]] == (r["first_changes"], r["first_titles"]) for r in on_time)
