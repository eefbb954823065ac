"""Physical plans: no Python evaluation, pruned scans, partial aggregation."""

import pytest

from marquee.plans import catalog_queries as Q
from marquee.plans import feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "run",
    [
        Q.run_column_summary, Q.run_yearly_genre_prevalence, Q.run_movie_duration_trends, Q.run_country_contribution,
        Q.run_duration_summary, Q.run_director_activity, Q.run_data_quality_summary, Q.run_audience_share,
        feed.run_title_history, feed.run_title_edit_sessions, feed.run_change_volume_hourly, feed.run_new_titles_from_feed,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_in_plans(spark, sf0001, run):
    plan = _plan(run(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(Q.run_country_contribution(spark, sf0001))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "country" in schema and "type" in schema
    assert "description" not in schema and "cast" not in schema


def test_hot_key_aggregations_are_partial(spark, sf0001):
    plan = _plan(feed.run_removed_titles(spark, sf0001))
    assert "partial_max" in plan
    plan = _plan(Q.run_country_contribution(spark, sf0001))
    assert "partial_count" in plan


def test_mode_table_is_broadcast(spark, sf0001):
    plan = _plan(Q.run_impute_duration(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_as_of_instant_reaches_the_scan(spark, sf0001):
    plan = _plan(feed.run_catalog_as_of(spark, sf0001))
    pushed = [line for line in plan.split("\n") if "PushedFilters: [" in line and "changed_at" in line]
    assert any("LessThanOrEqual(changed_at" in line for line in pushed)
