"""Catalog reports against reference SQL run by DuckDB on the same tables."""

import pytest

from conftest import assert_same_bag, duck
from marquee.plans import catalog_queries as Q
from marquee.plans import  exports, genres, people

# The per-genre medians are sketches; at these sizes every group fits the
# sketch's exact buffer, so they equal the exact lower median.
APPROX_EXACT_AT_SMALL_SIZE = [
    (Q.run_movie_duration_trends, genres.MOVIE_DURATION_TRENDS_SQL),
    (Q.run_tv_duration_trends, genres.TV_DURATION_TRENDS_SQL),
]


def test_warehouse_curated_table_matches_sql(spark, sf001):
    got = exports.run_catalog_warehouse_load(spark, sf001)
    assert_same_bag(got.collect(), duck(sf001).sql(exports.CATALOG_WAREHOUSE_LOAD_SQL).fetchall())
