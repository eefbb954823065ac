"""Generic operators on small tables built in the tests, odd rows included."""

import pytest
from pyspark.sql import functions as F

from marquee.operators.multivalue import explode_weighted, unordered_pairs, weighted_count
from marquee.operators.profile import column_profile, duplicate_counts, null_profile, numeric_summary
from marquee.operators.relational import (
    broadcast_if_small,
    cast_columns,
    count_by,
    entities_by,
    group_median,
    group_mode,
    impute_group_mode,
    one_per_key,
    rows_at_group_max,
    top_n_per_group,
)
from marquee.functions.text import first_int, name_tokens, number_with_unit, split_after_comma, split_around_comma
from marquee.plans.exports import sql_aggregate


@pytest.fixture(scope="module")
def small(spark):
    rows = [("a", "x", 1), ("a", "y", 1), ("a", "x", 3), ("b", None, 2), ("b", None, None), (None, "z", 5), ("a", "x", 3)]
    return spark.createDataFrame(rows, "k string, v string, n int")


def test_group_mode_ties_and_all_null(small):
    got = {r.k: (r.mode_v, r.mode_count) for r in group_mode(small, "k", "v").collect()}
    assert got == {"a": ("x", 3), "b": (None, 0), None: ("z", 1)}


def test_impute_keeps_values(small):
    filled = impute_group_mode(small, "k", "v").collect()
    assert len(filled) == small.count()
    assert sorted((r.k or "", r.v or "") for r in filled) == sorted(
        [("a", "x"), ("a", "y"), ("a", "x"), ("b", ""), ("b", ""), ("", "z"), ("a", "x")]
    )


def test_rows_at_group_max_keeps_ties(small):
    got = sorted((r.k, r.n) for r in rows_at_group_max(small.where("k IS NOT NULL"), "k", "n").collect())
    assert got == [("a", 3), ("a", 3), ("b", 2)]


def test_one_per_key(small):
    got = {r.k: (r.n, r.v) for r in one_per_key(small, "k", ["n"]).collect()}
    assert got == {"a": (1, "x"), "b": (None, None), None: (5, "z")}


def test_group_median_exact_and_sketch(small):
    exact = {r.k: r.m for r in group_median(small, "k", "n", "m", exact=True).collect()}
    approx = {r.k: r.m for r in group_median(small, "k", "n", "m").collect()}
    assert exact == approx == {"a": 1, "b": 2, None: 5}


def test_entities_by(small):
    with_null = {r.k: r.e for r in entities_by(small, "k", "v", "e", null_is_value=True).collect()}
    without = {r.k: r.e for r in entities_by(small, "k", "v", "e").collect()}
    assert with_null == {"a": 2, "b": 1, None: 1} and without == {"a": 2, "b": 0, None: 1}


def test_top_n_per_group(small):
    got = top_n_per_group(count_by(small, ["k", "v"]), "k", [F.col("count").desc(), F.col("v").asc_nulls_last()], 1)
    assert {(r.k, r.v) for r in got.collect()} == {("a", "x"), ("b", None), (None, "z")}


def test_profiles(spark, small):
    nulls = {r.column: (r.null_count, r.null_pct) for r in null_profile(small).collect()}
    assert nulls == {"k": (1, 14.29), "v": (2, 28.57), "n": (1, 14.29)}
    d = duplicate_counts(small, "k").first()
    assert (d.total_rows, d.duplicate_rows, d.duplicate_keys) == (7, 1, 4)
    prof = {r.column: r for r in column_profile(small).collect()}
    assert prof["v"].distinct_count == 4 and prof["v"].top_value == "x" and prof["n"].dtype == "int"
    empty = spark.createDataFrame([], small.schema)
    assert all(r.null_pct == 0.0 for r in null_profile(empty).collect())


def test_numeric_summary_single_value(spark):
    one = spark.createDataFrame([(7,), (None,)], "x int")
    r = numeric_summary(one, "x", "x").first()
    assert r["count"] == 1 and r.sd is None and r.q1 == r.median == r.q3 == 7.0 and r.iqr == 0.0
    exact = numeric_summary(one, "x", "x", exact=True).first()
    assert exact.median == 7.0


def test_weighted_explode_and_pairs(spark):
    df = spark.createDataFrame([("a, b,a",), ("c",), (None,)], "g string")
    w = explode_weighted(df.where("g IS NOT NULL"), split_around_comma("g"), "genre")
    totals = {r.genre: r.weight_sum for r in weighted_count(w, "genre").collect()}
    assert totals == {"a": 0.667, "b": 0.333, "c": 1.0}
    pairs = df.select(F.explode(unordered_pairs(split_around_comma("g"))).alias("p")).select("p.*").collect()
    assert sorted(map(tuple, pairs)) == [("a", "b")]


def test_text_functions(spark):
    df = spark.createDataFrame(
        [("90 min", "India ,Canada,", " Ann , Bo,Ann,, "), ("2 seasons", None, "\tZed"), ("1.5 h", "x", None), ("99999999999 min", "y", "")],
        "d string, c string, p string",
    )
    rows = df.select(
        first_int("d").alias("f"), number_with_unit("d").alias("u"), split_after_comma("c").alias("s"), name_tokens("p").alias("n")
    ).collect()
    assert [r.f for r in rows] == [90, 2, 1, None]
    assert [r.u for r in rows] == [90, None, None, None]
    assert rows[0].s == ["India ", "Canada", ""] and rows[0].n == ["Ann", "Bo"] and rows[1].n == ["Zed"] and rows[3].n == []


def test_cast_columns_and_sql(spark, small):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("k", T.StringType())])
    assert cast_columns(small, schema).schema == schema
    got = sql_aggregate(spark, "SELECT k, count(*) AS c FROM t GROUP BY k", t=small)
    assert {r.k: r.c for r in got.collect()} == {"a": 4, "b": 2, None: 1}


def test_broadcast_only_when_small(small):
    plan = small.join(broadcast_if_small(small.select("k").distinct()), "k")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    plan = small.join(broadcast_if_small(small.select("k").distinct(), limit=1), "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()
