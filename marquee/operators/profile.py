"""Column and data-quality profiling in a constant number of passes.

A profile of every column is one aggregation over an unpivoted
``(column, value)`` stream rather than a loop of per-column actions: partial
aggregation collapses low-cardinality columns map-side, and the exact
distinct counts cost one shuffle of the distinct ``(column, value)`` pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import pct_of


def value_frequencies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, value, n)``: how many rows hold each value of each column.

    Values are compared as their string form; NULL is a value of its own.
    """
    columns = list(columns or df.columns)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    stacked = df.select(pairs.alias("kv")).select("kv.column", "kv.value")
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: dtype, NULL count and percentage, distinct count (NULL
    counted as a value) and the commonest non-NULL value with its count.

    Ties for the commonest value go to the smallest text by code point.  A
    column with no non-NULL value has a NULL top value and a count of 0.  An
    empty input still yields one row per column.
    """
    spark = df.sparkSession
    columns = list(columns or df.columns)
    freq = value_frequencies(df, columns)
    per_col = freq.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.min(
            F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v")))
        ).alias("top"),
    )
    catalog = spark.createDataFrame(
        [(c, df.schema[c].dataType.simpleString(), i) for i, c in enumerate(columns)],
        "column string, dtype string, position int",
    )
    # per_col has one row per profiled column, a bound set by the schema.
    rows = F.coalesce(F.col("rows"), F.lit(0))
    null_count = F.coalesce(F.col("null_count"), F.lit(0)).cast("long")
    return (
        catalog.join(F.broadcast(per_col), "column", "left")
        .select(
            "column",
            "dtype",
            null_count.alias("null_count"),
            pct_of(null_count, F.greatest(rows, F.lit(1))).alias("null_pct"),
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
            F.col("top.v").alias("top_value"),
            F.coalesce(-F.col("top.neg"), F.lit(0)).cast("long").alias("top_count"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def moments(x: Column) -> list[Column]:
    """Aggregates of the non-NULL values of ``x``: count, mean, sample
    standard deviation (NULL for one value), minimum and maximum."""
    return [
        F.count(x).cast("long").alias("count"),
        F.avg(x).cast("double").alias("mean"),
        F.stddev_samp(x).cast("double").alias("sd"),
        F.min(x).cast("double").alias("min"),
        F.max(x).cast("double").alias("max"),
    ]


def quantiles(col: str, probs: Sequence[float], accuracy: int = 10_000, exact: bool = False) -> Column:
    """Array of quantiles of ``x``, always observed values.

    Approximate: Spark's quantile sketch at ``1/accuracy`` rank error, whose
    buffer is bounded.  Exact: the smallest value with at least p*n values at
    or below it, from a value->count map bounded by the distinct values.
    """
    if exact:
        return F.array(*[F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)") for p in probs])
    return F.percentile_approx(F.col(col), list(probs), accuracy)


def iqr_fences(q1: Column, q3: Column, k: float = 1.5) -> list[Column]:
    """IQR and Tukey fences ``q1 - k*iqr`` and ``q3 + k*iqr``."""
    iqr = q3 - q1
    return [iqr.alias("iqr"), (q1 - F.lit(k) * iqr).alias("lower_bound"), (q3 + F.lit(k) * iqr).alias("upper_bound")]


def numeric_summary(
    df: DataFrame, col: str, label: str, accuracy: int = 10_000, exact: bool = False
) -> DataFrame:
    """One labelled row: count, mean, sample sd, min, quartiles, max, IQR and
    Tukey fences over the non-NULL values of ``col``.

    Quartiles are observed values (sketch at ``1/accuracy`` rank error, or
    exact).  The sd of a single value is NULL; an empty input gives count 0
    and NULL statistics.  One pass, one row of output.
    """
    x = F.col(col)
    agg = df.where(x.isNotNull()).agg(*moments(x), quantiles(col, [0.25, 0.5, 0.75], accuracy, exact).alias("q"))
    q1 = F.col("q")[0].cast("double")
    q3 = F.col("q")[2].cast("double")
    return agg.select(
        F.lit(label).alias("feature"),
        "count",
        "mean",
        "sd",
        "min",
        q1.alias("q1"),
        F.col("q")[1].cast("double").alias("median"),
        q3.alias("q3"),
        "max",
        *iqr_fences(q1, q3),
    )


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, null_count, null_pct)`` for every column in one pass;
    the percentage is 0.0 for an empty table."""
    from marquee.operators.relational import metrics_to_rows

    columns = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = [(c, [F.col(f"_n{i}").cast("long"), pct_of(F.col(f"_n{i}"), F.col("_total"))]) for i, c in enumerate(columns)]
    return metrics_to_rows(agg, rows, ["column", "null_count", "null_pct"])


def duplicate_counts(df: DataFrame, key: str) -> DataFrame:
    """One row: ``total_rows``, ``duplicate_rows`` (total minus distinct
    whole rows, NULLs equal) and ``duplicate_keys`` (total minus distinct
    ``key`` values, NULL counted once).  Nothing is removed.

    Keys are counted on their own: two distinct counts in one aggregation
    would shuffle every row twice."""
    keys = df.select(key).distinct().agg(F.count(F.lit(1))).scalar()
    agg = df.agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_distinct(row_digest(df.columns)).alias("_rows")
    ).withColumn("_keys", keys)
    return agg.select(
        F.col("total_rows").cast("long"),
        (F.col("total_rows") - F.col("_rows")).cast("long").alias("duplicate_rows"),
        (F.col("total_rows") - F.col("_keys")).cast("long").alias("duplicate_keys"),
    )


def row_digest(columns: Sequence[str]) -> Column:
    """32 bytes that stand for a whole row: equal rows, NULLs included, have
    equal digests.  Comparing digests spares a shuffle the long texts."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)).cast("binary"), 256))


def approx_distinct_profile(df: DataFrame, columns: Sequence[str] | None = None, lg_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL values per column with HyperLogLog
    sketches (2^lg_k buckets; lg_k=14 gives about 0.8% relative error).

    One pass with one fixed-size binary sketch per column, merged across
    partitions; no shuffle of values.
    """
    columns = list(columns or df.columns)
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).alias(c) for c in columns])
    rows = [F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("approx_distinct")) for c in columns]
    return agg.select(F.inline(F.array(*rows)))
