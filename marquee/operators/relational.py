"""Grouping, ranking, modes and imputation.

Every operator returns a lazy DataFrame.  Aggregations are written so that
Spark can combine map-side (count, min/max over structs, HyperLogLog,
percentile sketches): a key holding a third of all rows is reduced inside
each input partition before the shuffle, so it never lands in one task as
raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A side is broadcast only when a count proves it is at most this many rows.
BROADCAST_ROW_LIMIT = 100_000


def _cols(cols) -> list[Column]:
    if isinstance(cols, (str, Column)):
        cols = [cols]
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def count_by(df: DataFrame, keys, name: str = "count") -> DataFrame:
    """Row count per key combination; a NULL key is its own group."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order (planned as a take-ordered
    step, so only k rows per partition travel)."""
    return df.orderBy(*order_by).limit(k)


def top_n_per_group(
    df: DataFrame, keys, order_by: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Number rows within each group by ``order_by`` and keep the first ``n``.

    Tied rows get different numbers, so the tie-break columns in
    ``order_by`` must make the order total.  Spark plans the filter next to
    the window as a group limit, which trims each group before sorting it.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def group_mode(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    mode_col: str | None = None,
    count_col: str = "mode_count",
) -> DataFrame:
    """Commonest non-NULL value of ``value`` per group.

    Ties go to the smallest value, so the result is deterministic.  Every
    group present in ``df`` gets a row; a group whose values are all NULL gets
    a NULL mode and a count of 0.  Both steps aggregate partially, so the
    work per key is bounded by its number of distinct values, not its rows.
    """
    mode_col = mode_col or f"mode_{value}"
    key_names = [keys] if isinstance(keys, str) else list(keys)
    counts = df.groupBy(*key_names, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*key_names).agg(
        F.min(
            F.when(F.col("_v").isNotNull(), F.struct((-F.col("_n")).alias("neg"), F.col("_v").alias("v")))
        ).alias("_m")
    )
    return best.select(
        *[F.col(k) for k in key_names],
        F.col("_m.v").alias(mode_col),
        F.coalesce(-F.col("_m.neg"), F.lit(0)).cast("long").alias(count_col),
    )


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting that it has at most ``limit`` rows;
    otherwise leave the join strategy to the planner (sort-merge, or AQE's
    own runtime switch)."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def impute_group_mode(
    df: DataFrame,
    keys,
    value: str,
    out: str | None = None,
    modes: DataFrame | None = None,
    bounded_keys: bool = False,
) -> DataFrame:
    """Fill NULLs of ``value`` with the mode of its group.

    ``modes`` may be supplied (for a mode computed over a different
    population); otherwise it is computed from ``df``.  Non-NULL values,
    including junk text, are kept.  A group without a mode stays NULL.  The
    result is written to ``out`` (default: in place).

    ``bounded_keys`` declares that the grouping keys take a small fixed set of
    values (such as the two title types), so the mode table is broadcast and
    the big side is never shuffled on a low-cardinality key.
    """
    key_names = [keys] if isinstance(keys, str) else list(keys)
    out = out or value
    if modes is None:
        modes = group_mode(df, key_names, value, mode_col="_mode")
    else:
        modes = modes.select(*key_names, F.col(modes.columns[len(key_names)]).alias("_mode"))
    modes = F.broadcast(modes) if bounded_keys else modes
    joined = df.join(modes, on=key_names, how="left")
    filled = F.coalesce(F.col(value), F.col("_mode"))
    cols = [filled.alias(out) if c == out else F.col(c) for c in df.columns]
    if out not in df.columns:
        cols.append(filled.alias(out))
    return joined.select(*cols)


def with_pct(df: DataFrame, part: str, total: Column, out: str = "pct", digits: int = 2) -> DataFrame:
    """Add ``100 * part / total`` rounded half up; 0.0 for an empty total.

    ``total`` is typically a scalar subquery (``DataFrame.scalar()``), which
    Spark evaluates once and inlines, so no join or single-partition window
    is needed.
    """
    from marquee.functions.numbers import pct_of

    return df.withColumn(out, pct_of(F.col(part), total, digits))


def count_distinct_with_null(c) -> Column:
    """Number of distinct values of ``c`` where NULL counts as one value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.count_distinct(col) + F.max(F.when(col.isNull(), 1).otherwise(0))


def metrics_to_rows(metrics: DataFrame, rows: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into labelled rows.

    ``rows`` is a list of ``(label, [value columns])``; the output has the
    label column followed by the values, in ``names``.  Runs as an ``inline``
    generator on the executor that holds the aggregate row.
    """
    structs = []
    for label, values in rows:
        fields = [F.lit(label).alias(names[0])] + [v.alias(n) for v, n in zip(values, names[1:])]
        structs.append(F.struct(*fields))
    return metrics.select(F.inline(F.array(*structs)))


def cast_columns(df: DataFrame, schema) -> DataFrame:
    """Select the fields of ``schema`` in order, cast to their types (a no-op
    for columns that already have them)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def group_median(df: DataFrame, keys, col: str, out: str, exact: bool = False, accuracy: int = 100_000) -> DataFrame:
    """Median of ``col`` per group: a sketch value at ``1/accuracy`` rank
    error, or the exact lower median (smallest value with at least half the
    group's values at or below it)."""
    if exact:
        med = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")
    else:
        med = F.percentile_approx(F.col(col), 0.5, accuracy)
    return df.groupBy(*([keys] if isinstance(keys, str) else keys)).agg(med.alias(out))


def entities_by(df: DataFrame, keys, entity: str, out: str, null_is_value: bool = False) -> DataFrame:
    """Distinct ``entity`` values per group; NULL counts as one value when
    ``null_is_value``, otherwise it is skipped."""
    n = count_distinct_with_null(entity) if null_is_value else F.count_distinct(F.col(entity))
    return df.groupBy(*([keys] if isinstance(keys, str) else keys)).agg(n.cast("long").alias(out))


def rows_at_group_max(df: DataFrame, keys, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the maximum of their group, ties kept."""
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    maxima = df.groupBy(*key_cols).agg(F.max(measure).alias("_max"))
    return df.join(maxima, key_cols).where(F.col(measure) == F.col("_max")).drop("_max")


def one_per_key(df: DataFrame, keys, order_by: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest row under ``order_by`` (then the other
    columns).  A min over a struct, so it combines map-side and a key with
    many rows never collects them in one task."""
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in key_cols]
    ordered = list(order_by or []) + [c for c in rest if c not in (order_by or [])]
    picked = df.groupBy(*key_cols).agg(F.min(F.struct(*[F.col(c) for c in ordered])).alias("_row"))
    return picked.select(*key_cols, *[F.col(f"_row.{c}").alias(c) for c in rest])
