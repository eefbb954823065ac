"""Multi-valued attributes held as delimited text.

``explode_list`` gives every token full credit (totals exceed the row
count); ``explode_weighted`` spreads one unit of weight equally over a row's
tokens.  Empty and repeated tokens are kept unless asked otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_list(df: DataFrame, tokens: Column, out: str, keep: list[str] | None = None) -> DataFrame:
    """One row per token of the array ``tokens``; a NULL array gives no row."""
    keep = keep if keep is not None else df.columns
    return df.select(*keep, F.explode(tokens).alias(out))


def explode_weighted(
    df: DataFrame, tokens: Column, out: str, weight: str = "weight", keep: list[str] | None = None
) -> DataFrame:
    """One row per token with weight ``1/k``, ``k`` the row's token count
    (empty and repeated tokens included), so each row's weights sum to 1."""
    keep = keep if keep is not None else df.columns
    return df.select(
        *keep,
        F.explode(tokens).alias(out),
        (F.lit(1.0) / F.size(tokens)).alias(weight),
    )


def weighted_count(df: DataFrame, keys, weight: str = "weight", out: str = "weight_sum", digits: int | None = 3) -> DataFrame:
    """Sum of fractional weights per group, optionally rounded half up."""
    total = F.sum(weight)
    if digits is not None:
        total = F.round(total, digits)
    return df.groupBy(*([keys] if isinstance(keys, str) else keys)).agg(total.alias(out))


def unordered_pairs(tokens: Column, left: str = "a", right: str = "b") -> Column:
    """Array of structs ``(left, right)`` for every unordered pair of distinct
    tokens in a row's list, with ``left < right``.

    The pairs are those of one row's own list, so their number is bounded by
    the length of that row's text.
    """
    distinct = F.array_sort(F.array_distinct(tokens))
    return F.flatten(
        F.transform(
            distinct,
            lambda a: F.transform(
                F.filter(distinct, lambda b: b > a),
                lambda b: F.struct(a.alias(left), b.alias(right)),
            ),
        )
    )
