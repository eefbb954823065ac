"""Exact set-similarity self-join by partition (pigeonhole) signatures.

If two token sets have Jaccard similarity >= t and the larger has m
tokens, their symmetric difference has at most
``D(m) = floor(2m(1-t)/(1+t))`` tokens.  Hash every token into one of
``D(m)+1`` partitions: some partition holds none of the differing tokens,
so both sets have exactly the same tokens in it.  Each set therefore emits
one signature ``(P, partition, its tokens there)`` per partition, for each
partition count P that an anchor size m in ``[|s|, |s|/t]`` can need
(one or two values), and true pairs always share a signature.  This is the
partition filter of PartEnum / PassJoin (Arasu, Ganti and Kaushik, VLDB
2006; Li et al., VLDB 2011) applied to Jaccard.

Unlike frequency-ordered prefix filtering, the filter does not degrade
when descriptions share a small vocabulary: a signature is a whole subset
of a set's tokens, so unrelated sets rarely collide.  Candidates are
verified exactly; the result is complete (no pair >= t is missed) and has
no false positives, with no cap on partners.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EPS = 1e-9


def jaccard(a, b):
    """Exact Jaccard similarity of two distinct-token arrays."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def max_difference(m: int, threshold: float) -> int:
    """Largest symmetric difference of two sets with Jaccard >= threshold
    whose larger set has ``m`` tokens."""
    return math.floor(2 * m * (1 - threshold) / (1 + threshold) + _EPS)


def _partitions_for(m: Column, threshold: float) -> Column:
    return F.floor(F.lit(2.0 * (1 - threshold) / (1 + threshold)) * m + F.lit(_EPS)).cast("int") + F.lit(1)


def jaccard_self_join(sets: DataFrame, id_col: str, tokens_col: str, threshold: float) -> DataFrame:
    """All pairs ``(id_a < id_b)`` of distinct ids whose token sets have
    Jaccard similarity >= ``threshold``, with the similarity.

    ``sets`` has one row per id with a non-empty array of distinct tokens.
    """
    if not 0.0 < threshold <= 1.0:
        raise ValueError("threshold must be in (0, 1]")
    s = sets.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens")).withColumn("n", F.size("tokens"))
    hi = F.floor(F.col("n") / F.lit(threshold) + F.lit(_EPS)).cast("int")
    anchors = F.array_distinct(F.transform(F.sequence(F.col("n"), hi), lambda m: _partitions_for(m, threshold)))
    per_p = s.select("id", "n", "tokens", F.explode(anchors).alias("p"))
    parts = per_p.select(
        "id",
        "n",
        "p",
        F.explode(F.sequence(F.lit(0), F.col("p") - 1)).alias("g"),
        "tokens",
    )
    sig = parts.select(
        "id",
        "n",
        "p",
        "tokens",
        F.xxhash64(
            F.col("p"),
            F.col("g"),
            F.array_sort(F.filter(F.col("tokens"), lambda x: F.pmod(F.xxhash64(x), F.col("p")) == F.col("g"))),
        ).alias("sig"),
    )
    a = sig.alias("a")
    b = sig.alias("b")
    big = F.greatest(F.col("a.n"), F.col("b.n"))
    # Unrelated sets that share a signature are told apart where they meet, so
    # that only similar pairs are passed on.
    return (
        a.join(b, (F.col("a.p") == F.col("b.p")) & (F.col("a.sig") == F.col("b.sig")))
        .where(
            (F.col("a.id") < F.col("b.id"))
            & (F.least(F.col("a.n"), F.col("b.n")) >= F.lit(threshold) * big - F.lit(_EPS))
            & (F.col("a.p") == _partitions_for(big, threshold))
        )
        .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b"), jaccard(F.col("a.tokens"), F.col("b.tokens")).alias("jaccard"))
        .where(F.col("jaccard") >= F.lit(threshold) - F.lit(_EPS))
        .distinct()
    )
