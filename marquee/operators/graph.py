"""Graph algorithms on edge DataFrames.

``connected_components`` uses the alternating large-star / small-star
rounds of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014), which converge in O(log^2 n) rounds instead of one round per
unit of graph diameter.  ``pagerank`` is plain power iteration.  Each
round is a handful of joins and partial aggregations; the state is
checkpointed to the session's reliable checkpoint folder so lineage stays
short and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.workspace import shared_dir


def _undirected(edges: DataFrame) -> DataFrame:
    """Each undirected edge once as (u, v) with u > v; self loops dropped."""
    return (
        edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    sym = e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = sym.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.distinct()


def _small_star(e: DataFrame) -> DataFrame:
    mins = e.groupBy("u").agg(F.min("v").alias("m"))
    joined = e.join(mins, "u")
    moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    anchor = mins.select("u", F.col("m").alias("v"))
    return moved.union(anchor).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest id of its connected component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction, repeats allowed).  Returns ``(id, component)``; a node without
    edges is its own component.  Ids must be orderable (strings compare by
    code point).
    """
    shared_dir(nodes.sparkSession)
    e = materialize(_undirected(edges))
    for _ in range(max_rounds):
        e = materialize(_small_star(_large_star(e)))
        # Converged when the edges are stars: every node has one parent, and
        # no parent has a parent of its own.
        parents = e.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
        if not parents.where("n > 1").isEmpty():
            continue
        if e.join(parents.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = e.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return (
        nodes.select("id")
        .distinct()
        .join(labels, "id", "left")
        .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))
    )


def materialize(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (computed once: persisted while the
    checkpoint files are written)."""
    df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-7,
    max_iter: int = 500,
    check_every: int = 8,
) -> DataFrame:
    """PageRank of an undirected graph by power iteration.

    ``edges`` are undirected ``(src, dst)`` pairs (each once).  The rank is
    the fixed point of ``r(v) = (1-d)/N + d * (sum over neighbours u of
    r(u)/deg(u) + D/N)``, where ``D`` is the total rank of nodes without
    edges; ranks sum to 1.

    In an undirected graph the nodes without out-links are exactly the
    isolated nodes, which all share one rank with a closed form; so ``D`` is
    a constant and each iteration is one join and one aggregation over the
    linked nodes.  Iterations run lazily in blocks of ``check_every``; at
    each block end the state is checkpointed and the largest relative change
    of one more step is compared with ``tol``.  Returns ``(id, rank)``; ranks
    that don't settle within ``max_iter`` iterations are an error.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    adj = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    deg = adj.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = materialize(adj.join(deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")))
    ids = nodes.select("id").distinct()
    linked = materialize(ids.join(deg.select(F.col("src").alias("id")), "id", "left_semi"))
    n = ids.count()
    if n == 0:
        return ids.select("id", F.lit(None).cast("double").alias("rank"))
    n_linked = linked.count()
    n_isolated = n - n_linked
    teleport = (1.0 - damping) / n
    isolated_rank = teleport / (1.0 - damping * n_isolated / n)
    base = teleport + damping * n_isolated * isolated_rank / n

    def step(state: DataFrame) -> DataFrame:
        moved = weighted.join(state.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), (F.col("rank") * F.col("w")).alias("m")
        )
        return moved.groupBy("id").agg((F.lit(base) + F.lit(damping) * F.sum("m")).alias("rank"))

    # Start with the linked nodes' fixed-point total spread evenly; every
    # step then preserves the total, so ranks always sum to 1.
    start = (1.0 - n_isolated * isolated_rank) / n_linked if n_linked else 0.0
    state = materialize(linked.withColumn("rank", F.lit(start)))
    done = 0
    while done < max_iter:
        for _ in range(check_every - 1):
            state = step(state)
        state = materialize(state)
        nxt = materialize(step(state))
        done += check_every
        delta = (
            nxt.join(state.withColumnRenamed("rank", "_old"), "id")
            .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")))
            .first()[0]
        )
        state = nxt
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {done} iterations")
    isolated = ids.join(linked, "id", "left_anti").select("id", F.lit(isolated_rank).alias("rank"))
    return state.select("id", "rank").unionByName(isolated)
