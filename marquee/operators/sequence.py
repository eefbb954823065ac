"""Ordered operations within a key that stay balanced under key skew.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task;
when one key holds a large share of all rows (one title receiving a tenth
of all change messages), that task becomes the job.  These operators split
each key's sequence into ordered chunks, work inside ``(key, chunk)``
partitions, and stitch the chunk boundaries together through a small
per-chunk summary table (one row per key and chunk), so no task ever sees
more than one chunk of one key.

A chunk is a fixed span of time, so it depends on the row alone and every
part of the plan puts a row into the same chunk.  Use a shorter span where one
key has very many rows within an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def _chunk(ts: str, chunk_micros: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(chunk_micros))


def next_in_key(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    out: str = "next_ts",
    chunk_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add ``out``: the ``ts`` of the next row of the same key in
    ``(ts, tiebreak)`` order, NULL for the last row.  ``ts`` must not be NULL."""
    c = df.withColumn("_chunk", _chunk(ts, chunk_micros))
    w = Window.partitionBy(key, "_chunk").orderBy(F.col(ts), F.col(tiebreak))
    inner = c.withColumn("_next_in", F.lead(F.col(ts)).over(w))
    firsts = c.groupBy(key, "_chunk").agg(F.min(F.col(ts)).alias("_first"))
    wc = Window.partitionBy(key).orderBy("_chunk")
    bridge = firsts.withColumn("_next_chunk_first", F.lead("_first").over(wc)).drop("_first")
    return (
        inner.join(bridge, [key, "_chunk"])
        .withColumn(out, F.coalesce(F.col("_next_in"), F.col("_next_chunk_first")))
        .drop("_chunk", "_next_in", "_next_chunk_first")
    )


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    gap_micros: int,
    out: str = "session_start",
    chunk_micros: int = HOUR_MICROS,
) -> DataFrame:
    """Add ``out``: the start time of the row's session, where a session is
    a maximal run of rows of one key in which each follows the previous by
    at most ``gap_micros``.  ``ts`` must not be NULL."""
    c = df.withColumn("_chunk", _chunk(ts, chunk_micros))
    w = Window.partitionBy(key, "_chunk").orderBy(F.col(ts), F.col(tiebreak))
    c = c.withColumn("_prev_in", F.lag(F.col(ts)).over(w))
    wc = Window.partitionBy(key).orderBy("_chunk")
    lasts = c.groupBy(key, "_chunk").agg(F.max(F.col(ts)).alias("_last"))
    prev_last = lasts.withColumn("_prev_chunk_last", F.lag("_last").over(wc)).drop("_last")
    c = c.join(prev_last, [key, "_chunk"])
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_chunk_last"))
    starts = prev.isNull() | ((F.unix_micros(F.col(ts)) - F.unix_micros(prev)) > F.lit(gap_micros))
    c = c.withColumn("_start_ts", F.when(starts, F.col(ts)))
    chunk_starts = c.groupBy(key, "_chunk").agg(F.max("_start_ts").alias("_chunk_start"))
    carried = chunk_starts.withColumn(
        "_carried", F.max("_chunk_start").over(wc.rowsBetween(Window.unboundedPreceding, -1))
    ).drop("_chunk_start")
    running = F.max("_start_ts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        c.join(carried, [key, "_chunk"])
        .withColumn(out, F.coalesce(running, F.col("_carried")))
        .drop("_chunk", "_prev_in", "_prev_chunk_last", "_start_ts", "_carried")
    )


def sessions_of(df: DataFrame, key: str, ts: str, gap_micros: int, chunk_micros: int = HOUR_MICROS) -> DataFrame:
    """The sessions of ``sessionize`` themselves: ``key, session_start, session_end,
    changes`` (the number of rows), one row each.

    Rows become the sessions of their chunk first; only those are put in order
    over the whole key, and they are as few as fit into a chunk with gaps between.
    """

    def joined(rows: DataFrame, within: list[str]) -> DataFrame:
        so_far = Window.partitionBy(*within).orderBy("session_start", "session_end")
        before = F.lag("session_end").over(so_far)
        apart = before.isNull() | (F.unix_micros("session_start") - F.unix_micros(before) > F.lit(gap_micros))
        first = rows.withColumn("_first", F.when(apart, F.col("session_start")))
        running = F.max("_first").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return first.withColumn("session_start", running).groupBy(*within, "session_start").agg(
            F.max("session_end").alias("session_end"), F.sum("changes").alias("changes")
        )

    rows = df.select(key, F.col(ts).alias("session_start"), F.col(ts).alias("session_end"), F.lit(1).cast("long").alias("changes"))
    in_chunks = joined(rows.withColumn("_chunk", _chunk("session_start", chunk_micros)), [key, "_chunk"])
    return joined(in_chunks.drop("_chunk"), [key])


def latest_before(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    since: str,
    version: Column,
    out: str = "latest",
    chunk_micros: int = HOUR_MICROS,
) -> DataFrame:
    """As-of join: add ``out``, the largest ``version`` (a struct that starts with
    the time ``since``) among the rows of ``versions`` with the same ``key`` and
    ``since <= at``; NULL if there is none.

    Both sides go into one sequence of chunks of time.  A row takes the latest
    version of its own chunk, or else the last one of the chunks before, so a key
    with a large share of all rows is spread over many tasks.  ``at`` and
    ``since`` must not be NULL.
    """
    kept = F.struct(*[F.col(c) for c in rows.columns])
    changes = versions.select(key, F.col(since).alias("_ts"), version.alias("_version"), F.lit(None).cast(rows.schema).alias("_row"))
    asked = rows.select(key, F.col(at).alias("_ts"), F.lit(None).cast(changes.schema["_version"].dataType).alias("_version"), kept.alias("_row"))
    both = changes.unionByName(asked).withColumn("_chunk", _chunk("_ts", chunk_micros))
    # The default frame takes in all rows of the same time, whatever their order.
    so_far = Window.partitionBy(key, "_chunk").orderBy("_ts")
    within = both.withColumn("_within", F.max("_version").over(so_far)).where(F.col("_row").isNotNull())
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = both.groupBy(key, "_chunk").agg(F.max("_version").alias("_last"))
    carried = chunks.select(key, "_chunk", F.max("_last").over(earlier).alias("_carried"))
    joined = within.join(carried, [key, "_chunk"])
    return joined.select("_row.*", F.coalesce("_within", "_carried").alias(out))


def prefix_sum_by_key(
    df: DataFrame, key: str, order: str, value: str, out: str, block: int = 100_000, inclusive: bool = True
) -> DataFrame:
    """Running sum of ``value`` within ``key`` in ``order`` (an integer
    position column), computed in fixed blocks of positions so a key with a
    huge number of rows is spread over many tasks."""
    b = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    w = Window.partitionBy(key, "_blk").orderBy(order)
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    b = b.withColumn("_in", F.coalesce(F.sum(value).over(frame), F.lit(0)))
    totals = b.groupBy(key, "_blk").agg(F.sum(value).alias("_tot"))
    wb = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_tot").over(wb), F.lit(0))).drop("_tot")
    return b.join(offsets, [key, "_blk"]).withColumn(out, F.col("_in") + F.col("_off")).drop("_blk", "_in", "_off")


def prefix_max_by_key(
    df: DataFrame, key: str, order: str, value: str, out: str, block: int = 100_000
) -> DataFrame:
    """Running maximum of ``value`` (NULLs ignored) within ``key`` in
    ``order``, blocked like ``prefix_sum_by_key``."""
    b = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    w = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    b = b.withColumn("_in", F.max(value).over(w))
    totals = b.groupBy(key, "_blk").agg(F.max(value).alias("_tot"))
    wb = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.withColumn("_carry", F.max("_tot").over(wb)).drop("_tot")
    return (
        b.join(carried, [key, "_blk"])
        .withColumn(out, F.greatest(F.col("_in"), F.col("_carry")))
        .drop("_blk", "_in", "_carry")
    )


def prefix_scan_by_key(
    df: DataFrame,
    key: str,
    order: str,
    sums: dict[str, str] | None = None,
    maxes: dict[str, str] | None = None,
    block: int = 100_000,
    inclusive: bool = True,
) -> DataFrame:
    """Several running aggregates within ``key`` in ``order`` (an integer
    position) in one blocked pass: ``sums`` and ``maxes`` map output names to
    input columns.  Rows are scanned in blocks of ``block`` positions, and
    each block adds the totals of the blocks before it (one window over the
    small block table), so no task holds more than one block of a key.
    Maxima ignore NULLs; sums treat NULL as 0.
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    b = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)))
    frame = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    running = {f"_in_{o}": F.coalesce(F.sum(c).over(frame), F.lit(0)) for o, c in sums.items()}
    running.update({f"_in_{o}": F.max(c).over(frame) for o, c in maxes.items()})
    b = b.withColumns(running)
    totals = b.groupBy(key, "_blk").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(f"_tot_{o}") for o, c in sums.items()],
        *[F.max(c).alias(f"_tot_{o}") for o, c in maxes.items()],
    )
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key,
        "_blk",
        *[F.coalesce(F.sum(f"_tot_{o}").over(before), F.lit(0)).alias(f"_off_{o}") for o in sums],
        *[F.max(f"_tot_{o}").over(before).alias(f"_off_{o}") for o in maxes],
    )
    joined = b.join(offsets, [key, "_blk"])
    outs = {o: F.col(f"_in_{o}") + F.col(f"_off_{o}") for o in sums}
    outs.update({o: F.greatest(F.col(f"_in_{o}"), F.col(f"_off_{o}")) for o in maxes})
    helper = ["_blk"] + [f"_in_{o}" for o in list(sums) + list(maxes)] + [f"_off_{o}" for o in list(sums) + list(maxes)]
    return joined.withColumns(outs).drop(*helper)
