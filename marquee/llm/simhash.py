"""Group near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints within ``r`` bits differ in at most ``r // 2`` bits in
one of their 32-bit halves.  Each half is searched with a vantage-point tree:
a node splits the fingerprints by their Hamming distance from a vantage point,
and by the triangle inequality only the few rings next to the split can hold a
match across it, so only they go to both sides.  The top of the tree deals the
fingerprints out to shards; inside a shard the tree goes on, and leaves are
compared bit by bit.

Equal fingerprints travel once.  A leaf returns links that connect its groups,
not all their pairs, so a group of thousands of copies stays cheap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text import store, utf8
from marquee.operators.graph import connected_components

LEAF = 256
HALVES = (0, 32)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """A bit is set if more than half of the shingles' 64-bit hashes have it.
    Words are separated by ASCII white space, with A-Z lower-cased; repeated
    shingles count each time, and a text of fewer words is one shingle.  A text
    without words has fingerprint 0."""
    words = utf8(text).lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), seed) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprint(docs: DataFrame, text: str = "text", out: str = "fingerprint", shingle: int = 3) -> DataFrame:
    """Add ``out``: the text's fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.withColumn(out, prints(F.col(text)))


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _half(prints: np.ndarray, shift: int) -> np.ndarray:
    return (prints >> np.uint64(shift)) & np.uint64(0xFFFFFFFF)


def _split(distance: np.ndarray, radius: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Halve points by distance from a vantage point.  Two points within
    ``radius`` are at distances at most ``radius`` apart, so a pair always meets
    on one side."""
    middle = int(np.median(distance))
    return middle, distance <= middle, distance > middle - radius


def grow_tree(sample: np.ndarray, radius: int, depth: int, seed: int = 7) -> list[tuple[int, int]]:
    """A complete tree as (vantage point, split distance) in heap order, fitted
    to a sample of 32-bit halves."""
    rng, nodes, parts = np.random.default_rng(seed), [], [sample]
    for _ in range(depth):
        below = []
        for part in parts:
            vantage = np.uint64(part[rng.integers(len(part))] if len(part) else rng.integers(1 << 32))
            middle, inner, outer = _split(_apart(part, vantage), radius) if len(part) else (16, part > 0, part > 0)
            nodes.append((int(vantage), middle))
            below += [part[inner], part[outer]]
        parts = below
    return nodes


def shards_of(halves: np.ndarray, tree: list[tuple[int, int]], radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, shard) for every shard that each value must visit."""
    rows, node = np.arange(len(halves)), np.zeros(len(halves), np.int64)
    vantage, middle = (np.array(x) for x in zip(*tree)) if tree else (np.zeros(0), np.zeros(0))
    while len(node) and node.min() < len(tree):
        distance = _apart(halves[rows], vantage[node].astype(np.uint64)).astype(np.int64)
        inner, outer = distance <= middle[node], distance > middle[node] - radius
        node = np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2])
        rows = np.concatenate([rows[inner], rows[outer]])
    return rows, node


def _connect(prints: np.ndarray, bits: int) -> list[np.ndarray]:
    """Links that connect every group of a leaf: each print to its group's
    first."""
    near = _apart(prints[:, None], prints[None, :]) <= bits
    if near.sum() == len(prints):
        return []
    label = np.arange(len(prints))
    while True:
        lower = np.where(near, label[None, :], len(prints)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    moved = np.flatnonzero(label != np.arange(len(prints)))
    return [np.stack([prints[moved], prints[label[moved]]], axis=1)]


def _across(prints: np.ndarray, bits: int) -> list[np.ndarray]:
    """All links of prints that no vantage point separates, block by block."""
    found = []
    for k in range(0, len(prints), LEAF):
        a, b = np.nonzero(_apart(prints[k : k + LEAF, None], prints[None, :]) <= bits)
        found.append(np.stack([prints[a + k], prints[b]], axis=1)[a + k > b])
    return found


def link_shard(prints: np.ndarray, shift: int, bits: int) -> np.ndarray:
    """Links (pairs of fingerprints) that connect all prints of one shard that
    are within ``bits`` of each other and within ``bits // 2`` in the half at
    ``shift``."""
    rng, found = np.random.default_rng(len(prints)), []
    todo = [(prints, True)]
    while todo:
        part, by_half = todo.pop()
        if len(part) <= LEAF:
            found += _connect(part, bits)
            continue
        values, radius = (_half(part, shift), bits // 2) if by_half else (part, bits)
        for vantage in values[rng.integers(len(values), size=8)]:
            _, inner, outer = _split(_apart(values, vantage).astype(np.int64), radius)
            if max(inner.sum(), outer.sum()) <= 0.8 * len(part):
                todo += [(part[inner], by_half), (part[outer], by_half)]
                break
        else:
            if by_half:
                todo.append((part, False))
            else:
                found += _across(part, bits)
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), np.uint64)


def near_links(prints: DataFrame, bits: int = 3, shard_size: int = 4096, sample_size: int = 65536) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct fingerprints (column
    ``fingerprint``) within ``bits`` of each other, directly or through others.

    The tree's top is fitted to a sample of at most ``sample_size`` prints;
    every print is then searched for.
    """
    count = prints.count()
    depth = max(0, math.ceil(math.log2(max(1, count) / shard_size)))
    few = prints.orderBy(F.xxhash64("fingerprint")).limit(sample_size) if count > sample_size else prints
    sample = np.array([r[0] for r in few.toLocalIterator()], np.int64).view(np.uint64)
    trees = {s: grow_tree(_half(sample, s), bits // 2, depth) for s in HALVES}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            for shift, tree in trees.items():
                rows, shard = shards_of(_half(values.view(np.uint64), shift), tree, bits // 2)
                yield pd.DataFrame({"half": shift, "shard": shard, "fingerprint": values[rows]})

    def link(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        found = link_shard(part["fingerprint"].to_numpy(np.int64).view(np.uint64), int(key[0]), bits)
        return pd.DataFrame(found.view(np.int64), columns=["src", "dst"])

    dealt = prints.select("fingerprint").mapInPandas(deal, "half int, shard long, fingerprint long")
    return dealt.groupBy("half", "shard").applyInPandas(link, "src long, dst long")


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, bits: int = 3
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``fingerprint`` and
    ``component_id``, the smallest id of its group.

    Documents are linked if their fingerprints differ in at most ``bits`` bits,
    and groups are what links connect.  Texts without words all have
    fingerprint 0 and are linked like any others; of ids, missing ones are
    left out when the smallest is chosen.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = store(add_fingerprint(rows, shingle=shingle).drop("text"))
    classes = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(classes.select(F.col("fingerprint").alias("id")), near_links(classes, bits))
    named = classes.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint")
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(first, "component").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", last: str | None = None, **options
) -> DataFrame:
    """Keep one row of each group: one of the smallest id, or without an id if
    its whole group has none.  Where ``last`` names a boolean column, a row for
    which it is true is kept only if it is so for its whole group."""
    # Ids may repeat or be missing, so the whole row names it; equal names mean equal rows.
    others = F.to_json(F.struct(*[f"`{c}`" for c in docs.columns if c != text]))
    digest = F.md5(F.concat_ws(" ", F.md5(F.col(text)), others))
    place = F.coalesce(F.col(last), F.lit(False)) if last else F.lit(False)
    name = F.struct(place.alias("last"), F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), digest.alias("digest"))
    keyed = docs.withColumn("__row", name)
    kept = near_duplicate_groups(keyed, "__row", text, **options).select(F.col("component_id").alias("__kept")).distinct()
    place = F.row_number().over(Window.partitionBy("__row").orderBy("__row"))
    rows = keyed.join(kept, F.col("__row") == F.col("__kept"), "left_semi").withColumn("__place", place)
    return rows.where(F.col("__place") == 1).drop("__row", "__place")
