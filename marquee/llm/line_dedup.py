"""Drop lines that many documents repeat (menus, footers, licence lines).

Two Bloom filters keep most lines out of the shuffle: the first remembers
every line seen once, the second every line seen in a second document.  They
are built inside each partition, merged segment by segment, and have a fixed
size whatever the corpus holds.  Only lines that the second filter suspects
are shuffled, to be counted exactly; a full filter would cost speed, never a
line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import utf8

BLANK = b" \t\n\x0b\x0c\r"
FILTER_BITS = 1 << 27
SEGMENT_BYTES = 1 << 17
#: A line that very many documents share is joined in so many shares.
LANES = 16


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: ASCII white space at both ends and the case
    of A-Z don't count."""
    return line.strip(BLANK).lower()


def _keys(text: str | None) -> set[bytes]:
    """The distinct non-empty line keys of a text."""
    return {line_key(x) for x in utf8(text).split(b"\n")} - {b""}


def _slots(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each 64-bit hash."""
    return hashes & np.uint64(FILTER_BITS - 1), hashes >> np.uint64(37)


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return np.logical_and(*((bits[s >> np.uint64(3)] >> (s & np.uint64(7)).astype(np.uint8)) & 1 for s in _slots(hashes)))


def _put(bits: np.ndarray, hashes: np.ndarray) -> None:
    for s in _slots(hashes):
        np.bitwise_or.at(bits, s >> np.uint64(3), np.uint8(1) << (s & np.uint64(7)).astype(np.uint8))


def _partition_filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    once, twice = np.zeros(FILTER_BITS // 8, np.uint8), np.zeros(FILTER_BITS // 8, np.uint8)
    for batch in batches:
        found = np.array([xxhash.xxh64_intdigest(k) for t in batch.iloc[:, 0] for k in _keys(t)], np.uint64)
        hashes, times = np.unique(found, return_counts=True)
        _put(twice, hashes[(times > 1) | _has(once, hashes)])
        _put(once, hashes)
    for k in range(0, len(once), SEGMENT_BYTES):
        part = slice(k, k + SEGMENT_BYTES)
        if once[part].any():
            packed = [zlib.compress(x[part].tobytes(), 1) for x in (once, twice)]
            yield pd.DataFrame({"segment": [k], "once": packed[:1], "twice": packed[1:]})


def _merge_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by segment; one segment is held at a time."""
    segment, once, twice = None, None, None
    for batch in batches:
        for k, a, b in zip(batch["segment"], batch["once"], batch["twice"]):
            a, b = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (a, b))
            if k == segment:
                twice |= b | (once & a)
                once |= a
            else:
                if segment is not None:
                    yield pd.DataFrame({"segment": [segment], "twice": [zlib.compress(twice.tobytes(), 1)]})
                segment, once, twice = k, a.copy(), b.copy()
    if segment is not None:
        yield pd.DataFrame({"segment": [segment], "twice": [zlib.compress(twice.tobytes(), 1)]})


def repeated_line_filter(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Bloom filter (``FILTER_BITS`` bits) of lines that two documents hold."""
    parts = docs.select(text).mapInPandas(_partition_filters, "segment long, once binary, twice binary")
    merged = parts.repartition("segment").sortWithinPartitions("segment").mapInPandas(
        _merge_segments, "segment long, twice binary"
    )
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in merged.toLocalIterator():
        bits[row["segment"] : row["segment"] + SEGMENT_BYTES] = np.frombuffer(zlib.decompress(row["twice"]), np.uint8)
    return bits


def _strip_lines(text: str | None, drop: set[bytes], first: set[bytes]) -> tuple[str, int, int]:
    if not drop:
        return text or "", (text or "").count("\n") + 1, 0
    lines, kept, seen = utf8(text).split(b"\n"), [], set()
    for line in lines:
        digest = xxhash.xxh3_128_digest(line_key(line))
        if digest not in drop or digest in first and digest not in seen:
            kept.append(line)
        seen.add(digest)
    return b"\n".join(kept).decode("utf-8", "surrogatepass"), len(lines), len(lines) - len(kept)


def drop_common_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    out: str = "lines",
    min_docs: int = 10,
    keep_first: bool = False,
    last: str | None = None,
) -> DataFrame:
    """Remove lines found in at least ``min_docs`` documents (two or more).

    Adds ``out``: a struct of ``text`` (the other lines, joined by line
    feeds), ``n_lines`` (before) and ``n_dropped``.  With ``keep_first`` the
    first occurrence stays, in the document of the smallest id; where ``last``
    names a boolean column, documents for which it is true come after all others,
    so that a document soon to be dropped doesn't hold the only copy.  Lines that
    are empty after stripping white space always stay.  Every row counts as a
    document, repeated rows too; a missing text is one empty line.  An
    existing column ``out`` is replaced, all others stay.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    spark = docs.sparkSession
    repeated = spark.sparkContext.broadcast(repeated_line_filter(docs, text))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [list(_keys(t)) for t in batch["text"]]
            row = np.repeat(np.arange(len(batch)), [len(k) for k in keys])
            flat = [k for ks in keys for k in ks]
            hit = np.flatnonzero(_has(repeated.value, np.array([xxhash.xxh64_intdigest(k) for k in flat], np.uint64)))
            digests = [xxhash.xxh3_128_digest(flat[i]) for i in hit]
            yield batch[["__row", "__id", "__last"]].iloc[row[hit]].assign(line=digests)

    # The same row key for equal rows: they lose the same lines.
    row_key = F.xxhash64(F.col(doc_id), F.col(text))
    keyed = docs.withColumn("__row", row_key)
    place = F.coalesce(F.col(last), F.lit(False)) if last else F.lit(False)
    lines = keyed.select(
        "__row", F.col(doc_id).cast("string").alias("__id"), place.alias("__last"), F.col(text).alias("text")
    ).mapInPandas(suspects, "__row long, __id string, __last boolean, line binary")
    order = F.struct("__last", F.col("__id").try_cast("decimal(38,0)"), "__id", "__row") if keep_first else F.lit(0)
    common = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first")).where(F.col("n") >= min_docs)
    is_first = F.col("first")["__row"] == F.col("__row") if keep_first else F.lit(False)
    lanes = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1)))
    shares = lines.withColumn("lane", F.pmod("__row", F.lit(LANES)).cast("int"))
    drops = (
        shares.join(common.withColumn("lane", lanes), ["line", "lane"])
        .groupBy("__row")
        .agg(F.collect_set("line").alias("__drop"), F.collect_set(F.when(is_first, F.col("line"))).alias("__first"))
    )

    def strip(texts: pd.Series, drop: pd.Series, first: pd.Series) -> pd.DataFrame:
        empty: set[bytes] = set()
        rows = [
            _strip_lines(t, empty if d is None else {bytes(x) for x in d}, empty if f is None else {bytes(x) for x in f})
            for t, d, f in zip(texts, drop, first)
        ]
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    stripped = F.pandas_udf(strip, "text string, n_lines long, n_dropped long").asNondeterministic()
    return (
        keyed.join(drops, "__row", "left")
        .withColumn(out, stripped(F.col(text), F.col("__drop"), F.col("__first")))
        .drop("__row", "__drop", "__first")
    )
