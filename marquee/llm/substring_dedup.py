"""Remove long byte strings that also occur earlier in the corpus.

Sorting every suffix of a corpus takes many times its own size.  Here only a
cover sample of positions is ranked first: of every window of ``length``
bytes one position is chosen by its content, so equal windows choose the same
place.  That is the property for which a difference cover is used, with a
fifth of its samples.  Neighbouring windows that share a sample form a cell.

1. Cells are sorted bucket by bucket.  A cell whose whole content occurred
   earlier is removed; a long repeat is thereby settled by its samples' ranks,
   without looking at its bytes again.
2. Only where cells share a sample but differ around it, at the edges of
   repeats, are the suffixes themselves sorted, again bucket by bucket.

Documents are handled in chunks.  A chunk sends each content once, however
often it holds it, so a passage that a third of all documents share costs one
entry for each chunk.  Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import utf8

GRAM = 32
BASE = 0x9E3779B97F4A7C15
REPEATED, MIXED = 1, 2
NO_ID = np.iinfo(np.int64).min
ENTRIES = "stage int, bucket int, chunk int, entries binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, and a random value a byte."""
    up = np.full(1 << bits, BASE, np.uint64)
    down = np.full(1 << bits, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down), np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


class Chunk:
    """Documents of one chunk as one byte string, in the order of their ids."""

    def __init__(self, rows: pd.DataFrame, length: int):
        docs = sorted((NO_ID if missing else int(i), utf8(t)) for i, missing, t in zip(rows["key"], rows["no_id"], rows["text"]))
        self.length, self.missing = length, [i == NO_ID for i, _ in docs]
        self.ids = np.array([i for i, _ in docs], np.int64)
        self.ends = np.cumsum([len(t) for _, t in docs])
        self.starts = self.ends - [len(t) for _, t in docs]
        self.bytes = np.frombuffer(b"".join(t for _, t in docs), np.uint8)
        self.up, self.down, table = _powers(max(16, len(self.bytes).bit_length()))
        self.sums = np.zeros(len(self.bytes) + 1, np.uint64)
        np.cumsum(table[self.bytes] * self.up[: len(self.bytes)], out=self.sums[1:])
        self._cells()

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.down[start])

    def _cells(self) -> None:
        """Runs of windows (``first`` to ``last`` start) that choose the same
        sample, with the hash of the sample and of the whole cell."""
        n, width = len(self.bytes), self.length - GRAM + 1
        count = n - self.length + 1
        if count <= 0:
            self.first = self.last = np.zeros(0, np.int64)
            self.sample = self.content = np.zeros(0, np.uint64)
            return
        at = np.arange(n - GRAM + 1)
        key = (self.hash(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        padded = np.full(-(-len(key) // width) * width, np.iinfo(np.uint64).max, np.uint64)
        padded[: len(key)] = key
        blocks = padded.reshape(-1, width)
        after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        before = np.minimum.accumulate(blocks, axis=1).ravel()
        chosen = (np.minimum(after[:count], before[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = np.zeros(count + 1, np.int32)  # windows inside one document
        long = self.ends - self.starts >= self.length
        np.add.at(whole, self.starts[long], 1)
        np.add.at(whole, self.ends[long] - self.length + 1, -1)
        start = np.flatnonzero(np.cumsum(whole[:-1]))
        cut = np.flatnonzero(np.diff(chosen[start])) + 1
        self.first = start[np.concatenate(([0], cut))] if len(start) else start
        self.last = start[np.concatenate((cut - 1, [len(start) - 1]))] if len(start) else start
        place = chosen[self.first]
        self.sample = self.hash(place, place + GRAM)
        shape = ((place - self.first) << 32 | (self.last - self.first)).astype(np.uint64)
        self.content = _mix(self.hash(self.first, self.last + self.length) + shape * np.uint64(BASE))

    def id_at(self, position: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.ends, position, side="right")]

    def mixed_windows(self, verdicts: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Repeated cells (a mask), and start and hash of the windows of cells
        whose surroundings differ from an earlier one's."""
        _, place = np.unique(self.content, return_index=True)
        again = np.ones(len(self.content), bool)
        again[place] = False
        keys = np.array(sorted(verdicts), np.uint64)
        mixed = np.zeros(len(again), bool)
        if len(keys):
            said = np.array([verdicts[int(k)] for k in keys])
            k = np.minimum(np.searchsorted(keys, self.content), len(keys) - 1)
            known = np.where(keys[k] == self.content, said[k], 0)
            mixed = (known == MIXED) & ~again
            again |= known == REPEATED
        sizes = (self.last - self.first + 1)[mixed]
        start = np.repeat(self.first[mixed] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return again, start, _mix(self.hash(start, start + self.length) + np.uint64(self.length))


def _pack(columns: list[np.ndarray]) -> bytes:
    """Arrays of 64-bit integers, equal bytes of neighbours side by side so that
    the shuffle's compression finds them."""
    return b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)


def _unpack(data: bytes, columns: int) -> list[np.ndarray]:
    planes = np.frombuffer(data, np.uint8).reshape(columns, 8, -1)
    return [np.ascontiguousarray(p.T).view(np.uint64).ravel() for p in planes]


def _send(stage: int, chunk: int, buckets: int, columns: list[np.ndarray]) -> pd.DataFrame:
    """The entries of a chunk, dealt to buckets by their first column."""
    bucket = (columns[0] >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    names, cuts = np.unique(bucket[order], return_index=True)
    parts = np.split(order, cuts[1:]) if len(order) else []
    return pd.DataFrame(
        [(stage, int(b), chunk, _pack([c[p] for c in columns])) for b, p in zip(names, parts)],
        columns=["stage", "bucket", "chunk", "entries"],
    )


def _gather(part: pd.DataFrame, columns: int) -> tuple[np.ndarray, list[np.ndarray]]:
    sent = [_unpack(x, columns) for x in part["entries"]]
    return np.repeat(part["chunk"].to_numpy(), [len(x[0]) for x in sent]), [np.concatenate(c) for c in zip(*sent)]


def _answer(stage: int, chunk: np.ndarray, columns: list[np.ndarray]) -> pd.DataFrame:
    order = np.argsort(chunk, kind="stable")
    names, cuts = np.unique(chunk[order], return_index=True)
    parts = np.split(order, cuts[1:]) if len(order) else []
    return pd.DataFrame(
        [(stage, 0, int(c), _pack([x[p] for x in columns])) for c, p in zip(names, parts)],
        columns=["stage", "bucket", "chunk", "entries"],
    )


def _rank_cells(part: pd.DataFrame) -> pd.DataFrame:
    """One bucket of cells: which chunks hold a content that occurred earlier,
    and which samples have several contents."""
    chunk, (sample, content, ids) = _gather(part, 3)
    order = np.lexsort((ids.view(np.int64), content, sample))
    chunk, sample, content = chunk[order], sample[order], content[order]
    new_sample = np.concatenate(([True], sample[1:] != sample[:-1]))
    new_content = new_sample | np.concatenate(([True], content[1:] != content[:-1]))
    group = np.cumsum(new_sample) - 1
    several = np.bincount(group, weights=new_content)[group] > 1
    verdict = np.where(~new_content, REPEATED, np.where(several, MIXED, 0)).astype(np.uint64)
    told = verdict > 0
    return _answer(1, chunk[told], [content[told], verdict[told]])


def _rank_windows(part: pd.DataFrame) -> pd.DataFrame:
    """One bucket of suffixes: which chunks hold one that occurred earlier."""
    chunk, (window, ids) = _gather(part, 2)
    order = np.lexsort((ids.view(np.int64), window))
    again = order[1:][window[order][1:] == window[order][:-1]]
    return _answer(2, chunk[again], [window[again]])


def _verdicts(part: pd.DataFrame) -> dict[int, int]:
    pairs = [_unpack(x, 2) for x in part["entries"][part["stage"] == 1]]
    return {k: v for keys, said in pairs for k, v in zip(keys.tolist(), said.tolist())}


def remove_repeated_strings(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100, chunk_bytes: int = 2 << 20
) -> DataFrame:
    """For each row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed) and ``kept`` (the other bytes).

    A byte is removed if a string of ``length`` bytes that covers it also
    starts earlier: in a document of a smaller id, or before in the same one.
    Strings don't cross documents and are judged on the whole input.
    ``doc_id`` is an integer; rows without one come first, and rows that share
    an id follow each other by text.  A missing text is empty.  A task holds
    one chunk of about ``chunk_bytes`` at a time, or one longer document.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = 1 + size // chunk_bytes
    buckets = 1 + chunks // 4
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(doc_id)), F.lit(chunks)).cast("int").alias("chunk"),
        F.coalesce(F.col(doc_id).cast("long"), F.lit(0)).alias("key"),
        F.col(doc_id).isNull().alias("no_id"),
        F.col(text).alias("text"),
    ).repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "chunk")

    def cells(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        c = Chunk(rows, length)
        _, once = np.unique(c.content, return_index=True)
        return _send(1, int(key[0]), buckets, [c.sample[once], c.content[once], c.id_at(c.first[once]).view(np.uint64)])

    def windows(key: tuple, rows: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(told):
            return _send(2, 0, buckets, [np.zeros(0, np.uint64)] * 2)
        c = Chunk(rows, length)
        _, start, window = c.mixed_windows(_verdicts(told))
        window, once = np.unique(window, return_index=True)
        return _send(2, int(key[0]), buckets, [window, c.id_at(start[once]).view(np.uint64)])

    def cut(rows: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        c = Chunk(rows, length)
        again, start, window = c.mixed_windows(_verdicts(told))
        seen = [_unpack(x, 1)[0] for x in told["entries"][told["stage"] == 2]]
        _, once = np.unique(window, return_index=True)
        repeated = np.isin(window, np.concatenate(seen)) if seen else np.zeros(len(window), bool)
        later = np.ones(len(window), bool)
        later[once] = False
        depth = np.zeros(len(c.bytes) + 1, np.int32)
        hits = start[repeated | later]
        for at, end in ((c.first[again], c.last[again] + length), (hits, hits + length)):
            np.add.at(depth, at, 1)
            np.add.at(depth, end, -1)
        gone = np.cumsum(depth[:-1]) > 0
        rows = []
        for key, missing, a, b in zip(c.ids, c.missing, c.starts, c.ends):
            out = gone[a:b]
            runs = int(np.count_nonzero(out[1:] & ~out[:-1])) + int(out[:1].sum())
            rows.append((0 if missing else key, missing, b - a, int(out.sum()), runs, c.bytes[a:b][~out].tobytes()))
        return pd.DataFrame(rows, columns=["key", "no_id", "n_bytes", "n_removed", "n_spans", "kept"])

    first = dealt.groupBy("chunk").applyInPandas(cells, ENTRIES)
    ranks = first.groupBy("bucket").applyInPandas(_rank_cells, ENTRIES)
    second = dealt.groupBy("chunk").cogroup(ranks.groupBy("chunk")).applyInPandas(windows, ENTRIES)
    told = ranks.unionByName(second.groupBy("bucket").applyInPandas(_rank_windows, ENTRIES))
    result = dealt.groupBy("chunk").cogroup(told.groupBy("chunk")).applyInPandas(
        cut,
        "key long, no_id boolean, n_bytes long, n_removed long, n_spans long, kept binary",
    )
    kind = docs.schema[doc_id].dataType
    return result.select(
        F.when(~F.col("no_id"), F.col("key")).cast(kind).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept"
    )
