"""Pack tokenised documents into fixed-length training sequences.

Only how many pieces have each length matters for the plan, and a sequence of
``size`` tokens allows ``size`` different lengths.  So the driver plans over
that small histogram, in runs of equal sequences, and Spark deals the pieces
out to the planned places.

The plan works by exact complements: the longest length left leaves a gap,
and the lengths left are looked up for one, two or three that fill the gap
exactly, as often as all of them are available.  What has no exact complement
is packed best-fit, longest first.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import WORD
from marquee.llm.text import store

#: Pre-tokenisation pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of one length are ranked in lanes: so many, and one more for each
#: ``LANE_ROWS`` pieces of that length.
LANES, LANE_ROWS = 16, 20_000
#: Texts are read so many at a time, and pieces handed on once they hold so many
#: tokens, to bound a task's memory.
TEXTS_TOGETHER, TOKENS_TOGETHER = 256, 1_000_000


def load_encoder(ranks: bytes, specials: dict[str, int], pattern: str = PATTERN):
    """A tokenizer from the lines ``base64-token rank`` of a vocabulary file."""
    import base64

    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in ranks.splitlines() if x)}
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=table, special_tokens=specials)


class TextEncoder:
    """Token ids of whole texts.

    The pattern gives up on very long runs of white space.  A text that holds
    one is encoded word by word, and such a run, which is one word, as a whole.
    """

    def __init__(self, ranks: bytes, specials: dict[str, int]):
        self.encoder = load_encoder(ranks, specials)
        self.ranks = ranks
        self.specials = re.compile("(" + "|".join(map(re.escape, specials)) + ")") if specials else None

    @cached_property
    def whole(self):
        """Encodes a word as it stands; few texts need it."""
        return load_encoder(self.ranks, {}, "(?s:.+)")

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.encoder.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            parts = self.specials.split(text) if self.specials else [text]
            words = [w for k, part in enumerate(parts) for w in ([part] if k % 2 else WORD.findall(part))]
            encoders = (self.whole if w.isspace() else self.encoder for w in words)
            return np.concatenate([e.encode_to_numpy(w, allowed_special="all") for e, w in zip(encoders, words)])


def piece_bounds(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: whole sequences at the end, so
    that only the first can be shorter."""
    first = n % size or size
    return [(0, first)] + [(s, size) for s in range(first, n, size)]


def tokenize_pieces(
    docs: DataFrame,
    vocabulary: str,
    doc_id: str = "doc_id",
    text: str = "text",
    size: int = 2048,
    end_token: int = 0,
    specials: dict[str, int] | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """One row for each piece of each document: ``doc_id, piece, start, length,
    ids_crc32`` and, if ``with_ids``, ``ids`` (little-endian unsigned 32-bit).

    ``vocabulary`` is a file of byte-pair ranks.  Every document ends in
    ``end_token``, so an empty or missing text has that one token.
    """
    spark = docs.sparkSession
    specials = {"<|endoftext|>": 50256} if specials is None else specials
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]

    def frame(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, rows, held = TextEncoder(ranks.value, specials), [], 0
        for batch in batches:
            for first in range(0, len(batch), TEXTS_TOGETHER):
                some = batch.slice(first, TEXTS_TOGETHER)
                for key, t in zip(some["doc_id"].to_pylist(), some["text"].to_pylist()):
                    ids = np.append(encoder.encode(t or ""), end_token).astype("<u4")
                    for k, (start, length) in enumerate(piece_bounds(len(ids), size)):
                        data = ids[start : start + length].tobytes()
                        rows.append((key, k, start, length, zlib.crc32(data), data if with_ids else None))
                    held += len(ids)
                    if held >= TOKENS_TOGETHER:
                        yield frame(rows)
                        rows, held = [], 0
        if rows:
            yield frame(rows)

    kind = docs.schema[doc_id].dataType.simpleString()
    pieces = docs.select(F.col(doc_id).cast("string").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long, ids binary"
    )
    pieces = pieces.withColumn("doc_id", F.col("doc_id").cast(kind))
    return pieces if with_ids else pieces.drop("ids")


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Runs of equal sequences, each ``(how many, lengths in order)``, that use
    ``counts[n]`` pieces of each length ``n`` up to ``len(counts) - 1``."""
    left, size = counts.astype(np.int64).copy(), len(counts) - 1
    plan: list[tuple[int, list[int]]] = []
    rest = np.zeros_like(left)
    for longest in range(size, 0, -1):
        while left[longest]:
            others = _exact_complement(left, longest, size - longest)
            if others is None:
                rest[longest], left[longest] = left[longest], 0
                break
            lengths = [longest, *others]
            used = np.bincount(lengths, minlength=size + 1)
            times = int((left[used > 0] // used[used > 0]).min())
            left -= times * used
            plan.append((times, lengths))
    return plan + _best_fit(rest, size)


def _exact_complement(left: np.ndarray, longest: int, gap: int) -> list[int] | None:
    """Up to three available lengths that sum to ``gap``; of several, those of
    which most are left."""
    left = left.copy()
    left[longest] -= 1
    if gap == 0:
        return []
    if left[gap] > 0:
        return [gap]
    pairs = np.minimum(left[1:gap], left[gap - 1 : 0 : -1])
    if gap % 2 == 0:
        pairs[gap // 2 - 1] //= 2
    if len(pairs) and pairs.max() > 0:
        a = int(pairs.argmax()) + 1
        return [max(a, gap - a), min(a, gap - a)]
    for a in np.flatnonzero(left[: gap - 1])[::-1]:
        left[a] -= 1
        rest = gap - int(a)
        pairs = np.minimum(left[1:rest], left[rest - 1 : 0 : -1])
        if rest % 2 == 0:
            pairs[rest // 2 - 1] //= 2
        if len(pairs) and pairs.max() > 0:
            b = int(pairs.argmax()) + 1
            return sorted((int(a), b, rest - b), reverse=True)
        left[a] += 1
    return None


def _best_fit(left: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """Longest first, each into the open sequence with the smallest gap that
    takes it; equal sequences are handled together."""
    open_by_gap: dict[int, list[tuple[int, list[int]]]] = {}
    for n in range(size, 0, -1):
        todo = int(left[n])
        while todo:
            gap = min((g for g, runs in open_by_gap.items() if g >= n and runs), default=None)
            if gap is None:
                per = min(size // n, todo)
                times = todo // per
                open_by_gap.setdefault(size - per * n, []).append((times, [n] * per))
                todo -= times * per
                continue
            times, lengths = open_by_gap[gap].pop()
            take = min(times, todo)
            if times > take:
                open_by_gap[gap].append((times - take, lengths))
            open_by_gap.setdefault(gap - n, []).append((take, [*lengths, n]))
            todo -= take
    return [run for runs in open_by_gap.values() for run in runs]


def _places(plan: list[tuple[int, list[int]]], size: int) -> np.ndarray:
    """Runs of places sorted by length and rank: columns length * 2^40 + first
    rank, first sequence, offset."""
    next_rank, sequence, rows = np.zeros(size + 1, np.int64), 0, []
    for times, lengths in plan:
        offset = 0
        for n in lengths:
            rows.append(((n << 40) + next_rank[n], sequence, offset))
            next_rank[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in the sequence, without
    gaps from 0) to rows with ``doc_id``, ``piece`` and ``length`` (1 to
    ``size``).

    A piece of full length is a sequence of its own and stays where it is; the
    others are ranked within their length and dealt out to the planned places.
    ``pieces`` is read several times, so it should be a written table.  Rows equal
    in all three columns each get a place of their own.
    """
    spark = pieces.sparkSession
    shorter = pieces.where(F.col("length") < size)
    lanes = shorter.groupBy("length").agg((LANES + F.floor(F.count(F.lit(1)) / LANE_ROWS)).alias("__lanes"))
    salt = F.xxhash64("doc_id", "piece", *({"ids_crc32"} & {*pieces.columns}))
    salted = (
        shorter.join(F.broadcast(lanes), "length")  # fewer than ``size`` rows
        .withColumn("__lane", F.pmod(salt, F.col("__lanes")))
        .drop("__lanes")
    )
    # One number for each lane: some hundred thousand for ten billion documents.
    found = salted.groupBy("length", "__lane").count().toLocalIterator()
    lane = np.array(sorted(((r["length"] << 40) + r["__lane"], r["count"]) for r in found), np.int64).reshape(-1, 2)
    lengths = lane[:, 0] >> 40
    counts = np.zeros(size + 1, np.int64)
    np.add.at(counts, lengths, lane[:, 1])
    earlier = np.cumsum(lane[:, 1]) - lane[:, 1] - (np.cumsum(counts) - counts)[lengths]
    plan = plan_sequences(counts)
    shared = spark.sparkContext.broadcast((_places(plan, size), lane[:, 0], earlier))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, lane: pd.Series, rank: pd.Series) -> pd.DataFrame:
        places, lanes, earlier = shared.value
        n = length.to_numpy(np.int64) << 40
        key = n + earlier[np.searchsorted(lanes, n + lane.to_numpy(np.int64))] + rank.to_numpy(np.int64) - 1
        run = places[np.searchsorted(places[:, 0], key, side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 1] + key - run[:, 0], "offset": run[:, 2]})

    order = Window.partitionBy("length", "__lane").orderBy("doc_id", "piece", *({"ids_crc32"} & {*pieces.columns}))
    ranked = salted.withColumn("__rank", F.row_number().over(order))
    placed = ranked.withColumn("__place", place(F.col("length"), F.col("__lane"), F.col("__rank")))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    planned = F.lit(sum(times for times, _ in plan)).cast("long")
    full = pieces.where(F.col("length") == size).select(
        *columns, (planned + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return placed.select(*columns, "__place.sequence_id", "__place.offset").unionByName(full)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048, with_ids: bool = False, **options) -> DataFrame:
    """Tokenise ``docs`` and pack them into as few sequences of ``size`` tokens
    as the plan finds.  Documents longer than a sequence are cut, others stay
    whole.  Returns the pieces with their places."""
    return pack_pieces(store(tokenize_pieces(docs, vocabulary, size=size, with_ids=with_ids, **options)), size)
