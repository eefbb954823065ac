"""Cluster vectors around centroids (Lloyd's algorithm), sharded by dimension.

Vectors are cut into parts of some thousand rows and each part into blocks of
columns.  A task sees one block of a part and the same columns of the
centroids, and gives the exact share of these columns in every distance.  The
shares of a part are added up by its key, which gives its nearest centroids.
These go back to the blocks, so each block moves its own columns of the
centroids.  Neither a vector nor a centroid has to be in one place.

All figures are integers, so the result doesn't depend on how the work is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.text import store

#: Centroids of more bytes are joined to the blocks instead of broadcast.
BROADCAST_BYTES = 64_000_000


def _matrix(data: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, columns)


def cut_blocks(vectors: DataFrame, dimensions: int, width: int, rows: int) -> DataFrame:
    """``part, block, columns, data`` for each block of columns; the first block
    of a part also has the ``ids`` of its rows."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId() << 40
        for batch in batches:
            for k in range(0, len(batch), rows):
                some = batch.iloc[k : k + rows]
                matrix = np.stack(some["vector"].to_numpy()).astype(np.int64)
                for block in range(0, dimensions, width):
                    data = matrix[:, block : block + width]
                    ids = None if block else some["id"].tolist()
                    yield pd.DataFrame({"part": [part], "block": block, "columns": data.shape[1], "data": [data.tobytes()], "ids": [ids]})
                part += 1

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.select("id", "vector").mapInPandas(
        cut, f"part long, block int, columns int, data binary, ids array<{kind}>"
    )


def _slices(centroids: DataFrame, width: int) -> DataFrame:
    """The centroids' columns of each block, one row a block."""

    def fold(block: pd.DataFrame) -> pd.DataFrame:
        values = block.sort_values(["number", "place"])["value"].to_numpy(np.int64)
        return pd.DataFrame({"block": [int(block["place"].min())], "slice": [values.tobytes()]})

    return centroids.groupBy(F.floor(F.col("place") / width)).applyInPandas(fold, "block int, slice binary")


def _shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block's part of the squared distances from all centroids."""
    for batch in batches:
        shares = []
        for data, columns, piece in zip(batch["data"], batch["columns"], batch["slice"]):
            rows, centroids = _matrix(data, columns), _matrix(piece, columns)
            shares.append(np.stack([((rows - c) ** 2).sum(axis=1) for c in centroids], axis=1).tobytes())
        yield pd.DataFrame({"part": batch["part"], "rows": batch["data"].map(len) // (8 * batch["columns"]), "share": shares})


def _nearest(key: tuple, blocks: pd.DataFrame) -> pd.DataFrame:
    """Add up the shares of a part; of equally near centroids the first wins."""
    n = int(blocks["rows"].iloc[0])
    total = sum(np.frombuffer(x, np.int64).reshape(n, -1) for x in blocks["share"])
    return pd.DataFrame({"part": [key[0]], "numbers": [total.argmin(axis=1).tolist()], "distances": [total.min(axis=1).tolist()]})


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums and counts of a task's rows for each centroid and column."""
    sums: dict[int, np.ndarray] = {}
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, columns, data, numbers in zip(batch["block"], batch["columns"], batch["data"], batch["numbers"]):
            top = int(max(numbers)) + 1
            if block not in sums or len(sums[block]) < top:
                grown = np.zeros((top, columns), np.int64), np.zeros(top, np.int64)
                if block in sums:
                    grown[0][: len(sums[block])], grown[1][: len(sums[block])] = sums[block], counts[block]
                sums[block], counts[block] = grown
            np.add.at(sums[block], numbers, _matrix(data, columns))
            counts[block] += np.bincount(numbers, minlength=len(counts[block]))
    for block, total in sums.items():
        number, column = np.nonzero(np.broadcast_to(counts[block][:, None] > 0, total.shape))
        yield pd.DataFrame(
            {"number": number, "place": block + column, "total": total[number, column], "n": counts[block][number]}
        )


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
    width: int = 16,
    rows: int = 4096,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of ``vectors`` (``id``, ``vector`` of integers) to one of
    ``clusters`` centroids.

    The first centroids are the vectors whose ``seed:id`` has the smallest
    SHA-256, in that order.  Each round assigns every vector to the nearest
    centroid (ties: the smaller number) and moves each centroid to the floor of
    its vectors' mean; one without vectors stays.  Returns the rows as ``id,
    cluster, distance`` (squared), and the centroids they were assigned to as
    ``number, place, value``.

    Missing vectors and those of another length than ``dimensions`` or with
    missing components take no part.  Rows that repeat an id each count.
    """
    whole = (F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull())
    vectors = vectors.select("id", F.col("vector").cast("array<bigint>").alias("vector")).where(whole)
    blocks = store(cut_blocks(vectors, dimensions, width, rows))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(digest, "vector").limit(clusters)
    number = F.row_number().over(Window.orderBy(digest, "vector")) - 1  # over these few rows only
    numbered = first.select(number.alias("number"), "vector")
    centroids = store(numbered.select("number", F.posexplode("vector").alias("place", "value")))

    def assign() -> DataFrame:
        slices = _slices(centroids, width)
        slices = F.broadcast(slices) if 8 * clusters * dimensions <= BROADCAST_BYTES else slices
        shares = blocks.drop("ids").join(slices, "block").mapInPandas(_shares, "part long, rows long, share binary")
        return shares.groupBy("part").applyInPandas(_nearest, "part long, numbers array<int>, distances array<long>")

    for _ in range(rounds):
        moved = blocks.drop("ids").join(assign().drop("distances"), "part")
        sums = moved.mapInPandas(_sums, "number int, place int, total long, n long")
        means = sums.groupBy("number", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        floor = F.expr("(total - pmod(total, n)) div n")  # exact, also below zero
        centroids = store(
            centroids.join(means, ["number", "place"], "left").select(
                "number", "place", F.coalesce(floor, "value").alias("value")
            )
        )
    members = blocks.where("block = 0").select("part", "ids").join(assign(), "part")
    zipped = members.select(F.inline(F.arrays_zip("ids", "numbers", "distances")))
    return zipped.toDF("id", "cluster", "distance"), centroids
