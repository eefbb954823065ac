"""Change-data-capture building blocks for keyed full-image change feeds.

The deciding change of a key is its latest change by ``(ts, id)``.  It is
computed as a ``max`` over a struct ordered ``(ts, id, ...)``, which is
associative, commutative and idempotent: Spark combines it map-side (a
hot key costs one partial row per task), redelivered copies cannot change
it, and arrival order does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_redelivered(df: DataFrame, message_id: str) -> DataFrame:
    """One row per message id (copies of a message are identical)."""
    return df.dropDuplicates([message_id])


def latest_per_key(
    df: DataFrame, key: str, ts: str, tiebreak: str, payload: Sequence[str], out: str = "latest"
) -> DataFrame:
    """Per key, the payload of the row with the largest ``(ts, tiebreak)``,
    as a struct column ``out`` with fields ``ts``, ``tiebreak`` and the
    payload columns."""
    fields = [F.col(ts).alias(ts), F.col(tiebreak).alias(tiebreak)] + [F.col(c).alias(c) for c in payload if c not in (ts, tiebreak)]
    return df.groupBy(key).agg(F.max(F.struct(*fields)).alias(out))
