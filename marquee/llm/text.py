"""Text helpers shared by the corpus operators.

Words are runs of ASCII letters, digits and characters beyond ASCII, with
A-Z lower-cased.  The folding works on UTF-8 bytes, where every byte of a
character beyond ASCII is 0x80 or more, so one byte table serves them all.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from marquee.sources.workspace import shared_dir

FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def utf8(text: str | None) -> bytes:
    """The text's UTF-8 bytes; a missing text has none."""
    return (text or "").encode("utf-8", "surrogatepass")


def fold_words(text: str | None) -> list[bytes]:
    """The words of a text, lower-cased (A-Z only), as UTF-8."""
    return utf8(text).translate(FOLD).split()


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the session's shared checkpoint folder and read
    it back, so later steps start from files that outlive any executor."""
    path = os.path.join(shared_dir(df.sparkSession), "corpus", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
