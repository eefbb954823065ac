"""CSV scans and sinks with one set of options for both directions.

Writer and reader share ``"`` as quote and escape (a quote inside a value
is doubled), the writer does not trim values, and the reader is
multi-line and permissive.  What is written therefore reads back
unchanged; NULL is written as an empty unquoted field and reads back as
NULL, while an empty string is written quoted and reads back as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marker the reader treats as NULL.  Unquoted empty fields parse to it (and
# so to NULL), while a quoted empty field parses to the empty string; a
# NUL character never appears as a whole catalog value.
READ_NULL_MARKER = "\u0000"

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": READ_NULL_MARKER,
    "emptyValue": "",
}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str, multiline: bool = True) -> DataFrame:
    """Read headed CSV bound to a declared schema by position.

    Multi-line parsing makes each file one split, so prefer many files over
    one huge one; ``multiline=False`` restores splitting for files known to
    hold no line feeds inside quotes.
    """
    opts = dict(READ_OPTIONS, multiLine="true" if multiline else "false")
    return spark.read.options(**opts).schema(schema).csv(path)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headed CSV to ``path``, one file per partition.

    By default an existing ``path`` is an error; jobs pass
    ``mode="overwrite"`` only for report folders they name themselves.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def csv_sink_single(df: DataFrame, path: str, order_by=None, mode: str = "errorifexists") -> None:
    """Write a single headed CSV file to ``path``, sorted by ``order_by`` if
    given.

    Only for small reports: one task writes the rows, after the others have
    computed them.
    """
    one = df.repartition(1)
    if order_by:
        one = one.sortWithinPartitions(*order_by)
    csv_sink(one, path, mode)
