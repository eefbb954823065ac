"""Parsing CSV export files that arrive as a table of physical lines.

A record may span several lines when a quoted field holds line feeds.  A
line starts a new record exactly when the number of quote characters
before it in its file is even and the line is not blank; the quote counts
and record starts are running scans per file, computed in fixed blocks of
line numbers (``operators.sequence``) so one huge file is still spread
over many tasks.  Lines are then grouped by ``(file, first line)`` into
records, and fields are cut with one regular expression (quoted fields may
contain commas, ``""`` and line feeds) - all JVM-side expressions.

Rules: a final carriage return on a line and a byte-order mark at the file
start are dropped; the first record of each file is its header; blank
lines between records are not records; fields map by position to the 12
catalog columns, missing trailing fields are NULL and extra fields are
dropped; an empty or ``""`` field is NULL; ``release_year`` is an int only
when the field is an optional sign and digits that fit an int.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.sequence import prefix_scan_by_key, prefix_sum_by_key
from marquee.sources.tables import CATALOG_COLUMNS

# One field followed by its comma: a quoted field ("" inside is a quote) or
# an unquoted run without commas.  Possessive quantifiers keep the regex
# engine from recursing per character on long fields.
FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'
INT_PATTERN = "\\A[+-]?[0-9]+\\z"
BLOCK_LINES = 100_000


def _quote_count(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit('"'), F.lit("")))


def reassemble_records(lines: DataFrame, block: int = BLOCK_LINES) -> DataFrame:
    """Group physical lines into CSV records.

    Returns ``(file_name, line_no, is_header, record)`` with ``line_no`` the
    record's first line and ``record`` its lines joined by line feeds.
    """
    text = F.regexp_replace(F.col("text"), "\r\\z", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    base = lines.select("file_name", "line_no", text.alias("t")).withColumn("q", _quote_count(F.col("t")))
    scanned = prefix_sum_by_key(base, "file_name", "line_no", "q", "q_before", block, inclusive=False)
    outside = (F.col("q_before") % 2) == 0
    starts = outside & (F.col("t") != "")
    marked = scanned.withColumn("_start", F.when(starts, F.col("line_no"))).withColumn(
        "_start_flag", starts.cast("int")
    )
    marked = prefix_scan_by_key(
        marked,
        "file_name",
        "line_no",
        sums={"_ordinal": "_start_flag"},
        maxes={"_record_line": "_start"},
        block=block,
    )
    kept = marked.where((~outside | (F.col("t") != "")) & F.col("_record_line").isNotNull())
    grouped = kept.groupBy("file_name", "_record_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "t"))).alias("_parts"),
        F.max(F.when(F.col("line_no") == F.col("_record_line"), F.col("_ordinal") == 1)).alias("is_header"),
    )
    return grouped.select(
        "file_name",
        F.col("_record_line").cast("int").alias("line_no"),
        F.coalesce(F.col("is_header"), F.lit(False)).alias("is_header"),
        F.array_join(F.col("_parts.t"), "\n").alias("record"),
    )


def split_fields(record: Column) -> Column:
    """Raw fields of a record, quotes still on."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field value: outer quotes removed and ``""`` turned into ``"``."""
    quoted = field.rlike('(?s)^".*"$') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def _release_year(v: Column) -> Column:
    return F.when(v.rlike(INT_PATTERN), v.try_cast("int"))


def parse_records(records: DataFrame) -> DataFrame:
    """Typed catalog rows plus ``field_count`` and ``reason`` (NULL for a
    well-formed record; otherwise the first of ``too_few_fields``,
    ``too_many_fields`` and ``bad_release_year``)."""
    data = records.where(~F.col("is_header")).withColumn("_f", split_fields(F.col("record")))
    values = {}
    for i, name in enumerate(CATALOG_COLUMNS, start=1):
        values[name] = F.nullif(unquote(F.try_element_at(F.col("_f"), F.lit(i))), F.lit(""))
    n = F.size("_f")
    year_text = values["release_year"]
    reason = (
        F.when(n < len(CATALOG_COLUMNS), F.lit("too_few_fields"))
        .when(n > len(CATALOG_COLUMNS), F.lit("too_many_fields"))
        .when(year_text.isNotNull() & _release_year(year_text).isNull(), F.lit("bad_release_year"))
    )
    cols = [
        (_release_year(values[c]) if c == "release_year" else values[c]).alias(c) for c in CATALOG_COLUMNS
    ]
    return data.select(
        "file_name", "line_no", *cols, n.cast("int").alias("field_count"), reason.alias("reason")
    )


def catalog_csv_ingest(lines: DataFrame) -> DataFrame:
    """Every data record of the export files as a typed catalog row (the
    permissive reading: malformed records are padded or truncated)."""
    return parse_records(reassemble_records(lines)).select("file_name", "line_no", *CATALOG_COLUMNS)


def catalog_csv_rejects(lines: DataFrame) -> DataFrame:
    """Malformed data records with the reason and field count."""
    parsed = parse_records(reassemble_records(lines))
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "field_count")
