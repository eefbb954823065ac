"""The three row populations the catalog reports are defined over.

* ALL   - every catalog row after blank cleaning;
* VALID - ALL rows whose type is exactly ``Movie`` or ``TV Show``
          (case-sensitive, NULL excluded), repeated rows kept;
* DATED - VALID rows whose ``date_added`` parses.

Mixing them up is the easiest way to get a wrong report, so every report
names the population it starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.dates import parse_added_date
from marquee.functions.text import blank_to_null, first_int

KNOWN_TYPES = ("Movie", "TV Show")
MOVIE, TV_SHOW = KNOWN_TYPES


def clean_catalog(df: DataFrame) -> DataFrame:
    """Trim U+0020 spaces from every string column; empty results become NULL.

    One output row per input row; applying it twice changes nothing.
    """
    return df.select(
        *[
            blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def valid_titles(clean: DataFrame) -> DataFrame:
    """VALID: rows of the two known types."""
    return clean.where(F.col("type").isin(*KNOWN_TYPES))


def with_added_dates(df: DataFrame) -> DataFrame:
    """Add ``added_date``, ``year_added`` and ``month_added`` (NULL when the
    text does not parse)."""
    d = parse_added_date(F.col("date_added"))
    return df.withColumn("added_date", d).withColumns(
        {"year_added": F.year("added_date"), "month_added": F.month("added_date")}
    )


def dated_titles(clean: DataFrame) -> DataFrame:
    """DATED: VALID rows with a parsed ``added_date`` (and year/month)."""
    return with_added_dates(valid_titles(clean)).where(F.col("added_date").isNotNull())


def with_duration_num(df: DataFrame, source: str = "duration", out: str = "duration_num") -> DataFrame:
    """Add the first run of digits of ``source`` as an int, whatever the unit."""
    return df.withColumn(out, first_int(F.col(source)))


def all_with_duration_num(clean: DataFrame) -> DataFrame:
    """ALL plus ``duration_num``: the 13-column table the profiles describe."""
    return with_duration_num(clean)
