"""Loading the catalog tables with their declared schemas.

The catalog is always bound to the same twelve nullable fields, by name and
type, never inferred.  Table readers take the folder that holds the tables
as an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATALOG_FIELDS = [
    ("show_id", T.StringType()),
    ("type", T.StringType()),
    ("title", T.StringType()),
    ("director", T.StringType()),
    ("cast", T.StringType()),
    ("country", T.StringType()),
    ("date_added", T.StringType()),
    ("release_year", T.IntegerType()),
    ("rating", T.StringType()),
    ("duration", T.StringType()),
    ("listed_in", T.StringType()),
    ("description", T.StringType()),
]
CATALOG_COLUMNS = [name for name, _ in CATALOG_FIELDS]
CATALOG_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CATALOG_FIELDS])

UPDATE_META_FIELDS = [
    ("change_id", T.LongType()),
    ("op", T.StringType()),
    ("changed_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
]
UPDATES_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in UPDATE_META_FIELDS]
    + list(CATALOG_SCHEMA.fields)
)

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("text", T.StringType(), True),
])

RATING_GUIDE_SCHEMA = T.StructType([
    T.StructField("rating", T.StringType(), True),
    T.StructField("audience", T.StringType(), True),
    T.StructField("min_age", T.IntegerType(), True),
])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_titles(spark: SparkSession, tables_dir: str, name: str = "titles") -> DataFrame:
    """A catalog snapshot with the declared 12-column schema."""
    return _conform(spark.read.parquet(table_path(tables_dir, name)), CATALOG_SCHEMA)


def read_title_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog change feed: message metadata plus a full title image."""
    return _conform(spark.read.parquet(table_path(tables_dir, "title_updates")), UPDATES_SCHEMA)


def read_catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw physical lines of catalog export files."""
    return _conform(spark.read.parquet(table_path(tables_dir, "catalog_csv")), CSV_LINES_SCHEMA)


def read_rating_guide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maturity ratings with their audience band."""
    return _conform(spark.read.parquet(table_path(tables_dir, "rating_guide")), RATING_GUIDE_SCHEMA)
