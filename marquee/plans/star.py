"""The catalog as a star schema, for dashboards and SQL users.

``listing`` holds one row per catalog row; ``country``, ``genre``, ``person``
and ``rating`` hold each value once; the ``listing_*`` tables join them.  The
key of a value is the MD5 of its text, so every table computes it alone: no
lookup join, and the same key after each reload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import name_tokens, split_around_comma
from marquee.operators.multivalue import explode_weighted
from marquee.plans.countries import country_tokens
from marquee.plans.exports import curated_catalog, load_table
from marquee.plans.populations import clean_catalog
from marquee.plans.ratings import with_audience
from marquee.sources.tables import read_rating_guide, read_titles
from marquee.sources.workspace import job_dir

#: Which table holds the value behind each key.
REFERENCES = [
    ("listing", "rating_key", "rating"),
    ("listing_country", "listing_key", "listing"),
    ("listing_country", "country_key", "country"),
    ("listing_genre", "listing_key", "listing"),
    ("listing_genre", "genre_key", "genre"),
    ("listing_person", "listing_key", "listing"),
    ("listing_person", "person_key", "person"),
]


def value_key(value: Column) -> Column:
    """The key of a text; a missing one has a key that no text has."""
    return F.coalesce(F.md5(value.cast("binary")), F.lit("missing"))


def _values(facts: DataFrame, column: str, name: str) -> DataFrame:
    return facts.select(value_key(F.col(column)).alias(f"{name}_key"), F.col(column).alias(name)).distinct()


def _credits(role: str) -> Column:
    """The distinct names of one row's column ``role``, each with the role."""
    names = F.array_distinct(F.coalesce(name_tokens(F.col(role)), F.array().cast("array<string>")))
    return F.transform(names, lambda name: F.struct(name.alias("person"), F.lit(role).alias("role")))


def load_star_schema(clean: DataFrame, guide: DataFrame, warehouse_dir: str, prefix: str = "star_") -> dict[str, DataFrame]:
    """Write the eight tables into ``warehouse_dir`` as ``<prefix><table>``,
    replacing earlier ones, check every reference, and return the tables."""
    tables: dict[str, DataFrame] = {}

    def save(name: str, rows: DataFrame) -> DataFrame:
        tables[name] = load_table(rows, prefix + name, warehouse_dir)
        return tables[name]

    # Numbers are given while writing; all other tables are made from what was written.
    curated = curated_catalog(clean).withColumn("rating_key", value_key(F.col("rating")))
    listing = save("listing", curated.withColumn("listing_key", F.monotonically_increasing_id()))
    countries = listing.select("listing_key", F.explode(country_tokens()).alias("country"))
    genres = explode_weighted(
        listing.where(F.col("listed_in").isNotNull()), split_around_comma("listed_in"), "genre", keep=["listing_key"]
    )
    people = listing.select("listing_key", F.explode(F.concat(_credits("director"), _credits("cast"))).alias("p")).select("listing_key", "p.*")
    for name, facts in (("country", countries), ("genre", genres), ("person", people)):
        save(f"listing_{name}", facts.withColumn(f"{name}_key", value_key(F.col(name))).drop(name))
        save(name, _values(facts, name, name))
    save("rating", with_audience(_values(listing, "rating", "rating"), guide).select("rating_key", "rating", "audience"))
    check_references(tables)
    return tables


def check_references(tables: dict[str, DataFrame]) -> None:
    """Raise if a key that a table refers to is missing or repeated in the other
    table."""
    for name in sorted({other for _, _, other in REFERENCES}):
        if not tables[name].groupBy(f"{name}_key").count().where("count > 1").isEmpty():
            raise ValueError(f"{name} holds a key more than once")
    for name, key, other in REFERENCES:
        # Distinct keys first: a value that very many rows share is one row of the join.
        if not tables[name].select(key).distinct().join(tables[other], key, "left_anti").isEmpty():
            raise ValueError(f"{name}.{key} refers to rows that {other} does not hold")


def catalog_star_schema_load(clean: DataFrame, guide: DataFrame, warehouse_dir: str) -> DataFrame:
    """Load the star schema and return the number of rows of each table."""
    loaded = load_star_schema(clean, guide, warehouse_dir)
    counts = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, t in loaded.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_catalog_star_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, "catalog_star_schema_load", tables_dir)
    return catalog_star_schema_load(clean_catalog(read_titles(spark, tables_dir)), read_rating_guide(spark, tables_dir), out)
