"""The star schema's laws, on whole tables and after a reload."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_bag
from marquee.plans import countries, exports, people, ratings, star
from marquee.plans.populations import clean_catalog
from marquee.sources.tables import read_rating_guide, read_titles


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_schema(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    clean, guide = clean_catalog(read_titles(spark, tables)), read_rating_guide(spark, tables)
    for _ in range(2):  # a reload replaces the tables
        loaded = star.load_star_schema(clean, guide, str(tmp_path))
    assert len(loaded) == 8
    curated = exports.curated_catalog(clean)
    assert_same_bag(loaded["listing"].select(*curated.columns).collect(), curated.collect())
    by_country = loaded["listing_country"].join(loaded["country"], "country_key").groupBy("country").count()
    assert_same_bag(by_country.collect(), countries.country_contribution(clean).collect())
    weights = loaded["listing_genre"].groupBy("listing_key").agg(F.sum("weight").alias("w"))
    assert weights.where("abs(w - 1) > 1e-9").isEmpty()
    cast = loaded["listing_person"].where("role = 'cast'").join(loaded["person"], "person_key").join(loaded["listing"], "listing_key")
    titles = cast.groupBy("person").agg(F.count_distinct("show_id"))
    assert_same_bag(titles.collect(), people.cast_appearances(clean).select("person", "titles").collect())
    shares = loaded["listing"].join(loaded["rating"].drop("rating"), "rating_key").groupBy("audience").count()
    assert_same_bag(shares.collect(), ratings.audience_share(clean, guide).where("titles > 0").select("audience", "titles").collect())


def test_a_broken_reference_is_reported(spark):
    full = {name: spark.createDataFrame([("a",)], f"{name}_key string") for name in ("listing", "country", "genre", "person", "rating")}
    full["listing"] = spark.createDataFrame([("a", "a")], "listing_key string, rating_key string")
    for name in ("country", "genre", "person"):
        full[f"listing_{name}"] = spark.createDataFrame([("a", "a")], f"listing_key string, {name}_key string")
    star.check_references(full)
    with pytest.raises(ValueError, match="refers to rows"):
        star.check_references(full | {"genre": full["genre"].limit(0)})
    with pytest.raises(ValueError, match="more than once"):
        star.check_references(full | {"genre": full["genre"].union(full["genre"])})
