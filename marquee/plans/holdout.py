"""Do learned values beat the commonest one?  Models for missing durations and
genres, judged on titles they have not seen."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import first_int, split_around_comma
from marquee.plans.populations import MOVIE, TV_SHOW, clean_catalog, valid_titles
from marquee.sources.tables import CATALOG_SCHEMA, table_path

SCORES = "task string, held_out bigint, baseline_score double, model_score double"
#: Sizes of the hashed features.  They are fixed, so the models stay small
#: however many words the catalog has.
WORD_FEATURES, LABEL_FEATURES = 1 << 12, 1 << 6


def _prefixed(prefix: str, values: Column) -> Column:
    return F.transform(values, lambda x: F.concat(F.lit(prefix), x))


def title_features(clean: DataFrame) -> DataFrame:
    """Targets and features of each title: its words, its labels (genres and
    rating) and its numbers, none of them missing."""
    genres = F.array_distinct(F.filter(F.coalesce(split_around_comma("listed_in"), F.array()), lambda g: g != ""))
    text = F.lower(F.concat_ws(" ", "description", "title"))
    words = F.filter(F.split(text, "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    number = first_int(F.col("duration"))
    rating = F.array(F.concat(F.lit("rating "), F.coalesce("rating", F.lit("none"))))
    rows = valid_titles(clean).select("show_id", "type", genres.alias("genres"), number.alias("number"), words.alias("words"), rating.alias("rating"), "release_year")
    return rows.withColumns(
        {
            "labels": F.concat("rating", _prefixed("genre ", F.col("genres"))),
            "year": F.greatest(F.lit(1900), F.least(F.lit(2100), F.coalesce("release_year", F.lit(2000)))).cast("double"),
            "length": F.coalesce("number", F.lit(0)).cast("double"),
        }
    )


def commonest(rows: DataFrame, value: str):
    """The commonest value, of equally common ones the smallest; None without
    rows."""
    top = rows.groupBy(value).count().orderBy(F.desc("count"), value).first()
    return top and top[value]


def duration_model() -> Pipeline:
    """Boosted trees, which find what genres, rating and year mean together."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="labels", outputCol="label_vector", numFeatures=LABEL_FEATURES, binary=True),
            HashingTF(inputCol="words", outputCol="word_vector", numFeatures=LABEL_FEATURES * 4, binary=True),
            VectorAssembler(inputCols=["label_vector", "word_vector", "year"], outputCol="features"),
            GBTRegressor(labelCol="number", maxIter=20, maxDepth=5, stepSize=0.2, seed=7),
        ]
    )


def genre_model() -> Pipeline:
    """One of many genres from the words, the rating and the length."""
    indexer = StringIndexer(inputCol="genre", outputCol="label", handleInvalid="skip")
    return Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="word_vector", numFeatures=WORD_FEATURES, binary=True),
            HashingTF(inputCol="rating", outputCol="rating_vector", numFeatures=LABEL_FEATURES, binary=True),
            VectorAssembler(inputCols=["word_vector", "rating_vector"], outputCol="features"),
            indexer,
            LogisticRegression(regParam=0.01, maxIter=40),
        ]
    )


def _evaluate_duration(task: str, learn: DataFrame, held: DataFrame) -> DataFrame:
    """Mean absolute errors of the commonest number and of the model."""
    learn, held = learn.where("number IS NOT NULL"), held.where("number IS NOT NULL")
    usual = commonest(learn, "number")
    if usual is None:
        return held.agg(F.count(F.lit(1)).alias("held_out")).selectExpr(f"'{task}' AS task", "held_out", "double(NULL)", "double(NULL)")
    scored = duration_model().fit(learn).transform(held)
    error = lambda guess: F.avg(F.abs(guess - F.col("number")))
    return scored.agg(F.count(F.lit(1)), error(F.lit(usual)), error(F.col("prediction"))).select(F.lit(task), "*")


def _guess_genres(learn: DataFrame, held: DataFrame) -> DataFrame:
    """``genres``, ``usual`` and ``guess`` for held-out rows of one type."""
    examples = learn.withColumn("genre", F.explode("genres"))
    usual = commonest(examples, "genre")
    if usual is None:
        return held.select("genres", F.lit(None).cast("string").alias("usual"), F.lit(None).cast("string").alias("guess"))
    if examples.select("genre").distinct().limit(2).count() < 2:  # nothing to tell apart
        return held.select("genres", F.lit(usual).alias("usual"), F.lit(usual).alias("guess"))
    model = genre_model().fit(examples)
    names = IndexToString(inputCol="prediction", outputCol="guess", labels=model.stages[-2].labels)
    scored = Pipeline(stages=[*model.stages[:3], model.stages[-1], names]).fit(held).transform(held)
    return scored.select("genres", F.lit(usual).alias("usual"), "guess")


def model_holdout_evaluation(clean: DataFrame) -> DataFrame:
    """One row a task (``movie_minutes``, ``tv_seasons``, ``genres``) with the
    number of held-out titles and the scores of the commonest value and of the
    model: mean absolute errors of durations, and the share of titles that list
    the guessed genre.

    Titles whose id ends in 0 or 5 are held out.  No guess looks at the column
    that it guesses.  Scores are NULL without held-out titles, or without others
    to learn from.
    """
    rows = title_features(clean).persist()  # read some dozen times while trees grow
    held = F.coalesce(F.col("show_id").rlike("[05]$"), F.lit(False))
    learn, test = rows.where(~held), rows.where(held)
    of = lambda df, kind: df.where(F.col("type") == kind)
    durations = [
        _evaluate_duration(task, of(learn, kind), of(test, kind))
        for task, kind in (("movie_minutes", MOVIE), ("tv_seasons", TV_SHOW))
    ]
    listed = test.where(F.size("genres") > 0)
    guesses = _guess_genres(of(learn, MOVIE), of(listed, MOVIE)).unionAll(_guess_genres(of(learn, TV_SHOW), of(listed, TV_SHOW)))
    share = lambda guess: F.avg(F.array_contains("genres", F.col(guess)).cast("double"))
    genres = guesses.agg(F.count(F.lit(1)), share("usual"), share("guess")).select(F.lit("genres"), "*")
    scores = [tuple(r) for df in (*durations, genres) for r in df.collect()]  # three rows
    rows.unpersist()
    return clean.sparkSession.createDataFrame(scores, SCORES)


def run_model_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    partner = spark.read.schema(CATALOG_SCHEMA).parquet(table_path(tables_dir, "partner_titles"))
    return model_holdout_evaluation(clean_catalog(partner))
