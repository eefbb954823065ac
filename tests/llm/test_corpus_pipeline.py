"""What the stages before packing keep.  All texts are made up for these
tests."""

import os

import pandas as pd
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def kept(spark, texts, tables):
    """What the stages before packing leave of the texts, by document."""
    docs = spark.createDataFrame([(k, t, "en", "made up", len(t or "")) for k, t in enumerate(texts)], COLUMNS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
    return {r["doc_id"]: r["text"] for r in docs.collect() if r["text"]}


def test_one_of_many_copies_reaches_packing(spark, sf0001):
    copied = ["\n".join(f"{name} {k} walks past harbour {k * 7} at noon" for k in range(20)) for name in ("Ada", "Ben")]
    texts = [copied[k % 2] for k in range(24)] + [f"Letter {k} from the coast of island {k * k}" for k in range(3)]
    assert kept(spark, texts, sf0001) == {0: copied[0], 1: copied[1]} | dict(enumerate(texts[24:], 24))


def test_a_copy_with_a_benchmark_passage_does_not_take_the_text_along(spark, sf0001):
    passage = spark.read.parquet(os.path.join(sf0001, "benchmark.parquet")).where("length(text) > 200").first()["text"]
    for copies in (13, 4):  # beyond and below the number at which lines are dropped
        text = "\n".join(f"Cleo {copies} counts {k * k} lanterns by the {k}th pier" for k in range(40))
        assert kept(spark, [f"{text}\n{passage}"] + [text] * (copies - 1), sf0001) == {1: text}


def test_missing_and_empty_texts(spark, sf0001):
    assert kept(spark, [None, "", None, "A lone text about harbours"], sf0001) == {3: "A lone text about harbours"}
    assert kept(spark, [], sf0001) == {}


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES])
def test_python_gets_long_texts_in_small_batches(spark, sf0001, stage):
    own = spark.newSession()
    docs = own.createDataFrame([(k, "tide " * 200_000, "en", "made up", 1_000_000) for k in range(12)], COLUMNS).coalesce(1)
    stage(own, docs, sf0001)
    sizes = docs.mapInPandas(lambda batches: (pd.DataFrame({"n": [b["text"].str.len().sum()]}) for b in batches), "n long")
    found = [r["n"] for r in sizes.collect()]
    assert sum(found) == 12_000_000 and max(found) <= corpus_pipeline.BATCH_BYTES + 1_000_000


def test_a_session_keeps_its_own_batch_limit(spark, sf0001):
    own = spark.newSession()
    own.conf.set(corpus_pipeline.BATCH_LIMIT, "1m")
    corpus_pipeline.drop_benchmark_documents(own, own.createDataFrame([], COLUMNS), sf0001)
    assert own.conf.get(corpus_pipeline.BATCH_LIMIT) == "1m"
