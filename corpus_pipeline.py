"""From raw documents to packed training sequences.

``STAGES`` lists what happens, in order.  Each stage takes the session, the
documents its predecessor kept and the folder of the tables; all but the last
return documents with the same columns.  ``run`` writes what each stage returns
and starts the next one from the written table.

Texts can be long, and several Python workers of an executor hold a batch of them
at once.  So the stages limit the bytes of a batch, for the rest of the session,
unless the session has a limit of its own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import queries
from marquee.llm.decontamination import drop_contaminated, mark_contaminated
from marquee.llm.line_dedup import drop_common_lines
from marquee.llm.packing import pack_documents
from marquee.llm.simhash import drop_near_duplicates
from marquee.llm.text import store
from marquee.llm.toxicity import tag_toxicity

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """The stage, with ``BATCH_BYTES`` as the limit of what Python gets at a time.

    The setting stays, because what a stage returns is computed later."""

    @wraps(stage)
    def limited(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        if BATCH_LIMIT not in spark.conf.getAll:
            spark.conf.set(BATCH_LIMIT, str(BATCH_BYTES))
        return stage(spark, docs, tables)

    return limited


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the toxicity tagger rejects."""
    tagged = tag_toxicity(docs, queries.fit_toxicity(spark, tables), out="__toxicity")
    return tagged.where(F.col("__toxicity")["score"] < queries.TOXIC_FROM).drop("__toxicity")


@in_small_batches
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take lines that ten documents share out of every text but the first, so
    that one of many copies stays whole; a missing text stays missing.

    The first is one that holds no benchmark passage, if there is one: the
    others are dropped later, and the lines would go with them."""
    marked = mark_contaminated(docs, queries.read(spark, tables, "benchmark"), out="__leaks")
    lines = drop_common_lines(marked, min_docs=10, out="__lines", keep_first=True, last="__leaks")
    text = F.when(F.col("text").isNotNull(), F.col("__lines")["text"])
    kept = lines.withColumns({"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)})
    return kept.drop("__lines", "__leaks")


@in_small_batches
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each near-duplicate group: of the smallest id among
    those without a benchmark passage, or of all if each holds one."""
    marked = mark_contaminated(docs, queries.read(spark, tables, "benchmark"), out="__leaks")
    return drop_near_duplicates(marked, shingle=3, bits=3, last="__leaks").drop("__leaks")


@in_small_batches
def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, queries.read(spark, tables, "benchmark"))


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and give each piece, with its token ids, its
    place in a training sequence."""
    return pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken"), size=2048, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = queries.read(spark, tables, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, tables))
    return docs
