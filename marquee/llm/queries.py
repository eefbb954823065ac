"""The corpus operators applied to whole tables.

Each function takes a session and the folder of the tables (``documents``,
``benchmark``, ``labels``, ``embeddings``, ``pages``) and returns one row for
each row of its table, or each search result.  Texts appear as digests, so that
results can be compared without carrying the corpus along.  Vocabulary files
come from the folder named in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.byte_pairs import encode_texts
from marquee.llm.clustering import cluster_vectors
from marquee.llm.decontamination import scan_for_benchmark
from marquee.llm.license_scan import scan_licenses
from marquee.llm.line_dedup import drop_common_lines
from marquee.llm.packing import pack_documents
from marquee.llm.periodic_runs import add_runs
from marquee.llm.simhash import near_duplicate_groups
from marquee.llm.substring_dedup import remove_repeated_strings
from marquee.llm.text import store
from marquee.llm.token_counts import count_tokens, read_pieces
from marquee.llm.topk import top_k_products
from marquee.llm.toxicity import tag_toxicity, train_tagger
from marquee.llm.url_filter import judge_urls

#: ``host/path`` of sites to accept (true) or reject.
SITE_RULES = {"org/": True, "com/fr/": True, "example.org/es/": False, "example.org/en/1": False, "com/de/": False}
TOXIC_FROM = 0.3


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, whose labels are never learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_toxicity(spark: SparkSession, tables: str):
    """A tagger trained on the labelled documents that aren't held out."""
    labels = read(spark, tables, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return train_tagger(read(spark, tables, "documents"), labels)


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of which
    benchmark items."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    hits = scan_for_benchmark(docs, read(spark, tables, "benchmark"), out="hits").select("doc_id", "hits.*")
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    found = scan_licenses(read(spark, tables, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "spans",
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for each document and the offsets of toxic words."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    tagged = tag_toxicity(docs, fit_toxicity(spark, tables)).select("doc_id", "toxicity.*")
    return tagged.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "spans",
    )


def whole_number_vectors(spark: SparkSession, tables: str, scale: int) -> DataFrame:
    """The embeddings in steps of ``1/scale``, without those that hold a missing
    or non-finite component."""
    component = lambda x: F.floor(x.cast("double") * scale)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = read(spark, tables, "embeddings").where(F.forall("embedding", lambda x: F.coalesce(finite(x), F.lit(False))))
    return rows.select("vec_id", F.transform("embedding", component).alias("vector"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth
    vector, over components in steps of 1/1024."""
    vectors = whole_number_vectors(spark, tables, 1024)
    return top_k_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The number of unigram tokens of each document."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    return count_tokens(docs, read_pieces(tokenizer_file("piece_bpe_32k.model"))).select("doc_id", "n_tokens")


def documents_without_common_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without lines that ten documents share."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    lines = drop_common_lines(docs, min_docs=10).select("doc_id", "lines.*")
    return lines.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 2048."""
    return pack_documents(read(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), size=2048)


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether to crawl each page, by site rules or the spelling of its URL."""
    judged = judge_urls(read(spark, tables, "pages"), SITE_RULES)
    verdict = F.when(F.col("accept"), "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint and group of near duplicates."""
    groups = near_duplicate_groups(read(spark, tables, "documents"), shingle=3, bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without 100-byte strings seen earlier."""
    kept = remove_repeated_strings(read(spark, tables, "documents"), length=100)
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def documents_without_repeated_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeating words in each document (``doc_id``, ``text``), the
    one with the most repetitions, and digests of all runs and of the text left
    when each keeps one period."""
    found = add_runs(docs, out="repeats").select("doc_id", "repeats.*")
    before = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    # Of equal exponents the earlier run comes first; a stable order is not promised, so it is spelt out.
    order = lambda a, b: (
        F.when(before(a, b), -1)
        .when(before(b, a), 1)
        .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
        .otherwise(F.signum(a["period"] - b["period"]).cast("int"))
    )
    best = F.get(F.array_sort("runs", order), 0)
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    ).withColumn("exponent_milli", F.expr("1000 * length div period"))


def document_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """The number of byte-pair tokens of each document, with digests of their
    ids and of the text that they spell."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    docs = read(spark, tables, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer, out="ids", decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def clustered_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of each vector, over components in steps of 1/64, with the
    inertia of the cluster and of all."""
    vectors = whole_number_vectors(spark, tables, 64).withColumnRenamed("vec_id", "id")
    members, centroids = cluster_vectors(vectors, dimensions=64, clusters=16, rounds=3)
    members = store(members)
    inertia = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    ordered = F.array_sort(F.collect_list(F.struct("place", "value")))["value"].cast("array<string>")
    named = centroids.groupBy(F.col("number").alias("cluster")).agg(
        F.sha2(F.array_join(ordered, ",").cast("binary"), 256).alias("centroid_sha256")
    )
    total = members.agg(F.sum("distance").alias("inertia"))
    clusters = inertia.join(named, "cluster").crossJoin(total)  # one row a cluster
    return members.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
