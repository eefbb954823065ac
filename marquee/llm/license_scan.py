"""Find licence notices by diagonal voting.

Every run of words of a document is looked up, by hash, among the positions of
a few notice templates.  A match votes for its diagonal: the document position
minus the template position.  A notice that was copied whole puts all its votes
on one diagonal; a changed or missing word moves the rest to a neighbouring
one, so neighbours are merged before a span is judged by how much of the
template it covers.

Short phrases are templates too, and count wherever all their words stand.
The templates are a short fixed list, so they are broadcast; everything is
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Words with A-Z still in either case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that name a licence wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual wordings of licence notices.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files (the Software), to deal in the Software without restriction": "mit",
    "Released under the MIT License": "mit",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except "
    "in compliance with the License": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is dedicated to the public domain": "public-domain",
}


def _template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str], gram: int) -> DataFrame:
    """A row for each template position: the words of its gram, the hash of the
    first two, and what it belongs to."""
    rows = []
    for n, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        words = "".join(c if c.isalnum() else " " for c in text).lower().split()
        size = 2 if n < len(phrases) else gram
        if len(words) < size:
            raise ValueError(f"{text!r} has fewer than {size} words")
        count = len(words) - size + 1
        rows += [(n, label, n < len(phrases), k, size, count, words[k : k + size]) for k in range(count)]
    schema = "template int, label string, phrase boolean, place int, size int, grams int, words array<string>"
    return spark.createDataFrame(rows, schema).withColumn("key", F.xxhash64(F.col("words")[0], F.col("words")[1]))


def _is_word(word: Column, k: int) -> Column:
    """The document's word equals the template's k-th, if it has one."""
    want = F.get("words", F.lit(k))
    return want.isNull() | (F.translate(word, UPPER, LOWER) == want)


def scan_licenses(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
    gram: int = 4,
    slack: int = 3,
    least: float = 0.6,
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_words``, and

    * ``places``: sorted first words of all phrase occurrences, from 0;
    * ``phrase_labels`` and ``labels``: sorted labels of phrases, and of
      phrases and notices;
    * ``spans``: label, first word, word after the last, and covered share of
      each notice found;
    * ``score``: 1 with a phrase, else the largest share of a notice covered.

    A notice counts if at least ``least`` of its grams stand in order, with up
    to ``slack`` words put in or left out at a time.  Missing and empty texts
    have no words.  Rows that share an id are judged apart.
    """
    grams = F.broadcast(
        _template_grams(docs.sparkSession, PHRASES if phrases is None else phrases, NOTICES if notices is None else notices, gram)
    )
    doc_words = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(doc_id).alias("doc_id"),
        F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(WORD), F.lit(0)).alias("doc_words"),
    )
    each = doc_words.select("*", F.posexplode_outer("doc_words").alias("at", "word"))
    word = [F.col("word"), *(F.get("doc_words", F.col("at") + k) for k in range(1, gram))]
    each = each.select(
        "row", "doc_id", "at", F.size("doc_words").alias("n_words"), *[w.alias(f"w{k}") for k, w in enumerate(word)],
        F.xxhash64(F.lower(word[0]), F.lower(word[1])).alias("key"),
    )
    same = each["key"] == grams["key"]
    for k in range(gram):
        same &= _is_word(F.col(f"w{k}"), k)
    # The first word's row stays in any case and stands for the document.
    hits = each.join(grams, same, "left").where(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
    votes = hits.groupBy("row", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        *[F.first(c).alias(c) for c in ("doc_id", "n_words", "label", "phrase", "grams")],
        F.count("template").alias("votes"),
        F.min("at").alias("start"),
        F.max(F.col("at") + F.col("size")).alias("end"),
    )
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("phrase"), 0).otherwise(slack)
    merged = (
        votes.withColumn("group", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
        .groupBy("row", "template", "group")
        .agg(
            *[F.first(c).alias(c) for c in ("doc_id", "n_words", "label", "phrase", "grams")],
            F.least(F.sum("votes") / F.first("grams"), F.lit(1.0)).alias("share"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )
    found = F.when(F.col("phrase"), F.col("share") == 1).otherwise(F.col("share") >= least)
    phrase, notice = found & F.col("phrase"), found & ~F.col("phrase")
    span = F.struct("label", "start", "end", "share")
    return merged.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_list(F.when(phrase, F.col("start")))).alias("places"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set(F.when(found, F.col("label")))).alias("labels"),
        F.array_sort(F.collect_list(F.when(notice, span))).alias("spans"),
        F.coalesce(F.max(F.when(phrase, 1.0).when(~F.col("phrase"), F.col("share"))), F.lit(0.0)).alias("score"),
    ).drop("row")
