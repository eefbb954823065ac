"""The corpus queries, column by column, against plain code over small tables.
All texts are made up for the test."""

import hashlib
import math
import random
import re

import pytest
import xxhash

from marquee.llm import queries

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents with copies, shared lines, missing and empty texts."""
    rng = random.Random(7)
    words = ["Tea", "river", "Émile", "go", "42", "stone", "CC", "by", "general", "public", "license"]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, menu = line(14), "  Home | News \t"
    texts = [None, "", " \n\t", "a", passage, f"say: {passage.upper()}!", line(120)]
    texts += [f"{menu}\n{line(30)}\nAll rights  reserved" for _ in range(12)]
    texts += [texts[6], texts[6] + " x", texts[7], "é" * 130, "é" * 130, line(9)]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = list(enumerate(texts, start=3))
    items = [("q1", passage), ("q2", "stone tea"), ("q3", None), ("q4", "!"), ("q5", passage + " more"), ("q2", "zebra")]
    vectors = [(i, [rng.uniform(-1, 1) for _ in range(4)]) for i in range(1, 230)]
    vectors += [(300, vectors[4][1]), (301, vectors[4][1]), (400, None), (500, [1.0, math.nan, 0.0, 0.0]), (600, [None, 1.0, 1.0, 1.0])]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder, dict(docs), items


def test_benchmark_contamination(spark, corpus):
    folder, docs, items = corpus
    windows = {}
    for item, text in items:
        w = WORD.findall(fold(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    expected = {}
    for key, text in docs.items():
        w, hit, found = WORD.findall(fold(text)), set(), set()
        for i in range(len(w)):
            for window, names in windows.items():
                if tuple(w[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        expected[key] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    got = queries.benchmark_contamination(spark, folder)
    assert rows(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_licence_phrases(spark, corpus):
    folder, docs, _ = corpus
    expected = {}
    for key, text in docs.items():
        w = WORD.findall(fold(text))
        places = [(i, label) for i in range(len(w)) for p, label in PHRASES.items() if w[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        expected[key] = (len(w), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))
    got = queries.document_licenses(spark, folder)
    assert rows(got, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    assert got.where("not score between 0 and 1").isEmpty()


def test_common_lines(spark, corpus):
    folder, docs, _ = corpus
    key = lambda line: fold(line.strip(" \t\n\x0b\x0c\r"))
    held = [{key(x) for x in (t or "").split("\n")} for t in docs.values()]
    common = {k for ks in held for k in ks if k and sum(k in h for h in held) >= 10}
    expected = {}
    for doc, text in docs.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in common]
        expected[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert common and rows(queries.documents_without_common_lines(spark, folder), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_near_duplicates(spark, corpus):
    folder, docs, _ = corpus
    prints = {}
    for key, text in docs.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    group = {k: k for k in docs}
    for _ in docs:
        group = {a: min(group[b] for b in docs if (prints[a] ^ prints[b]).bit_count() <= 3) for a in docs}
    expected = {k: (f"{prints[k]:016x}", group[k]) for k in docs}
    assert rows(queries.document_near_duplicates(spark, folder), "doc_id", "fingerprint", "component_id") == expected


def test_nearest_vectors(spark, corpus):
    folder = corpus[0]
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    fine = {i: [math.floor(1024 * x) for x in v] for i, v in stored if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in fine if i % 100 == 0):
        scored = sorted((-sum(a * b for a, b in zip(fine[q], v)), i) for i, v in fine.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:10], start=1)}
    got = queries.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert len(expected) == 30 and {tuple(r) for r in got} == expected and len(got) == 30


def test_repeated_strings(spark, corpus):
    folder, docs, _ = corpus
    seen, expected = set(), {}
    for key, text in sorted(docs.items()):
        data, cover = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                cover |= set(range(i, i + 100))
            seen.add(data[i : i + 100])
        kept = bytes(b for i, b in enumerate(data) if i not in cover)
        expected[key] = (len(data), len(cover), sum(i - 1 not in cover for i in cover), hashlib.sha256(kept).hexdigest())
    got = queries.documents_without_repeated_strings(spark, folder)
    assert rows(got, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected
