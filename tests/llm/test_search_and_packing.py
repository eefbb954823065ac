"""Top-k search, packing and URL judging against plain versions.  All rows are
made up for these tests."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from marquee.llm import packing, topk, url_filter


def brute_top(queries, vectors, k):
    out = []
    for i, q in queries:
        scores = sorted((-int(np.dot(q, v)), j) for j, v in vectors if j != i and len(v) == len(q))
        out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4096, 16384), (7, 150)])
def test_top_k_equals_brute_force(spark, blocks):
    rng = np.random.default_rng(1)
    centres = rng.integers(-1000, 1000, (12, 8))
    rows = [(k, (centres[k % 12] + rng.integers(-40, 40, 8)).tolist()) for k in range(900)]
    rows += [(900 + k, rows[k][1]) for k in range(30)] + [(990, [0] * 8), (991, [1, 2]), (992, [3, 4]), (993, [2**28 + 1] + [3] * 7)]
    odd = [(994, None), (995, [1, None, 3]), (996, []), (None, [1] * 8)]
    schema = "vec_id long, vector array<long>"
    vectors = spark.createDataFrame(rows + odd, schema)
    queries = [r for r in rows if r[0] % 20 == 0 or r[0] > 990]
    asked = spark.createDataFrame(queries + odd + queries[:3], schema)
    got = topk.top_k_products(asked, vectors, 10, *blocks).collect()
    assert sorted(tuple(r) for r in got) == brute_top(queries, rows, 10)
    assert topk.top_k_products(asked.limit(0), vectors).count() == 0
    assert topk.top_k_products(asked, vectors.limit(0)).count() == 0


def test_top_k_survives_tasks_that_run_again(spark):
    """Blocks follow from the rows' values, not from their order, which may
    differ when a lost task runs again; repeated candidates still each count."""
    rows = [(k % 40, [k % 40, 3]) for k in range(200)] + [(50, [99, 9])] * 30
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k_products(vectors, vectors.repartition(5), 7, 6, 20)
    assert found._jdf.queryExecution().analyzed().deterministic()
    assert sorted(tuple(r) for r in found.collect()) == brute_top([(i, list(v)) for i, v in {(i, tuple(v)) for i, v in rows}], rows, 7)


def test_top_k_meets_across_partitions(spark):
    """Blocks of both sides meet when shuffle partitions stay apart."""
    rows = [(k, [k, 3]) for k in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        found = topk.top_k_products(vectors, vectors, 5, 20, 15).collect()
    finally:
        spark.conf.unset(merge)
    assert sorted(tuple(r) for r in found) == brute_top(rows, rows, 5)


def check_packing(rows, size):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


def test_packed_documents_come_back_whole(spark, sf0001):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    texts += [None, "", "a<|endoftext|>b", "ꙮ🙂 \n\n  x", "a b " * 3000, "same", "same"]
    docs = spark.createDataFrame([(k, t, 3) for k, t in enumerate(texts)], "doc_id long, text string, piece int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = packing.pack_documents(docs, file, size=512, with_ids=True).collect()
    made = check_packing(got, 512)
    pieces = defaultdict(list)
    for r in got:
        assert zlib.crc32(r["ids"]) == r["ids_crc32"] and len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append((r["piece"], r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for k, t in enumerate(texts):
        parts = sorted(pieces[k])
        ids = [i for _, _, p in parts for i in p]
        assert ids == [*exact.encode(t or "", add_special_tokens=False).ids, 0]
        assert [s for _, s, _ in parts] == np.cumsum([0, *(len(p) for _, _, p in parts)])[:-1].tolist()
        assert all(len(p) == 512 for _, _, p in parts[1:])
    assert made <= 1.05 * sum(r["length"] for r in got) / 512 + 1
    assert packing.pack_documents(docs.limit(0), file).count() == 0


def test_pieces_are_handed_on_in_small_portions(spark, monkeypatch):
    texts = [(k, None if k == 3 else "one two three " * k) for k in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = lambda: sorted(map(tuple, packing.tokenize_pieces(docs, file, size=16, with_ids=True).collect()))
    whole = pieces()
    monkeypatch.setattr(packing, "TEXTS_TOGETHER", 3)
    monkeypatch.setattr(packing, "TOKENS_TOGETHER", 10)
    assert pieces() == whole and {row[0] for row in whole} == set(range(20))


def test_plan_uses_every_piece_and_few_sequences():
    rng = random.Random(2)
    for size, n in ((10, 40), (64, 500), (256, 5000), (50, 0), (30, 1)):
        counts = np.zeros(size + 1, np.int64)
        for _ in range(n):
            counts[min(size, 1 + int(rng.expovariate(4 / size)))] += 1
        plan, used = packing.plan_sequences(counts), np.zeros_like(counts)
        for times, lengths in plan:
            assert sum(lengths) <= size and times > 0
            for x in lengths:
                used[x] += times
        assert (used == counts).all()
        least = -(-int((counts * np.arange(size + 1)).sum()) // size)
        assert sum(t for t, _ in plan) <= least + max(1, least // 50)


def test_repeated_pieces_get_places_of_their_own(spark):
    rows = spark.createDataFrame([(1, 0, 5)] * 300 + [(None, 0, 3)] * 100, "doc_id long, piece int, length long")
    got = packing.pack_pieces(rows, 8).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in got}) == 400
    assert check_packing(got, 8) == 300


RULES = {"org/": True, "com/fr/": True, "example.org/es/": False, "example.org/en/1": False, "com/de/": False}


def test_rules_and_url_parts(spark):
    cases = {
        "https://A.Example.ORG/es/3?x#y": ("a.example.org", "/es/3", "example.org/es/"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "http://myexample.org/en/12": ("myexample.org", "/en/12", "org/"),
        "http://example.org": ("example.org", "", None),
        "x.com/fr/": ("", "", None),
        "http://x.com/fr": ("x.com", "/fr", None),
        "http://x.com?/fr/": ("x.com", "", None),
        "a://b.com/de/://c.org/": ("b.com", "/de/://c.org/", "com/de/"),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = spark.createDataFrame([(k, u, "own") for k, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert [(got[k]["host"], got[k]["path"], got[k]["rule"]) for k in range(len(cases))] == list(cases.values())
    assert all(got[k]["accept"] == RULES[r[2]] for k, r in enumerate(cases.values()) if r[2])
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0
    assert all(r["accept"] for r in url_filter.judge_urls(pages, {}).collect())


def test_spelling_decides_the_rest(spark):
    rng = random.Random(3)
    good = lambda: "".join(rng.choice(["tion", "ing", "re", "con"]) for _ in range(4))
    bad = lambda: "".join(rng.choice(["xxx", "zq", "casino", "777"]) for _ in range(4))
    urls = [(k, f"http://{good()}.org/") for k in range(300)] + [(k + 300, f"http://{bad()}.com/de/") for k in range(300)]
    urls += [(k + 600, f"http://{good()}.net/") for k in range(100)] + [(k + 700, f"http://{bad()}.net/") for k in range(100)]
    rows = spark.createDataFrame(urls, "page_id long, url string")
    got = {r["page_id"]: r["accept"] for r in url_filter.judge_urls(rows, {"org/": True, "com/de/": False}).collect()}
    assert sum(got[k] for k in range(600, 700)) >= 95 and sum(got[k] for k in range(700, 800)) <= 5
