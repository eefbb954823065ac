"""Benchmark, licence, toxicity and token-count scans against plain versions.
All texts are made up for these tests."""

import os
import random
import re

import pytest

from marquee.llm import decontamination, license_scan, toxicity
from marquee.llm.token_counts import PieceCounter, count_tokens, read_pieces

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words(text):
    return WORDS.findall((text or "").translate(ASCII_LOWER))


def brute_hits(text, items, size):
    w, hit, found = words(text), set(), set()
    for item, passage in items:
        p = words(passage)
        for k in range(max(1, len(p) - size + 1) if p else 0):
            window = p[k : k + size]
            for i in range(len(w) - len(window) + 1):
                if w[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(w), len(hit), sorted(found)


def test_benchmark_scan_equals_brute_force(spark):
    rng = random.Random(1)
    word = lambda: rng.choice(["a", "B", "c", "É", "7", "dd"])
    line = lambda n: rng.choice([" ", ", ", "\n"]).join(word() for _ in range(n))
    items = [(k, line(rng.randint(3, 8))) for k in range(12)] + [(3, "x y"), (None, "q r s t"), (77, None), (78, "..."), (12, "z")]
    texts = [line(rng.randint(0, 80)) for _ in range(60)]
    texts += [None, "", "!!", "X-Y", "ax y", "q R s T u", "z " * 500, texts[0], texts[0]]
    docs = spark.createDataFrame([(t, k, "own") for k, t in enumerate(texts)], "text string, doc_id long, hits string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.scan_for_benchmark(docs, bench, out="hits", window=4).collect()
    assert {r["doc_id"]: (r["hits"]["n_words"], r["hits"]["n_hit"], r["hits"]["items"]) for r in got} == {
        k: brute_hits(t, items, 4) for k, t in enumerate(texts)
    }
    for r in got:
        assert sum(len(words(r["text"][s["start"] : s["end"]])) for s in r["hits"]["spans"]) == r["hits"]["n_hit"]
    kept = decontamination.drop_contaminated(docs, bench, window=4)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r["hits"]["n_hit"] == 0 for r in got)


def test_benchmark_scan_without_benchmark_or_documents(spark):
    docs = spark.createDataFrame([("a b",), (None,)], "text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, none).count() == 2
    assert decontamination.drop_contaminated(docs.limit(0), none).count() == 0
    with pytest.raises(ValueError):
        decontamination.drop_contaminated(docs, docs.selectExpr("1L item_id", "text"), max_benchmark_bytes=1)


def test_licence_phrases_equal_brute_force(spark):
    rng = random.Random(2)
    parts = ["CC", "by", "General", "public", "license", "All", "rights", "reserved", "Rights", "é", "\u212a"]
    texts = [rng.choice([" ", "-", ". "]).join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", "...", "cc", "CC BY", "CC BY", "cc by " * 300]
    docs = spark.createDataFrame([(k // 2, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, row int")
    got = license_scan.scan_licenses(docs, notices={}).collect()

    def brute(text):
        w, places, labels = words(text), [], set()
        for phrase, label in license_scan.PHRASES.items():
            p = phrase.split()
            at = [i for i in range(len(w)) if w[i : i + len(p)] == p]
            places, labels = places + at, labels | ({label} if at else set())
        return len(w), sorted(places), sorted(labels)

    assert sorted((r["doc_id"], r["n_words"], r["places"], r["phrase_labels"]) for r in got) == sorted(
        (k // 2, *brute(t)) for k, t in enumerate(texts)
    )


def test_licence_notices_survive_small_changes(spark):
    apache = next(n for n, label in license_scan.NOTICES.items() if label == "apache").split()
    changed = apache[:9] + ["really"] + apache[9:]
    docs = spark.createDataFrame(
        [(1, "x y " + " ".join(apache)), (2, " ".join(changed)), (3, " ".join(apache[:5])), (4, "you may use this file")],
        "doc_id long, text string",
    )
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    assert [got[k]["labels"] for k in (1, 2, 3, 4)] == [["apache"], ["apache"], [], []]
    assert got[1]["spans"][0]["start"] == 2 and got[1]["score"] == 1.0 and 0.6 <= got[2]["score"] < 1
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_toxic_words_are_learnt_from_document_labels(spark):
    rng = random.Random(3)
    clean = ["".join(rng.choice("aeioustrn") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    insults = ["zgrub", "zgrubber", "vokkle"]

    def doc(toxic):
        w = rng.choices(clean, k=rng.randint(5, 80))
        for _ in range(3 * toxic):
            w.insert(rng.randrange(len(w)), rng.choice(insults))
        return " ".join(w), toxic, "own"

    rows = [doc(k % 4 == 0) for k in range(800)] + [("x", None, "own"), (None, 1, "own"), ("", 0, "own")]
    rows = [(t, None if y is None else int(y), o) for t, y, o in rows]
    table = spark.createDataFrame(rows, "text string, toxic int, score string")
    marked = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string, toxic int, score string")
    tagger = toxicity.train_tagger(marked, marked.select("doc_id", "toxic"))
    new = spark.createDataFrame([(t, int(y), o) for t, y, o in (doc(k % 2 == 0) for k in range(200))], table.schema)
    got = toxicity.tag_toxicity(new, tagger, out="score").collect()
    assert sum((r["score"]["score"] >= 0.3) == (r["toxic"] == 1) for r in got) >= 196
    tagged = [r["text"][s["start"] : s["end"]] for r in got for s in r["score"]["spans"]]
    assert len(tagged) >= 270 and sum(w in insults for w in tagged) >= 0.97 * len(tagged)
    odd = spark.createDataFrame([(None,), ("",), ("zgrub " * 5000,), ("...",)], "text string")
    scores = [r["toxicity"]["score"] for r in toxicity.tag_toxicity(odd, tagger).collect()]
    assert scores[0] == scores[1] == scores[3] < 0.3 < scores[2]


def test_forward_backward_equals_enumeration():
    import itertools

    import numpy as np

    t = toxicity.Tagger({" bad ": 3.0, " ba": 1.0}, -1.5, np.array([[0.2, -0.7], [-0.3, 0.9]]), (1, 1, 0))
    t.prepare()
    w = "so bad a day for bats and bad bad luck".split()
    weight = [(-1.5 + 3.0 * (x == "bad") + 1.0 * x.startswith("ba")) for x in w]
    total, toxic = 0.0, [0.0] * len(w)
    for states in itertools.product((0, 1), repeat=len(w)):
        score = sum(s * e for s, e in zip(states, weight)) + sum(t.moves[a, b] for a, b in zip(states, states[1:]))
        start = t.move[0, states[0]]  # the field starts from the clean state
        p = np.exp(score) * start
        total += p
        toxic = [x + p * s for x, s in zip(toxic, states)]
    _, places, got = t.marginals(" ".join(w))
    assert places == [1, 5, 7, 8]
    assert np.allclose(got, [toxic[k] / total for k in places])


def test_without_toxic_examples_nothing_is_toxic(spark):
    table = spark.createDataFrame([(1, "a b", 0), (2, "c", None)], "doc_id long, text string, toxic int")
    got = toxicity.tag_toxicity(table, toxicity.train_tagger(table, table)).collect()
    assert all(r["toxicity"]["score"] < 0.01 for r in got)


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_token_counts_equal_the_tokenizer(spark, sf0001, byte_fallback):
    from tokenizers import Tokenizer, models, pre_tokenizers

    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0, byte_fallback=byte_fallback))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    texts = [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    texts += ["", " ", "  a  b ", "\n\n\tx", "ꙮꙮ ꙮa", "▁a▁", "a" * 3000, "🙂🙂 é", " leading", "ab" * 40 + "ꙮ"]
    docs = spark.createDataFrame([(t, k, 1) for k, t in enumerate(texts)], "text string, id int, n_tokens int")
    got = {r["id"]: r["n_tokens"] for r in count_tokens(docs, pieces, byte_fallback=byte_fallback).collect()}
    assert got == {k: len(exact.encode(t, add_special_tokens=False).ids) if t else 0 for k, t in enumerate(texts)}


def test_equal_scores_are_cut_as_the_tokenizer_cuts_them():
    from tokenizers import Tokenizer, models

    rng = random.Random(4)
    for _ in range(200):
        some = {"".join(rng.choice("ab▁") for _ in range(rng.randint(1, 4))) for _ in range(8)} | {"a"}
        pieces = [(p, -float(rng.randint(1, 3))) for p in sorted(some)]
        exact = Tokenizer(models.Unigram([("<unk>", -1.0), *pieces], unk_id=0, byte_fallback=False))
        counter = PieceCounter(pieces, byte_fallback=False)
        for _ in range(20):
            word = "▁" + "".join(rng.choice("abc") for _ in range(rng.randint(0, 12)))
            assert counter.count_segment(word) == len(exact.encode(word).ids), (pieces, word)
