"""Periodic runs, clustering and byte-pair encoding against plain versions.
All texts are made up for these tests."""

import hashlib
import itertools
import os
import random
from types import SimpleNamespace

import numpy as np
import pytest

from marquee.llm import queries
from marquee.llm.byte_pairs import Lexicon, Vocabulary, compile_lexicon, decode_texts, encode_batch, encode_texts
from marquee.llm.clustering import cluster_vectors
from marquee.llm.packing import TextEncoder
from marquee.llm.periodic_runs import add_runs, collapse_runs, find_runs


def runs_by_comparing(words, least, repeats):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, repeats * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted((a, b, q) for (a, b), q in found.items())


def test_runs_equal_those_found_by_comparing():
    rng = random.Random(5)
    for _ in range(3000):
        words = [rng.randrange(rng.choice((1, 2, 3, 20))) for _ in range(rng.randrange(80))]
        for _ in range(rng.randrange(3)):
            if words:
                start, period = rng.randrange(len(words)), rng.randrange(1, 9)
                for i in range(start + period, min(len(words), start + rng.randrange(50))):
                    words[i] = words[i - period]
        for least, repeats in ((6, 4), (4, 3)):
            assert find_runs(words, least, repeats) == runs_by_comparing(words, least, repeats)


def test_long_runs():
    assert find_runs(["na"] * 100_000) == [(0, 100_000, 1)]
    assert find_runs([i % 700 for i in range(50_000)]) == [(0, 50_000, 700)]
    assert collapse_runs(list("xababababy"), [(1, 9, 2)]) == list("xaby")


def test_runs_of_odd_rows(spark):
    rows = [(1, None, "a"), (1, "", "b"), (2, "ho " * 9 + "end", "c"), (2, "ho " * 9 + "end", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats string")
    got = [(r["doc_id"], r["repeats"]["n_words"], len(r["repeats"]["runs"]), r["repeats"]["text"]) for r in add_runs(docs).collect()]
    assert got == [(1, 0, 0, ""), (1, 0, 0, ""), (2, 10, 1, "ho end"), (2, 10, 1, "ho end")]
    assert add_runs(docs.limit(0)).count() == 0


def test_summary_of_runs(spark):
    text = "x " + "a b " * 5 + "c " * 9 + "d"
    row = queries.documents_without_repeated_runs(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 11, 9, 1, 9000)
    assert row["runs_sha256"] == hashlib.sha256(b"1,10,2\n11,9,1\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"x a b c d").hexdigest()


def lloyd(vectors, clusters, rounds):
    order = sorted(vectors, key=lambda v: hashlib.sha256(f"1:{v}".encode()).hexdigest())
    x = np.array([vectors[v] for v in order])
    centroids = x[:clusters].copy()
    for turn in range(rounds + 1):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if turn < rounds:
            for k in set(nearest.tolist()):
                centroids[k] = x[nearest == k].sum(axis=0) // (nearest == k).sum()
    return {v: (int(k), int(d[k])) for v, k, d in zip(order, nearest, distances)}, centroids


@pytest.mark.parametrize("width", [2, 3, 16])
def test_clusters_equal_plain_lloyd(spark, width):
    rng = np.random.default_rng(width)
    vectors = {k: rng.integers(-9, 10, 5).tolist() for k in range(60)} | {100 + k: [3, 1, 4, 1, 5] for k in range(40)}
    odd = [(200, None), (201, [1, 2]), (202, [1, None, 2, 3, 4])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "id long, vector array<bigint>").repartition(3)
    members, centroids = cluster_vectors(rows, 5, clusters=4, rounds=2, width=width, rows=7)
    expected, places = lloyd(vectors, 4, 2)
    assert {r["id"]: (r["cluster"], r["distance"]) for r in members.collect()} == expected
    assert {(r["number"], r["place"]): r["value"] for r in centroids.collect()} == {(k, j): places[k][j] for k in range(4) for j in range(5)}


def test_clusters_of_few_vectors(spark):
    rows = spark.createDataFrame([(1, [0, 0]), (1, [0, 0])], "id long, vector array<bigint>")
    assert [tuple(r) for r in cluster_vectors(rows, 2, clusters=4)[0].collect()] == [(1, 0, 0)] * 2
    assert cluster_vectors(rows.limit(0), 2)[0].count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def published(tokenizer):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer)


def test_ids_equal_the_published_tokenizer(tokenizer):
    vocabulary, other, rng = Vocabulary(tokenizer), published(tokenizer), random.Random(2)
    known = [" the", "the", " there", "ing", " harbour", "\n"]
    lexicon = Lexicon(compile_lexicon([(w.encode(), vocabulary.encode_word(w)) for w in known]))
    signs = [*"  \n\n\t\r'stdverml' aB1!?.,\x1c\x85\xa0 　éß漢٣²😀́‍՘⃁", *known, "<|endoftext|>", "'re"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(16))) for _ in range(4000)]
    texts += [" " * 100_000 + "a", "ab" * 5_000, "x" * 600]
    expected = [other.encode(t, add_special_tokens=False).ids for t in texts]
    got = [x.tolist() for x in encode_batch(texts, vocabulary, lexicon)]
    assert got == expected
    assert [vocabulary.decode(x) for x in got] == [other.decode(x, skip_special_tokens=False) for x in expected]


def test_parts_merged_side_by_side_equal_single_ones(tokenizer):
    vocabulary, rng = Vocabulary(tokenizer), random.Random(4)
    parts = ["".join(rng.choices(" theinga1é漢", k=rng.randrange(30))).encode() for _ in range(3000)]
    parts += [b"", b"x" * 64, b"ab" * 400, b"a", b" harbour"]
    assert vocabulary.merge_many(parts) == [vocabulary.merge(x) for x in parts]
    assert vocabulary.merge_many([]) == [] and vocabulary.merge_many([b""]) == [[]]


def test_tokenizer_is_asked_about_characters_not_words(tokenizer, monkeypatch):
    real, asked = published(tokenizer), []

    def ask(text):
        asked.append(text)
        return real.pre_tokenizer.pre_tokenize_str(text)

    counted = SimpleNamespace(pre_tokenizer=SimpleNamespace(pre_tokenize_str=ask))
    monkeypatch.setattr("tokenizers.Tokenizer", SimpleNamespace(from_str=lambda source: counted))
    words = [" " + "".join(w) for w in itertools.product("éèaß", repeat=5)]
    got = encode_batch(words, Vocabulary(tokenizer), Lexicon(compile_lexicon([])))
    assert [x.tolist() for x in got] == [real.encode(w, add_special_tokens=False).ids for w in words]
    assert len(asked) <= 3 * len(" éèaß")


def test_words_are_those_of_the_published_tokenizer(tokenizer):
    texts = ["It's 'so' we'll'd  \n go,", None, "", "s \u3000\u3000x<|endoft", "ext|>'", "re <|endoftext|>'s"]
    words, bounds = Vocabulary(tokenizer).split(texts)
    got = [[w.decode() for w in words[a:b].to_pylist()] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
    split = lambda t: [t[a:b] for _, (a, b) in published(tokenizer).pre_tokenizer.pre_tokenize_str(t)]
    assert got == [*(split(t or "") for t in texts[:5]), ["re", " ", "<|endoftext|>", "'s"]]


def test_texts_decoded_together_equal_single_ones(tokenizer):
    vocabulary = Vocabulary(tokenizer)
    texts = [np.array(x, np.int32) for x in ([], vocabulary.encode_word("Tide é"), vocabulary.encode_word("é")[:1], [50256])]
    cut = [np.array([vocabulary.of_byte[0xC3]], np.int32), *texts]  # half a character
    assert vocabulary.decode_many(cut) == [vocabulary.decode(x) for x in cut]
    assert vocabulary.decode_many(texts[:1]) == [""] and vocabulary.decode_many([]) == []


def test_lexicon_finds_its_words_only():
    words = {b"tap": [1], b"taps": [2, 3], b"top": [], b"tops": [4], b"": [5]}
    lexicon = Lexicon(compile_lexicon(list(words.items())))
    found = lexicon.find([*words, b"ta", b"tapss", b"x"])
    assert [lexicon.ids_of(k) for k in found[:5]] == list(words.values()) and found[5:].tolist() == [-1] * 3
    assert Lexicon(compile_lexicon([])).find([b"a", b""]).tolist() == [-1, -1]
    shared = compile_lexicon([(w, []) for w in (b"tap", b"taps", b"top", b"tops")])
    assert shared[1] == 5  # states: the ends are shared


def test_round_trip_of_odd_rows(spark, tokenizer):
    rows = [(1, None, 0), (2, "", 0), (3, "Tide and time", 0), (3, "Tide and time", 0)]
    docs = encode_texts(spark.createDataFrame(rows, "doc_id long, text string, token_ids int"), tokenizer, decoded="spelt")
    got = decode_texts(docs, tokenizer).collect()
    ids = published(tokenizer).encode("Tide and time", add_special_tokens=False).ids
    assert [r["token_ids"] for r in got] == [[], [], ids, ids]
    assert [r["decoded"] for r in got] == [r["spelt"] for r in got] == ["", "", "Tide and time", "Tide and time"]


def test_packing_takes_long_white_space(tokenizer):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = TextEncoder(file.read(), {"<|endoftext|>": 50256})
    text = "Far  <|endoftext|>" + " " * 2_000_000 + "out\n\n"
    assert encoder.encode(text).tolist() == published(tokenizer).encode(text, add_special_tokens=False).ids
