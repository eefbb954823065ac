"""Line, document and substring de-duplication against plain versions.  All
texts are made up for these tests."""

import random
from collections import Counter

import numpy as np
import xxhash

from marquee.llm import line_dedup, simhash, substring_dedup

BLANK = " \t\n\x0b\x0c\r"
ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def key(line):
    return line.strip(BLANK).translate(ASCII_LOWER)


def line_texts():
    rng = random.Random(1)
    lines = [f"Line {k}" for k in range(30)] + ["", "  ", "\u00a0x", "É a", "é a", "menu ", "\tMENU\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 12))) for _ in range(80)]
    return texts + [None, "", "\n", "menu\n" * 400, texts[0], texts[0]]


def test_common_lines_equal_brute_force(spark):
    texts = line_texts()
    docs = spark.createDataFrame([(k // 2, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, lines string")
    common = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")} - {""})
    want = []
    for k, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if common[key(x)] < 10]
        want.append((k // 2, "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = line_dedup.drop_common_lines(docs, min_docs=10).collect()
    assert Counter((r["doc_id"], *r["lines"]) for r in got) == Counter(want)
    assert line_dedup.drop_common_lines(docs.limit(0)).count() == 0


def test_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame([(10, "b\nx"), (9, "a\nX \nx"), (11, "x"), (None, "c")], "doc_id long, text string")
    got = line_dedup.drop_common_lines(docs, min_docs=2, keep_first=True).collect()
    assert {r["doc_id"]: r["lines"]["text"] for r in got} == {10: "b", 9: "a\nX ", 11: "", None: "c"}


def test_filters_merge_over_partitions(spark):
    docs = spark.createDataFrame([(f"once {k}\ntwice {k % 50}",) for k in range(100)], "text string").repartition(7)
    bits = line_dedup.repeated_line_filter(docs)
    has = lambda names: line_dedup._has(bits, np.array([xxhash.xxh64_intdigest(n.encode()) for n in names], np.uint64))
    assert has([f"twice {k}" for k in range(50)]).all()
    assert has([f"once {k}" for k in range(100)]).sum() <= 1


def brute_fingerprint(text):
    w = [x for x in (text or "").translate(ASCII_LOWER).translate({ord(c): " " for c in BLANK}).split(" ") if x]
    shingles = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(ids, prints, bits):
    """Smallest id reachable over prints that differ in at most ``bits``."""
    p = np.array(prints, np.uint64)
    near = np.bitwise_count(p[:, None] ^ p[None, :]) <= bits
    label = np.array(ids)
    while True:
        lower = np.where(near, label[None, :], label.max()).min(axis=1)
        if (lower == label).all():
            return label.tolist()
        label = lower


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(4))
    texts = []
    for _ in range(40):
        base = [word() for _ in range(rng.randint(1, 120))]
        for _ in range(rng.randint(1, 5)):
            texts.append(rng.choice([" ", "\n", " \t"]).join(base))
            base[rng.randrange(len(base))] = word()
    texts += [None, "", " \n", "One", "one", "a b", "\u00a0", "x " * 20000]
    order = rng.sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(order, texts)], "doc_id long, text string, fingerprint int")
    prints = [brute_fingerprint(t) for t in texts]
    want = dict(zip(order, zip(prints, groups(order, prints, 3))))
    got = simhash.near_duplicate_groups(docs, bits=3).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in got} == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in want.values()})
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    a, b, c, d = (" ".join(f"{name}{k}" for k in range(40)) for name in "abcd")
    rows = [(None, a, "x"), (None, a, "x"), (None, a, "y"), (None, b, "x"), (9, b, "x"), (5, c, "x"), (5, c, "x"), (5, d, "x"), (6, d, "x")]
    docs = spark.createDataFrame(rows + [(None, None, None), (None, "", None)], "doc_id long, text string, source string")
    kept = simhash.drop_near_duplicates(docs.repartition(4)).collect()
    assert Counter((r["doc_id"], r["text"] or "") for r in kept) == Counter([(None, a), (9, b), (5, c), (5, d), (None, "")])


def test_tree_loses_no_link(spark):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 63, 1500, np.uint64) * 2
    for bits in (1, 2, 3, 3):
        flips = np.zeros(len(prints), np.uint64)
        for _ in range(bits):
            flips ^= np.uint64(1) << rng.integers(0, 64, len(prints), np.uint64)
        prints = np.unique(np.concatenate([prints, (prints ^ flips)[:700]]))
    hub = prints[0] ^ (np.uint64(1) << np.arange(64, dtype=np.uint64))
    prints = np.unique(np.concatenate([prints, hub, hub ^ np.uint64(5)]))
    table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    links = simhash.near_links(table, bits=3, shard_size=200, sample_size=500).collect()
    at = {int(x): k for k, x in enumerate(prints.view(np.int64))}
    label = list(range(len(prints)))

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a, b in links:
        a, b = sorted((root(at[a]), root(at[b])))
        label[b] = a
    assert [root(k) for k in range(len(prints))] == groups(list(range(len(prints))), prints, 3)


def brute_repeats(docs, length):
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0], d[1] or "")):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, bool)
        for p in range(len(data) - length + 1):
            window = data[p : p + length]
            if window in seen:
                gone[p + 1 : p + 1 + length] = True
            seen.add(window)
        runs = int((gone[1:] & ~gone[:-1]).sum())
        out.append((doc_id, len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone[1:]) if not g)))
    return Counter(out)


def test_repeated_strings_equal_brute_force(spark):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcé ") for _ in range(n))
    shared = [text(rng.randint(40, 400)) for _ in range(25)]
    docs = []
    for k in range(250):
        t = "".join(rng.choice(shared) if rng.random() < 0.5 else text(60) for _ in range(rng.randint(0, 6)))
        cut = rng.randrange(len(t)) if t else 0
        docs.append((k * 3, t[:cut] + "X" + t[cut + 1 :] if rng.random() < 0.3 else t))
    docs += [(5000, "ab" * 300), (5001, "a" * 500), (5002, "a" * 99), (5003, "a" * 100), (5004, None), (5005, "")]
    docs += [(7, docs[0][1]), (8, shared[0]), (8, shared[0]), (8, shared[1]), (None, shared[2] * 2), (-4, shared[3])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, chunk int")
    got = substring_dedup.remove_repeated_strings(table, length=100, chunk_bytes=9000).collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == brute_repeats(docs, 100)
    assert substring_dedup.remove_repeated_strings(table.limit(0)).count() == 0
