"""Exact set-similarity join against all-pairs brute force."""

import itertools
import random
import re

import pytest

from marquee.operators.similarity import jaccard_self_join
from marquee.plans.catalog_queries import load_clean


def brute(sets, t):
    out = {}
    for (a, x), (b, y) in itertools.combinations(sorted(sets.items()), 2):
        j = len(x & y) / len(x | y)
        if j >= t:
            out[(a, b)] = j
    return out


@pytest.mark.parametrize("t", [0.5, 0.8, 0.9, 1.0])
def test_join_is_complete_and_exact(spark, t):
    rnd = random.Random(13)
    vocab = [f"w{i}" for i in range(30)]
    sets = {}
    for i in range(150):
        base = set(rnd.sample(vocab, rnd.randrange(1, 12)))
        if i % 5 == 0 and sets:
            base = set(sets[rnd.choice(sorted(sets))])
            if rnd.random() < 0.5:
                base.add(rnd.choice(vocab))
        sets[f"s{i:03d}"] = base
    # Exactly 0.9: 9 shared of 10.
    sets["edge_a"] = {f"e{i}" for i in range(10)}
    sets["edge_b"] = {f"e{i}" for i in range(9)}
    df = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()], "id string, tokens array<string>")
    got = {(r.id_a, r.id_b): r.jaccard for r in jaccard_self_join(df, "id", "tokens", t).collect()}
    exp = brute(sets, t)
    assert got.keys() == exp.keys()
    assert all(got[k] == pytest.approx(exp[k], abs=1e-12) for k in exp)


def test_pairs_are_compared_where_they_meet(spark):
    """Sets of few words share many signatures; pairs that aren't similar go no further."""
    df = spark.createDataFrame([("a", ["x", "y"]), ("b", ["x", "z"])], "id string, tokens array<string>")
    plan = jaccard_self_join(df, "id", "tokens", 0.9)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1
