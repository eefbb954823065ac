"""Find words that repeat with a short period, such as a sentence printed over
and over, and keep one copy of each.

A run is a stretch of words that equals itself shifted by its period.  Texts
are searched in a compressed form: Re-Pair replaces the most frequent pair of
neighbours by a new symbol until no pair is frequent, which leaves a grammar.
Every run crosses the boundary between the two halves of some symbol, so each
symbol is searched once, however often it stands in the text, and what it holds
is then copied to all its places.  Pieces of one run found in several symbols
are merged.

A word pair inside a run recurs with every period.  So a text is first cut
wherever a pair is too rare, which leaves nothing of most texts.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import utf8

Run = tuple[int, int, int]  # start, end, period

RUNS = "n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def _frequent_parts(words: np.ndarray, least: int, times: int) -> list[tuple[int, int]]:
    """Stretches of ``least`` words or more in which every pair of neighbours
    stands at least ``times`` times."""
    todo, found = [(0, len(words))], []
    while todo:
        start, end = todo.pop()
        if end - start < least:
            continue
        pairs = words[start : end - 1] * len(words) + words[start + 1 : end]
        _, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        rare = np.flatnonzero(counts[which] < times)
        if not len(rare):
            found.append((start, end))
            continue
        edges = np.concatenate(([start], rare + start + 1, [end]))
        todo += [(int(edges[k]), int(edges[k + 1])) for k in np.flatnonzero(np.diff(edges) >= least)]
    return found


def re_pair(words: list[int], times: int) -> tuple[list[tuple[int, int]], list[int]]:
    """The rules and the start sequence of a Re-Pair grammar.

    Rule ``k`` makes symbol ``max(words) + 1 + k`` from two earlier symbols.
    The most frequent pair comes first, of equally frequent ones the one seen
    first; pairs that stand less than ``times`` times stay as they are.
    """
    n, symbols = len(words), list(words)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i in range(n - 1):
        places[symbols[i], symbols[i + 1]].add(i)
    queue = [(-len(where), order, pair) for order, (pair, where) in enumerate(places.items()) if len(where) >= times]
    heapq.heapify(queue)
    order, first = len(places), max(words) + 1
    rules: list[tuple[int, int]] = []
    while queue:
        count, _, pair = heapq.heappop(queue)
        where = places[pair]
        if len(where) < -count:  # some of its places have gone
            if len(where) >= times:
                heapq.heappush(queue, (-len(where), order, pair))
                order += 1
            continue
        del places[pair]
        made, touched = first + len(rules), {}
        for i in sorted(where):
            j = after[i]
            if j >= n or (symbols[i], symbols[j]) != pair:  # overlaps the place before
                continue
            h, k = before[i], after[j]
            if h >= 0:
                places[symbols[h], pair[0]].discard(h)
                places[symbols[h], made].add(h)
                touched[symbols[h], made] = None
            if k < n:
                places[pair[1], symbols[k]].discard(j)
                places[made, symbols[k]].add(i)
                touched[made, symbols[k]] = None
                before[k] = i
            symbols[i], symbols[j], after[i] = made, -1, k
        rules.append(pair)
        for new in touched:
            if len(places[new]) >= times:
                heapq.heappush(queue, (-len(places[new]), order, new))
                order += 1
    return rules, [s for s in symbols if s >= 0]


def _match_lengths(a: list[int]) -> list[int]:
    """For each place of ``a``, how many words from there on equal its beginning."""
    n = len(a)
    lengths = [n] + [0] * (n - 1)
    left = right = 0
    for i in range(1, n):
        k = min(right - i, lengths[i - left]) if i < right else 0
        while i + k < n and a[k] == a[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        lengths[i] = k
    return lengths


def _stretch(words: list[int], middle: int, periods: list[int]) -> list[Run]:
    """How far ``words`` keeps each period around the words ``middle - 1`` and
    ``middle - 1 + period``."""
    left, right = words[:middle][::-1], words[middle:]
    forward = _match_lengths(right)
    backward = _match_lengths(left + [-1] + words[::-1])
    at = len(left) + 1 + len(right)
    return [(middle - backward[at - q], middle + q + forward[q], q) for q in periods]


def _crossing_runs(words: list[int], pairs: np.ndarray, symbol: tuple[int, int, int], least: int, repeats: int) -> list[Run]:
    """Runs inside ``start..end`` that hold words on both sides of ``middle``.

    One side of such a run holds a whole period and a word more, so the pair at
    the boundary stands again one period further on that side.
    """
    start, middle, end = symbol
    longest = (end - start) // repeats
    if end - start < least:
        return []
    here, size = pairs[middle - 1], end - start
    later = np.flatnonzero(pairs[middle : min(middle + longest, end - 1)] == here) + 1
    earlier = np.flatnonzero(pairs[max(start, middle - 1 - longest) : middle - 1][::-1] == here) + 1
    found: list[Run] = []
    if len(later):
        found += _stretch(words[start:end], middle - start, later.tolist())
    if len(earlier):
        mirrored = _stretch(words[start:end][::-1], end - middle, earlier.tolist())
        found += [(size - b, size - a, q) for a, b, q in mirrored]
    shortest: dict[tuple[int, int], int] = {}  # a multiple of the period gives the same stretch
    for a, b, q in found:
        if b - a >= max(least, repeats * q):
            shortest[a, b] = min(q, shortest.get((a, b), q))
    return [(start + a, start + b, q) for (a, b), q in shortest.items()]


def _search_grammar(words: list[int], pairs: np.ndarray, least: int, repeats: int) -> list[Run]:
    """All runs of a text, in pieces: what each symbol of its grammar holds, at
    all places of the symbol."""
    rules, start = re_pair(words, repeats - 1)
    first = max(words) + 1
    size = [1] * first
    for a, b in rules:
        size.append(size[a] + size[b])
    bounds = np.concatenate(([0], np.cumsum([size[s] for s in start]))).tolist()
    places: list[list[int]] = [[] for _ in rules]
    for s, at in zip(start, bounds):
        if s >= first:
            places[s - first].append(at)
    found: list[Run] = []
    for k in range(len(rules) - 1, -1, -1):  # rules name earlier symbols only
        a, b = rules[k]
        where = places[k]
        if a >= first:
            places[a - first] += where
        if b >= first:
            places[b - first] += [at + size[a] for at in where]
        at = where[0]
        for begin, end, q in _crossing_runs(words, pairs, (at, at + size[a], at + size[first + k]), least, repeats):
            found += [(begin - at + p, end - at + p, q) for p in where]
    todo = [(0, len(start))]  # the start sequence, as a balanced tree of its symbols
    while todo:
        i, j = todo.pop()
        if j - i > 1:
            middle = (i + j) // 2
            found += _crossing_runs(words, pairs, (bounds[i], bounds[middle], bounds[j]), least, repeats)
            todo += [(i, middle), (middle, j)]
    return found


def _merge(pieces: list[Run]) -> list[Run]:
    """Maximal runs from their pieces, each with its smallest period."""
    whole: dict[tuple[int, int], int] = {}
    begin = end = period = -1
    for a, b, q in sorted(pieces, key=lambda run: (-run[2], run[0], -run[1])) + [(-1, -1, 0)]:
        if q == period and a + q <= end:  # pieces of one run share a period or more
            end = max(end, b)
            continue
        if period > 0:
            whole[begin, end] = period  # the smallest comes last
        begin, end, period = a, b, q
    return sorted((a, b, q) for (a, b), q in whole.items())


def find_runs(words: list, min_words: int = 6, min_repeats: int = 4) -> list[Run]:
    """Every maximal run of at least ``min_words`` words and ``min_repeats``
    periods, as (start, end, period), sorted.  Runs may overlap."""
    if min_words < 4 or min_repeats < 3:
        raise ValueError("runs need at least four words and three periods")
    known: dict = defaultdict()
    known.default_factory = known.__len__  # a new word gets the next number
    ids = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    found: list[Run] = []
    for start, end in _frequent_parts(ids, min_words, min_repeats - 1):
        _, part = np.unique(ids[start:end], return_inverse=True)
        pieces = _search_grammar(part.tolist(), part[:-1] * len(part) + part[1:], min_words, min_repeats)
        found += [(start + a, start + b, q) for a, b, q in _merge(pieces)]
    return sorted(found)


def collapse_runs(words: list, runs: list[Run]) -> list:
    """The words without those that a run holds after its first period."""
    drop = np.zeros(len(words) + 1, np.int64)
    for start, end, period in runs:
        drop[start + period] += 1
        drop[end] -= 1
    return [w for w, d in zip(words, np.cumsum(drop)) if not d] if runs else words


def add_runs(
    docs: DataFrame, text: str = "text", out: str = "repeats", min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add ``out`` to every row: a struct of ``n_words``, ``runs`` (start,
    length and period in words, sorted by start and period) and ``text``, the
    words left when each run keeps only its first period, joined by spaces.

    Words are separated by ASCII white space.  A missing or empty text has no
    words and no runs.  An existing column ``out`` is replaced, all others stay.
    """

    def search(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
        words = utf8(text).split()
        runs = find_runs(words, min_words, min_repeats)
        left = b" ".join(collapse_runs(words, runs)).decode("utf-8", "surrogatepass")
        return len(words), [(a, b - a, q) for a, b, q in runs], left

    @F.pandas_udf(RUNS)
    def repeats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([search(t) for t in texts], columns=["n_words", "runs", "text"])

    return docs.withColumn(out, repeats.asNondeterministic()(F.col(text)))
