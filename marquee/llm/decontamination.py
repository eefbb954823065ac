"""Find benchmark questions and answers inside training documents.

One Aho-Corasick automaton holds every window of consecutive benchmark
words; each document is folded to words once and scanned once, however many
items the benchmark has.  Hits are mapped back to character offsets of the
original text.

Only the benchmark travels to the executors.  It is small by nature, and its
size is measured before it is collected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text import fold_words

WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")

HITS = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"


def benchmark_windows(rows, window: int) -> dict[str, tuple[int, frozenset[str]]]:
    """Every window of ``window`` consecutive words of the ``(item_id, text)``
    rows, with its word count and the items that hold it.  An item of fewer
    words is one window; one without words has none."""
    found: dict[str, set[str]] = {}
    for item, text in rows:
        words = fold_words(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            key = (b" " + b" ".join(words[i : i + window]) + b" ").decode("latin-1")
            found.setdefault(key, set()).update(() if item is None else (str(item),))
    return {k: (k.count(" ") - 1, frozenset(v)) for k, v in found.items()}


def _automaton(windows):
    import ahocorasick

    a = ahocorasick.Automaton()
    for key, value in windows.items():
        a.add_word(key, value)
    if windows:
        a.make_automaton()
    return a


def scan(text: str | None, automaton) -> tuple[int, int, list[str], list[tuple[int, int]]]:
    """Words, words hit, items found and hit character ranges of one text."""
    words = fold_words(text)
    if not words or not len(automaton):
        return len(words), 0, [], []
    line = b" " + b" ".join(words) + b" "
    matches = list(automaton.iter(line.decode("latin-1")))
    if not matches:
        return len(words), 0, [], []
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = np.searchsorted(gaps, [end for end, _ in matches])
    starts = ends - [size for _, (size, _) in matches]
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    hit = np.cumsum(depth[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    places = [m.span() for m in WORD.finditer(text)]
    spans = [(places[a][0], places[b - 1][1]) for a, b in zip(edges[::2], edges[1::2])]
    items = frozenset().union(*{names for _, (_, names) in matches})
    return len(words), int(hit.sum()), sorted(items), spans


def scan_for_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    out: str = "benchmark_hits",
    window: int = 10,
    max_benchmark_bytes: int = 256_000_000,
) -> DataFrame:
    """Add ``out`` to every row of ``docs``: a struct of ``n_words``,
    ``n_hit`` (words inside any occurrence of a benchmark window), ``items``
    (sorted ids of the items found) and ``spans`` (character ranges of the
    original text).

    ``benchmark`` has ``item_id`` and ``text``.  A missing text has no words; a
    benchmark row without an id still marks words but names no item; rows
    that share an id are one item.  An existing column ``out`` is replaced,
    all others stay.  A benchmark beyond ``max_benchmark_bytes`` is refused:
    scan for its parts in turn.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_benchmark_bytes:
        raise ValueError(f"the benchmark holds {size} bytes of text, over the {max_benchmark_bytes} one automaton may")
    rows = benchmark.select("item_id", "text").toLocalIterator()
    windows = docs.sparkSession.sparkContext.broadcast(benchmark_windows(rows, window))

    def scan_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(windows.value)
        for texts in batches:
            yield pd.DataFrame([scan(t, automaton) for t in texts], columns=["n_words", "n_hit", "items", "spans"])

    # Nondeterministic in name only: keeps the planner from running the scan
    # again inside a filter on its result.
    scanned = F.pandas_udf(scan_batches, HITS).asNondeterministic()
    return docs.withColumn(out, scanned(F.col(text)))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "contaminated", **options) -> DataFrame:
    """Add ``out``: whether the row holds a benchmark window."""
    hits = "__benchmark_hits"
    marked = scan_for_benchmark(docs, benchmark, text, hits, **options)
    return marked.withColumn(out, F.col(hits)["n_hit"] > 0).drop(hits)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window."""
    hits = "__benchmark_hits"
    return scan_for_benchmark(docs, benchmark, text, hits, **options).where(F.col(hits)["n_hit"] == 0).drop(hits)
