"""Tag toxic words with a linear-chain conditional random field.

Only whole documents are labelled, so the words are labelled first: a word of
a toxic document counts as toxic if it, or one of its beginnings, is known
almost only from toxic documents.  The field is then trained on those labelled
words: each word's evidence is the sum of the weights of the beginnings it
matches, and the transitions let toxic words support each other.

Scoring runs forward-backward over whole documents.  Words without any known
beginning all weigh the same, so a run of them is one power of one matrix and
costs nothing.  The words' marginals give the document's score, by a logistic
curve, and the offsets of the offending words.

The model is fitted to a bounded sample of the labelled documents; every
document is scored in full.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.decontamination import WORD
from marquee.llm.text import fold_words

PREFIXES = (3, 4, 5, 6)
LONGEST_GAP = 256
SEQUENCE = 128
FOLDS = 5
TAGS = "score double, spans array<struct<start: int, end: int, probability: double>>"


def word_features(word: str) -> list[str]:
    """A word's beginnings and the word itself, as patterns that start at a
    word's start."""
    return [f" {word[:k]}" for k in PREFIXES if len(word) >= k] + [f" {word} "]


@dataclass
class Tagger:
    """Weights of a two-state field; state 1 is toxic."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -4.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    curve: tuple[float, float, float] = (0.0, 0.0, -20.0)

    def prepare(self) -> None:
        """Build what scoring looks up: the automaton and the powers of the
        matrix that steps over a word without features."""
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for pattern, weight in self.weights.items():
            self.automaton.add_word(pattern, (len(pattern), weight))
        if self.weights:
            self.automaton.make_automaton()
        step = np.exp(self.moves) * np.array([1.0, math.exp(self.bias)])
        self.gaps = [np.eye(2)]
        for _ in range(LONGEST_GAP):  # far beyond the reach of the state before
            power = self.gaps[-1] @ step
            self.gaps.append(power / power.sum())
        self.move = np.exp(self.moves)

    def marginals(self, text: str | None) -> tuple[int, list[int], list[float]]:
        """The number of words, and each evidenced word's place and probability
        of being toxic."""
        words = fold_words(text)
        if not words or not self.weights:
            return len(words), [], []
        line = b" " + b" ".join(words) + b" "
        evidence: dict[int, float] = {}
        for end, (size, weight) in self.automaton.iter(line.decode("latin-1")):
            start = end - size + 1
            evidence[start] = evidence.get(start, 0.0) + weight
        if not evidence:
            return len(words), [], []
        starts = sorted(evidence)
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        places = np.searchsorted(gaps, starts).tolist()
        odds = [math.exp(min(50.0, self.bias + evidence[s])) for s in starts]
        return len(words), places, self._forward_backward(places, odds, len(words))

    def _forward_backward(self, places: list[int], odds: list[float], n: int) -> list[float]:
        ((m00, m01), (m10, m11)) = self.move.tolist()
        steps, last = [], -1
        for p in places:
            steps.append(self.gaps[min(p - last - 1, LONGEST_GAP)].tolist())
            last = p
        forward, a, b = [], 1.0, 0.0
        for ((g00, g01), (g10, g11)), odd in zip(steps, odds):
            a, b = a * g00 + b * g10, a * g01 + b * g11
            a, b = a * m00 + b * m10, (a * m01 + b * m11) * odd
            total = a + b
            a, b = a / total, b / total
            forward.append((a, b))
        c, d = self.gaps[min(n - 1 - last, LONGEST_GAP)].sum(axis=1).tolist()
        out = []
        for (a, b), ((g00, g01), (g10, g11)), odd in zip(forward[::-1], steps[::-1], odds[::-1]):
            out.append(b * d / (a * c + b * d))
            c, d = m00 * c + m01 * odd * d, m10 * c + m11 * odd * d
            c, d = g00 * c + g01 * d, g10 * c + g11 * d
            total = c + d
            c, d = c / total, d / total
        return out[::-1]

    def summary(self, probabilities: list[float]) -> tuple[float, float]:
        return math.log1p(sum(probabilities)), max(probabilities, default=0.0)

    def score(self, probabilities: list[float]) -> float:
        total, top = self.summary(probabilities)
        z = self.curve[0] * total + self.curve[1] * top + self.curve[2]
        return 1.0 / (1.0 + math.exp(-max(-50.0, min(50.0, z))))

    def tag(self, text: str | None, least: float = 0.5) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's score, and the character ranges of words at least
        ``least`` likely toxic."""
        _, places, probabilities = self.marginals(text)
        toxic = {k: p for k, p in zip(places, probabilities) if p >= least}
        spans = [(*m.span(), toxic[k]) for k, m in enumerate(WORD.finditer(text)) if k in toxic] if toxic else []
        return self.score(probabilities), spans


def _without_copies(texts: list[list[str]]) -> list[int]:
    """Which texts share none of a few min-hashes of word triples with one
    before: the rare words of a much copied document would look toxic."""
    seen: set[tuple[int, int]] = set()
    kept = []
    for k, words in enumerate(texts):
        triples = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
        hashes = np.array([zlib.crc32(" ".join(t).encode("latin-1")) for t in triples], np.uint64)
        least = {(m, int((hashes * np.uint64(m) & np.uint64(0xFFFFFFFF)).min())) for m in (1, 2654435761, 40503, 2246822519)}
        if not least & seen:
            kept.append(k)
        seen |= least
    return kept


def _known_beginnings(texts: list[list[str]], toxic: np.ndarray, least: int, ratio: float) -> dict[str, float]:
    """Log odds of the features that at least ``least`` toxic documents hold, or
    two toxic documents and no other, where toxic documents are over ``ratio``
    times as likely to hold them as others."""
    counts = (Counter(), Counter())
    for words, y in zip(texts, toxic):
        counts[y].update({f for w in set(words) for f in word_features(w)})
    n = np.bincount(toxic, minlength=2) + 1.0
    odds = {f: math.log((c + 0.5) / n[1] * n[0] / (counts[0][f] + 0.5)) for f, c in counts[1].items() if c >= least or c > 1 and not counts[0][f]}
    return {f: v for f, v in odds.items() if v >= math.log(ratio)}


def _train_field(texts: list[list[str]], toxic: np.ndarray, known: dict[str, float], sure: float, rounds: int) -> Tagger:
    """Maximum likelihood by gradient steps over sequences of words."""
    index = {f: k for k, f in enumerate(known)}
    matches = {w: [f for f in word_features(w) if f in index] for w in {w for words in texts for w in words}}
    parts = [([matches[w] for w in words[k : k + SEQUENCE]], y) for words, y in zip(texts, toxic) for k in range(0, len(words), SEQUENCE)]
    # Sequences without evidence differ in length only, so each length is one column with a weight.
    sequences = [p for p in parts if any(p[0])]
    plain = Counter(len(words) for words, _ in parts if not any(words))
    sequences += [([[]] * n, 0) for n in plain]
    times = np.array([1.0] * (len(sequences) - len(plain)) + [float(c) for c in plain.values()])
    cells, features, labels = [], [], np.zeros((SEQUENCE, len(sequences)))
    for j, (words, y) in enumerate(sequences):
        for i, matched in enumerate(words):
            if matched:
                cells += [i * len(sequences) + j] * len(matched)
                features += [index[f] for f in matched]
                labels[i, j] = y and max(known[f] for f in matched) >= sure
    cells, features = np.array(cells, np.int64), np.array(features, np.int64)
    inside = np.arange(SEQUENCE)[:, None] < np.array([len(w) for w, _ in sequences])
    tagger = Tagger()
    weights, bias, moves = np.zeros(len(index)), -4.0, np.zeros((2, 2))
    held = [np.zeros(len(index)), np.zeros(1), np.zeros((2, 2))]
    before, after = labels[:-1][inside[1:]].astype(int), labels[1:][inside[1:]].astype(int)
    moved = np.bincount(before * 2 + after, np.broadcast_to(times, inside.shape)[1:][inside[1:]], 4).reshape(2, 2)
    for _ in range(rounds):
        evidence = bias + np.bincount(cells, weights[features], labels.size).reshape(labels.shape)
        odds, move = np.exp(np.clip(evidence, -30, 30)), np.exp(moves)
        f = np.empty((*labels.shape, 2))
        state = np.stack([np.ones(labels.shape[1]), odds[0]], axis=1)
        f[0] = state / state.sum(axis=1, keepdims=True)
        for i in range(1, SEQUENCE):
            state = f[i - 1] @ move
            state[:, 1] *= odds[i]
            f[i] = state / state.sum(axis=1, keepdims=True)
        back, chance, pairs = np.ones((labels.shape[1], 2)), np.zeros(labels.shape), np.zeros((2, 2))
        for i in range(SEQUENCE - 1, -1, -1):
            both = f[i] * back
            chance[i] = both[:, 1] / both.sum(axis=1)
            if i:
                emitted = back * np.stack([np.ones(labels.shape[1]), odds[i]], axis=1)
                joint = f[i - 1][:, :, None] * move * emitted[:, None, :]
                joint *= (times * inside[i] / joint.sum(axis=(1, 2)))[:, None, None]
                pairs += joint.sum(axis=0)
                back = np.where(inside[i][:, None], emitted @ move.T, 1.0)
                back /= back.sum(axis=1, keepdims=True)
        error = np.where(inside, labels - chance, 0.0) * times
        slopes = (np.bincount(features, error.ravel()[cells], len(index)) - 0.1 * weights, np.array([error.sum()]), moved - pairs)
        for h, g in zip(held, slopes):
            h += g * g
        w, b, m = (g / (np.sqrt(h) + 1e-9) for h, g in zip(held, slopes))
        weights, bias, moves = weights + 0.5 * w, bias + 0.5 * float(b[0]), moves + 0.2 * m
    tagger.weights = {f: float(weights[k]) for f, k in index.items()}
    tagger.bias, tagger.moves = bias, moves
    return tagger


def _fit_curve(inputs: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float, float]:
    """Logistic regression by Newton steps; classes weigh as ``share`` says."""
    x = np.column_stack([inputs, np.ones(len(inputs))])
    counts = np.maximum(np.bincount(toxic, minlength=2), 1)
    weigh = np.where(toxic == 1, share / counts[1], (1 - share) / counts[0]) * len(toxic)
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weigh * (toxic - p)) - 0.01 * w
        curve = (x * (weigh * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3)
        w += np.linalg.solve(curve, slope)
    return tuple(w.tolist())


def _fit_field(texts: list[list[str]], toxic: np.ndarray, use: np.ndarray, least: int, ratio: float, rounds: int) -> Tagger:
    """A field trained on the texts that ``use`` marks, ready to score."""
    chosen, labels = [t for t, u in zip(texts, use) if u], toxic[use]
    known = _known_beginnings(chosen, labels, least, ratio)
    tagger = _train_field(chosen, labels, known, math.log(4 * ratio), rounds) if known else Tagger()
    tagger.prepare()
    return tagger


def train_tagger(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    max_examples: int = 4000,
    least: int = 3,
    ratio: float = 8.0,
    rounds: int = 60,
) -> Tagger:
    """Fit a tagger to ``docs`` that ``labels`` (an id and 0 or 1) marks; rows
    with another or no label, or no id, are left out.

    At most ``max_examples`` labels are used, half of each kind, chosen by a
    hash of their id before any text is read, and of copies one.  All of them
    train the field.  The curve from marginals to scores is fitted to marginals
    that fields trained on the other examples give.  Without toxic examples every
    document scores near 0.
    """
    marked = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return Tagger()
    part = lambda y: marked.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples // 2)
    few = F.broadcast(part(0).unionByName(part(1)))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).join(few, "doc_id")
    chosen = sorted(((r["text"] or "", r["toxic"]) for r in rows.collect()), key=lambda x: zlib.crc32(x[0].encode("utf-8", "replace")))
    if not any(y for _, y in chosen):
        return Tagger()
    pool: dict[str, str] = {}  # equal words are one object
    texts = [[pool.setdefault(w, w) for w in (x.decode("latin-1") for x in fold_words(t))] for t, _ in chosen]
    alone = _without_copies(texts)
    chosen, texts = [chosen[k] for k in alone], [texts[k] for k in alone]
    labels = np.array([y for _, y in chosen])
    inputs = np.zeros((len(texts), 2))
    for fold in range(FOLDS):
        held = np.arange(len(texts)) % FOLDS == fold
        part = _fit_field(texts, labels, ~held, least, ratio, rounds)
        inputs[held] = [part.summary(part.marginals(" ".join(t).encode("latin-1").decode())[2]) for t, h in zip(texts, held) if h]
    tagger = _fit_field(texts, labels, np.full(len(texts), True), least, ratio, rounds)
    curve = _fit_curve(inputs, labels, sizes[1] / sum(sizes.values()))
    return Tagger(tagger.weights, tagger.bias, tagger.moves, curve) if tagger.weights else Tagger()


def tag_toxicity(docs: DataFrame, tagger: Tagger, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add ``out``: a struct of ``score`` (0 to 1) and ``spans``, the character
    ranges of toxic words with their probability.  A missing or empty text
    scores as one without toxic words.  An existing column ``out`` is replaced,
    all others stay."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)  # bounded by the examples it was fitted to

    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        model.prepare()
        for texts in batches:
            yield pd.DataFrame([model.tag(t) for t in texts], columns=["score", "spans"])

    return docs.withColumn(out, F.pandas_udf(tag, TAGS).asNondeterministic()(F.col(text)))
