"""Count the tokens a unigram tokenizer would give, without making them.

A unigram tokenizer cuts each word into the pieces with the highest total
score.  An Aho-Corasick automaton lists all vocabulary pieces inside a word;
dynamic programming over word positions then carries only the best score and
its number of pieces.  Of equal scores the one found first wins, which is the
longest last piece, as in the tokenizer itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Counts of so many words are remembered before starting anew.
REMEMBERED = 200_000

SEGMENT = re.compile(f"{SPACE}[^{SPACE}]*")


class PieceCounter:
    """Counts pieces for a vocabulary of ``(piece, score)``.

    A character outside the vocabulary scores the lowest score less a penalty.
    Neighbouring ones are one unknown token, or a token a byte if
    ``byte_fallback``.
    """

    def __init__(self, vocabulary: list[tuple[str, float]], byte_fallback: bool = True):
        import ahocorasick

        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.characters = {p for p, _ in vocabulary if len(p) == 1}
        self.unknown = min(s for _, s in vocabulary) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback
        self.known: dict[str, int] = {}

    def count_segment(self, word: str) -> int:
        """The number of tokens of one word with its leading space mark."""
        scores, counts, unknown = [0.0], [0], [False]
        found: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.pieces.iter(word):
            found[end].append(piece)
        for end, char in enumerate(word):
            top, count, last = None, 0, False
            for size, score in found[end]:  # longest first
                total = score + scores[end + 1 - size]
                if top is None or total > top:
                    top, count = total, counts[end + 1 - size] + 1
            if char not in self.characters and (top is None or self.unknown + scores[end] > top):
                top, last = self.unknown + scores[end], True
                count = counts[end] + (len(char.encode()) if self.byte_fallback else not unknown[end])
            scores.append(top)
            counts.append(count)
            unknown.append(last)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """The number of tokens of a text; none for a missing or empty one."""
        if not text:
            return 0
        marked = text.replace(" ", SPACE)
        known, total = self.known, 0
        for word in SEGMENT.findall(marked if marked[0] == SPACE else SPACE + marked):
            n = known.get(word)
            if n is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                n = self.count_segment(word)
                if len(word) < 64:
                    known[word] = n
            total += n
        return total


def read_pieces(model: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file, without its control
    and unknown entries."""
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_file=model)
    return [(m.id_to_piece(i), m.get_score(i)) for i in range(len(m)) if not m.is_control(i) and not m.is_unknown(i)]


def count_tokens(
    docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text", out: str = "n_tokens", byte_fallback: bool = True
) -> DataFrame:
    """Add ``out``, the number of tokens of each text (0 for a missing or empty
    one).  An existing column ``out`` is replaced, all others stay."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(shared.value, byte_fallback)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(out, F.pandas_udf(count, "long")(F.col(text)))
