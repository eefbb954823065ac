"""Encode texts with a byte-level BPE vocabulary, and decode them again.

Few words make up most of a text.  The most frequent ones of the corpus are
encoded once and compiled into a minimal acyclic automaton: words share their
beginnings and their ends, and what a word passes on its way adds up to its
number, which leads to its token ids.  The automaton is one flat file that every
task maps into memory.  Words it doesn't hold are merged pair by pair.

Words are what the tokenizer merges by itself: letters, digits or other signs
with the space before them, or white space.  Many texts are split at once, by
the kinds of neighbouring characters.
"""

from __future__ import annotations

import functools
import heapq
import io
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.workspace import shared_dir

#: The characters with the Unicode property White_Space.
SPACES = "\t-\r \x85\xa0  -     　"
#: Text between which no token can reach, whatever the vocabulary.
WORD = re.compile(f"[{SPACES}]?[^{SPACES}]+|[{SPACES}]+(?=[{SPACES}][^{SPACES}])|[{SPACES}]+")
#: Kinds of characters; 0 stands for one not met before.
LETTER, DIGIT, SIGN, SPACE = 1, 2, 3, 4
#: Longer words are merged with a queue, which takes n log n steps.
LONG = 512
NO_MERGE = 1 << 40
#: Texts are encoded together up to so many characters, to bound a task's memory.
TOGETHER = 4_000_000
#: Words of at most so many bytes are merged together.
SHORT = 64


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file: itself if
    it is a visible Latin-1 character, else the next one from U+0100."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Merge ranks and token bytes of a byte-level BPE tokenizer file."""

    source: str
    tokens: list[bytes] = field(init=False)
    added: dict[str, int] = field(init=False)

    def __post_init__(self):
        data, alphabet = json.loads(self.source), byte_alphabet()
        model = data["model"]
        spell = lambda token: bytes(alphabet[c] for c in token)
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens = [b""] * (1 + max([*model["vocab"].values(), *self.added.values()]))
        for token, k in model["vocab"].items():
            self.tokens[k] = spell(token)
        for token, k in self.added.items():
            self.tokens[k] = token.encode()
        ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(ids[a], ids[b]): k for k, (a, b) in enumerate(pairs)}
        self.made = [ids[a + b] for a, b in pairs]
        self.of_byte = [0] * 256
        for character, b in alphabet.items():
            self.of_byte[b] = ids[character]
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self._splitter = self._spelt = None
        self._kinds = np.zeros(0x110000, np.uint8)
        pairs = np.array([(a << 32 | b, k, self.made[k]) for (a, b), k in self.ranks.items()], np.int64).reshape(-1, 3)
        self.sorted_pairs = pairs[np.argsort(pairs[:, 0])].T.copy()

    def _kinds_of(self, characters: np.ndarray) -> np.ndarray:
        """The kind of each character.  The tokenizer is asked once for each
        different one, as it knows which letters and digits it was made with."""
        kinds = self._kinds[characters]
        if not kinds.all():
            if self._splitter is None:
                from tokenizers import Tokenizer

                self._splitter = Tokenizer.from_str(self.source).pre_tokenizer
            joins = lambda before, c: len(self._splitter.pre_tokenize_str(before + c)) == 1
            for k in np.unique(characters[kinds == 0]).tolist():
                c = chr(k)
                self._kinds[k] = LETTER if joins("a", c) else DIGIT if joins("1", c) else SIGN if joins("!", c) else SPACE
            kinds = self._kinds[characters]
        return kinds

    def split(self, texts: list[str | None]) -> tuple[pa.BinaryArray, np.ndarray]:
        """The words of all texts in a row, and where those of each text begin
        and end."""
        text = "".join([t or "" for t in texts])
        ends = np.cumsum([0, *(len(t or "") for t in texts)])
        characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kinds = self._kinds_of(characters)
        inside = np.ones(len(text) + 3, bool)  # whether a word may go on here from the character before
        inside[ends] = inside[len(text) :] = False
        added = []
        if self.split_added and any(token in text for token in self.added):
            bounds = zip(ends.tolist(), ends[1:].tolist())
            added = [found.span() for a, b in bounds for found in self.split_added.finditer(text, a, b)]
            inside[[k for span in added for k in span]] = False
        first = ~inside
        first[1 : len(text)] |= kinds[1:] != kinds[:-1]
        # The last white space before other characters stands alone; a space joins them.
        space = kinds == SPACE
        after = np.flatnonzero(space[:-1] & ~space[1:] & inside[1 : len(text)]) + 1
        first[after - 1] = True
        first[after[characters[after - 1] == ord(" ")]] = False
        # An apostrophe and one of these endings are a word, whatever letters follow.
        quote = np.flatnonzero(characters == ord("'"))
        quote = quote[first[quote] & inside[quote + 1]]
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            at = quote
            for k, c in enumerate(ending, 1):
                at = at[inside[at + k]]
                at = at[characters[at + k] == ord(c)]
            first[at + 1] = False
            first[at + 1 + len(ending)] = True
        for a, b in added:
            first[a + 1 : b] = False
        starts = np.flatnonzero(first[: len(text) + 1])
        data, places = text.encode(), starts
        if len(data) > len(text):
            sizes = 1 + (characters > 0x7F).view(np.uint8) + (characters > 0x7FF) + (characters > 0xFFFF)
            places = np.append(0, np.cumsum(sizes, dtype=np.int32))[starts]
        buffers = [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.binary(), len(starts) - 1, buffers), np.searchsorted(starts, ends)

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """The token ids of each word, merged pair by pair."""
        added = {token.encode(): [k] for token, k in self.added.items()}
        return [added.get(w, ids) for w, ids in zip(words, self.merge_many(words))]

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or ``NO_MERGE``."""
        pairs, ranks, _ = self.sorted_pairs
        if not len(pairs):
            return np.full(len(left), NO_MERGE)
        key = left << 32 | right
        at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        return np.where(pairs[at] == key, ranks[at], NO_MERGE)

    def merge_many(self, parts: list[bytes]) -> list[list[int]]:
        """What ``merge`` gives for each part.  All parts are merged side by side,
        one pair of each at a time."""
        out: list[list[int]] = [[] for _ in parts]
        for k in (k for k, part in enumerate(parts) if len(part) > SHORT):
            out[k] = self.merge(parts[k])
        part = np.array([k for k, x in enumerate(parts) if 0 < len(x) <= SHORT], np.int64)
        size = np.array([len(parts[k]) for k in part], np.int64)
        ids = np.array(self.of_byte, np.int64)[np.frombuffer(b"".join([parts[k] for k in part]), np.uint8)]
        made = np.array(self.made, np.int64)
        ranks = np.full(len(ids), NO_MERGE)  # of each id with the next one of its part
        ranks[:-1] = self._ranks_of(ids[:-1], ids[1:])
        ranks[np.cumsum(size) - 1] = NO_MERGE
        while len(part):
            start = np.cumsum(size) - size
            best = np.minimum.reduceat(ranks, start)
            over = best == NO_MERGE
            if over.any():
                done, left = ids.tolist(), np.repeat(~over, size)
                for k, a, n in zip(part[over].tolist(), start[over].tolist(), size[over].tolist()):
                    out[k] = done[a : a + n]
                part, size, best, ids, ranks = part[~over], size[~over], best[~over], ids[left], ranks[left]
                continue
            places = np.flatnonzero(ranks == np.repeat(best, size))
            here = places[np.searchsorted(places, start)]  # the first of each part
            ids[here] = made[best]
            left = np.ones(len(ids), bool)
            left[here + 1] = False
            ends = here + 2 == start + size
            ids, ranks, size = ids[left], ranks[left], size - 1
            here, start = here - np.arange(len(here)), start - np.arange(len(start))
            ranks[here[ends]] = NO_MERGE
            a = here[~ends]
            ranks[a] = self._ranks_of(ids[a], ids[a + 1])
            b = here[here > start]
            ranks[b - 1] = self._ranks_of(ids[b - 1], ids[b])
        return out

    def encode_word(self, word: str) -> list[int]:
        """The token ids of a text, merged pair by pair."""
        return [k for ids in self.encode_words(self.split([word])[0].to_pylist()) for k in ids]

    def merge(self, part: bytes) -> list[int]:
        """Merge the pair of the lowest rank, of equal ones the first, until no
        neighbours have a rank."""
        ids = [self.of_byte[b] for b in part]
        if len(ids) > LONG:
            return self._merge_long(ids)
        rank = self.ranks.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            ids[i : i + 2] = [self.made[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        n, rank = len(ids), self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(r, i) for i in range(n - 1) if (r := rank((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(queue)
        while queue:
            best, i = heapq.heappop(queue)
            j = after[i]
            if j >= n or ids[i] < 0 or rank((ids[i], ids[j])) != best:  # merged meanwhile
                continue
            ids[i], ids[j], after[i] = self.made[best], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n and (r := rank((ids[a], ids[after[a]]))) is not None:
                    heapq.heappush(queue, (r, a))
        return [k for k in ids if k >= 0]

    def decode(self, ids) -> str:
        """The text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join([self.tokens[k] for k in ids]).decode("utf-8", "replace")

    def decode_many(self, texts: list[np.ndarray]) -> list[str]:
        """What ``decode`` gives for each text."""
        if self._spelt is None:
            self._spelt = pa.array(self.tokens, pa.binary())
        bounds = np.cumsum([0, *map(len, texts)])
        spelt = self._spelt.take(pa.array(np.concatenate([np.zeros(0, np.int32), *texts])))
        _, places, data = spelt.buffers()
        ends = np.frombuffer(places, np.int32)[bounds].tolist()
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(ends, ends[1:])]


@functools.lru_cache(maxsize=1)
def worker_vocabulary(source: str) -> Vocabulary:
    """The vocabulary that a worker's tasks share."""
    return Vocabulary(source)


def compile_lexicon(entries: list[tuple[bytes, list[int]]]) -> np.ndarray:
    """The automaton of distinct words with their ids as one array of integers:
    a header of five numbers, the edges (sorted by state and byte), their
    targets, the words each edge passes over, the final states, the bounds of
    each word's ids, and the ids."""
    entries = sorted(entries)
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    known: dict[tuple, int] = {}
    path: list[list] = [[False, []]]  # states after each byte of the last word
    last = b""

    def close(depth: int) -> None:
        """States beyond ``depth`` can't change any more; equal ones are one."""
        while len(path) > depth:
            final, edges = path.pop()
            state = (final, tuple(edges))
            if state not in known:
                known[state] = len(states)
                states.append(state)
            if path:
                path[-1][1].append((last[len(path) - 1], known[state]))

    for word, _ in entries:
        shared = 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        close(shared + 1)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    close(0)
    words, edges = [], []
    for state, (final, leaving) in enumerate(states):  # targets come before the states that lead to them
        passed = int(final)
        for byte, target in leaving:
            edges.append((state << 8 | byte, target, passed))
            passed += words[target]
        words.append(passed)
    keys, targets, skips = np.array(edges, np.int64).reshape(-1, 3).T
    bounds = np.cumsum([0, *(len(ids) for _, ids in entries)])
    header = [len(keys), len(states), len(entries), len(states) - 1, max((len(w) for w, _ in entries), default=0)]
    finals = [final for final, _ in states]
    ids = [k for _, ids in entries for k in ids]
    return np.concatenate([np.array(x, np.int64) for x in (header, keys, targets, skips, finals, bounds, ids)])


class Lexicon:
    """Looks words up in a compiled automaton, many at a time."""

    def __init__(self, data: np.ndarray):
        edges, states, words, self.root, self.longest = (int(x) for x in data[:5])
        cuts = np.cumsum([5, edges, edges, edges, states, words + 1])
        self.keys, self.targets, self.skips, self.final, self.bounds, self.ids = np.split(data, cuts)[1:]

    def ids_of(self, entry: int) -> list[int]:
        return self.ids[self.bounds[entry] : self.bounds[entry + 1]].tolist()

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        text = np.frombuffer(b"".join(words), np.uint8)
        number, state = np.zeros(len(words), np.int64), np.full(len(words), self.root)
        number[lengths > self.longest] = -1
        here = np.flatnonzero((number == 0) & (lengths > 0))
        for k in range(self.longest):
            if not len(here):
                break
            key = state[here] << 8 | text[starts[here] + k]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[edge] == key
            number[here[~on]] = -1
            here, edge = here[on], edge[on]
            state[here] = self.targets[edge]
            number[here] += self.skips[edge]
            here = here[lengths[here] > k + 1]
        return np.where((number >= 0) & (self.final[state] == 1), number, -1)


def _groups(batches: Iterator[Iterable[str | None]]) -> Iterator[list[str | None]]:
    """The texts of each batch in order, some at a time; a longer one stands
    alone."""
    for texts in batches:
        group, size = [], 0
        for t in texts:
            n = len(t or "")
            if group and size + n > TOGETHER:
                yield group
                group, size = [], 0
            group.append(t)
            size += n
        if group:
            yield group


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", size: int = 100_000, longest: int = 32) -> DataFrame:
    """The ``size`` words (column ``word``) of at most ``longest`` characters that
    stand most often in all texts.  Texts counted together don't report words that
    they hold once."""

    source = docs.sparkSession.sparkContext.broadcast(vocabulary.source)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = worker_vocabulary(source.value)
        for group in _groups(batch.column(0).to_pylist() for batch in batches):
            word, n = vocabulary.split(group)[0].value_counts().flatten()
            found = pa.RecordBatch.from_arrays([word.cast(pa.string()), n], ["word", "n"])
            yield found.filter(pc.and_(pc.greater(n, 1), pc.less_equal(pc.utf8_length(found["word"]), longest)))

    counts = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(size).select("word")


def _share(spark: SparkSession, data: np.ndarray) -> str:
    """Put an array into the session's shared folder and have Spark hand the file
    to every executor, also to later ones.  Returns its name there."""
    name, content = f"lexicon-{uuid.uuid4().hex}.npy", io.BytesIO()
    np.save(content, data)
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(f"{shared_dir(spark)}/lexicons/{name}")
    file = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    file.write(bytearray(content.getvalue()))
    file.close()
    spark.sparkContext.addFile(str(path))
    return name


def encode_batch(texts: list[str | None], vocabulary: Vocabulary, lexicon: Lexicon) -> list[np.ndarray]:
    """The token ids of each text."""
    words, bounds = vocabulary.split(texts)
    coded = words.dictionary_encode()
    codes, words = coded.indices.to_numpy(), coded.dictionary.to_pylist()
    entry = lexicon.find(words)
    new = np.flatnonzero(entry < 0)
    merged = vocabulary.encode_words([words[k] for k in new])
    # Ids of known and merged words in one array, and where each word's begin and end.
    ids = np.concatenate([lexicon.ids, np.fromiter(chain.from_iterable(merged), np.int64)]).astype(np.int32)
    start, length = lexicon.bounds[entry], lexicon.bounds[entry + 1] - lexicon.bounds[entry]
    length[new] = np.fromiter(map(len, merged), np.int64, len(merged))
    start[new] = len(lexicon.ids) + np.cumsum(length[new]) - length[new]
    n = length[codes]
    ends = np.append(0, np.cumsum(n))
    places = np.repeat(start[codes] - ends[:-1], n) + np.arange(ends[-1])
    return np.split(ids[places], ends[bounds[1:-1]])


def encode_texts(
    docs: DataFrame,
    tokenizer: str,
    text: str = "text",
    out: str = "token_ids",
    decoded: str | None = None,
    lexicon_size: int = 100_000,
) -> DataFrame:
    """Add ``out``, the token ids of each text, without special tokens other than
    those spelt out in the text.  With ``decoded``, also add a column of that
    name with the text that the ids spell.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer.  The size of the
    lexicon changes the speed, never an id.  A missing or empty text has no
    tokens.  Existing columns of these names are replaced, all others stay.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(tokenizer)
    known = [w.encode() for (w,) in frequent_words(docs, vocabulary, text, lexicon_size).toLocalIterator()]
    entries = [*zip(known, vocabulary.encode_words(known))]
    name, source = _share(spark, compile_lexicon(entries)), spark.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocabulary, lexicon = worker_vocabulary(source.value), Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
        for group in _groups(batches):
            ids = encode_batch(group, vocabulary, lexicon)
            spelt = vocabulary.decode_many(ids) if decoded else None
            yield pd.DataFrame({"ids": ids, "text": spelt}, dtype="object")

    tokens = F.pandas_udf(encode, "ids array<int>, text string").asNondeterministic()
    added = docs.withColumn("__tokens", tokens(F.col(text))).withColumn(out, F.col("__tokens")["ids"])
    return (added.withColumn(decoded, F.col("__tokens")["text"]) if decoded else added).drop("__tokens")


def decode_texts(docs: DataFrame, tokenizer: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the text that token ids spell, special tokens included.
    Missing ids give an empty text."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = Vocabulary(source.value)
        for batch in batches:
            yield pd.Series([vocabulary.decode(() if x is None else x) for x in batch], dtype="object")

    return docs.withColumn(out, F.pandas_udf(decode, "string")(F.col(ids)))
