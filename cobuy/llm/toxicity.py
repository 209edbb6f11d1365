"""Toxicity of texts whose authors may hide what they write.

Hidden words are read as a noisy channel: every written character may stand for several letters
(``1`` for i or l), repeated characters for fewer, and single letters between spaces for a word.
Viterbi decoding picks the likeliest letters under a character language model.  A logistic model
over words and word beginnings, learned from labelled documents, then scores the restored text.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.text import as_strings, kept_by_worker, lists, pieces
from cobuy.session import materialize

# Letters that a written character can stand for.
SOUNDS_LIKE = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "£": "l", "(": "c",
}
SIGNS = re.escape("".join(c for c in SOUNDS_LIKE if not c.isalnum()))
# Characters that stand alone, or repeated, between spaces.
SPACED = re.compile(rf"(?<!\S)([^\W_]|[{SIGNS}])\1*(?: ([^\W_]|[{SIGNS}])\2*(?!\S)){{2,}}")
HIDDEN = re.compile(r"(.)\1\1|(.)\2.*(.)\3|[^\W\d_]\W*[\d@$!|+€£(]|[\d@$!|+€£(]\W*[^\W\d_]|[^\W_][\W_]+[^\W_][\W_]+[^\W_]")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")
PREFIXES = range(4, 8)
SEPARATORS = re.compile(rf"(?:[^\w{SIGNS}]|_)+")
LONG_RUN = re.compile(r"(.)\1{3,}")
# Words a task remembers, and the longest one it decodes whole: longer ones are decoded in pieces.
CACHED_WORDS = 500_000
LONGEST_WORD = 30
# Text whose letters a task counts at a time.
COUNTED_BYTES = 1 << 20
# Ideographs and syllables begin here.  They stand for no letters, and leaving them out keeps the number of
# trigrams within what alphabets allow.
IDEOGRAPHS = "\u2e80"
# What each character is, up to the last white space there is (U+3000) and one beyond it.
OTHER, LETTER, BLANK = range(3)
KINDS = np.array([BLANK if c.isspace() else LETTER if c.isalpha() and c < IDEOGRAPHS else OTHER for c in map(chr, range(0x3002))], np.uint8)
# Cost of reading a repeated letter as one, and of a word ending among spaced letters.
MERGE, BREAK = -2.5, -1.0


@dataclass
class CharacterModel:
    """Letter probabilities given the two letters before, from trigram counts."""

    counts: dict[str, int]

    def __post_init__(self) -> None:
        self.before: Counter[str] = Counter()
        for gram, n in self.counts.items():
            self.before[gram[:2]] += n

    def log_prob(self, before: str, letter: str) -> float:
        return math.log((self.counts.get(before + letter, 0) + 0.1) / (self.before[before] + 10))

    def decode(self, written: str, spaced: bool = False) -> str:
        """The likeliest letters behind ``written``; with ``spaced``, words may end anywhere."""
        best = {("^^", ""): (0.0, "")}  # (last two letters, last written character) -> score, text
        for char in written:
            after: dict[tuple[str, str], tuple[float, str]] = {}

            def offer(state: tuple[str, str], score: float, text: str, after=after) -> None:
                if state not in after or score > after[state][0]:
                    after[state] = (score, text)

            for (last, previous), (score, text) in best.items():
                if char == previous:
                    offer((last, char), score + MERGE, text)
                for letter in SOUNDS_LIKE.get(char, char):
                    offer((last[1] + letter, char), score + self.log_prob(last, letter), text + letter)
                    if spaced and text:
                        ended = score + BREAK + self.log_prob(last, "$") + self.log_prob("^^", letter)
                        offer(("^" + letter, char), ended, f"{text} {letter}")
            best = after
        return max((score + self.log_prob(last, "$"), text) for (last, _), (score, text) in best.items())[1]


def trigrams(word: str) -> list[str]:
    marked = f"^^{word}$"
    return [marked[i : i + 3] for i in range(len(marked) - 2)]


class Reader:
    """Turns texts into the features of their restored words."""

    def __init__(self, model: CharacterModel, wanted: dict[str, int] | None = None) -> None:
        self.model, self.wanted, self.known = model, wanted, {}
        self.heads = {name.removeprefix("=")[: PREFIXES[0]] for name in wanted or ()}

    def features(self, text: str) -> set:
        """Distinct features of a text: names, or positions in ``wanted`` if that is given."""
        text = text.lower()
        words = set(text.split())
        found: set = set()
        for match in SPACED.finditer(text):
            for word in self.model.decode(match[0].replace(" ", ""), spaced=True).split():
                found.update(self._named(word))
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        for word in words.difference(self.known):
            self.known[word] = self._of(word)
        found.update(*filter(None, map(self.known.__getitem__, words)))
        return found

    def _of(self, word: str) -> tuple:
        found = self._named(word if word.isalnum() else EDGES.sub("", word))
        word = LONG_RUN.sub(r"\1\1\1", word)
        if len(word) <= LONGEST_WORD:
            return tuple(set(found + self._hidden(word)))
        parts = [part for part in SEPARATORS.split(word) if part]
        for part in parts:
            if len(part) <= LONGEST_WORD:
                found += self._named(part) + self._hidden(part)
        # Whatever is up to half a piece long stands whole in one of them.
        letters, step = "".join(parts), LONGEST_WORD // 2
        for start in range(0, max(len(letters) - step, 1) if letters else 0, step):
            for inner in self.model.decode(letters[start : start + LONGEST_WORD], spaced=True).split():
                found += self._named(inner)
        return tuple(set(found))

    def _hidden(self, word: str) -> tuple:
        """Features of what a word of bounded length may hide."""
        found: tuple = ()
        if HIDDEN.search(word):
            plain = word if word.isalnum() else EDGES.sub("", word)
            letters = "".join(c for c in word if c.isalnum() or c in SOUNDS_LIKE)
            inner = "".join(c for c in plain if c.isalnum() or c in SOUNDS_LIKE)
            for written in {letters, inner} - {"", plain if plain.isalpha() and not HIDDEN.search(plain) else ""}:
                found += self._named(self.model.decode(written))
        return found

    def _named(self, word: str) -> tuple:
        if not word or (self.wanted is not None and word[: PREFIXES[0]] not in self.heads):
            return ()
        names = [f"={word}", *(word[:n] for n in PREFIXES if len(word) >= n)]
        if self.wanted is None:
            return tuple(names)
        return tuple(self.wanted[n] for n in names if n in self.wanted)


@dataclass
class ToxicityModel:
    """What :func:`fit` learns: a character model and weighted features."""

    characters: CharacterModel
    features: dict[str, int]
    weights: np.ndarray
    intercept: float


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 5000, n_features: int = 500) -> ToxicityModel:
    """Learn letters from all documents, and toxicity from labelled ones, at most ``per_class`` of either class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are left out).  Larger classes are
    represented by the documents with the smallest hashed ids, and the intercept makes up for the
    different share.  Without documents of both classes, every text scores the share of toxic ones.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = materialize(known.join(docs.select("doc_id").distinct(), "doc_id"))
    sizes = dict(known.groupBy("toxic").count().collect())
    classes = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for k in (0, 1)]
    chosen = classes[0].union(classes[1])
    sample = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
    )  # at most 2 * per_class ids are broadcast

    characters = CharacterModel(_letter_trigrams(docs))
    counted = _counted(sample, Reader(characters).features)
    share = [min(sizes.get(k, 0), per_class) for k in (0, 1)]
    odds = F.log((F.col("toxic") + 0.5) / (share[1] + 1)) - F.log((F.col("clean") + 0.5) / (share[0] + 1))
    names = (
        counted.where("toxic + clean >= 5")
        .orderBy((F.abs(odds) * F.sqrt(F.col("toxic") + F.col("clean"))).desc(), "name")
        .limit(n_features)
        .collect()
    )
    features = {row["name"]: i for i, row in enumerate(names)}
    base = math.log((sizes.get(1, 0) + 0.5) / (sizes.get(0, 0) + 0.5))
    if not all(share) or not features:
        return ToxicityModel(characters, {}, np.zeros(0), base)
    x, y = _matrix(sample, characters, features)
    weights, intercept = logistic(x, y)
    # The penalty keeps scores near the middle; stretch them as far as the two classes allow.
    scores = x @ weights + intercept
    middle, spread = float(scores.mean()), float(scores.std()) or 1.0
    factor, offset = logistic(((scores - middle) / spread)[:, None], y)
    weights, intercept = weights * factor[0] / spread, (intercept - middle) * float(factor[0]) / spread + offset
    return ToxicityModel(characters, features, weights, intercept + base - math.log(share[1] / share[0]))


def _letter_trigrams(docs: DataFrame) -> dict[str, int]:
    """How often three letters follow each other in the words of all texts, if more than once.

    The alphabets bound their number, so the driver can hold them.
    """
    name = uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_by_worker(name, bool)  # lets go of what an earlier operator remembered
        for piece in pieces(batches, COUNTED_BYTES):
            text = " ".join(as_strings(piece.column("text"))).lower()
            start = 0
            while start < len(text):
                end = text.find(" ", start + COUNTED_BYTES)
                end = len(text) if end < 0 else end
                grams, n = coded_trigrams(text[start:end])
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])
                start = end + 1

    grams = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {"".join(chr(gram >> shift & 0xFFFF) for shift in (32, 16, 0)): n for gram, n in grams.where("n > 1").collect()}


def coded_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`trigrams` gives for the words of letters in ``text``: 16 bits a letter, and how often."""
    code = np.frombuffer(f"  {text} ".encode("utf-32-le"), np.uint32)
    kind = KINDS[np.minimum(code, len(KINDS) - 1)]
    blank = kind == BLANK
    word = np.cumsum(blank, dtype=np.int32)
    mixed = np.bincount(word[kind == OTHER], minlength=word[-1] + 1) > 0
    letter = ~blank & ~mixed[word]
    at = np.flatnonzero(letter | np.append(False, letter[:-1]))  # with the blank after each word
    first = np.where(blank[at - 1] | blank[at - 2], ord("^"), code[at - 2]).astype(np.int64)
    second = np.where(blank[at - 1], ord("^"), code[at - 1]).astype(np.int64)
    third = np.where(blank[at], ord("$"), code[at]).astype(np.int64)
    return np.unique(first << 32 | second << 16 | third, return_counts=True)


def _counted(sample: DataFrame, names) -> DataFrame:
    """How many ``toxic`` and ``clean`` texts of the sample have each name (or how often)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            both = (Counter(), Counter())
            for text, toxic in zip(as_strings(piece.column("text")), piece.column("toxic").to_pylist(), strict=True):
                both[toxic].update(names(text))
            every = list(both[0] | both[1])
            yield pa.RecordBatch.from_pydict(
                {"name": every, "clean": [both[0][n] for n in every], "toxic": [both[1][n] for n in every]},
                pa.schema([("name", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]),
            )

    rows = sample.mapInArrow(count, "name string, clean long, toxic long")
    return rows.groupBy("name").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _matrix(sample: DataFrame, characters: CharacterModel, features: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The bounded sample as a dense matrix on the driver, a few thousand rows and columns."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(characters, features)
        for piece in pieces(batches):
            found = [sorted(reader.features(t)) for t in as_strings(piece.column("text"))]
            flat = np.array([i for x in found for i in x], np.int32)
            column = lists(flat, np.array([len(x) for x in found]), pa.int32())
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("toxic"), column], ["doc_id", "toxic", "found"])

    kinds = {f.name: f.dataType.simpleString() for f in sample.schema}
    rows = sample.mapInArrow(encode, f"doc_id {kinds['doc_id']}, toxic {kinds['toxic']}, found array<int>")
    rows = rows.orderBy("doc_id").collect()
    x = np.zeros((len(rows), len(features)), np.float32)
    for i, row in enumerate(rows):
        x[i, row["found"]] = 1
    return x, np.array([r["toxic"] for r in rows], np.float32)


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Regularised logistic regression by accelerated gradient descent."""
    weights, intercept = np.zeros(x.shape[1], np.float32), 0.0
    ahead, ahead_b = weights, intercept
    # An upper bound of the curvature, from a few power iterations.
    v = np.ones(x.shape[1], np.float32)
    for _ in range(10):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v) or 1
    rate = 1 / (0.3 * (float(np.linalg.norm(x @ v)) ** 2 / len(x) + 1) + penalty)
    for k in range(rounds):
        error = 1 / (1 + np.exp(-(x @ ahead + ahead_b))) - y
        new = ahead - rate * (x.T @ error / len(x) + penalty * ahead)
        new_b = ahead_b - rate * float(error.mean())
        momentum = k / (k + 3)
        ahead, ahead_b = new + momentum * (new - weights), new_b + momentum * (new_b - intercept)
        weights, intercept = new, new_b
    return weights, intercept


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every text; null reads as empty."""
    scores = _scorer(model)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(scores(piece))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, score double")


def keep_clean(docs: DataFrame, model: ToxicityModel, toxic_from: float = 0.7) -> DataFrame:
    """The rows whose text scores below ``toxic_from``, whole and in one pass; null reads as empty."""
    scores = _scorer(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield piece.filter(pa.array(scores(piece) < toxic_from))

    return docs.mapInArrow(keep, docs.schema)


def _scorer(model: ToxicityModel) -> Callable[[pa.RecordBatch], np.ndarray]:
    """A function that scores the texts of a batch; tasks of one worker share what it has read."""
    name = uuid.uuid4().hex

    def scores(piece: pa.RecordBatch) -> np.ndarray:
        reader = kept_by_worker(name, lambda: Reader(model.characters, model.features))
        weights = model.weights.tolist()
        texts = as_strings(piece.column("text"))
        sums = [model.intercept + sum(sorted(weights[i] for i in reader.features(text))) for text in texts]
        return 1 / (1 + np.exp(-np.array(sums, np.float64)))

    return scores
