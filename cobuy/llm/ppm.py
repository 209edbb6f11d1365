"""Scoring texts with a language model: prediction by partial matching over bytes.

Every byte of a text is predicted from the bytes before it, across the ends of words.  It is coded
in its longest known context; if it was never seen there, an escape is coded and the next shorter
context tried, without the symbols already ruled out.  The contexts are those of the training texts,
all of them.  A byte's probability depends on it and ``ORDER`` bytes before it alone, so Spark works
it out once for each different string of that length, and a text adds up those of its strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.llm.text import as_bytes, by_key, pieces
from cobuy.session import materialize

# Longest context in bytes.
ORDER = 4
# Counts of strings up to this long go to every task: there are no more than byte values allow.
SHORT = 3
# Words and strings that make up at least this share of all are known to every task, at most one
# over the share of them; documents are joined with the others.
COMMON_WORDS, COMMON_STRINGS = 1e-6, 2e-7
# Text that a task cuts into strings at a time, and strings whose contexts it looks up at a time.
CUT_BYTES, CODED_BYTES = 3 << 20, 16 << 20
# The end of a text is a token without letters, coded as a byte that UTF-8 never uses.  A text's
# first bytes follow the end of another one.
END, END_SYMBOL = b"", b"\xff"


class ContextTrie:
    """Counts of byte strings up to ``ORDER + 1`` long, as sorted arrays.

    A string's key holds its length in the upper byte and its bytes below.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order].astype(np.float64)
        length = self.keys >> np.uint64(56)
        context = _key(self.keys >> np.uint64(8), length - np.uint64(1))
        self.contexts, of = np.unique(context, return_inverse=True)
        self.total = np.bincount(of, self.counts, len(self.contexts))
        self.symbols = np.bincount(of, minlength=len(self.contexts)).astype(np.float64)
        # What a context's symbols count in the next shorter one, where they are ruled out.
        shorter, found = self.find(self.keys, _key(self.keys, np.maximum(length, 2) - np.uint64(1)))
        self.ruled_out = np.bincount(of, np.where(found & (length > 1), self.counts[shorter], 0), len(self.contexts))

    @staticmethod
    def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(sorted_keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
        return at, sorted_keys[at] == keys

    def log10(self, strings: np.ndarray) -> np.ndarray:
        """log10 of the probability of each string's last byte after the ``ORDER`` bytes before it."""
        result = np.zeros(len(strings))
        left = np.arange(len(strings))
        ruled_total, ruled_symbols = np.zeros(len(strings)), np.zeros(len(strings))
        for order in range(ORDER, -1, -1):
            context, known = self.find(self.contexts, _key(strings[left] >> np.uint64(8), order))
            now, context = left[known], context[known]
            if not len(now):
                continue
            total = self.total[context] - ruled_total[now]
            symbols = self.symbols[context] - ruled_symbols[now]
            symbol, seen = self.find(self.keys, _key(strings[now], order + 1))
            result[now[seen]] += np.log10(self.counts[symbol[seen]] / (total + symbols)[seen])
            escaped = ~seen & (symbols > 0)
            result[now[escaped]] += np.log10(symbols[escaped] / (total + symbols)[escaped])
            ruled_total[now], ruled_symbols[now] = self.ruled_out[context], self.symbols[context]
            left = np.setdiff1d(left, now[seen], assume_unique=True)
        result[left] -= np.log10(np.maximum(256 - ruled_symbols[left], 1))
        return result


def _key(strings: np.ndarray, length) -> np.ndarray:
    """The key of the last ``length`` bytes (at most 7) of each string."""
    length = np.asarray(length, np.uint64)
    return (strings & ((np.uint64(1) << (np.uint64(8) * length)) - np.uint64(1))) | (length << np.uint64(56))


def endings(strings: np.ndarray, counts: np.ndarray, lengths: range) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of what the strings end with, for each of the ``lengths``."""
    keys, totals = [np.zeros(0, np.uint64)], [np.zeros(0)]
    for length in lengths:
        key, of = np.unique(_key(strings, length), return_inverse=True)
        keys.append(key)
        totals.append(np.bincount(of, counts, len(key)))
    return np.concatenate(keys), np.concatenate(totals)


def strings_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every symbol with the ``ORDER`` before it, as one number: string, text, and times it is there.

    Sorted by string.  ``texts`` are lists of tokens, the last of which is the end.
    """
    joined = b"".join([END_SYMBOL * ORDER + b" ".join(text[:-1]) + END_SYMBOL for text in texts])
    length = np.array([sum(map(len, text)) + max(len(text) - 2, 0) + 1 + ORDER for text in texts], np.int64)
    values = np.frombuffer(joined, np.uint8)
    # Five bytes of string and three for the text sort as one number.  Changed in place to save memory.
    both = np.zeros(len(values), np.uint64)
    for back in range(ORDER, -1, -1):
        both <<= np.uint64(8)
        both[back:] |= values[: len(values) - back]
    both <<= np.uint64(24)
    both |= np.repeat(np.arange(len(texts), dtype=np.uint32), length)
    coded = np.ones(len(values), bool)
    coded[((np.cumsum(length) - length)[:, None] + np.arange(ORDER)).ravel()] = False
    both = both[coded]
    both.sort()
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])[: len(both)])
    times = np.diff(np.append(first, len(both)))
    return both[first] >> np.uint64(24), (both[first] & np.uint64(0xFFFFFF)).astype(np.int64), times


def code(strings: DataFrame) -> DataFrame:
    """Add ``value``, the log10 probability of the last byte of each string after the others.

    ``strings`` has each ``string`` once, with its ``count`` in the training texts.
    """
    ending = F.col("string").bitwiseAND(F.lit((1 << 8 * SHORT) - 1)).alias("string")
    short = strings.where("count > 0").groupBy(ending).agg(F.sum("count").alias("count")).toPandas()
    short = endings(short["string"].to_numpy(np.int64).view(np.uint64), short["count"].to_numpy(np.float64), range(1, SHORT + 1))
    shared = strings.sparkSession.sparkContext.broadcast(short)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in by_key(batches, CODED_BYTES):
            string, count = rows.column("string").to_numpy().view(np.uint64), rows.column("count").to_numpy()
            long = endings(string[count > 0], count[count > 0], range(SHORT + 1, ORDER + 2))
            trie = ContextTrie(*map(np.concatenate, zip(shared.value, long, strict=True)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(string.view(np.int64)), pa.array(rows.column("uses").to_numpy()), pa.array(trie.log10(string))],
                ["string", "uses", "value"],
            )

    # Longer contexts with the same last bytes, and all that was seen after them, meet in one task.
    key = F.shiftright("string", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    together = strings.withColumn("key", key).repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(compute, "string long, uses long, value double")


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text under a model of the rows for which ``training`` holds.

    A-Z is lower-cased; a text's tokens are the words that ASCII white space separates and one end.
    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that the training
    texts have), ``train_tokens``, ``base_score`` (log10 under add-one counts of whole tokens) and
    ``score`` (log10 of the running text, one space between words, under the byte contexts).  Null
    reads as empty, which still has its end.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"), F.monotonically_increasing_id().alias("row"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Times that each word, and each string, is in the training texts and in all."""
        for piece in pieces(batches, CUT_BYTES):
            tokens, learned = _tokens(piece), piece.column("training").to_numpy(zero_copy_only=False)
            coded, lengths = _encoded(tokens)
            codes, size = coded.indices.to_numpy(), len(coded.dictionary)
            words = [np.bincount(codes[np.repeat(learned, lengths)], minlength=size), np.bincount(codes, minlength=size)]
            string, text, times = strings_of(tokens)
            first = np.flatnonzero(np.concatenate([[True], string[1:] != string[:-1]]))
            strings = [np.add.reduceat(x, first) for x in (times * learned[text], times)]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([coded.dictionary, pa.nulls(len(first), pa.binary())])]
                + [pa.concat_arrays([pa.nulls(size, pa.int64()), pa.array(string[first].view(np.int64))])]
                + [pa.array(np.concatenate(x)) for x in zip(words, strings, strict=True)],
                ["word", "string", "count", "uses"],
            )

    counts = rows.select("text", "training").mapInArrow(count, "word binary, string long, count long, uses long")
    counts = materialize(counts.groupBy("word", "string").agg(F.sum("count").alias("count"), F.sum("uses").alias("uses")))
    words = counts.where("word IS NOT NULL").select("word", "count")
    strings = counts.where("string IS NOT NULL").select("string", "count", "uses")
    n, v = words.where("count > 0").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    strings = materialize(code(strings))

    context = docs.sparkSession.sparkContext
    common = words.where(F.col("count") >= F.lit(max(n * COMMON_WORDS, 1.0))).toPandas()
    common_words = context.broadcast(dict(zip(common["word"].map(bytes), common["count"], strict=True)))
    uses = strings.agg(F.sum("uses")).first()[0] or 0
    common = strings.where(F.col("uses") >= F.lit(uses * COMMON_STRINGS)).select("string", "value").toPandas().sort_values("string")
    common_strings = context.broadcast((common["string"].to_numpy(np.int64).view(np.uint64), common["value"].to_numpy(np.float64)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text with what its common parts add up to, and one per other part."""
        known, (keys, values) = common_words.value, common_strings.value
        for piece in pieces(batches, CUT_BYTES):
            tokens = _tokens(piece)
            coded, lengths = _encoded(tokens)
            texts = np.repeat(np.arange(len(lengths)), lengths)
            pairs, times = np.unique((texts << 32) | coded.indices.to_numpy(), return_counts=True)
            of, codes = pairs >> 32, pairs & 0xFFFFFFFF
            count = np.array([known.get(w, -1) for w in coded.dictionary.to_pylist()], np.float64)[codes]
            common = count >= 0
            string, text, repeats = strings_of(tokens)
            at, found = ContextTrie.find(keys, string)
            sums = [
                np.bincount(of[common], (times * (count > 0))[common], len(lengths)),
                np.bincount(of[common], (times * np.log10((count.clip(0) + 1) / (n + v + 1)))[common], len(lengths)),
                np.bincount(text[found], repeats[found] * values[at[found]], len(lengths)),
            ]
            of, codes, times = of[~common], codes[~common], times[~common]
            string, text, repeats = string[~found], text[~found], repeats[~found]
            every = pa.array(np.concatenate([np.arange(len(lengths)), of, text]))
            word = [pa.nulls(len(lengths), pa.binary()), coded.dictionary.take(pa.array(codes)), pa.nulls(len(text), pa.binary())]
            other = [pa.nulls(len(lengths) + len(of), pa.int64()), pa.array(string.view(np.int64))]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(every), piece.column("row").take(every), pa.concat_arrays(word), pa.concat_arrays(other)]
                + [pa.array(np.concatenate([lengths, times, repeats]))]
                + [pa.array(np.concatenate([x, np.zeros(len(of) + len(text))])) for x in sums],
                ["doc_id", "row", "word", "string", "times", "n_known", "base_score", "score"],
            )

    parts = materialize(rows.select("doc_id", "row", "text").mapInArrow(
        look_up, f"doc_id {kind}, row long, word binary, string long, times long, n_known double, base_score double, score double"
    ))
    none = F.lit(0.0)
    base = F.log10((F.col("count") + 1) / F.lit(float(n + v + 1)))
    rare_words = parts.where("word IS NOT NULL").select("doc_id", "row", "word", "times").join(words, "word").select(
        "doc_id", "row", F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("count") > 0, F.col("times")).otherwise(0).cast("double").alias("n_known"),
        (F.col("times") * base).alias("base_score"), none.alias("score"),
    )
    rare_strings = parts.where("string IS NOT NULL").select("doc_id", "row", "string", "times").join(strings, "string").select(
        "doc_id", "row", F.lit(0).cast("long").alias("n_tokens"), none.alias("n_known"), none.alias("base_score"), (F.col("times") * F.col("value")).alias("score")
    )
    whole = parts.where("word IS NULL AND string IS NULL").select("doc_id", "row", F.col("times").alias("n_tokens"), "n_known", "base_score", "score")
    return (
        whole.union(rare_words).union(rare_strings)
        .groupBy("doc_id", "row")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").cast("long").alias("n_known"),
            F.lit(n).cast("long").alias("train_tokens"),
            F.sum("base_score").alias("base_score"),
            F.sum("score").alias("score"),
        )
        .drop("row")
    )


def _tokens(piece: pa.RecordBatch) -> list[list[bytes]]:
    return [[*text.lower().split(), END] for text in as_bytes(piece.column("text"))]


def _encoded(texts: list[list[bytes]]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Dictionary-encoded tokens of all texts in a row, and how many each text has."""
    tokens = pa.array(chain.from_iterable(texts), pa.binary()).dictionary_encode()
    return tokens, np.array([len(x) for x in texts], np.int64)
