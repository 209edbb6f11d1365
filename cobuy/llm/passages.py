"""Removing word passages that the corpus holds more than once.

A window is a run of ``window`` words.  Every window is filed under its minimiser, the word group
in it with the smallest hash; equal windows have equal minimisers.  Consecutive windows share one,
so they travel together as one packed string of words, a super-k-mer, to the task that sorts the
windows of a minimiser and finds the equal ones.

Most windows are unique.  A first pass counts minimisers and notes those seen more than once in a
table of fixed size; only what is in it travels.  A full table would let more through, but never less.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.text import as_bytes, bit_table, by_key, in_table, pieces
from cobuy.session import materialize

GROUP_WORDS = 12
# Size of the minimiser table as a power of two: 32 MB of bits.
TABLE_BITS = 28
# Packed text that a task compares at once, and the most it holds for one minimiser.
CHUNK_BYTES = 8 << 20
GROUP_BYTES = 32 << 20
# Copies of one window beyond which they are not gathered by their digest.
FREQUENT = 50_000

_POSITION = np.uint64((1 << 28) - 1)
_FACTOR = 0x9E3779B97F4A7C15


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, chunk_bytes: int = CHUNK_BYTES, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every word that a repeated window covers, the first occurrence included.

    Words are what ASCII white space separates, compared unchanged.  A window is repeated if the
    same words also start elsewhere, in the same text or another; all are judged on the input.
    Returns ``doc_id``, ``text`` (the kept words, joined by one space), ``n_words`` and
    ``n_removed``, one row per input row.  Null reads as empty; texts shorter than a window stay.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    spans = repeated_spans(texts, window, chunk_bytes, group_bytes)
    by_text = spans.groupBy("doc_id", "version").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")
    )  # at most one span for a few words of the text that the row belongs to

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            kept, total, removed = [], [], []
            spans = zip(piece.column("firsts").to_pylist(), piece.column("lasts").to_pylist(), strict=True)
            for text, (firsts, lasts) in zip(as_bytes(piece.column("text")), spans, strict=True):
                words = text.split()
                total.append(len(words))
                if firsts:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, firsts, 1)
                    np.add.at(change, lasts, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            arrays = [piece.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text", "n_words", "n_removed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = texts.join(by_text, ["doc_id", "version"], "left").drop("version")
    return joined.mapInArrow(cut, f"doc_id {kind}, text string, n_words long, n_removed long")


def repeated_spans(texts: DataFrame, window: int, chunk_bytes: int = CHUNK_BYTES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Word ranges (``first``, ``last`` exclusive) that repeated windows cover in each text.

    ``texts`` has ``doc_id``, ``version`` and ``text``; ranges may overlap.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    table = _repeated_minimisers(texts, window)
    shared = texts.sparkSession.sparkContext.broadcast(table)  # TABLE_BITS bits, at any scale

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for piece in pieces(batches):
            words, flat, counts = _words(piece)
            key, first, many, row = super_kmers(flat, counts, window)
            found = np.flatnonzero(in_table(table, _mixed(key) >> np.uint64(64 - TABLE_BITS)))
            key, first, many, row = key[found], first[found], many[found], row[found]
            packed = [b" ".join(words[a:b]) for a, b in zip(first.tolist(), (first + many + window - 1).tolist(), strict=True)]
            begin = (np.cumsum(counts) - counts)[row]
            taken = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), piece.column("doc_id").take(taken), piece.column("version").take(taken), pa.array(first - begin), pa.array(packed, pa.binary())],
                ["key", "doc_id", "version", "first", "packed"],
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, complete in by_key(batches, chunk_bytes, group_bytes):
            yield _equal_windows(rows, window) if complete else _spans(rows, None, None, rows.column("packed"))

    sent = texts.mapInArrow(send, f"key long, doc_id {kind}, version long, first long, packed binary")
    compared = materialize(
        sent.repartition("key").sortWithinPartitions("key").mapInArrow(
            compare, f"doc_id {kind}, version long, first long, last long, packed binary"
        )
    )
    spans = compared.where(F.col("packed").isNull()).drop("packed")
    return spans.union(_hot_spans(compared.where(F.col("packed").isNotNull()), window, kind))


def _repeated_minimisers(texts: DataFrame, window: int) -> np.ndarray:
    """One bit for each slot of the table: whether a minimiser of several super-k-mers falls into it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            _, flat, counts = _words(piece)
            keys, many = np.unique(_mixed(super_kmers(flat, counts, window)[0]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.minimum(many, 2).astype(np.int8))], ["key", "many"])

    keys = texts.select("text").mapInArrow(count, "key long, many byte").groupBy("key").agg(F.sum("many").alias("many"))
    return bit_table(keys.where("many > 1").select(F.shiftrightunsigned("key", 64 - TABLE_BITS).alias("slot")), TABLE_BITS)


def _mixed(key: np.ndarray) -> np.ndarray:
    """Spread minimisers over all 64-bit numbers, one to one: as the least of many hashes they are small."""
    return key * np.uint64(_FACTOR)


def _words(piece: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All words of a piece in a row, their hashes, and how many belong to each text."""
    split = [text.split() for text in as_bytes(piece.column("text"))]
    words = list(chain.from_iterable(split))
    coded = pa.array(words, pa.binary()).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], np.uint64)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    return words, hashes[codes] if len(codes) else np.zeros(0, np.uint64), np.array([len(x) for x in split], np.int64)


def _hash_runs(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of ``length`` values from every position on; the result is shorter than the input."""
    total, width, part = None, 1, values
    covered, factor = 0, _FACTOR
    while True:
        if length & width:
            if total is None:
                total = part
            else:
                n = len(part) - covered
                total = total[:n] * np.uint64(factor) + part[covered:]
            covered += width
        if covered == length:
            return total
        part = part[:-width] * np.uint64(factor) + part[width:]
        width, factor = 2 * width, factor * factor * _FACTOR % (1 << 64)


def super_kmers(words: np.ndarray, counts: np.ndarray, window: int, group: int = GROUP_WORDS):
    """Minimiser, first window, number of windows and text of each super-k-mer.

    ``words`` are the hashes of all texts' words in a row, ``counts`` the words of each text.
    """
    group = min(group, window)
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return np.zeros(0, np.uint64), none, none, none
    groups = _hash_runs(words, group)
    groups ^= groups >> np.uint64(31)
    groups *= np.uint64(0xBF58476D1CE4E5B9)
    groups ^= groups >> np.uint64(29)
    # Order by hash, then by position: equal windows choose the group at the same place in them.
    least = (groups & ~_POSITION) | np.arange(len(groups), dtype=np.uint64)
    span, width = window - group + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    row = np.repeat(np.arange(len(counts)), np.maximum(counts - window + 1, 0))
    begins = np.cumsum(counts) - counts
    windows = np.maximum(counts - window + 1, 0)
    start = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows) + begins[row]
    if not len(start):
        return np.zeros(0, np.uint64), none, none, none
    place = (least[start] & _POSITION).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (row[1:] != row[:-1])]))
    return groups[place[new]], start[new], np.diff(np.append(new, len(start))), row[new]


def _spans(rows: pa.Table, first, last, packed) -> pa.RecordBatch:
    n = rows.num_rows
    columns = {
        "doc_id": rows.column("doc_id").combine_chunks(),
        "version": rows.column("version").combine_chunks(),
        "first": rows.column("first").combine_chunks() if first is None else pa.array(first, pa.int64()),
        "last": pa.nulls(n, pa.int64()) if last is None else pa.array(last, pa.int64()),
        "packed": pa.nulls(n, pa.binary()) if packed is None else packed.combine_chunks(),
    }
    return pa.RecordBatch.from_pydict(columns)


def _equal_windows(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Spans of the windows that occur more than once among whole keys."""
    split = pc.split_pattern(rows.column("packed").combine_chunks(), b" ")
    counts = pc.list_value_length(split).to_numpy().astype(np.int64)
    codes = split.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    hashes = _hash_runs(mixed ^ (mixed >> np.uint64(32)), window)
    windows = counts - window + 1
    row = np.repeat(np.arange(len(counts)), windows)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = (np.cumsum(counts) - counts)[row] + nth
    order = np.argsort(hashes[start], kind="stable")
    at = start[order]
    near = np.flatnonzero(hashes[at[1:]] == hashes[at[:-1]])
    equal = np.ones(len(near), bool)
    for k in range(window):
        equal &= codes[at[near] + k] == codes[at[near + 1] + k]
    repeated = np.zeros(len(at), bool)
    repeated[near[equal]] = repeated[near[equal] + 1] = True
    if not equal.all():  # different windows with one hash: look at those words themselves
        clash = np.flatnonzero(np.isin(hashes[at], hashes[at[near[~equal]]]))
        texts = [codes[a : a + window].tobytes() for a in at[clash]]
        seen: dict[bytes, int] = {}
        for text in texts:
            seen[text] = seen.get(text, 0) + 1
        repeated[clash] = [seen[text] > 1 for text in texts]
    marked = np.zeros(len(at), bool)
    marked[order] = repeated
    begins = np.flatnonzero(marked & np.concatenate([[True], ~marked[:-1] | (row[1:] != row[:-1])]))
    ends = np.flatnonzero(marked & np.concatenate([~marked[1:] | (row[1:] != row[:-1]), [True]]))
    of = rows.take(pa.array(row[begins]))
    first = of.column("first").to_numpy() + nth[begins]
    return _spans(of, first, first + (ends - begins) + window, None)


def _hot_spans(rows: DataFrame, window: int, kind: str) -> DataFrame:
    """The same for minimisers with more rows than a task should hold: window by window.

    Each window goes by its own 128-bit digest, so that tasks share a minimiser's windows, and
    equal digests are summed before they are shuffled.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = batch.column("packed")[i].as_py().split(b" ")
                n = len(words) - window + 1
                digests = [xxhash.xxh3_128_digest(b" ".join(words[k : k + window])) for k in range(n)]
                same = pa.array(np.full(n, i))
                first = batch.column("first")[i].as_py() + np.arange(n)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(same), batch.column("version").take(same), pa.array(first), pa.array(digests, pa.binary())], ["doc_id", "version", "first", "digest"])

    windows = rows.select("doc_id", "version", "first", "packed").mapInArrow(
        digest, f"doc_id {kind}, version long, first long, digest binary"
    )
    repeated = windows.groupBy("digest").count().where("count > 1")
    # Few digests can be this frequent.  Their windows are found where they are, not sent to one task.
    frequent = repeated.where(F.col("count") > FREQUENT).select("digest", F.lit(True).alias("frequent"))
    marked = windows.join(F.broadcast(frequent), "digest", "left")
    rare = marked.where("frequent IS NULL").join(repeated.select("digest"), "digest")
    found = marked.where("frequent").union(rare.select(marked.columns))
    return found.select("doc_id", "version", "first", (F.col("first") + window).alias("last"))
