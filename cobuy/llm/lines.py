"""Removing lines that the corpus has already had, word for word or with a few characters changed.

Two lines that are at most ``max_edits`` edits apart share a segment: cut one into ``max_edits + 1``
parts, and at least one part stands unchanged in the other, moved by a few places at most.  So
every line files its parts in an index by length, part and content, and looks up its own substrings
there.  Lines that meet under one key are compared by a banded bit-parallel edit distance, many
pairs at a time, and each key returns a spanning forest of its links.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cobuy.llm.components import connected_components
from cobuy.llm.simhash import unite
from cobuy.llm.text import as_strings, bit_table, by_key, in_table, kept_by_worker, pieces
from cobuy.session import materialize

MIN_CHARS = 20
# Bits of the table that picks the lines whose text is needed: 8 MB.
TABLE_BITS = 26
# Rows that a task compares at a time.  More under one key are cut into parts of this size.
PART_BYTES = 4 << 20
# Lines whose keys a task holds at a time; each line has about a dozen.
FILED_LINES = 1 << 14
# Characters of lines whose edit distances are computed at a time.
COMPARED_CHARS = 1 << 24
# Blocks whose pairs of lines are compared together.
BATCHES = 2000
# Characters whose numbers tell most unlike lines apart; there have to be eight.
COUNTED = "eatoinr "


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = MIN_CHARS, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Keep the first of all lines that are equal or linked by at most ``max_edits`` edits.

    First is the line in the text with the smallest ``doc_id``, then the upper one.  Lines of fewer
    than ``min_chars`` characters stay: they repeat by chance.  All columns of ``docs`` stay, with
    ``text`` changed, and ``n_lines`` and ``n_removed`` (long) replace columns of that name.  No
    document is dropped, even if no line is left.  Null texts stay null; repeated rows are treated
    as one document and change alike.
    """
    docs = docs.drop("n_lines", "n_removed")
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    occurrences = materialize(_occurrences(texts, min_chars))
    roots = connected_components(near_lines(texts, max_edits, min_chars, part_bytes))
    classed = occurrences.join(roots.withColumnRenamed("node", "line"), "line", "left")
    classed = classed.select(F.coalesce("root", "line").alias("line"), F.struct("doc_id", "version", "nth").alias("at"))
    first = classed.groupBy("line").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first != last")
    repeated = classed.join(first, "line").where("at != first").select("at.*").distinct()
    repeated = repeated.groupBy("doc_id", "version").agg(F.collect_list("nth").alias("removed"))

    names = docs.columns
    version, removed = "version of the text", "removed lines"  # names that no table has
    repeated = repeated.withColumnsRenamed({"version": version, "removed": removed})
    joined = docs.withColumn(version, F.xxhash64("text")).join(repeated, ["doc_id", version], "left").select(*names, removed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            kept, total = [], []
            gone = piece.column(removed).to_pylist()
            for text, nths in zip(piece.column("text").to_pylist(), gone, strict=True):
                lines = text.split("\n") if text else []
                total.append(len(lines))
                if nths:
                    out = set(nths)
                    text = "\n".join([line for i, line in enumerate(lines) if i not in out])
                kept.append(text)
            columns = [pa.array(kept, pa.string()) if name == "text" else piece.column(name) for name in names]
            counts = [pa.array(total, pa.int64()), pa.array([len(x or ()) for x in gone], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + counts, [*names, "n_lines", "n_removed"])

    counts = [StructField("n_lines", LongType()), StructField("n_removed", LongType())]
    return joined.mapInArrow(cut, StructType([*docs.schema.fields, *counts]))


def _lines(piece: pa.RecordBatch, min_chars: int) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The lines that are long enough, the row and the number of each."""
    lines, row, nth = [], [], []
    for i, text in enumerate(as_strings(piece.column("text"))):
        for j, line in enumerate(text.split("\n")):
            if len(line) >= min_chars:
                lines.append(line)
                row.append(i)
                nth.append(j)
    return lines, np.array(row, np.int64), np.array(nth, np.int64)


def _name(line: str) -> bytes:
    return xxhash.xxh3_128_digest(line.encode())


def _occurrences(texts: DataFrame, min_chars: int) -> DataFrame:
    """Every line as its 128-bit digest, with where it stands."""
    name = uuid.uuid4().hex

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_by_worker(name, bool)  # lets go of what an earlier operator remembered
        for piece in pieces(batches):
            lines, row, nth = _lines(piece, min_chars)
            of = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(of), piece.column("version").take(of), pa.array(nth), pa.array(map(_name, lines), pa.binary())],
                ["doc_id", "version", "nth", "line"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(compute, f"doc_id {kind}, version long, nth long, line binary")


def near_lines(texts: DataFrame, max_edits: int, min_chars: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """Edges (``a``, ``b``) that connect all different lines within ``max_edits`` of another.

    Keys with more than ``part_bytes`` of lines are cut into parts, and every two parts meet in a
    task of their own, so that no link is lost and no task takes a whole large group.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield from key_rows(list(dict.fromkeys(_lines(piece, min_chars)[0])), max_edits)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The lines under each key that resemble another one there, or all if they are very many."""
        for rows, whole in by_key(batches, part_bytes, part_bytes):
            key, ids, profiles, chars = (rows.column(name).to_numpy() for name in ("key", "id", "profile", "chars"))
            found = resembling(key, ids, profiles, max_edits) if whole else np.unique(ids, return_index=True)[1]
            yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (key, ids, chars)], ["key", "id", "chars"])

    filed = texts.select("text").mapInArrow(file, "key long, id long, profile long, chars int")
    met = filed.repartition("key").sortWithinPartitions("key").mapInArrow(meet, "key long, id long, chars int")
    met = materialize(met.distinct())
    slot = F.shiftrightunsigned("id", 64 - TABLE_BITS).alias("slot")
    table = texts.sparkSession.sparkContext.broadcast(bit_table(met.select(slot), TABLE_BITS))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            lines = list(dict.fromkeys(_lines(piece, min_chars)[0]))
            names = [_name(line) for line in lines]
            ids = np.array([int.from_bytes(name[:8], "little") for name in names], np.uint64)
            wanted = np.flatnonzero(in_table(table.value, ids >> np.uint64(64 - TABLE_BITS)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[wanted].view(np.int64)), pa.array([names[i] for i in wanted], pa.binary()), pa.array([lines[i] for i in wanted], pa.string())],
                ["id", "line", "text"],
            )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in by_key(batches, part_bytes):
            names, lines = rows.column("line").to_pylist(), rows.column("text").to_pylist()
            a, b = links(rows.column("key").to_numpy(), lines, max_edits)
            yield pa.RecordBatch.from_arrays([pa.array([names[i] for i in x], pa.binary()) for x in (a, b)], ["a", "b"])

    fetched = texts.select("text").mapInArrow(fetch, "id long, line binary, text string").distinct()
    together = _in_parts(met, part_bytes).join(fetched, "id").select("key", "line", "text")
    return together.repartition("key").sortWithinPartitions("key").mapInArrow(verify, "a binary, b binary")


def key_rows(lines: list[str], max_edits: int) -> Iterator[pa.RecordBatch]:
    """A row for each ``key`` of each line, with what tells most unlike lines apart, some lines at a time."""
    for at in range(0, len(lines), FILED_LINES):
        some = lines[at : at + FILED_LINES]
        ids = np.array([int.from_bytes(_name(line)[:8], "little") for line in some], np.uint64)
        keys = [segment_keys(line, max_edits) for line in some]
        of = np.repeat(np.arange(len(some)), [len(x) for x in keys])
        key = np.fromiter(chain.from_iterable(keys), np.uint64, len(of))
        profiles = np.frombuffer(b"".join(map(profile, some)), np.int64)
        chars = np.array([len(line) for line in some], np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), pa.array(ids[of].view(np.int64)), pa.array(profiles[of]), pa.array(chars[of])],
            ["key", "id", "profile", "chars"],
        )


def _in_parts(met: DataFrame, part_bytes: int) -> DataFrame:
    """Give lines under a large key a new key for every two parts of it that they belong to."""
    parts = F.ceil(F.sum(F.col("chars") + 32) / part_bytes).cast("int")  # 32: digest, key and offsets
    large = met.groupBy("key").agg(parts.alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own"))
    cut = met.join(large, "key").withColumn("own", own).withColumn("other", F.explode(others))
    two = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    return met.join(large, "key", "left_anti").select("key", "id").union(cut.select(two.alias("key"), "id"))


@lru_cache(maxsize=100_000)
def _places(length: int, max_edits: int) -> list[tuple[int, int, int]]:
    """Where a line of this length can hold a part of an equal or shorter line.

    Returns the part's name (its line's length and its number), start and end.  Part ``i`` can only
    have moved by the edits before it, and the edits behind it have to make up for the rest of the
    difference in length.  The line's own parts are among them.
    """
    parts, places = max_edits + 1, []
    for shorter in range(max_edits + 1):
        size = length - shorter
        for i in range(parts):
            start, end = size * i // parts, size * (i + 1) // parts
            for shift in range(max(-i, shorter - max_edits + i), min(i, shorter + max_edits - i) + 1):
                if 0 <= start + shift < end + shift <= length:
                    places.append((size * parts + i, start + shift, end + shift))
    return places


def segment_keys(line: str, max_edits: int) -> list[int]:
    """Keys that a line has in common with every other one within ``max_edits``."""
    digest = xxhash.xxh3_64_intdigest
    return [digest(line[a:b].encode(), part) for part, a, b in _places(len(line), max_edits)]


def profile(line: str) -> bytes:
    """How often a line has some frequent characters, each as one byte."""
    return bytes([line.count(letter) & 255 for letter in COUNTED])


def _unlike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How far two profiles (8-bit counts in the last dimension) are apart, at least.

    An edit changes no more than two counts by one.
    """
    return np.minimum(a - b, b - a).sum(-1, dtype=np.int32)


def _groups(key: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = np.flatnonzero(np.diff(key)) + 1
    starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(key)]])
    several = ends - starts > 1
    return zip(starts[several].tolist(), ends[several].tolist(), strict=True)


def resembling(key: np.ndarray, ids: np.ndarray, profile: np.ndarray, max_edits: int) -> np.ndarray:
    """Positions of rows that another line under the same key resembles; ``key`` is sorted."""
    order = np.lexsort((ids, key))
    order = order[np.concatenate([[True], (np.diff(key[order]) != 0) | (np.diff(ids[order]) != 0)])[: len(order)]]
    key, profile = key[order], profile[order].view(np.uint8).reshape(-1, 8)
    near = np.zeros(len(key), bool)
    pairs = np.flatnonzero(key[1:] == key[:-1])
    alike = pairs[_unlike(profile[pairs], profile[pairs + 1]) <= 2 * max_edits]
    near[alike] = near[alike + 1] = True
    for start, end in _groups(key):
        if end - start == 2:
            continue
        for i in range(start, end, 256):
            rows = np.arange(i, min(i + 256, end))
            rows = rows[~near[rows]]
            for j in range(start, end, 2048):
                if not len(rows):
                    break
                others = np.arange(j, min(j + 2048, end))
                close = _unlike(profile[rows, None], profile[None, others]) <= 2 * max_edits
                close &= rows[:, None] != others[None]
                near[others[close.any(0)]] = True
                near[rows[close.any(1)]] = True
                rows = rows[~close.any(1)]
    return order[near]


def links(key: np.ndarray, lines: list[str], max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the near lines under each key, as positions in ``lines``."""
    codes = [np.frombuffer(line.encode("utf-32-le"), np.uint32) for line in lines]
    profiles = np.array([np.bincount(x % 32, minlength=32) % 256 for x in codes], np.uint8).reshape(-1, 32)
    root, waiting = np.arange(len(lines)), []

    def settle() -> None:
        if not waiting:
            return
        x, y = (np.concatenate(side) for side in zip(*waiting, strict=True))
        waiting.clear()
        order = np.argsort([len(codes[i]) for i in x], kind="stable")  # pairs of a batch should be equally long
        x, y = x[order], y[order]
        for i in range(0, len(x), 4096):
            a, b = x[i : i + 4096], y[i : i + 4096]
            open_ = root[a] != root[b]
            a, b = a[open_], b[open_]
            near = within_edits([codes[k] for k in a], [codes[k] for k in b], max_edits)
            unite(root, a[near], b[near])

    for start, end in _groups(key):
        for i in range(start, end, 64):
            for j in range(i, end, 1024):
                unlike = _unlike(profiles[i : min(i + 64, end), None], profiles[None, j : min(j + 1024, end)])
                x, y = np.nonzero(unlike <= 2 * max_edits)
                x, y = x + i, y + j
                open_ = (x < y) & (root[x] != root[y])
                if open_.any():
                    waiting.append((x[open_], y[open_]))
            if len(waiting) >= BATCHES or (waiting and len(waiting[-1][0]) > 4096):
                settle()
    settle()
    moved = np.flatnonzero(root != np.arange(len(root)))
    return moved, root[moved]


def within_edits(first: list[np.ndarray], second: list[np.ndarray], k: int) -> np.ndarray:
    """Whether each pair of character arrays is at most ``k`` edits apart, for all pairs at once.

    Columns of the edit matrix are bit vectors of its vertical steps.  Only the ``2 k + 1``
    diagonals that ``k`` edits can reach are kept; the vectors move down with them, and the upmost
    bit follows the lowest diagonal to the last row, and then that row to its end.
    """
    result = np.zeros(len(first), bool)
    longest = max(map(len, chain(first, second)), default=0)
    pairs = max(1, min(4096, COMPARED_CHARS // (longest + 1)))
    for at in range(0, len(first), pairs):
        a, b = first[at : at + pairs], second[at : at + pairs]
        m, n = (np.array([len(x) for x in side], np.int64) for side in (a, b))
        width = max(m.max(), n.max()) + 2 * k + 1
        pattern, text = np.full((width + k, len(a)), 0xFFFFFFFF, np.uint32), np.full((width, len(a)), 0xFFFFFFFE, np.uint32)
        for i, (x, y) in enumerate(zip(a, b, strict=True)):
            pattern[k : k + len(x), i], text[: len(y), i] = x, y
        one = np.uint64(1)
        up = np.full(len(a), ~np.uint64(0) << np.uint64(64 - k - 1), np.uint64)
        down, distance = np.zeros(len(a), np.uint64), np.full(len(a), k)
        for j in range(int(n.max())):
            match = np.zeros(len(a), np.uint64)
            for back in range(2 * k + 1):
                match |= (pattern[j + 2 * k - back] == text[j]).astype(np.uint64) << np.uint64(63 - back)
            diagonal = (((match & up) + up) ^ up) | match | down
            right_up, right_down = down | ~(diagonal | up), diagonal & up
            along = j - (m - k)  # past the last row's beginning, follow the row
            bit = one << np.clip(62 - along, 0, 63).astype(np.uint64)
            step = np.where(along < 0, (diagonal >> np.uint64(63) == 0).astype(np.int64), ((right_up & bit) > 0).astype(np.int64) - ((right_down & bit) > 0))
            distance += np.where(j < n, step, 0)
            up, down = right_down | ~((diagonal >> one) | right_up), (diagonal >> one) & right_up
        result[at : at + pairs] = (distance <= k) & (np.abs(m - n) <= k)
    return result
