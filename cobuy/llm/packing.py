"""Packing documents into training sequences of a fixed number of tokens.

Documents are turned into token ids and only longer ones are cut.  How many pieces there are of
each length is all that the packing needs to know: at most ``capacity`` numbers, whatever the size
of the corpus.  From them :func:`plan` decides, in ranges of equal pieces, which places of which
sequences a length fills.  The pieces are then numbered within their length and look up their place.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.text import as_bytes, kept_by_worker, lists, pieces
from cobuy.session import materialize

# Words whose ids a task remembers.  Past this many it starts afresh, which changes no result.
CACHED_WORDS = 500_000
# Text that is split into words at a time.  As objects, they take ten times the room.
SPLIT_BYTES = 1 << 20
MARKS = b".,;:!?*#$%&"
# Byte-level vocabularies spell printable bytes as themselves, and the others as characters from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
# Pieces of one length that are numbered in one task.
NUMBERED_ROWS = 250_000


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize every text (null: empty), append ``end_id``, and cut what exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``
    and ``ids_crc32`` (of the little-endian unsigned 32-bit ids), with ``with_ids`` also ``ids``.
    The tokenizer must drop white space, since its ids are remembered by word.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition)
        end, width = np.uint32(end_id).tobytes(), 4 * capacity
        for batch in pieces(batches, SPLIT_BYTES):
            ids = [text + end for text in encode(as_bytes(batch.column("text")))]
            cuts = np.array([-(-len(x) // width) for x in ids])
            row = np.repeat(np.arange(len(ids)), cuts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            parts = [ids[r][p * width : (p + 1) * width] for r, p in zip(row.tolist(), piece.tolist(), strict=True)]
            length = np.array([len(x) // 4 for x in parts])
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(piece * capacity),
                "length": pa.array(length),
                "ids_crc32": pa.array([zlib.crc32(x) for x in parts], pa.int64()),
            }
            if with_ids:
                columns["ids"] = lists(np.frombuffer(b"".join(parts), np.int32), length, pa.int32())
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(compute, schema + ", ids array<int>" * with_ids)


def word_encoder(definition: str):
    """A function from UTF-8 texts to their ids as little-endian unsigned 32-bit bytes."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    def load() -> tuple[Tokenizer, Tokenizer, dict[bytes, bytes]]:
        return Tokenizer.from_str(definition), Tokenizer.from_str(definition), {}

    tokenizer, whole, known = kept_by_worker(f"word ids {hash(definition)}", load)
    tokenizer.encode_special_tokens = True  # lower case can turn other text into their strings
    special = [token.content.encode() for token in whole.get_added_tokens_decoder().values() if token.special]
    # Most words are small letters alone.  If the tokenizer only spells those as bytes before it looks
    # for tokens, they can go to its vocabulary directly, which takes a third of the time.
    probe = "abcdefghijklmnopqrstuvwxyzßéñ"
    normalizer, splitter, model = tokenizer.normalizer, tokenizer.pre_tokenizer, tokenizer.model
    direct = normalizer is None or normalizer.normalize_str(probe) == probe
    direct = direct and splitter is not None and [x for x, _ in splitter.pre_tokenize_str(probe)] == [_spelled(probe.encode())]

    def learn(words: Iterable[bytes]) -> None:
        new = []
        for word in words:
            if word in known:
                continue
            text = word.decode()
            if direct and text.isalpha() and text.islower() and is_normalized("NFC", text):
                ids = [token.id for token in model.tokenize(text if text.isascii() else _spelled(word))]
                known[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                new.append(word)
        for i in range(0, len(new), 10_000):
            block = new[i : i + 10_000]
            found = tokenizer.encode_batch_fast([w.decode() for w in block], add_special_tokens=False)
            known.update((w, np.array(x.ids, "<u4").tobytes()) for w, x in zip(block, found, strict=True))

    def encode(texts: list[bytes]) -> list[bytes]:
        words = [text.lower().split() for text in texts]
        new = set(chain.from_iterable(words)).difference(known)
        if len(known) + 2 * len(new) > CACHED_WORDS:
            known.clear()
            new = set(chain.from_iterable(words))
        # Marks after a plain letter are tokens of their own, so a word is encoded once for all of them.
        cut = {w: len(head) for w in new if (head := w.rstrip(MARKS)) != w and head[-1:].isalnum()}
        learn(new.difference(cut).union({w[:n] for w, n in cut.items()}, {w[n:] for w, n in cut.items()}))
        known.update((w, known[w[:n]] + known[w[n:]]) for w, n in cut.items())
        ids = [b"".join(map(known.__getitem__, w)) for w in words]
        # Special tokens are found in the text as it is written, also inside a word.
        for i, text in enumerate(texts):
            if any(string in text for string in special):
                ids[i] = np.array(whole.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    return encode


def _spelled(word: bytes) -> str:
    return word.decode("latin-1").translate(BYTE_LETTERS)


def pack(items: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every row of ``items`` a ``sequence_id`` and its ``offset`` there.

    ``items`` has the columns of :func:`token_pieces`, ``length`` from 1 to ``capacity``; all stay, but
    the results replace columns of their names.
    Rows in a sequence follow each other without gaps from offset 0.  An empty table stays empty.
    """
    items = materialize(items.drop("sequence_id", "offset"))
    counts = dict(items.groupBy("length").count().collect())  # at most `capacity` rows
    slots = plan(counts, capacity)
    shards = max(counts.values(), default=0) // NUMBERED_ROWS + 1
    columns = items.columns
    key, shard, rank = (_unused(columns, name) for name in ("key", "shard", "rank"))
    dealt = items.withColumn(shard, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    before = (
        dealt.groupBy("length", shard)
        .agg(F.count("*").alias(key))
        .withColumn(key, F.sum(key).over(Window.partitionBy("length").orderBy(shard)) - F.col(key))
    )
    within = Window.partitionBy("length", shard).orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        dealt.withColumn(rank, F.row_number().over(within))
        .join(before, ["length", shard])
        .select(*columns, (F.col(rank) - 1 + F.col(key)).alias(rank))
    )

    # Only these two numbers go to Python: token ids are most of a row, and no place depends on them.
    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        at = np.searchsorted(slots["key"], (length << 40) + number, side="right") - 1
        nth, each = number - (slots["key"][at] & ((1 << 40) - 1)), slots["each"][at]
        sequence = slots["sequence"][at] + nth // each
        offset = slots["offset"][at] + nth % each * length
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    placed = ranked.withColumn(key, place(F.col("length").cast("long"), rank))
    return placed.select(*columns, F.col(key)["sequence_id"].alias("sequence_id"), F.col(key)["offset"].alias("offset"))


def _unused(columns: list[str], name: str) -> str:
    while name.lower() in {c.lower() for c in columns}:
        name += "_"
    return name


def plan(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Large-item matching, then best fit, on the number of items of each length.

    Items above a third of the capacity fit at most twice into a sequence: the largest is matched
    with the largest partner that still fits.  The rest, from long to short, goes where the least
    room is left, and into new sequences when it fits nowhere.

    Each slot gives a range of equal items its place: item ``n`` of a length (from 0) belongs to
    the last slot whose ``key`` (length << 40 plus first item) does not exceed its own; ``each``
    items of the range share a sequence, beginning at ``sequence`` and ``offset``.
    """
    slots: list[tuple[int, int, int, int]] = []
    rooms: dict[int, list[tuple[int, int]]] = {}  # room left -> ranges of sequences (first, how many)
    left, used, opened = dict(counts), dict.fromkeys(counts, 0), 0

    def put(length: int, items: int, first: int, room: int, each: int) -> None:
        slots.append(((length << 40) + used[length], first, capacity - room, each))
        used[length] += items
        left[length] -= items

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for length in large:
        partner = 0  # position in `large`, from long to short
        while left[length]:
            while partner < len(large) and (large[partner] > min(length, capacity - length) or not left[large[partner]]):
                partner += 1
            other = large[partner] if partner < len(large) else 0
            if other == length and left[length] == 1:
                partner += 1
                continue
            pairs = left[length] // 2 if other == length else min(left[length], left[other]) if other else left[length]
            put(length, pairs, opened, capacity, 1)
            if other:
                put(other, pairs, opened, capacity - length, 1)
            rooms.setdefault(capacity - length - other, []).append((opened, pairs))
            opened += pairs

    for length in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        for room in sorted(r for r in rooms if r >= length):
            each = room // length
            while left[length] and rooms[room]:
                first, many = rooms[room].pop()
                full = min(many, left[length] // each)
                if full:
                    put(length, full * each, first, room, each)
                    rooms.setdefault(room - each * length, []).append((first, full))
                elif left[length]:
                    rest, full = left[length], 1
                    put(length, rest, first, room, rest)
                    rooms.setdefault(room - rest * length, []).append((first, 1))
                if many > full:
                    rooms[room].append((first + full, many - full))
        each = capacity // length
        for full, per in ((left[length] // each, each), (1, left[length] % each)):
            if full and per:
                put(length, full * per, opened, capacity, per)
                rooms.setdefault(capacity - per * length, []).append((opened, full))
                opened += full
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    return dict(zip(("key", "sequence", "offset", "each"), table.T, strict=True))
