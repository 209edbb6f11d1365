"""Reading documents and groups in bounded pieces inside Spark tasks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text that a task turns into Python objects at a time.  One longer document is a piece of its own.
PIECE_BYTES = 8 << 20


_kept: dict[str, Any] = {}


def kept_by_worker(name: str, build: Callable[[], Any]) -> Any:
    """What all tasks of a Python worker share under ``name``, built by the first.

    A worker outlives the operators that use it, so only the latest name is kept.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = build()
    return _kept[name]


def pieces(batches: Iterable[pa.RecordBatch], max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each piece holds about ``max_bytes`` of column ``text``.

    A worker outlives the task, so at the end it returns the memory that Arrow freed but still holds.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        bounds = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // max_bytes)) + 1
        for start, end in zip([0, *bounds], [*bounds, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()


def lower_a_to_z(text: str | Column) -> Column:
    """The text with A to Z in lower case and all else unchanged; null reads as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)  # there, the faster function does the same
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def as_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; null reads as empty."""
    return pc.fill_null(column, "").cast(pa.binary()).to_pylist()


def as_strings(column: pa.Array) -> list[str]:
    """Texts as strings; null reads as empty."""
    return pc.fill_null(column, "").to_pylist()


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat ``values`` and the length of each row's list."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def by_key(batches: Iterator[pa.RecordBatch], chunk_bytes: int, group_bytes: int | None = None) -> Iterator[tuple[pa.Table, bool]]:
    """Cut rows sorted by ``key`` into tables of whole keys.

    A key with at least ``group_bytes`` comes in parts, marked as not whole.
    """
    held: list[pa.RecordBatch] = []
    size, large = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        if large is not None:
            same = int(np.searchsorted(keys, large, side="right"))
            if same:
                yield pa.Table.from_batches([batch.slice(0, same)]), False
            if same == len(keys):
                continue
            batch, keys, large = batch.slice(same), keys[same:], None
        held.append(batch)
        size += batch.nbytes
        if size >= chunk_bytes:
            table = pa.Table.from_batches(held)
            begin = int(np.searchsorted(table.column("key").to_numpy(), keys[-1]))
            if begin:
                yield table.slice(0, begin), True
            rest = table.slice(begin).combine_chunks()
            held, size = rest.to_batches(), rest.nbytes
            if group_bytes is not None and size >= group_bytes:
                yield rest, False
                held, size, large = [], 0, keys[-1]
    if held:
        yield pa.Table.from_batches(held), True


def bit_table(slots: DataFrame, bits: int) -> np.ndarray:
    """A table of ``2 ** bits`` bits in which those at the positions in column ``slot`` are set.

    Its size does not depend on the data, so it can be sent to every task.
    """
    rows = (
        slots.select((F.col("slot") + 1).alias("slot"))  # Spark's bitmaps count from 1
        .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
        .collect()
    )
    table = np.zeros((1 << bits) // 8, np.uint8)
    for row in rows:
        table[(row["bucket"] - 1) * 4096 : row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return table


def in_table(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
