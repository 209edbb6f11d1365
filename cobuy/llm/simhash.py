"""Near copies by SimHash: fingerprints of word shingles, linked by their bit distance.

Every distinct fingerprint is compared with every other one that can be near.  Fingerprints are
laid out in tiles by their number of set bits; two that differ in at most ``max_distance`` bits
differ in their bit counts by no more, so tile pairs further apart are skipped.  A task takes one
tile pair, compares it with exclusive-or and bit counts in numpy, and returns a spanning forest of
the links it found, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.components import connected_components
from cobuy.llm.text import as_bytes, pieces
from cobuy.session import materialize

HASH_SEED = 42
# Fingerprints in one tile: half a megabyte, and seconds of work for a pair of full tiles.
TILE_ROWS = 1 << 15


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``bits`` (long) of every text.

    A-Z is lower-cased and words are what ASCII white space separates.  Shingles are hashed with
    XXH64; a bit is set if it is set in over half of the hashes.  A text with fewer words than a
    shingle is one shingle, and one without words (or null) has fingerprint 0.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            bits = np.array([simhash(t, shingle_words) for t in as_bytes(piece.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, bits long")


def simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate([len(w) + 1 for w in words]))
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, HASH_SEED)
    hashes = [
        digest(joined[start : end - 1], HASH_SEED)
        for start, end in zip([0, *ends], ends[shingle_words - 1 :], strict=False)
    ]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        block = np.array(hashes[i : i + 4096], np.uint64).view(np.uint8)
        counts += np.unpackbits(block, bitorder="little").reshape(-1, 64).sum(0, dtype=np.uint16)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def near_copies(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included.
    Texts without words all have fingerprint 0 and are linked like any other.  Repeated rows come
    back as often as they are given.
    """
    prints = materialize(fingerprints(docs, shingle_words))
    classes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    found = connected_components(links(classes.select("bits"), max_distance))
    rooted = classes.join(found.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(smallest, "root").select("bits", "component_id")
    return prints.join(labels, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def links(distinct_bits: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Edges (``a``, ``b``) that connect all fingerprints within ``max_distance`` bits of another.

    ``distinct_bits`` holds each fingerprint once, in column ``bits``.  Every pair of near
    fingerprints is connected by the edges, if not always directly.
    """
    ones = F.bit_count("bits")
    sizes = dict(distinct_bits.groupBy(ones.alias("ones")).count().collect())  # at most 65 rows
    parts = np.array([-(-sizes.get(n, 0) // tile_rows) for n in range(65)])
    first = np.concatenate([[0], np.cumsum(parts)])
    n_tiles = int(first[-1])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each fingerprint to all tile pairs that its tile is part of."""
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64)
            ones = np.bitwise_count(bits).astype(np.int64)
            mixed = (bits * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            tile = first[ones] + (mixed % parts[ones].astype(np.uint64)).astype(np.int64)
            for n in np.unique(ones):
                others = np.arange(first[max(0, n - max_distance)], first[min(64, n + max_distance) + 1])
                step = max(1, (1 << 20) // len(others))
                for rows in np.split(np.flatnonzero(ones == n), range(step, int((ones == n).sum()), step)):
                    a, b = np.repeat(tile[rows], len(others)), np.tile(others, len(rows))
                    pair = np.minimum(a, b) * n_tiles + np.maximum(a, b)
                    sent = np.repeat(bits[rows], len(others)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pair), pa.array(a), pa.array(sent)], ["pair", "tile", "bits"]
                    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        tile, bits = rows["tile"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)
        low = tile == tile.min()
        a, b = spanning_links(bits[low], bits[~low] if not low.all() else None, max_distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct_bits.mapInArrow(deal, "pair long, tile long, bits long")
    return dealt.groupBy("pair").applyInPandas(compare, "a long, b long")


def spanning_links(left: np.ndarray, right: np.ndarray | None, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles, or inside one if ``right`` is None."""
    same = right is None
    left = left[np.argsort(_upper_ones(left), kind="stable")]
    right = left if same else right[np.argsort(_upper_ones(right), kind="stable")]
    upper_l, upper_r = _upper_ones(left), _upper_ones(right)
    nodes = left if same else np.concatenate([left, right])
    shift = 0 if same else len(left)
    root = np.arange(len(nodes))
    step = 64
    for i in range(0, len(left), step):
        block = left[i : i + step]
        # Rows are sorted by the ones of their upper half, which differ by no more than all bits.
        start = np.searchsorted(upper_r, upper_l[i] - max_distance)
        end = np.searchsorted(upper_r, upper_l[min(i + step, len(left)) - 1] + max_distance, side="right")
        if same:
            start = max(start, i)
        for j in range(start, end, 2048):
            near = np.bitwise_count(block[:, None] ^ right[None, j : min(j + 2048, end)]) <= max_distance
            if near.any():
                x, y = np.nonzero(near)
                unite(root, x + i, y + j + shift)
    moved = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[moved], nodes[root[moved]]


def _upper_ones(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits >> np.uint64(32)).astype(np.int64)


def unite(root: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Merge the sets of each ``x`` and ``y``; ``root`` holds every node's root before and after."""
    while True:
        a, b = root[x], root[y]
        apart = a != b
        if not apart.any():
            return
        x, y, a, b = x[apart], y[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root[:] = up
