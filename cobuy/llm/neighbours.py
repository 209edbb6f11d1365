"""Approximate nearest neighbours by inner product: a forest of sorted hash strings.

The vectors are dealt into blocks of bounded size.  For every block, each tree of the forest gives
every vector a long string of hash bits and keeps the strings sorted.  A query descends to its
longest matching prefix in all trees at once, then ascends, one bit at a time in all trees
together, until enough vectors share its prefix.  Those are scored exactly, and the best of all
blocks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.session import materialize

# Vectors in one block: its forest and a batch of queries fit a task's memory.
BLOCK_ROWS = 20_000
# Trees and the hash bits of each, at most 32.
TREES, BITS = 48, 24
# A query goes up until its trees offer this many vectors of a block, the same one counted in each.
CANDIDATES = 16_000
SEED = 7


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS, candidates: int = CANDIDATES) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have ``vec_id`` and ``embedding`` (array of numbers).  Rows whose embedding is null,
    zero, or holds null or non-finite values take no part, nor do those of another length than the
    most frequent one.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the exact
    inner product, in double precision); ties go to the smaller id.  A query never finds its own id.
    """
    vectors, queries = _usable(vectors), _usable(queries)
    lengths = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return _ranked(vectors.select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score")), k)
    width = lengths["n"]
    # Of equal vectors only the first k + 1 ids can be among the best k without the query's own.
    same = Window.partitionBy("v").orderBy("vec_id")
    distinct = materialize(
        vectors.where(F.size("v") == width).withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
    )
    norm = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    rows, longest = distinct.agg(F.count("*"), F.max(norm)).first()
    blocks = -(-rows // block_rows)
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, forest = None, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(keys)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)], strict=True):
                if end == start:
                    continue
                part = batch.slice(start, end - start)
                if keys[start] >> 1 != block:
                    block, held, forest = keys[start] >> 1, [], None
                if not keys[start] & 1:
                    held.append(part)
                    continue
                if forest is None:
                    if not held:
                        continue
                    table = pa.Table.from_batches(held)
                    ids = table.column("vec_id").combine_chunks()
                    forest = Forest(_matrix(table.column("v").combine_chunks(), width), longest)
                for i in range(0, part.num_rows, 512):
                    asked = part.slice(i, 512)
                    query, found, score = forest.search(_matrix(asked.column("v"), width), k + 1 + k, candidates)
                    yield pa.RecordBatch.from_arrays(
                        [asked.column("vec_id").take(pa.array(query)), ids.take(pa.array(found)), pa.array(score)],
                        ["query_id", "vec_id", "score"],
                    )

    stored = distinct.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "vec_id", "v")
    asking = queries.where(F.size("v") == width).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(True).alias("asks"), "vec_id", "v")
    found = (
        stored.union(asking)
        .repartition(max(blocks, 1), "block")
        .sortWithinPartitions("block", "asks")
        .mapInArrow(search, f"query_id {kind}, vec_id {kind}, score double")
    )
    return _ranked(found.where("query_id != vec_id"), k)


def _usable(table: DataFrame) -> DataFrame:
    v = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    return table.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & usable)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class Forest:
    """Sorted hash strings of the vectors of one block, for every tree."""

    def __init__(self, vectors: np.ndarray, longest: float) -> None:
        self.vectors = vectors
        # One more dimension makes all vectors equally long; then the angle orders inner products.
        rest = np.sqrt(np.maximum(longest - (vectors**2).sum(1), 0))
        self.planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, TREES * BITS)).astype(np.float32)
        hashes = self._hashes(np.column_stack([vectors, rest]))
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, 1)

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as integers, one row for each tree."""
        hashes = np.empty((TREES, len(vectors)), np.int64)
        weights = (1 << np.arange(BITS - 1, -1, -1)).astype(np.float64)
        for i in range(0, len(vectors), 4096):
            bits = vectors[i : i + 4096].astype(np.float32) @ self.planes > 0
            hashes[:, i : i + 4096] = (bits.reshape(-1, TREES, BITS) @ weights).T
        return hashes

    def search(self, queries: np.ndarray, k: int, candidates: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``k`` candidates of each query: its position, theirs, and the inner product."""
        hashes = self._hashes(np.column_stack([queries, np.zeros(len(queries))]))
        wanted = min(candidates, TREES * len(self.vectors))
        depth = np.full(len(queries), -1)
        first, last = np.zeros_like(hashes), np.zeros_like(hashes)
        for level in range(BITS, -1, -1):
            rest = np.flatnonzero(depth < 0)
            if not len(rest):
                break
            low = hashes[:, rest] >> (BITS - level) << (BITS - level)
            for tree in range(TREES):
                first[tree, rest] = np.searchsorted(self.sorted[tree], low[tree])
                last[tree, rest] = np.searchsorted(self.sorted[tree], low[tree] + (1 << (BITS - level)))
            depth[rest[(last[:, rest] - first[:, rest]).sum(0) >= wanted]] = level
        answers = []
        for q in range(len(queries)):
            near = np.zeros(len(self.vectors), bool)
            for tree in range(TREES):
                near[self.order[tree, first[tree, q] : last[tree, q]]] = True
            found = np.flatnonzero(near)
            score = self.vectors[found] @ queries[q]
            if len(found) > k:  # with all that tie with the last one
                best = np.flatnonzero(score >= np.partition(score, -k)[-k])
                found, score = found[best], score[best]
            answers.append((np.full(len(found), q), found, score))
        query, found, score = map(np.concatenate, zip(*answers, strict=True))
        return query, found, score
