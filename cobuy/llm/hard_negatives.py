"""Mining hard negatives: vectors of another label that lie nearly as close to an anchor as its own.

Every vector stores its angles to a few reference directions.  By the triangle inequality on the
sphere, the angle between two vectors is at least the difference of their angles to a reference and
at most the sum.  Times both lengths, this bounds their inner product; only vectors whose bounds
reach the scores an anchor asks for are scored, in integers.  Vectors lie in blocks of one label and
alike angles, so that an anchor with a known window skips whole blocks by the same rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.session import materialize

# Vectors in one block, and anchors compared with it at a time.
BLOCK_ROWS, ANCHORS = 20_000, 64
# Reference directions: the means of the most frequent labels.
REFERENCES = 8
# Scaled vectors are shorter than this, so that 100 times a score fits 64 bits.
LONGEST = 1 << 28
# Bounds are widened by this part of the product of both lengths, and by 1: far more than rounding errs.
SLACK = 1e-6

# The same negatives (DuckDB) from the scores of all pairs: every 50th vector asks, every 7th changes its label.
HARD_NEGATIVES_SQL = """
WITH usable AS (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
         list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
  FROM embeddings
  WHERE label IS NOT NULL AND embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
  SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same, list_dot_product(a.v, b.v)::BIGINT AS score
  FROM usable a JOIN usable b ON a.vec_id % 50 = 0 AND a.vec_id != b.vec_id),
positives AS (
  SELECT * FROM scores WHERE same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
SELECT p.anchor_id, p.vec_id AS positive_id,
       CAST(row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id) AS INTEGER) AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n ON n.anchor_id = p.anchor_id AND NOT n.same
 AND 50 * p.score <= 100 * n.score AND 100 * n.score <= 95 * p.score
QUALIFY rank <= 3
"""


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The best vectors of other labels whose scores are within ``percent`` of a positive's score.

    ``vectors`` has ``vec_id`` (long), ``label`` and ``embedding`` (numbers); ``anchor`` tells by the
    id which of them ask.  A component counts as ``floor(scale * x)`` and a score is the integer inner
    product with the anchor.  An anchor's positives are the ``positives`` best other vectors of its
    label.  Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``: up to ``negatives`` rows for each positive, best first.
    Ties go to the smaller id.

    Rows take no part if their id, label, vector or a component is null, a component is not finite,
    the scaled vector is 2^28 long or longer, or its size is not the most frequent one.  Of rows with
    one id, the smallest by label and vector counts.  Zero vectors score 0.
    """
    stored = _in_blocks(vectors, scale, block_rows)
    anchors = stored.where(anchor).select("vec_id", "label", "v", "angles")
    last = stored.agg(F.max("block")).first()[0] or 0

    same_label = anchors.join(stored.select("label", "block").distinct(), "label").withColumn("positives", F.lit(None).cast("array<struct<id:long,score:long>>"))
    found = _score(stored, same_label, last + 1, lambda block, asked: _best_of_label(block, asked, positives))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    own = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    own = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))

    low, high = percent
    windows = anchors.join(own, "vec_id").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
    asking = windows.join(_blocks(stored), "block").where(_reaches(low)).select(*anchors.columns, "block", "positives")
    found = _score(stored, asking, last + 1, lambda block, asked: _near_positives(block, asked, negatives, low, high))
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    names = [F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")]
    return ranked.select("anchor_id", "positive_id", "rank", *names)


def _in_blocks(vectors: DataFrame, scale: int, block_rows: int) -> DataFrame:
    """Usable vectors, scaled, with their angles to the references and the block they lie in."""
    v = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", v.alias("v")).where(usable).where("vec_id IS NOT NULL AND label IS NOT NULL")
    rows = rows.withColumn("v", F.transform("v", lambda x: F.floor(x).cast("int")))
    rows = rows.where(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x) < float(LONGEST) ** 2)
    rows = materialize(rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*"))
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width = sizes["n"] if sizes else 0
    rows = rows.where(F.size("v") == width)
    references = _references(rows, width)

    def angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = _directions(_matrix(batch.column("v"), width)) @ references.T
            found = np.arccos(np.clip(cosines, -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))], [*batch.schema.names, "angles"])

    kind = vectors.schema["label"].dataType.simpleString()
    rows = rows.select("vec_id", "label", "v").mapInArrow(angles, f"vec_id long, label {kind}, v array<int>, angles array<double>")
    nearest = F.array_position("angles", F.array_min("angles"))
    blocks = max(1, -(-(sizes["count"] if sizes else 0) // block_rows))
    rows = rows.repartitionByRange(blocks, "label", nearest, F.array_min("angles"), "vec_id")
    return materialize(rows.withColumn("block", F.spark_partition_id()))


def _references(rows: DataFrame, width: int) -> np.ndarray:
    """Unit vectors towards the means of the most frequent labels: a few numbers, whatever the data."""
    frequent = rows.groupBy("label").count().orderBy(F.desc("count"), "label").limit(REFERENCES)
    parts = rows.join(F.broadcast(frequent), "label").select("label", F.posexplode("v").alias("i", "x"))
    sums = np.zeros((REFERENCES, max(width, 1)))
    labels: dict = {}
    for row in parts.groupBy("label", "i").agg(F.sum("x").alias("x")).orderBy("label", "i").collect():
        sums[labels.setdefault(row["label"], len(labels)), row["i"]] = row["x"]
    return _directions(sums)


def _blocks(stored: DataFrame) -> DataFrame:
    """What a block offers at best: the ranges of its angles, and the length of its longest vector."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    least, most = (F.array(*(f(F.col("angles")[i]) for i in range(REFERENCES))) for f in (F.min, F.max))
    return stored.groupBy("block").agg(least.alias("least"), most.alias("most"), F.max(length).alias("longest"))


def _reaches(low: int) -> Column:
    """Whether a block's best possible score reaches the window of an anchor's weakest positive."""
    gaps = [F.greatest(F.lit(0.0), F.col("angles")[i] - F.col("most")[i], F.col("least")[i] - F.col("angles")[i]) for i in range(REFERENCES)]
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x)) * F.col("longest")
    best = length * (F.greatest(F.lit(0.0), F.cos(F.greatest(*gaps))) + SLACK) + 1
    return best * 100 >= F.array_min(F.transform("positives", lambda p: p["score"])) * low


def _score(stored: DataFrame, asking: DataFrame, blocks: int, find: Callable[[pa.Table, pa.RecordBatch], list[tuple]]) -> DataFrame:
    """Hold each block in one task and let the anchors that visit it stream past."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, block = None, [], None
        for batch in batches:
            for part in _runs(batch, "block"):
                if part.column("block")[0].as_py() != number:
                    number, held, block = part.column("block")[0].as_py(), [], None
                asks = part.column("asks")
                if pc.any(pc.invert(asks)).as_py():
                    held.append(part.filter(pc.invert(asks)))
                asked = part.filter(asks)
                if asked.num_rows and block is None:
                    block = Block(pa.Table.from_batches(held))
                for i in range(0, asked.num_rows, ANCHORS):
                    rows = find(block, Block(pa.Table.from_batches([asked.slice(i, ANCHORS)])))
                    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*rows, strict=True)], names)

    columns = ["block", "vec_id", "label", "v", "angles"]
    rows = stored.select(*columns, F.lit(None).alias("positives"), F.lit(False).alias("asks"))
    both = rows.union(asking.select(*columns, "positives", F.lit(True)))
    placed = both.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "asks")
    return placed.mapInArrow(search, "anchor_id long, positive_id long, positive_score long, id long, score long")


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of rows that follow each other with one value."""
    if batch.num_rows:
        starts = np.flatnonzero(np.diff(batch.column(column).to_numpy(), prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)


class Block:
    """Vectors with what their bounds need."""

    def __init__(self, table: pa.Table) -> None:
        self.ids = table.column("vec_id").to_numpy()
        self.labels = np.array(table.column("label").to_pylist())
        self.vectors = _matrix(table.column("v").combine_chunks(), -1)
        self.lengths = np.sqrt((self.vectors**2).sum(1))
        angles = _matrix(table.column("angles").combine_chunks(), REFERENCES)
        self.cos, self.sin = np.cos(angles).T, np.sin(angles).T
        self.positives = table.column("positives")

    def bounds(self, others: Block) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest score that each vector can have with each of the others."""
        lower, upper = np.full((2, len(self.ids), len(others.ids)), [[[-1.0]], [[1.0]]])
        for i in range(REFERENCES):
            cosines, sines = np.outer(self.cos[i], others.cos[i]), np.outer(self.sin[i], others.sin[i])
            np.maximum(lower, cosines - sines, out=lower)
            np.minimum(upper, cosines + sines, out=upper)
        lengths = np.outer(self.lengths, others.lengths)
        return lengths * (lower - SLACK) - 1, lengths * (upper + SLACK) + 1

    def scores(self, others: Block, columns: np.ndarray) -> np.ndarray:
        """Inner products with some of the others, exact."""
        vectors = others.vectors[columns]
        if self.lengths.max() * others.lengths.max() < 1 << 53:  # every partial sum is a whole double
            return (self.vectors @ vectors.T).astype(np.int64)
        return self.vectors.astype(np.int64) @ vectors.astype(np.int64).T


def _best_of_label(block: Block, asked: Block, k: int) -> list[tuple]:
    lower, upper = asked.bounds(block)
    able = (asked.labels[:, None] == block.labels) & (asked.ids[:, None] != block.ids)
    if len(block.ids) > k:  # k others score at least as much as this
        enough = np.partition(np.where(able, lower, -np.inf), -k, axis=1)[:, -k]
        able &= upper >= enough[:, None]
    columns = np.flatnonzero(able.any(0))
    scores, able, ids = asked.scores(block, columns), able[:, columns], block.ids[columns]
    rows = []
    for anchor, fits, score in zip(asked.ids, able, scores, strict=True):
        best = _best(score[fits], ids[fits], k)
        none = np.zeros(len(best), np.int64)
        rows.append((none + anchor, none, none, ids[fits][best], score[fits][best]))
    return rows


def _near_positives(block: Block, asked: Block, k: int, low: int, high: int) -> list[tuple]:
    lower, upper = asked.bounds(block)
    positives = asked.positives.to_pylist()
    least, most = (np.array([f(p["score"] for p in own) for own in positives])[:, None] for f in (min, max))
    able = (asked.labels[:, None] != block.labels) & (upper * 100 >= least * low) & (lower * 100 <= most * high)
    columns = np.flatnonzero(able.any(0))
    scores, able, ids = asked.scores(block, columns) * 100, able[:, columns], block.ids[columns]
    rows = []
    for anchor, own, fits, score in zip(asked.ids, positives, able, scores, strict=True):
        for positive in own:
            inside = np.flatnonzero(fits & (score >= positive["score"] * low) & (score <= positive["score"] * high))
            best = inside[_best(score[inside], ids[inside], k)]
            none = np.zeros(len(best), np.int64)
            rows.append((none + anchor, none + positive["id"], none + positive["score"], ids[best], score[best] // 100))
    return rows


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` greatest scores, ties by id."""
    near = np.arange(len(scores))
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.sqrt((vectors**2).sum(1)), 1e-300)[:, None]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), width)
