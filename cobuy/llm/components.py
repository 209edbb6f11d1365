"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (``a``, ``b``) the smallest node it is connected with.

    Returns ``node`` and ``root``, one row for each node that has an edge to another one.  Null
    ends and loops are ignored; no edges give no rows.

    Alternates two steps until nothing changes: every node hands its larger, then its smaller
    neighbours to the smallest one it sees.  Trees get flatter in both, so the number of rounds
    grows with the logarithm of the longest path.  No step emits more rows than there are edges,
    and each round is written to the checkpoint folder, so a lost executor costs one round.
    """
    current = materialize(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    state = _state(current)
    while state[0]:
        current = materialize(_hand_smaller(_hand_larger(current)))
        before, state = state, _state(current)
        if state == before:
            break
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _hand_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = both.where(F.col("b") > F.col("a")).join(least, "a")
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()


def _hand_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    digest = F.xxhash64("a", "b")
    row = edges.agg(
        F.count("*"), F.bit_xor(digest), F.sum(F.pmod(digest, F.lit(1 << 31)))
    ).first()
    return tuple(row)
