"""Hard negatives against a search of all pairs, on small vectors made up for the test."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from cobuy.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, block string, angles int"


def expected(rows, asks, positives, negatives, low, high, scale):
    size = 3
    usable = {}
    for vec_id, label, v in rows:
        if vec_id is None or label is None or v is None or len(v) != size or not all(x is not None and math.isfinite(x) for x in v):
            continue
        whole = (label, [math.floor(scale * x) for x in v])
        usable[vec_id] = min(usable.get(vec_id, whole), whole)
    found = []
    for a, (label, v) in usable.items():
        if not asks(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), b, other == label) for b, (other, w) in usable.items() if b != a)
        for score, p, _ in [s for s in scored if s[2]][:positives]:
            near = [s for s in scored if not s[2] and low * -score <= 100 * -s[0] <= high * -score][:negatives]
            found += [(a, p, i + 1, n, -score, -s) for i, (s, n, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [7, 20_000])
def test_equal_to_a_search_of_all_pairs(spark, block_rows):
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [rng.choice([-1.0, -0.4, 0.3, 0.5, 1.0, 2.5]) for _ in range(3)]) for i in range(150)]
    rows += [(i, 1, [1.0, 0.5, 0.5]) for i in range(150, 220)]  # one vector holds a third of the rows
    rows += [(i, i % 2, [5.0 + i / 100, 0.1, 0.0]) for i in range(230, 250)]  # far from the others
    rows += [(300, None, [1.0] * 3), (301, 1, None), (302, 1, [1.0, None, 1.0]), (303, 1, [1.0, math.nan, 1.0]), (304, 1, [math.inf, 1.0, 1.0])]
    rows += [(305, 1, [0.0] * 3), (306, 1, [1.0] * 2), (307, 1, []), (None, 1, [1.0] * 3), (10, 1, [0.5] * 3), rows[20], rows[20]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, positives=4, negatives=3, percent=(40, 90), scale=10, block_rows=block_rows)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, lambda i: i % 5 == 0, 4, 3, 40, 90, 10)


def test_no_vectors(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).collect() == []
