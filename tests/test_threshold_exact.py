"""The exact threshold test against rational arithmetic, on large and boundary values."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from cobuy.functions.similarity import cosine, reaches_threshold


def _cases(seed: int = 3, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        ss_1 = rng.randint(1, 10**15)
        ss_2 = rng.randint(1, 10**15)
        limit = int((ss_1 * ss_2) ** 0.5)
        dot = rng.randint(1, max(1, limit))
        rows.append((dot, ss_1, ss_2))
    # Pairs that sit exactly on 0.1, 0.05 and 0.3, and one unit either side of them.
    for k in range(1, 60):
        for num, den in ((1, 10), (1, 20), (3, 10)):
            ss = (den * k) ** 2
            dot = num * ss // den
            rows += [(dot, ss, ss), (dot - 1, ss, ss), (dot + 1, ss, ss)]
    return rows


def test_reaches_threshold_matches_rational_arithmetic(spark):
    rows = _cases()
    frame = spark.createDataFrame(rows, "dot BIGINT, ss_1 BIGINT, ss_2 BIGINT")
    thresholds = ["0.05", "0.1", "0.3", "0.5", "0.999"]
    got = frame.select(
        "dot", "ss_1", "ss_2", *[reaches_threshold("dot", "ss_1", "ss_2", t).alias(f"t{i}") for i, t in enumerate(thresholds)]
    ).collect()
    for r in got:
        for i, t in enumerate(thresholds):
            q = Fraction(t)
            expected = q.denominator**2 * r.dot**2 >= q.numerator**2 * r.ss_1 * r.ss_2
            assert r[f"t{i}"] == expected, (r, t)


def test_cosine_takes_the_product_before_the_root(spark):
    frame = spark.createDataFrame([(1, 10, 10)], "dot BIGINT, ss_1 BIGINT, ss_2 BIGINT")
    value = frame.select(cosine("dot", "ss_1", "ss_2").alias("c")).first().c
    assert value == 1 / (100 ** 0.5) == 0.1
    assert frame.select(reaches_threshold(F.col("dot"), "ss_1", "ss_2", 0.1).alias("k")).first().k
