"""Groups of equal texts against a dictionary, on small tables made up for the test."""

from __future__ import annotations

import random
import string
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cobuy.llm.exact_copies import exact_copies
from cobuy.llm.text import lower_a_to_z

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(LOWER)].append(doc_id)
    answers = []
    for ids in groups.values():
        best = max((i for i in ids if i is not None), default=None)
        answers += [(i, best, len(ids), i == best) for i in ids]
    return sorted(answers, key=repr)


@pytest.mark.parametrize("prefix_chars", [1, 200])
def test_equal_texts_form_groups(spark, prefix_chars):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("abAB é") for _ in range(rng.randint(0, 4)))) for i in range(400)]
    # Same length and beginning, another end; case of letters outside A to Z; a very long text; a large group.
    rows += [(500, "x" * 300 + "a"), (501, "x" * 300 + "b"), (502, "X" * 300 + "A"), (503, "É"), (504, "é"), (505, "K"), (506, "K")]
    rows += [(600, "long " * 200_000), (601, "LONG " * 200_000), (602, None), (None, ""), (None, "nobody"), (603, None), (603, None)]
    rows += [(i, "the same") for i in range(1000, 1300)]
    docs = spark.createDataFrame([(*r, 7, "c") for r in rows], "doc_id long, text string, group_size int, `a.b` string")
    found = exact_copies(docs, prefix_chars)
    assert found.columns == ["doc_id", "a.b", "keep_id", "group_size", "kept"]
    assert sorted((tuple(r) for r in found.drop("a.b").collect()), key=repr) == expected(rows)


def test_no_documents(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_only_a_to_z_change(spark):
    text = "".join(map(chr, [*range(1, 0x250), 0x130, 0x3A3, 0x1E9E, 0x1F600]))  # every kind of letter case
    row = spark.createDataFrame([(text,), ("ABC xyz",)], "text string").select(lower_a_to_z(F.col("text"))).collect()
    assert [r[0] for r in row] == [text.translate(LOWER), "abc xyz"]
