"""Terms of sources by values computed by hand, on small tables made up for the test."""

from __future__ import annotations

from cobuy.llm.source_terms import source_divergence

SCHEMA = "text string, source string, lang string, value string, n int"


def rows_of(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], SCHEMA)
    return sorted(map(tuple, source_divergence(docs, **options).collect()))


def test_shares_and_gaps(spark):
    # "ü" is a letter and "Ü" another; so are « and », which makes "«ab" a term of its own.
    rows = [("ab", "x", "en"), ("Ab, ü", "x", "en"), ("«AB-ab» ü Ü", "y", "en"), ("ü", "y", "en"), ("rare rare rare", "x", "en")]
    rows += [(None, "z", "en"), ("alone", None, None), ("", "q", None)]
    found = rows_of(spark, rows)
    assert [r for r in found if r[0] == ""] == [("", "", "pair", "q", 0, 1), ("", "q", "pair", "", 0, 1)]
    # Three documents have ü and two have ab, so every share is the whole.
    assert [r[1:5] for r in found if r[0] == "en"] == [(a, "pair", b, 0) for a in "xyz" for b in "xyz" if a != b]


def test_values_by_hand(spark):
    rows = [("a b", "x", "en")] * 3 + [("b", "y", "en")] * 2
    # x: a 3, b 3 of 6 over 2 terms; y: a 0, b 2 of 2; together: a 3, b 5 of 8.
    ax, bx, ay, by, a, b = 500000001, 500000001, 250000001, 750000001, 400000001, 600000001

    def gap(p, q):
        return (p - q) ** 2 // q

    assert rows_of(spark, rows) == [
        ("en", "x", "pair", "y", gap(ax, ay) + gap(bx, by), 1),
        ("en", "x", "term", "a", gap(ax, a), 1),
        ("en", "y", "pair", "x", gap(ay, ax) + gap(by, bx), 1),
        ("en", "y", "term", "b", gap(by, b), 1),
    ]


def test_ties_and_the_cut(spark):
    rows = [("b a c", "x", "en")] * 3 + [("d " * 50, "y", "en")] * 3
    found = [r for r in rows_of(spark, rows, top_terms=2) if r[1:3] == ("x", "term")]
    assert [(r[3], r[5]) for r in found] == [("a", 1), ("b", 2)]


def test_long_texts_and_no_documents(spark):
    rows = [("x" * 3_000_000, s, "en") for s in ("a", "b", "c")] + [("word " * 1_000_000, "a", "en")]
    assert {r[4] for r in rows_of(spark, rows)} == {0}
    assert rows_of(spark, []) == []
