"""Loads under declared keys, and the changes between two publications, on rows made up for the test."""

from __future__ import annotations

from cobuy.plans.keyed_load import alone_with_key, keyed_load
from cobuy.plans.refresh import publish_similarity, published_changes
from cobuy.sources.store import TableStore

PAIR = "product_id_1 string, product_id_2 string, similarity double"


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_rows_are_stored_copied_or_set_aside(spark, scratch):
    stored = [("a", 1, "x"), ("a", 2, None), ("A", 1, "x"), ("a ", 1, "x")]
    broken = [("b", 1, "x"), ("b", 1, "y"), ("b", 1, None), (None, 1, "x"), (None, 1, "y"), ("c", None, "x"), (None, None, None)]
    copies = [stored[1]] * 2 + [broken[0], broken[3], broken[6]]
    table = spark.createDataFrame(stored + broken + copies, "id string, key int, row string")
    store, keys = TableStore(spark, scratch), {"t": ["id", "key"]}
    assert rows(keyed_load(store, {"t": table}, keys)) == [("t", 16, 5, 7, 4)]
    assert rows(store.read("t")) == rows(spark.createDataFrame(stored, table.schema))
    assert rows(store.read("t_quarantine")) == rows(spark.createDataFrame(broken, table.schema))
    # What is stored loads again without a loss, and nothing is left in the quarantine.
    assert rows(keyed_load(store, {"t": store.read("t")}, keys)) == [("t", 4, 0, 0, 4)]
    assert rows(store.read("t")) == rows(spark.createDataFrame(stored, table.schema))
    assert store.read("t_quarantine").columns == table.columns and store.read("t_quarantine").isEmpty()
    assert rows(keyed_load(store, {"t": table.limit(0)}, keys)) == [("t", 0, 0, 0, 0)]


def test_only_rows_with_repeated_or_missing_keys_are_compared(spark, scratch):
    """Made-up rows: of 1,000 keys one is repeated and one is missing."""
    table = spark.range(1000).selectExpr("nullif(id, 7) AS id", "'x' AS text").union(spark.createDataFrame([(5, "y")], "id long, text string"))
    alone, others = alone_with_key(table, ["id"])
    assert rows(others) == [(5, "x"), (5, "y"), (None, "x")]
    assert alone.count() == 998 and alone.columns == table.columns
    # Rows that are alone with their key go to the table from where they are read.
    assert "hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()


def test_changes_turn_the_old_lists_into_the_new_ones(spark, scratch):
    store = TableStore(spark, scratch)
    publish_similarity(store, spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.4), ("d", "e", 0.3), ("x", "y", 0.2)], PAIR))
    first = rows(published_changes(store))
    assert [(r[0], r[1], r[2]) for r in first] == [(p, "added", []) for p in "abcdexy"]
    # a gets another order, d and e lose each other, f is new, and the score of x and y moves alone.
    publish_similarity(store, spark.createDataFrame([("a", "b", 0.4), ("a", "c", 0.5), ("b", "f", 0.3), ("x", "y", 0.9)], PAIR))
    assert rows(published_changes(store)) == [
        ("a", "changed", ["b", "c"], ["c", "b"]),
        ("b", "changed", ["a"], ["a", "f"]),
        ("d", "removed", ["e"], []),
        ("e", "removed", ["d"], []),
        ("f", "added", [], ["b"]),
    ]
