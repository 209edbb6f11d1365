"""Identifiers that only the words around them give away, on mentions made up for the test."""

from __future__ import annotations

from cobuy.llm.personal_data import discover


def test_search_goes_on_until_nothing_new_is_found(spark):
    """Each group of addresses is only known by a pattern that the group before it makes trusted."""
    groups = [40, 20, 10, 5, 1]
    rows = []
    for level, (known, new) in enumerate(zip(groups, groups[1:], strict=False)):
        rows += [(f"{level}-{i}@x", level, level == 0) for i in range(known)]
        rows += [(f"{level + 1}-{i}@x", level, False) for i in range(new)]
    rows += [("9-9@x", 77, False)]  # nothing known stands next to this pattern
    mentions = spark.createDataFrame(
        [(n, 0, 5, 10, value, "email" if seed else None, [f"write to{pattern} *"]) for n, (value, pattern, seed) in enumerate(rows)],
        "doc_id long, version long, start int, end int, value string, kind string, patterns array<string>",
    )
    found = {rows[r.doc_id][0] for r in discover(mentions).collect()}
    assert found == {f"{level}-{i}@x" for level, size in enumerate(groups) if level for i in range(size)}
