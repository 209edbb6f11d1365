"""How much of the lines' index a task holds at a time."""

from __future__ import annotations

from cobuy.llm import lines


def test_keys_are_filed_some_lines_at_a_time():
    texts = [f"line number {i} of the text" for i in range(2 * lines.FILED_LINES + 1)]
    batches = list(lines.key_rows(texts, 2))
    assert [len(set(batch.column("id").to_pylist())) for batch in batches] == [lines.FILED_LINES, lines.FILED_LINES, 1]
    keys = [key & (1 << 64) - 1 for batch in batches for key in batch.column("key").to_pylist()]
    assert keys == [key for text in texts for key in lines.segment_keys(text, 2)]
    assert list(lines.key_rows([], 2)) == []
