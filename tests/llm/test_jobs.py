"""Jobs over a folder of tables."""

from __future__ import annotations

from hashlib import sha256

from cobuy.llm import jobs


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    text = "mail a.b@example.org from 10.0.0.1"  # made up for the test
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(map(tuple, jobs.personal_data_spans(spark, str(tmp_path)).collect()))
    spans = "email:5:20,ip:26:34"
    assert rows == [
        (1, 1, 1, 0, 0, sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]
