"""Token ids of whole texts against the tokenizer itself, on texts made up for the test."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from cobuy.llm import packing

TEXTS = ["", "Plain words, here.", "a<|endoftext|>b <|endoftext|>", "<|ENDOFTEXT|> <|startoftext|>", "it's \U0001f600 ÉCOLE!!", "<|endoftext|>",
    "stra\u00dfe \u00f1and\u00fa caf\u00e9 cafe\u0301 \u0441\u043b\u043e\u0432\u043e \u03c3\u03bf\u03c6\u03cc\u03c2 \u03a3\u039f\u03a6\u039f\u03a3 \u65e5\u672c\u8a9e \u00aa\u00ba \ufb01n \u01c5 \u0130x don't we'll x1y", "longword" * 3000]


def test_ids_equal_the_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    pieces = packing.token_pieces(docs, path, capacity=10_000, with_ids=True)
    plain = Tokenizer.from_file(path)
    expected = [[*plain.encode(text, add_special_tokens=False).ids, 0] for text in TEXTS]
    assert [row["ids"] for row in pieces.orderBy("doc_id").collect()] == expected


def test_results_replace_columns_of_their_names(spark):
    items = spark.createDataFrame([(1, 0, 5, 7, "x", "y")], "doc_id long, piece int, length long, ids_crc32 long, offset string, sequence_id string")
    placed = packing.pack(items)
    assert placed.columns == ["doc_id", "piece", "length", "ids_crc32", "sequence_id", "offset"]
    assert placed.collect()[0]["offset"] == 0


def test_places_are_found_without_the_ids(spark, capsys):
    items = spark.createDataFrame([(1, 0, 2, 7, [5, 6]), (2, 0, 1, 8, [9])], "doc_id long, piece int, length long, ids_crc32 long, ids array<int>")
    placed = packing.pack(items)
    assert {(r["doc_id"], *r["ids"], r["sequence_id"]) for r in placed.collect()} == {(1, 5, 6, 0), (2, 9, 0)}
    placed.explain()
    python = [line for line in capsys.readouterr().out.splitlines() if "Python" in line or "InArrow" in line]
    assert python and not any("MapInArrow" in line or "ids" in line for line in python)
