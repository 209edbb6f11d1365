"""The corpus operators applied to a folder of Parquet tables.

Each job is a function of a session and a folder with ``documents.parquet`` and, where they are
needed, ``embeddings.parquet``, ``labels.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm import decontamination, exact_copies, hard_negatives, lines, neighbours, packing, passages, personal_data, ppm, simhash, source_terms, token_counts, toxicity
from cobuy.llm.text import lower_a_to_z


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A file of the folder with public tokenizers, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(n: int) -> Column:
    """Which of ``n`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has, up to two edits."""
    kept = lines.remove_repeated_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", "text")


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20, by inner product."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per kind and a digest of the spans found by form, and all spans, of every document."""
    found = personal_data.personal_data(read(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def simhash_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_copies(read(spark, folder, "documents"), shingle_words=4, max_distance=4)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document, to budget a training mix."""
    vocabulary = token_counts.ranked_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read(spark, folder, "documents"), vocabulary)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a model of six sevenths of them."""
    held_out = fold(7) == 2
    scores = ppm.score_texts(read(spark, folder, "documents"), training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them."""
    docs, held_out = read(spark, folder, "documents"), fold(3) == 1
    model = toxicity.fit(docs, read(spark, folder, "labels").where(~held_out))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 2048 tokens."""
    pieces = packing.token_pieces(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048)
    return packing.pack(pieces, capacity=2048)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 35 words that occur twice."""
    kept = passages.remove_repeated_passages(read(spark, folder, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and how much of them."""
    return decontamination.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How every source's terms depart from its language and from the language's other sources."""
    return source_terms.source_divergence(read(spark, folder, "documents"), top_terms=200)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every 50th vector; a seventh of the labels is changed, as noise to learn from."""
    vectors, wrong = read(spark, folder, "embeddings"), F.col("vec_id") % 7 == 0
    vectors = vectors.withColumn("label", F.when(wrong, (F.col("label") + 1) % 10).otherwise(F.col("label")))
    return hard_negatives.hard_negatives(vectors, anchor=F.col("vec_id") % 50 == 0)


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, which one stays, and a digest of the text."""
    docs = read(spark, folder, "documents")
    docs = docs.select("doc_id", "text", F.sha2(lower_a_to_z("text"), 256).alias("text_sha256"))
    return exact_copies.exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
