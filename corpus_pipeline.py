"""From raw documents to packed training sequences, stage by stage.

Every stage reads what the one before it kept.  :func:`run` writes each result to the session's
checkpoint folder, so a failed stage does not repeat the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobuy.llm import decontamination, lines, packing, simhash, toxicity
from cobuy.llm.jobs import read, tokenizer_file
from cobuy.session import materialize

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic under a model of the labelled ones.

    Null texts read as empty, and repeated rows are judged alike.
    """
    return toxicity.keep_clean(docs, toxicity.fit(docs, read(spark, sf_dir, "labels")), TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document has; every document stays, if shorter or empty.

    Null texts stay null.  ``n_chars`` follows the text; all other columns stay as they are.
    """
    own = {name: f"own {name}" for name in ("n_lines", "n_removed") if name in docs.columns}
    kept = lines.remove_repeated_lines(docs.withColumnsRenamed(own))
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", length.cast("long"))
    return kept.select(*(F.col(own.get(name, name)).alias(name) for name in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; null and empty texts form one."""
    return _without(docs, simhash.near_copies(docs).where("doc_id != component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts hold none."""
    return _without(docs, decontamination.contained_items(docs, read(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens, with the token ids."""
    return packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents table on; returns the packed sequences."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
