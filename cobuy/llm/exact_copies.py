"""Finding texts that are equal but for the case of the letters A to Z, by progressive refinement.

Most texts are told apart by little: first by their length, then by a hash of how they begin.  Only
those that still have company are read in full, and their hashes decide.  What the first two steps
know travels to every task as a table of bits whose size does not depend on the data.  Two keys that
share a bit by chance cost one needless hash, never a wrong answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.llm.text import lower_a_to_z
from cobuy.session import materialize

# Characters of a text that its second key covers.
PREFIX_CHARS = 200
# Bits of the tables of lengths and of beginnings that occur more than once: 128 KB and 32 MB.
LENGTH_BITS, PREFIX_BITS = 20, 28
# Groups that hold more than this part of all rows are joined without a shuffle; fewer than 1,000 can exist.
HOT_SHARE = 1000
RESULTS = ("keep_id", "group_size", "kept")

# The groups of a documents table (DuckDB): what the refinement finds, by comparing whole texts.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
      FROM documents)
WINDOW same AS (PARTITION BY text)
"""


def exact_copies(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Group equal texts and say which document of each group stays: the one with the largest ``doc_id``.

    Returns one row for every row of ``docs``, with all its columns but ``text``, and ``keep_id``,
    ``group_size`` (long, rows of the group) and ``kept``; these replace columns of the same name.
    A null text counts as empty, and empty texts are copies of each other.  Rows without a
    ``doc_id`` count in their group but stay only where no row of it has one.  Repeated rows get
    equal answers.
    """
    text = F.col("text")
    length = F.octet_length(F.coalesce(text, F.lit(""))).cast("long")
    length_slot = F.pmod(length, F.lit(1 << LENGTH_BITS))
    prefix_slot = F.pmod(F.xxhash64(length, lower_a_to_z(F.substring(text, 1, prefix_chars))), F.lit(1 << PREFIX_BITS))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", *RESULTS)]
    rows = docs.select(F.struct(*others).alias("doc"), "text", length_slot.alias("slot"))

    same_length = _with_company(rows, _repeated(rows)).withColumn("slot", F.when(F.col("company"), prefix_slot))
    same_start = _with_company(same_length, _repeated(same_length.where("slot IS NOT NULL")))
    digest = F.when(F.col("company"), F.sha2(lower_a_to_z(text), 256))
    hashed = materialize(same_start.select("doc", digest.alias("digest")))

    groups = hashed.where("digest IS NOT NULL").groupBy("digest")
    groups = groups.agg(F.max("doc.doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    hot = F.col("group_size") * HOT_SHARE > hashed.count()
    large = groups.where(hot).select("digest", F.struct("keep_id", "group_size").alias("large"))
    small = groups.where(~hot).select(F.col("digest").alias("key"), F.struct("keep_id", "group_size").alias("small"))
    # Rows that have their answer, or need none, take keys of their own, so that no task gets many of them.
    spread = F.xxhash64("doc").cast("string")
    placed = hashed.join(F.broadcast(large), "digest", "left")
    placed = placed.withColumn("key", F.when(F.col("large").isNull() & F.col("digest").isNotNull(), F.col("digest")).otherwise(spread))
    group = F.coalesce("large", "small", F.struct(F.col("doc.doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    found = placed.join(small, "key", "left").select("doc", group.alias("group"))
    return found.select("doc.*", "group.*", F.col("doc.doc_id").eqNullSafe(F.col("group.keep_id")).alias("kept"))


def _repeated(rows: DataFrame) -> DataFrame:
    """The slots that more than one row has, as bits: one row for every 32,768 slots."""
    slots = rows.groupBy("slot").count().where("count > 1").select((F.col("slot") + 1).alias("slot"))  # Spark's bitmaps count from 1
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )


def _with_company(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows with ``company``: whether the bit of their slot is set."""
    position = F.bitmap_bit_position(F.col("slot") + 1)
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    joined = rows.withColumn("bucket", F.bitmap_bucket_number(F.col("slot") + 1)).join(F.broadcast(repeated), "bucket", "left")
    return joined.select("doc", "text", "slot", F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False)).alias("company"))
