"""Finding benchmark items inside training documents.

Documents are much longer than the items, so the search is for containment, not similarity.  An
item's sketch is its smallest shingle hashes, as in MinHash, and a document is a candidate if it
holds any of them.  Items are partitioned by size: a size's sketch is just long enough that no
document with the wanted share of an item's shingles can miss all of it.  Candidates are then
verified on the shingles themselves.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobuy.session import materialize

# Sketch entries up to which every task gets a copy, some 30 MB; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000


def words(text: str = "text") -> Column:
    """Lower-case runs of letters and digits: punctuation and layout do not matter."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _starts(of: str, n: int) -> Column:
    return F.sequence(F.lit(1), F.greatest(F.size(of) - n + 1, F.lit(1)))


def shingles(of: str, n: int) -> Column:
    """Distinct runs of ``n`` words; a shorter text is one shingle."""
    return F.array_distinct(F.transform(_starts(of, n), lambda i: F.array_join(F.slice(of, i, n), " ")))


def shingle_hashes(word_hashes: str, n: int) -> Column:
    """A hash for each run of ``n`` words; past the end of a shorter text there are nulls."""
    return F.transform(_starts(word_hashes, n), lambda i: F.xxhash64(*[F.get(word_hashes, i + k) for k in range(-1, n - 1)]))


def contained_items(docs: DataFrame, items: DataFrame, shingle_words: int = 5, containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``containment``.

    Returns ``doc_id``, ``item_id`` and ``containment`` (the share of the item's distinct shingles
    that the text has), each pair once, also if ids are repeated.  Null and wordless texts contain
    nothing and are contained nowhere.  An item shorter than a shingle is only found in texts that
    consist of it.
    """
    hashes = F.transform("w", lambda w: F.xxhash64(w)).alias("h")
    wanted = items.select("item_id", words().alias("w")).where(F.size("w") > 0)
    found = F.array_distinct(shingle_hashes("h", shingle_words))
    sketched = wanted.select("item_id", hashes).select("item_id", F.array_sort(found).alias("found"))
    # A text that misses all of these misses more shingles than it may.
    allowed = F.floor(F.size("found") * F.lit(1 - containment) + F.lit(1e-9)).cast("int")
    sketch = sketched.select("item_id", F.explode(F.slice("found", F.lit(1), allowed + 1)).alias("hash"))
    keys = materialize(sketch.groupBy("hash").agg(F.collect_set("item_id").alias("item_ids")))
    small = keys.select(F.coalesce(F.sum(F.size("item_ids")), F.lit(0))).first()[0] <= BROADCAST_ROWS

    texts = docs.select("doc_id", words().alias("w")).where(F.size("w") > 0)
    searched = texts.select("doc_id", hashes).select("doc_id", F.explode(shingle_hashes("h", shingle_words)).alias("hash"))
    hits = searched.join(F.broadcast(keys) if small else keys, "hash")
    candidates = materialize(hits.select("doc_id", F.explode("item_ids").alias("item_id")).distinct())

    listed = candidates.join(wanted.select("item_id", shingles("w", shingle_words).alias("wanted")), "item_id")
    both = texts.join(listed, "doc_id").select("doc_id", "item_id", "wanted", "w")
    share = F.size(F.array_intersect("wanted", shingles("w", shingle_words))) / F.size("wanted")
    verified = both.select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= containment)
    return verified.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
