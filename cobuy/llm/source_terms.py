"""How the vocabulary of each source departs from that of its language and of the other sources.

A corpus has far fewer different words than words.  So each task first counts the chunks between
white space in its documents; only then is every different chunk taken apart into terms, once, and
the terms take over the chunk's counts.  All scores are integers: a term's share of a source in
billionths, and the relative squared gap between two shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobuy.llm.text import lower_a_to_z, pieces
from cobuy.session import materialize

# Letters: A to Z and everything beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# A language keeps terms that this many of its documents have.  The first and the last document
# of a chunk tell all its documents apart as long as there are fewer.
MIN_DOCS = 3
# Text whose chunks a task counts together.
COUNTED_BYTES = 32 << 20
# Terms times sources whose shares a task holds at a time.
MATRIX_CELLS = 1 << 20

# The same report (DuckDB), from every term of every document and all pairs of sources.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
  SELECT s.lang, s.source, k.term, count(w.term) AS n
  FROM sources s JOIN kept k USING (lang) LEFT JOIN words w ON w.lang = s.lang AND w.source = s.source AND w.term = k.term
  GROUP BY ALL),
shares AS (
  SELECT *, 1 + 1000000000 * (n + 1) // CAST(sum(n + 1) OVER (PARTITION BY lang, source) AS BIGINT) AS p FROM cells),
whole AS (
  SELECT lang, term, 1 + 1000000000 * (sum(n)::BIGINT + 1) // (sum(sum(n)) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang))::BIGINT AS q
  FROM cells GROUP BY lang, term),
found AS (
  SELECT lang, source, 'term' AS part, term AS item, (p - q) * (p - q) // q AS value FROM shares JOIN whole USING (lang, term) WHERE n > 0 AND p > q
  UNION ALL
  SELECT a.lang, a.source, 'pair', b.source, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0)::BIGINT
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  WHERE x.term IS NULL OR y.term IS NOT NULL
  GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank FROM found)
SELECT lang, source, part, item, value, rank FROM ranked WHERE part = 'pair' OR rank <= 200
"""


def source_divergence(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """Rank, for every source of a language, the other sources and its own most telling terms.

    A source's share of a term is ``p = 1 + floor(10^9 (n + 1) / (N + V))``: ``n`` occurrences of
    ``N``, over the ``V`` terms that at least three documents of the language have.  The value of
    two shares is ``floor((p - q)^2 / q)``.  Returns ``lang``, ``source``, ``part``, ``item``, ``value``
    (long) and ``rank`` (from 1; ties by ``item``):

    * part ``pair``: every other source of the language, with the sum of the values over all terms;
    * part ``term``: the ``top_terms`` terms that the source uses more than its language does.

    Null ``text``, ``lang`` and ``source`` read as empty.  A source without terms is compared like any
    other; a language without common terms has pairs of value 0.  Repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = materialize(term_counts(docs))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("lang_total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0)
    place = Window.partitionBy("lang").orderBy("source")
    sources = materialize(sources.withColumn("place", F.row_number().over(place) - 1))
    shares = counts.join(sources, ["lang", "source"]).selectExpr("*", f"{_share('n', 'total')} AS p")
    cells = F.collect_list(F.struct("place", "source", "p")).alias("cells")  # at most one for each source
    shares = shares.groupBy("lang", "term").agg(cells, F.sum("n").alias("n"), F.first("lang_total").alias("lang_total"), F.first("n_terms").alias("n_terms"))
    shares = materialize(shares.selectExpr("lang", "term", "cells", f"{_share('n', 'lang_total')} AS q"))

    own = shares.selectExpr("lang", "term AS item", "q", "inline(cells)").where("p > q")
    own = own.selectExpr("lang", "source", "'term' AS part", "item", "(p - q) * (p - q) div q AS value")
    found = own.unionByName(_pair_values(sources, shares))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.withColumn("rank", F.row_number().over(best))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top_terms)).select("lang", "source", "part", "item", "value", "rank")


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of the common terms of each ``lang`` in each ``source``; no column may hold nulls."""
    chunks = docs.select("lang", "source", "text", F.monotonically_increasing_id().alias("doc")).mapInArrow(
        _count_chunks, "lang string, source string, chunk string, n long, n_docs long, first long, last long"
    )
    # Dealt by the chunk alone, all further steps on chunks find their rows in place.
    chunks = chunks.repartition("chunk").groupBy("chunk", "lang", "source")
    chunks = chunks.agg(*(f(c).alias(c) for f, c in ((F.sum, "n"), (F.sum, "n_docs"), (F.min, "first"), (F.max, "last"))))
    cells = F.collect_list(F.struct("lang", "source", "n", "n_docs", "first", "last")).alias("cells")  # at most one for each source
    found = F.regexp_extract_all(lower_a_to_z("chunk"), F.lit(TERM), F.lit(0))
    terms = chunks.groupBy("chunk").agg(cells).select("cells", F.explode(found).alias("term"))
    usage = materialize(terms.select("term", F.inline("cells")))
    # A common chunk settles its terms; rare ones name all their documents.
    docs_of = F.when(F.col("n_docs") >= MIN_DOCS, F.array(F.lit(-1).cast("long"))).otherwise(F.array_distinct(F.array("first", "last")))
    seen = usage.where("n_docs > 0").select("lang", "term", F.explode(docs_of).alias("doc"))
    common = seen.groupBy("lang", "term").agg(F.count_distinct("doc").alias("docs"), F.min("doc").alias("least"))
    common = common.where((F.col("docs") >= MIN_DOCS) | (F.col("least") < 0))
    return usage.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).join(common, ["lang", "term"], "left_semi")


def _count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences by chunk, language and source.  The first source of a language has all its documents."""
    for piece in pieces(batches, COUNTED_BYTES):
        split = pc.ascii_split_whitespace(piece.column("text"))
        chunks = split.flatten().dictionary_encode()
        if not len(chunks):
            continue
        rows = list(zip(piece.column("lang").to_pylist(), piece.column("source").to_pylist(), strict=True))
        names = sorted(set(rows))
        places = {name: i for i, name in enumerate(names)}
        group = np.array([places[row] for row in rows])
        langs = np.unique([name[0] for name in names], return_inverse=True)[1]
        row = pc.list_parent_indices(split).to_numpy()
        # One key for each chunk, source and document.
        key = chunks.indices.to_numpy().astype(np.int64)
        key *= len(names)
        key += group[row]
        key *= piece.num_rows
        key += row
        key.sort()
        begin = np.flatnonzero(np.diff(key, prepend=-1))
        n = np.diff(begin, append=len(key))
        cell, row = np.divmod(key[begin], piece.num_rows)
        start = np.flatnonzero(np.diff(cell, prepend=-1))
        chunk, of = np.divmod(cell[start], len(names))
        first = np.flatnonzero((np.diff(chunk, prepend=-1) != 0) | (np.diff(langs[of], prepend=-1) != 0))
        doc, begin = piece.column("doc").to_numpy()[row], start[first]
        known = np.zeros(len(start), bool)
        known[first] = True
        n_docs, least, most = np.zeros((3, len(start)), np.int64)
        n_docs[first] = np.diff(begin, append=len(cell))
        least[first], most[first] = np.minimum.reduceat(doc, begin), np.maximum.reduceat(doc, begin)
        lang, source = (pa.array([name[i] for name in names]).take(pa.array(of)) for i in (0, 1))
        columns = [np.add.reduceat(n, start), n_docs, pa.array(least, mask=~known), pa.array(most, mask=~known)]
        yield pa.RecordBatch.from_arrays(
            [lang, source, chunks.dictionary.take(pa.array(chunk)), *map(pa.array, columns)],
            ["lang", "source", "chunk", "n", "n_docs", "first", "last"],
        )


def _share(n: str, total: str) -> str:
    return f"1 + 1000000000 * ({n} + 1) div ({total} + n_terms)"


def _pair_values(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """The sum over all terms of the gaps between every two sources of a language.

    Each task adds up the terms it reads in a square of the language's sources, which is as large
    as the report on that language.
    """
    pairs = sources.join(sources.selectExpr("lang", "source AS item", "place AS other"), "lang").where("source != item")
    rare: dict[str, list[int]] = {}
    listed = sources.where("n_terms > 0").selectExpr("lang", "place", f"{_share('0', 'total')} AS p").orderBy("lang", "place")
    for row in listed.collect():
        rare.setdefault(row["lang"], []).append(row["p"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(names):
                lacking = np.array(rare[lang])
                total = sums.setdefault(lang, np.zeros((len(lacking), len(lacking)), np.int64))
                terms = batch.filter(pa.array(names == lang))
                step = max(1, MATRIX_CELLS // len(lacking))
                for i in range(0, terms.num_rows, step):
                    part = terms.slice(i, step)
                    p = np.tile(lacking, (part.num_rows, 1))
                    p[pc.list_parent_indices(part.column("place")), part.column("place").flatten()] = part.column("p").flatten()
                    for place in range(len(lacking)):
                        total[place] += ((p[:, [place]] - p) ** 2 // p).sum(0)
        for lang, total in sums.items():
            place, other = np.indices(total.shape)
            columns = [pa.array([lang] * total.size), *(pa.array(c.ravel()) for c in (place, other, total))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "place", "other", "value"])

    sums = shares.select("lang", F.col("cells.place").alias("place"), F.col("cells.p").alias("p"))
    sums = sums.mapInArrow(add_up, "lang string, place long, other long, value long")
    sums = sums.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    values = pairs.join(sums, ["lang", "place", "other"], "left")
    return values.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
