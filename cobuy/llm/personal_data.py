"""Finding personal data: e-mail and network addresses, card and telephone numbers.

Well-formed identifiers are found by their form alone.  They then serve as seeds: one to three words
before or after them are lexical patterns ("card number"), and what else stands next to a pattern may
be an identifier too, if it only looks like one.  Patterns and instances form a graph on which Spark
scores them in turn: a pattern by the share of its instances that are known, an instance by its
best pattern.  What a trusted pattern introduces is added, and can make further patterns trusted.
Everything here is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobuy.session import materialize

# In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone")
# Well-formed identifiers.  Possessive runs and the look-behind only keep long texts fast.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text needs for a form to be worth looking for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
# What may be an identifier after the right words.
LOOSE_FORM = r"[^\s@,;<>\"']{1,64}@[^\s@,;<>\"']{1,255}|(?<![0-9])\(?[0-9](?:[\x20()./-]{0,2}[0-9]){6,18}(?![0-9])"
LOOSE_HINT = r"\S@\S|[0-9][\x20()./-]{0,2}[0-9][\x20()./-]{0,2}[0-9]"
# A pattern is trusted above this share of known instances, if so many different ones are known.
TRUST, SUPPORT = 0.7, 5
PATTERN_WORDS = 3
# Characters on either side of a mention in which these words are looked for.
CONTEXT_CHARS = 100


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text, one row per input row.

    Returns ``doc_id``, ``base`` (spans found by form) and ``spans`` (those and the ones found by
    context): arrays of ``start``, ``place`` (the kind's position in ``KINDS``), ``kind`` and
    ``end``, in code points with an exclusive end, sorted by start and kind.  Null and empty texts
    have none.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.select("doc_id", F.xxhash64("text").alias("version"), "text")
    known = [_matches(texts, form, HINTS[kind], F.lit(kind)).where(_valid(kind)) for kind, form in FORMS.items()]
    mentions = materialize(reduce(DataFrame.union, known).union(_matches(texts, LOOSE_FORM, LOOSE_HINT, F.lit(None).cast("string"))))
    found = mentions.where("kind IS NOT NULL").withColumn("by_form", F.lit(True))
    new = discover(_free(mentions)).withColumn("by_form", F.lit(False))
    span = F.struct("start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("place"), "kind", "end")
    columns = ["doc_id", "version", "by_form", "start", "kind", "end"]
    listed = (
        found.select(columns)
        .union(new.select(columns))
        .groupBy("doc_id", "version")
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("by_form"), span))).alias("base"),
            F.array_sort(F.collect_list(span)).alias("spans"),
        )
    )
    none = F.array().cast(listed.schema["spans"].dataType)
    joined = texts.select("doc_id", "version").join(listed, ["doc_id", "version"], "left")
    return joined.select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def _matches(texts: DataFrame, form: str, hint: str, kind: Column) -> DataFrame:
    """One row for each match of ``form``: where it is, what it says, and the words around it."""
    able = F.contains("text", F.lit(hint)) if hint == "@" else F.col("text").rlike(hint)
    # The gaps between matches give their positions; a text has one gap more than it has matches.
    parts = F.arrays_zip(F.split("text", form, -1).alias("gap"), F.regexp_extract_all("text", F.lit(form), F.lit(0)).alias("value"))
    rows = texts.where(able).select("doc_id", "version", F.posexplode(parts).alias("nth", "part"))
    rows = rows.select("doc_id", "version", "nth", F.col("part.value").alias("value"), F.right(F.col("part.gap"), F.lit(CONTEXT_CHARS)).alias("before"), F.left(F.col("part.gap"), F.lit(CONTEXT_CHARS)).alias("after"), F.length("part.gap").alias("gap")).distinct()
    so_far = Window.partitionBy("doc_id", "version").orderBy("nth")
    end = F.sum(F.col("gap") + F.coalesce(F.length("value"), F.lit(0))).over(so_far)
    # The text around a mention goes on beyond its neighbours; each of them is a word at least.
    in_order = Window.partitionBy("doc_id", "version").orderBy("nth")
    said = F.coalesce("value", F.lit(""))
    near = range(1, PATTERN_WORDS + 1)
    before = F.concat(*[F.coalesce(F.lag(F.concat("before", said), i).over(in_order), F.lit("")) for i in reversed(near)], "before")
    after = F.concat(*[F.coalesce(F.lead(F.concat("after", said), i).over(in_order), F.lit("")) for i in near])
    rows = rows.select("doc_id", "version", "value", end.alias("end"), before.alias("before"), after.alias("after")).where("value IS NOT NULL")
    return rows.select("doc_id", "version", kind.alias("kind"), (F.col("end") - F.length("value")).alias("start"), "end", "value", _patterns().alias("patterns"))


def _patterns() -> Column:
    """One word, two words and so on before a mention, and after it; ``*`` stands for the mention."""
    more, word = PATTERN_WORDS - 1, r"[^\s0-9]+"
    before = F.regexp_extract(F.lower(F.right("before", F.lit(CONTEXT_CHARS))), rf"(?<!\S)((?:{word}\s+){{0,{more}}}{word})\s*$", 1)
    after = F.regexp_extract(F.lower(F.left("after", F.lit(CONTEXT_CHARS))), rf"^\s*({word}(?:\s+{word}){{0,{more}}})(?!\S)", 1)
    before, after = F.split(before, r"\s+"), F.split(after, r"\s+")
    some = [F.when(F.size(before) >= n, F.concat(F.array_join(F.slice(before, -n, n), " "), F.lit(" *"))) for n in range(1, PATTERN_WORDS + 1)]
    some += [F.when(F.size(after) >= n, F.concat(F.lit("* "), F.array_join(F.slice(after, 1, n), " "))) for n in range(1, PATTERN_WORDS + 1)]
    return F.array_except(F.array_compact(F.array(*some)), F.array(F.lit(" *"), F.lit("* ")))


def _valid(kind: str) -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split("value", r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _free(mentions: DataFrame) -> DataFrame:
    """The mentions without the loose ones that overlap a known one."""
    in_text = Window.partitionBy("doc_id", "version").orderBy("start", F.col("kind").isNull())
    known_end, known_start = F.when(F.col("kind").isNotNull(), F.col("end")), F.when(F.col("kind").isNotNull(), F.col("start"))
    before = F.max(known_end).over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(known_start).over(in_text.rowsBetween(1, Window.unboundedFollowing))
    overlaps = (F.coalesce(before, F.lit(0)) > F.col("start")) | (F.coalesce(after, F.col("end")) < F.col("end"))
    return mentions.withColumn("overlaps", overlaps).where(F.col("kind").isNotNull() | ~F.col("overlaps")).drop("overlaps")


def _possible(kind: Column) -> Column:
    """Whether a loose match could be of this kind at all."""
    digits = F.length(F.regexp_replace("value", "[^0-9]", ""))
    email = F.contains("value", F.lit("@"))
    number = ~email & F.when(kind == "phone", digits.between(7, 15)).when(kind == "card", digits.between(12, 19)).otherwise(
        F.col("value").rlike(r"^[0-9]+(?:\.[0-9]+){3}$")
    )
    return F.when(kind == "email", email).otherwise(number)


def discover(mentions: DataFrame, trust: float = TRUST, support: int = SUPPORT) -> DataFrame:
    """Give mentions without a ``kind`` the one that trusted patterns around them imply.

    Each turn scores the patterns with all that is known by then.  A pattern once trusted stays so,
    and the search ends when a turn finds no further one.
    """
    edges = materialize(mentions.select(F.explode("patterns").alias("pattern"), "value", "kind").groupBy("pattern", "value").agg(F.max("kind").alias("seed")))
    trusted, graph = None, edges.withColumn("kind", F.col("seed"))
    while True:
        counts = [F.count_if(F.col("kind") == kind).alias(kind) for kind in KINDS]
        scored = graph.groupBy("pattern").agg(*counts, F.count_if(F.col("kind").isNull()).alias("open"))
        best = F.greatest(*[F.struct(F.col(kind).alias("n"), F.lit(kind).alias("kind")) for kind in KINDS])
        # Open instances count half against a pattern, those of another kind in full.
        total = reduce(Column.__add__, [F.col(kind) for kind in KINDS]) + F.col("open") / 2 + 1
        patterns = scored.select("pattern", best["n"].alias("n"), best["kind"].alias("kind"), (best["n"] / total).alias("trust"))
        earned = patterns.where((F.col("trust") >= trust) & (F.col("n") >= support)).select("pattern", "trust", "kind")
        new = materialize(earned if trusted is None else earned.join(trusted, "pattern", "left_anti"))
        trusted = new if trusted is None else trusted.union(new)
        if new.isEmpty():
            break
        offered = edges.where("seed IS NULL").join(trusted, "pattern").where(_possible(F.col("kind")))
        learned = offered.groupBy("value").agg(F.max(F.struct("trust", "kind"))["kind"].alias("learned"))
        graph = edges.join(learned, "value", "left").withColumn("kind", F.coalesce("seed", "learned"))
    final = trusted.select("pattern", F.struct("trust", "kind").alias("new"))
    at = ["doc_id", "version", "start", "end"]
    rows = mentions.where("kind IS NULL").select(*at, "value", F.explode("patterns").alias("pattern")).join(final, "pattern")
    return rows.where(_possible(F.col("new.kind"))).groupBy(at).agg(F.max("new")["kind"].alias("kind"))
