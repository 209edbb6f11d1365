"""Corpus operators against brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cobuy.llm import decontamination, lines, neighbours, packing, passages, personal_data, ppm, simhash, token_counts, toxicity

ODD = [(900, None), (901, ""), (902, " \t\n"), (903, "x" * 40_000), (904, "a " * 5_000), (905, "same words here again and again"), (906, "same words here again and again")]


def frame(spark, rows, extra=True):
    """Documents, with columns whose names the operators use themselves."""
    if not extra:
        return spark.createDataFrame(rows, "doc_id long, text string")
    return spark.createDataFrame([(*r, 7, None) for r in rows], "doc_id long, text string, n_removed int, score double")


def text(rng, n, words="a b c d e f g h".split()):
    return " ".join(rng.choice(words) for _ in range(n))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def components(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


@pytest.mark.parametrize("part_bytes", [lines.PART_BYTES, 200])
def test_repeated_lines(spark, part_bytes):
    rng = random.Random(1)
    base = ["".join(rng.choice("abcdef ") for _ in range(rng.randint(15, 40))) for _ in range(12)]

    def changed(line):
        for _ in range(rng.choice([0, 0, 1, 3])):
            i = rng.randrange(len(line))
            line = line[:i] + rng.choice(["", "x", line[i] + "y"]) + line[i + 1 :]
        return line

    rows = [(i, "\n".join(changed(rng.choice(base)) for _ in range(rng.randint(0, 5)))) for i in range(40)] + ODD
    known = sorted({x for _, t in rows for x in (t or "").split("\n") if 20 <= len(x) < 1000})
    root = components(known, lambda a, b: abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2)
    seen, expected = set(), []
    for doc_id, t in rows:
        kept = []
        for line in (t or "").split("\n"):
            if len(line) >= 20:
                if root.get(line, line) in seen:
                    continue
                seen.add(root.get(line, line))
            kept.append(line)
        expected.append((doc_id, t and "\n".join(kept)))
    got = lines.remove_repeated_lines(frame(spark, rows), part_bytes=part_bytes)
    assert sorted((r.doc_id, r.text) for r in got.collect()) == expected
    assert got.columns == ["doc_id", "text", "score", "n_lines", "n_removed"]


@pytest.mark.parametrize("k", [1, 2, 3])
def test_edit_distance(k):
    rng = random.Random(k)
    first = ["".join(rng.choice("ab") for _ in range(rng.randint(6, 14))) for _ in range(400)]
    second = ["".join(rng.choice("ab") for _ in range(rng.randint(6, 14))) for _ in range(400)]
    codes = [[np.frombuffer(x.encode("utf-32-le"), np.uint32) for x in side] for side in (first, second)]
    assert lines.within_edits(*codes, k).tolist() == [edits(a, b) <= k for a, b in zip(first, second, strict=True)]


def test_neighbours_equal_brute_force_when_every_vector_is_a_candidate(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)) * rng.uniform(0.2, 3, (300, 1)))]
    vectors += [(i, vectors[5][1]) for i in range(300, 340)]
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] + [1.0] * 7), (403, [None] + [1.0] * 7), (404, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5, block_rows=100).collect()
    matrix = np.array([v for _, v in vectors])
    for q in range(0, 340, 20):
        scores = matrix @ matrix[q]
        best = sorted((i for i in range(340) if i != q), key=lambda i: (-round(scores[i], 9), i))[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] == best
    assert {r.query_id for r in got} == set(range(0, 340, 20))
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_personal_data_by_form(spark):
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        double = sum(int(c) if i % 2 == 0 else int(c) * 2 - 9 * (int(c) > 4) for i, c in enumerate(digits[::-1]))
        return {"email": True, "card": 14 <= len(digits) <= 19 and double % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    rng = random.Random(3)
    rows = [(i, "".join(rng.choice([*"01234567890123456789", *" .-@+()a%é😀\n"]) for _ in range(60))) for i in range(800)]
    rows += [*ODD, (990, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 4111 1111 1111 1111 +1 (017) 555-7713"), (991, "1" * 30_000)]
    got = {r.doc_id: [(s.start, s.kind, s.end) for s in r.base] for r in personal_data.personal_data(frame(spark, rows)).collect()}
    for doc_id, t in rows:
        found = [(m.start(), k, kind, m.end()) for k, (kind, form) in enumerate(forms.items()) for m in re.finditer(form, t or "") if valid(kind, m[0])]
        assert got[doc_id] == [(a, kind, b) for a, _, kind, b in sorted(found)]


def test_personal_data_by_context(spark):
    """Made-up numbers: well-formed ones after the same words vouch for one without a country code."""
    rows = [(i, f"please call me at +1 (555) 555-{1000 + i} today") for i in range(20)]
    rows += [(50, "please call me at 555 555-2000 today"), (51, "we sold about 555 555-2000 units")]
    got = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in personal_data.personal_data(frame(spark, rows)).collect()}
    assert got[50] == [("phone", 18)] and got[51] == [] and got[0] == [("phone", 18)]


def test_personal_data_by_one_word_and_by_words_after(spark):
    """Made-up numbers and addresses, with other words before each label, in lists, and at the start."""
    rows = [(i, f"name{chr(97 + i)}x Phone: +1 (555) 555-{1000 + i} {chr(97 + i)}y") for i in range(20)]
    rows += [(100 + i, f"+1 (555) 556-{1000 + i} is my number {chr(97 + i)}z") for i in range(20)]
    rows += [(200 + i, f"{chr(97 + i)}v +1 (555) 557-{1000 + i} or +1 (555) 558-{1000 + i}") for i in range(20)]
    rows += [(50, "somebody Phone: 555 555-2000"), (51, "555 555-2001 is my number"), (52, "we sold 555 555-2002 units"), (53, "or 555 555-2003")]
    got = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in personal_data.personal_data(frame(spark, rows)).collect()}
    assert got[50] == [("phone", 16)] and got[51] == [("phone", 0)] and got[52] == [] and got[53] == [("phone", 3)]


def test_simhash(spark):
    rng = random.Random(4)
    base = [text(rng, 60, [*"abcdefghijklmnop"]) for _ in range(12)]
    rows = [(i, rng.choice(base).replace(" a ", rng.choice([" a ", " A ", " zz "]), 1)) for i in range(80)] + ODD

    def fingerprint(t):
        words = (t or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in rows}
    root = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copies(frame(spark, rows)).collect()}
    assert got == {i: (f"{prints[i]:016x}", root[i]) for i in prints}


def test_links_across_small_tiles(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(10)]
    bits = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(12)}
    signed = [(b - (1 << 64) if b >> 63 else b,) for b in bits]
    edges = simhash.links(spark.createDataFrame(signed, "bits long"), 4, tile_rows=7).collect()
    found = components([x[0] for x in signed], lambda a, b: (a, b) in {(e.a, e.b) for e in edges})
    true = components([x[0] for x in signed], lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert found == true


def test_token_trie_equals_a_unigram_tokenizer():
    from tokenizers import Tokenizer, models

    vocabulary = {"▁": -3.0, "▁a": -2.0, "a": -3.1, "b": -3.3, "ab": -2.5, "bab": -4.7, "▁ab": -4.1, "ba": -3.9}
    tokenizer = Tokenizer(models.Unigram([("?", -50.0), *vocabulary.items()], 0, False))
    trie, rng = token_counts.TokenTrie(vocabulary), random.Random(6)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 12))) for _ in range(500)}
    trie.add(words | {"é", ""})
    assert {word: trie.known[word] for word in words} == {word: len(tokenizer.encode("▁" + word).ids) for word in words}
    assert trie.known["é"] == 1 + 2


def test_token_counts_of_odd_texts(spark):
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(frame(spark, ODD), {"▁a": -1.0, "x": -2.0}, cached_chars=3).collect()}
    assert got[900] == got[901] == got[902] == (0, 0) and got[904] == (5000, 5000) and got[903] == (1, 40_001)


def test_language_model(spark):
    rng = random.Random(7)
    rows = [(i, text(rng, 50, ["the", "then", "there", "bar", "Barn", "é"])) for i in range(60)] + ODD
    got = {r.doc_id: r for r in ppm.score_texts(frame(spark, rows), training=F.col("doc_id") % 3 != 0).collect()}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in tokens.items():
        assert got[i].n_tokens == len(ws) and got[i].train_tokens == n and got[i].n_known == sum(w in counts for w in ws)
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + v + 1)) for w in ws))
        assert np.isfinite(got[i].score) and got[i].score < 0


def partial_matching(training, t):
    """The same model, read off the training texts byte by byte."""
    def coded(t):
        return b"\xff" * ppm.ORDER + b" ".join(t.encode().lower().split()) + b"\xff"

    after = {}
    for seen in map(coded, training):
        for i in range(ppm.ORDER, len(seen)):
            for order in range(ppm.ORDER + 1):
                after.setdefault(seen[i - order : i], Counter())[seen[i]] += 1
    score, t = 0.0, coded(t)
    for i in range(ppm.ORDER, len(t)):
        ruled_out = set()
        for order in range(ppm.ORDER, -1, -1):
            symbols = {s: n for s, n in after.get(t[i - order : i], {}).items() if s not in ruled_out}
            whole = sum(symbols.values()) + len(symbols)
            if t[i] in symbols:
                score += np.log10(symbols[t[i]] / whole)
                break
            if symbols:
                score += np.log10(len(symbols) / whole)
                ruled_out |= set(symbols)
        else:
            score -= np.log10(256 - len(ruled_out))
    return score


@pytest.mark.parametrize("share", [ppm.COMMON_STRINGS, 0.01, 2.0])
def test_language_model_reads_across_words(spark, monkeypatch, share):
    """Whether strings are sent to all tasks or joined, scores are those of the running text."""
    monkeypatch.setattr(ppm, "COMMON_STRINGS", share)
    rng = random.Random(12)
    rows = [(i, text(rng, 30, ["the", "then", "bar", "Barn", "é"])) for i in range(30)]
    rows += [(40, "one two one two"), (41, "one one two two"), (43, "zebra bar"), (44, ""), (46, None)]
    got = {r.doc_id: r.score for r in ppm.score_texts(frame(spark, rows), training=F.col("doc_id") % 3 != 2).collect()}
    training = [t or "" for i, t in rows if i % 3 != 2]
    for i, t in rows:
        assert got[i] == pytest.approx(partial_matching(training, t or ""))
    assert got[40] != pytest.approx(got[41])


def test_language_model_keeps_rare_contexts(spark):
    """Letters seen once among millions still make their own kind of words likelier."""
    rows = [(0, "a " * 1_500_000), (1, "qwzqwz"), (2, "qwzqw"), (5, "jvkjv")]
    got = {r.doc_id: r.score for r in ppm.score_texts(frame(spark, rows), training=F.col("doc_id") < 2).collect()}
    assert got[2] > got[5] + 3


def test_context_trie_is_a_distribution():
    strings, _, times = ppm.strings_of([[b"ab", b"abb", b"b", b""], [b"abb", b"ab", b""], [b""]])
    trie = ppm.ContextTrie(*ppm.endings(strings, times, range(1, ppm.ORDER + 2)))
    for context in (b"b ab", b" abb", b"zzab", b"zzzz", b"\xff\xff\xff\xff"):
        after = np.array([int.from_bytes(context + bytes([symbol])) for symbol in range(256)], np.uint64)
        assert (10 ** trie.log10(after)).sum() == pytest.approx(1)


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts; some insults are hidden behind digits, spaces or repeated letters."""
    rng = random.Random(8)
    words = ["river", "stone", "green", "walk", "under", "table", "music", "seven", "bread", "light"]
    insults = ["idiot", "trash", "moron"]
    rows, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        rows.append((i, " ".join([text(rng, 20, words), *([rng.choice(insults)] if bad else []), text(rng, 20, words)])))
        labels.append((i, int(bad)))
    hidden = [(1000, "under the 1d10t table m0r0n"), (1001, "green t r a s h light i d i o t"), (1002, "stone iiidiot moroonnn traaash"), (1003, text(rng, 30, words))]
    docs = frame(spark, rows + hidden + ODD)
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id % 3 != 1"))
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((got[i] >= 0.7) == bool(bad) for i, bad in labels)
    assert min(got[1000], got[1001], got[1002]) > 0.5 > got[1003]
    assert all(0 <= got[i] < 0.7 for i, _ in ODD)


@pytest.mark.parametrize("text", ["", " ", "a", "an  old\tr1ver ab", "\u3000été\u3000 漢字 x漢 ß\x1cÿ 😀 ok", "one " * 9])
def test_letters_are_counted_in_whole_words(text):
    words = [w for w in text.split() if w.isalpha() and max(w) < toxicity.IDEOGRAPHS]
    grams, n = toxicity.coded_trigrams(text)
    found = {"".join(chr(g >> shift & 0xFFFF) for shift in (32, 16, 0)): k for g, k in zip(grams.tolist(), n.tolist(), strict=True)}
    assert found == Counter(g for w in words for g in toxicity.trigrams(w))


@pytest.mark.parametrize("written", ["i d ! o t", "$ t u p ! d", "1 d 1 0 t", "i i d d ! o t", "ii dd !! oo tt", "$$ t uu p ! d"])
def test_spaced_letters_with_signs_and_repetition(written):
    """Made-up spellings of two insults."""
    grams = Counter(g for word in ["idiot", "stupid", "river", "stone"] * 50 for g in toxicity.trigrams(word))
    found = toxicity.Reader(toxicity.CharacterModel(grams)).features(f"river {written} stone")
    assert found & {"=idiot", "=stupid"}


@pytest.mark.parametrize("written", ["i" * 20 + "d" + "i" * 20 + "ot", "-".join("idiot" * 4), "river-stone-river-stone-river-1d10t", "river" * 7 + "idiot" + "stone" * 3])
def test_long_words_are_read_in_pieces(written):
    """Made-up spellings of an insult in words of more than 30 characters."""
    grams = Counter(g for word in ["idiot", "river", "stone"] * 50 for g in toxicity.trigrams(word))
    assert "=idiot" in toxicity.Reader(toxicity.CharacterModel(grams)).features(f"river {written} stone")


def test_packing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(9)
    rows = [(i, text(rng, rng.randint(0, 90), ["the", "river,", "Sun!", "x'll", "é»."])) for i in range(150)] + ODD
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    whole = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    pieces = packing.token_pieces(frame(spark, rows), path, capacity=64, with_ids=True)
    placed = packing.pack(pieces, capacity=64).orderBy("doc_id", "piece").collect()
    back, sequences = {}, {}
    for r in placed:
        assert r.start == len(back.setdefault(r.doc_id, []))
        back[r.doc_id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert back == whole
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.05 * sum(map(len, whole.values())) / 64 + 1


@pytest.mark.parametrize(("window", "chunk", "group"), [(6, 1 << 23, 1 << 25), (6, 200, 400), (13, 100, 1)])
def test_repeated_passages(spark, window, chunk, group):
    rng = random.Random(10)
    shared = [text(rng, 14) for _ in range(4)]
    rows = [(i, " ".join(rng.choice([*shared, text(rng, 3), text(rng, 5)]) for _ in range(rng.randint(0, 12)))) for i in range(50)] + ODD
    words = {i: (t or "").split() for i, t in rows}
    seen = Counter(tuple(w[k : k + window]) for w in words.values() for k in range(len(w) - window + 1))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in passages.remove_repeated_passages(frame(spark, rows), window, chunk, group).collect()}
    for i, w in words.items():
        gone = {j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(k, k + window)}
        assert got[i] == (" ".join(x for j, x in enumerate(w) if j not in gone), len(w), len(gone))


def test_benchmark_items_inside_documents(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [(i, text(rng, rng.randint(3, 25), vocabulary)) for i in range(20)] + [(90, None), (91, "")]
    rows = []
    for i in range(60):
        planted = rng.choice(items[:20])[1].split()
        cut = planted[: rng.randint(len(planted) // 2, len(planted))]
        rows.append((i, f"{text(rng, 60, vocabulary)}, {' '.join(cut).upper()}! {text(rng, 60, vocabulary)}"))
    rows += [(70, items[0][1]), *ODD]

    def shingles(t):
        w = re.findall(r"[a-z0-9é]+", (t or "").lower())
        return {" ".join(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    expected = {(d, i) for d, t in rows for i, q in items if shingles(q) and len(shingles(q) & shingles(t)) >= 0.8 * len(shingles(q)) - 1e-9}
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contained_items(frame(spark, rows), table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)


def test_empty_tables(spark):
    none = frame(spark, [], extra=False)
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        lines.remove_repeated_lines(none), personal_data.personal_data(none), simhash.near_copies(none),
        token_counts.count_tokens(none, {"a": -1.0}), ppm.score_texts(none, F.col("doc_id") > 0),
        toxicity.score(none, toxicity.fit(none, spark.createDataFrame([], "doc_id long, toxic int"))),
        packing.pack(packing.token_pieces(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))),
        passages.remove_repeated_passages(none), decontamination.contained_items(none, items),
    ):
        assert result.count() == 0
