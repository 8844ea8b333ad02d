"""Collocations against counts of all phrases."""

import random
import re
from collections import Counter

from snapforge.llm.phrases import collocations
from texts import SCHEMA, empty


def brute_force(rows, least, top, share=80, longest=4):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.update((lang, *words[k : k + n]) for k in range(len(words) - n + 1))
    found = {}
    for (lang, *p), a in counts.items():
        if len(p) > 1 and a >= least:
            found[lang, *p] = min((2_000_000 * a // (counts[lang, *p[:k]] + counts[lang, *p[k:]]), k) for k in range(1, len(p)))
    inside = {}
    for lang, *p in found:
        for n in range(2, len(p)):
            for k in range(len(p) - n + 1):
                part = (lang, *p[k : k + n])
                inside[part] = max(inside.get(part, 0), counts[lang, *p])
    out = []
    for key, (score, k) in found.items():
        lang, *p = key
        if 100 * inside.get(key, 0) < share * counts[key]:
            out.append((lang, -score, -counts[key], " ".join(p).encode(), counts[lang, *p[:k]], counts[lang, *p[k:]]))
    rows, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


def made_up_texts(rng):
    """Sentences over few words, so that phrases repeat; marks, tabs and letters of two bytes among them."""
    vocabulary = ["alpha", "Beta", "é", "gamma-1", "delta", "Ünit", "eta", "theta", "IOTA", "x"]
    weights = [9, 7, 5, 4, 3, 2, 2, 1, 1, 1]
    for k in range(400):
        words = rng.choices(vocabulary, weights, k=rng.randrange(60))
        if k % 3 == 0:
            words += ["new", "York", "city", "hall"]
        yield "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r"]) for w in words), rng.choice(["en", "fr", None])


def test_collocations_equal_brute_force(spark):
    rows = [*made_up_texts(random.Random(2)), (None, "en"), ("", None), ("  \n", "de"), ("a b " * 20_000, "long")]
    docs = spark.createDataFrame([(k, t, lang, "s", 1, 1, "x") for k, (t, lang) in enumerate(rows)], SCHEMA)
    for least, top in ((30, 2000), (5, 40)):
        found = collocations(docs.repartition(6), least=least, top=top).collect()
        assert sorted(map(tuple, found)) == sorted(brute_force(rows, least, top))
    assert len(found) > 100


def test_odd_tables(spark):
    assert collocations(empty(spark)).count() == 0
    few = spark.createDataFrame([(1, "one two", "en", "s", 1, 1, "x")] * 3, SCHEMA)
    assert collocations(few).count() == 0
    assert [tuple(r) for r in collocations(few, least=3).collect()] == [("en", 1, "one two", 3, 3, 3, 6, 1_000_000)]
