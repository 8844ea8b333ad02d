"""Near duplicates, repeated passages and repeated lines against brute force."""

import random

import numpy as np

from snapforge.llm import substring_dedup
from snapforge.llm.components import connected_components
from snapforge.llm.jaccard_join import drop_near_duplicates, linked_groups, near_duplicates
from snapforge.llm import line_dedup
from snapforge.llm.line_dedup import drop_repeated_lines
from snapforge.llm.substring_dedup import remove_repeats
from texts import corpus, empty, sentence


def words(text):
    return (text or "").encode().split()


def groups(sets):
    """Smallest reachable id under links of 75 % similarity, by trying all pairs."""
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b) and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_near_duplicates_equal_brute_force(spark):
    docs = corpus(spark)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    sets = {}
    for r in docs.collect():
        w = [x.lower() for x in words(r.text)]
        sets[r.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = groups(sets)
    assert found == {i: (len(s), least[i]) for i, s in sets.items()}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if least[i] == i)


def test_signature_trees_find_every_group():
    rng = np.random.default_rng(1)
    sets, base = [], rng.integers(1, 1 << 62, (12, 60), dtype=np.uint64)
    for k in range(150):
        own = base[k % 12].copy()
        own[rng.integers(0, 60, rng.integers(0, 14))] = rng.integers(1, 1 << 62, dtype=np.uint64)
        sets.append(np.unique(own[: rng.integers(45, 61)]))
    found = linked_groups(np.concatenate(sets), np.array([len(s) for s in sets]), 75)
    least = groups({k: set(s.tolist()) for k, s in enumerate(sets)})
    as_parts = lambda labels: sorted(sorted(k for k in range(150) if labels[k] == x) for x in {labels[k] for k in range(150)})
    assert as_parts(found) == as_parts(least)


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 1 for k in range(1, 41)} | {k: 100 for k in range(100, 130)}


def check_passages(docs):
    texts = {r.doc_id: words(r.text) for r in docs.collect()}
    first = {}
    for i, w in sorted(texts.items()):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in texts.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        expected[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs).collect()} == expected
    assert sum(n for _, n, _ in expected.values()) > 100


def test_repeated_passages_equal_brute_force(spark):
    check_passages(corpus(spark))


def test_passages_around_common_phrases(spark, monkeypatch):
    rng = random.Random(9)
    texts = [f"{sentence(rng, 12)} one two three {sentence(rng, 12)} four five six {sentence(rng, 12)}" for _ in range(60)]
    texts += [f"new start {t} and end" for t in texts[::5]]
    monkeypatch.setattr(substring_dedup, "SHARD", 20)
    check_passages(corpus(spark, texts))


def test_a_common_phrase_among_more_words_than_one_automaton_can_tell_apart(spark):
    docs = spark.range(60_000).selectExpr("id as doc_id", "concat_ws(' ', transform(sequence(0, 9), k -> concat(char(97 + k), id)), 'one two three', transform(sequence(10, 19), k -> concat(char(97 + k), id))) as text")
    copies = docs.filter("doc_id < 100").selectExpr("doc_id + 100000 as doc_id", "text")
    found = remove_repeats(docs.union(copies)).filter("n_removed > 0").collect()
    assert {(r.doc_id, r.n_words, r.n_removed) for r in found} == {(100_000 + k, 23, 23) for k in range(100)}


def test_repeated_lines_keep_their_first_place(spark):
    rng = random.Random(8)
    long = [f"word{rng.randrange(10**6)}" for _ in range(300)]
    docs = corpus(spark, ["first line of this text\nshort one\n" + " ".join(long), "FIRST line, of this text!\nshort one\nnew words that stand here", " ".join([*long[:150], "other", *long[151:]]) + "\nlast words that nobody else has"])
    before, found = {r.doc_id: r for r in docs.collect()}, {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    n = max(before)
    assert found[n - 2] == before[n - 2]
    assert found[n - 1].text == "new words that stand here" and found[n - 1].n_chars == 25
    assert found[n].text == "last words that nobody else has"
    assert 24 not in found and 25 not in found  # copies of document 0
    assert all(found[k] == before[k] for k in [*range(24), 31, 32, 33, 34])


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    texts = ["All rights reserved.\n\n今天天气很好我们一起去公园散步吧\none", "all rights reserved\n\ntwo", "今天天气很好我们一起去公园散步吧\nthree"]
    found = drop_repeated_lines(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {0: texts[0], 1: "\ntwo", 2: "three"}


def test_lines_of_a_table_with_a_column_gone(spark):
    docs = spark.createDataFrame([(1, "the same long line of text", 5), (2, "the same long line of text\nmore", 6)], "doc_id long, text string, gone int")
    assert sorted(map(tuple, drop_repeated_lines(docs).collect())) == [(1, "the same long line of text", 5), (2, "more", 6)]


def test_empty_tables(spark):
    docs = empty(spark)
    for job in (near_duplicates, drop_near_duplicates, remove_repeats, drop_repeated_lines):
        assert job(docs).count() == 0


def near_copies(rng, line, kind):
    """The line with one word in ten replaced, or with random letters changed, within a tenth of its characters."""
    words = line.split()
    if kind == "words":
        for k in rng.sample(range(len(words)), len(words) // 10):
            words[k] = "".join(rng.choice("ijklmnop") for _ in words[k])
        return " ".join(words)
    letters = list(line)
    for k in rng.sample(range(len(letters)), len(letters) // 20):
        letters[k] = rng.choice("ijklmnop")
    return "".join(letters)


def distance(a, b):
    row = list(range(len(b) + 1))
    for k, x in enumerate(a, 1):
        new = [k]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_near_lines_against_brute_force(spark):
    rng = random.Random(12)
    for kind, recall in (("words", 0.97), ("letters", 0.9)):
        lines = [sentence(rng, rng.randint(10, 40)) for _ in range(200)]
        copies = [near_copies(rng, line, kind) for line in lines]
        near = {200 + k for k, (a, b) in enumerate(zip(lines, copies)) if distance(a, b) <= max(len(a), len(b)) // 10}
        left = {r.doc_id for r in drop_repeated_lines(spark.createDataFrame([*enumerate(lines + copies)], "doc_id long, text string")).collect()}
        assert len(near) > 100 and left >= set(range(400)) - near
        assert len(near - left) >= recall * len(near), (kind, len(near - left), len(near))


def test_near_lines_meet_beside_unlike_ones(spark):
    rng = random.Random(13)
    lines = ["station " + " ".join("".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(15)) for _ in range(40)]
    copies = [line[:-1] + "x" for line in lines]
    left = drop_repeated_lines(spark.createDataFrame([*enumerate(lines + copies)], "doc_id long, text string"))
    assert sorted(r.doc_id for r in left.collect()) == list(range(40))


def test_a_long_line_moves_few_keys(spark):
    words = sentence(random.Random(14), 60).split()
    lines = spark.createDataFrame([(words, " ".join(words), ["", *words, ""])], "words array<string>, spelled string, padded array<string>")
    keys = lines.select(line_dedup._word_keys().alias("keys")).first().keys
    assert len({k.key for k in keys}) == len(keys) == 8 and all(k.p > 0 for k in keys)


def test_unlike_lines_with_a_widespread_passage_are_not_compared(spark, monkeypatch):
    rng, counts = random.Random(15), []
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(7))
    passage = "understandable agreements notwithstanding circumstances respectively"
    lines = [f"{passage} {' '.join(word() for _ in range(30))}" for _ in range(80)]
    copies = [line[:-1] + "x" for line in lines]
    saved = line_dedup.saved

    def counted(frame, name):
        written = saved(frame, name)
        counts.extend([written.count()] if name == "line-pairs" else [])
        return written

    monkeypatch.setattr(line_dedup, "saved", counted)
    left = drop_repeated_lines(spark.createDataFrame([*enumerate(lines + copies)], "doc_id long, text string"))
    assert sorted(r.doc_id for r in left.collect()) == list(range(80))
    assert sum(counts) < 5 * len(lines)


def test_an_edit_changes_few_bits_of_a_short_line(spark):
    line = "今天天气很好我们一起去公园散步吧 and then home"
    edited = [line, *(line[:k] + new + line[k + 1 :] for k in range(len(line)) for new in ("", "x", line[k] + "x"))]
    cut = [[t[k : k + 3] for k in range(len(t) - 2)] + [t[-2:]] for t in (e.replace(" ", "") for e in edited)]
    rows = spark.createDataFrame([*enumerate(cut)], "id int, runs array<string>").select("id", line_dedup._run_bits().alias("bits")).collect()
    bits = [b for _, b in sorted(map(tuple, rows))]
    changed = [sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(bits[0], b)) for b in bits]
    assert 0 < max(changed) <= 6 and sum(((x) & (2**64 - 1)).bit_count() for x in bits[0]) > 20
