"""SimHash fingerprints and their groups against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from snapforge.llm.simhash import near_links, similar_fingerprints
from test_duplicates import words
from texts import corpus, empty


def reachable(bits, distance=2):
    """Smallest id reachable from each id, by trying all pairs."""
    least, changed = {i: i for i in bits}, True
    while changed:
        changed = False
        for i, a in bits.items():
            for j, b in bits.items():
                if (a ^ b).bit_count() <= distance and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_fingerprints_and_groups_equal_brute_force(spark):
    docs = corpus(spark)
    shingles = []
    for r in docs.collect():
        w = [x.lower().decode() for x in words(r.text)]
        shingles += [(r.doc_id, " ".join(w[k : k + 3])) for k in range(max(1, len(w) - 2)) if w]
    hashed = spark.createDataFrame(shingles, "doc_id long, s string").select("doc_id", F.xxhash64("s")).collect()
    bits = {r.doc_id: [0] * 65 for r in docs.collect()}
    for i, h in hashed:
        bits[i][64] += 1
        for b in range(64):
            bits[i][b] += h >> b & 1
    bits = {i: sum(1 << b for b in range(64) if 2 * n[b] > n[64]) for i, n in bits.items()}
    least = reachable(bits)
    found = similar_fingerprints(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{v:016x}", least[i]) for i, v in bits.items()}
    assert least[24] == 0 and least[33] == 31  # a copy; an empty text and none


@pytest.mark.parametrize("parts", [2, 3, 4])
def test_links_of_crowded_and_lone_fingerprints(spark, parts):
    rng = random.Random(parts)
    centre = rng.getrandbits(64)
    near = {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(20)) for _ in range(250)}
    lone = [rng.getrandbits(64) for _ in range(150)]
    chain = [lone[0]]
    for k in range(12):
        chain.append(chain[-1] ^ (1 << 5 * k) ^ (1 << 5 * k + 3))
    bits = dict(enumerate([*near, *lone, *chain[1:]]))
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in bits.items()]
    ties = near_links(spark.createDataFrame(signed, "id long, fingerprint long"), 2, parts).collect()
    assert all((bits[r.a] ^ bits[r.b]).bit_count() <= 2 for r in ties)
    least = {i: i for i in bits}
    for _ in range(40):
        for r in ties:
            least[r.a] = least[r.b] = min(least[r.a], least[r.b])
    assert least == reachable(bits)


def test_odd_rows(spark):
    assert similar_fingerprints(empty(spark)).count() == 0
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "nothing like it here"), (3, None), (9, "")]
    found = similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (3, 3), (7, 7), (7, 7), (9, 3)]
