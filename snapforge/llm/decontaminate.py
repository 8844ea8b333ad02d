"""Benchmark items inside documents, found by edit distance.

Item and text are compared as sequences of words in small letters without ASCII
punctuation. An item is in a document if some stretch of it differs from the item
by at most a fifth of the item's words (inserted, left out or replaced).

1. Only places where most neighbouring word pairs also stand in some item are
   looked at. A stretch that is close enough always is such a place.
2. Windows as long as an item go through CGK random walks: two sequences a few
   edits apart become strings that differ in few places. Keys of some sampled
   places, repeated until the wanted recall is reached, bring windows to items.
3. Each item found that way is searched for exactly, with Myers' bit vectors.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapforge.llm.words import map_texts, mix, split_words

#: Words of an item that may differ, by a hundred; items with fewer words are left out, as chance finds them too.
EDITS, MIN_WORDS = 20, 8
#: Random walks, places in a key, the share of equal places expected at most edits, and the wanted recall.
WALKS, PLACES, ALIKE, RECALL = 4, 4, 0.6, 0.99
#: Items that every task holds at a time; more are looked for in several passes.
ITEMS = 20_000
_PLAIN = bytes(range(256)).lower().translate(bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)))
TABLES = WALKS * -(-math.ceil(math.log(1 - RECALL) / math.log(1 - ALIKE**PLACES)) // WALKS)
_rng = np.random.default_rng(11)
_AT = _rng.random((TABLES, PLACES))
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(hashes[:-1] * _PAIR + hashes[1:])


def keys(rows: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Keys of word sequences, given as rows filled up with 0: one column for each table."""
    steps = 2 * int(length.max())  # a walk moves on at every other step
    turn = np.random.default_rng(13).integers(1, 1 << 63, (steps, WALKS), dtype=np.uint64) | np.uint64(1)
    rows = np.concatenate([rows, np.zeros((len(rows), 1), np.uint64)], 1)
    own, at = np.arange(len(rows))[:, None], np.zeros((len(rows), WALKS), np.int64)
    seen = np.empty((steps, len(rows), WALKS), np.uint64)
    with np.errstate(over="ignore"):
        for step in range(steps):
            seen[step] = rows[own, at]
            at = np.minimum(at + ((seen[step] * turn[step]) >> np.uint64(63)).astype(np.int64), rows.shape[1] - 1)
        key = np.repeat(length.astype(np.uint64)[:, None], TABLES, 1) * np.uint64(TABLES) + np.arange(TABLES, dtype=np.uint64)
        for place in range(PLACES):
            step = (_AT[:, place] * 2 * length[:, None]).astype(int)
            key = mix(key * _PAIR + seen[step, own, np.arange(TABLES) % WALKS])
    return key


def best_match(item: list[int], text: list[int]) -> tuple[int, int]:
    """Least edits between the item and any stretch of the text, and where the stretch ends."""
    n = len(item)
    full, top = (1 << n) - 1, 1 << (n - 1)
    where: dict[int, int] = {}
    for k, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << k
    up, down, edits, best = full, 0, n, (n, 0)
    for end, word in enumerate(text, 1):
        eq = where.get(word, 0)
        flat = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | (~(flat | up) & full), up & flat
        edits += bool(plus & top) - bool(minus & top)
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = minus | (~((eq | down) | plus) & full), plus & (eq | down)
        best = min(best, (edits, end))
    return best


@dataclass
class Items:
    """Benchmark items as word hashes, with what finds them."""

    ids: list[int]
    words: list[np.ndarray]
    pairs: np.ndarray
    key: np.ndarray
    item: np.ndarray

    @staticmethod
    def build(ids: list[int], texts: list[str | None]) -> Items:
        words = split_words(texts, change=_PLAIN)
        own = np.split(words.hashes(), words.first[1:])
        ids, own = [i for i, w in zip(ids, own) if len(w) >= MIN_WORDS], [w for w in own if len(w) >= MIN_WORDS]
        if not own:
            return Items([], [], *[np.zeros(0, np.uint64)] * 3)
        length = np.array([len(w) for w in own])
        rows = np.zeros((len(own), length.max()), np.uint64)
        for row, w in zip(rows, own):
            row[: len(w)] = w
        key = keys(rows, length)
        order = np.argsort(key, axis=None)
        return Items(ids, own, np.unique(np.concatenate([_pairs(w) for w in own])), key.ravel()[order], order // TABLES)

    def find(self, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
        """(text, item, edits, word at which the stretch ends) for every item in every text."""
        words = split_words(texts, change=_PLAIN)
        if not self.ids or len(words.start) < MIN_WORDS:
            return []
        hashes = words.hashes()
        table = np.zeros(1 << 20, bool)
        table[self.pairs & np.uint64(len(table) - 1)] = True
        pair = _pairs(hashes)
        known = table[pair & np.uint64(len(table) - 1)]
        total = np.concatenate([[0], np.cumsum(known, dtype=np.int64)])
        text, starts, lengths = words.text, [], []
        for n in sorted({len(w) for w in self.words}):
            if n <= len(hashes):
                known = total[n - 1 :] - total[: len(total) - n + 1]
                # Each edit changes two pairs at most. Items may overlap or hold one another, so
                # every window with enough known pairs is looked at.
                start = np.flatnonzero(known >= n - 1 - 2 * (n * EDITS // 100))
                start = start[text[start] == text[start + n - 1]]
                starts.append(start)
                lengths.append(np.full(len(start), n))
        start, length = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, lengths))
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for k in range(0, len(start), 2_000):
            self._search(words, hashes, text, start[k : k + 2_000], length[k : k + 2_000], found)
        return [(*pair, *match) for pair, match in sorted(found.items())]

    def _search(self, words, hashes, text, start, length, found) -> None:
        at = np.arange(length.max())
        rows = np.where(at < length[:, None], hashes[np.minimum(start[:, None] + at, len(hashes) - 1)], np.uint64(0))
        key = keys(rows, length).ravel()
        low, high = np.searchsorted(self.key, key), np.searchsorted(self.key, key, "right")
        count = high - low
        item = self.item[np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        for k, i in sorted(set(zip((np.repeat(np.arange(len(key)), count) // TABLES).tolist(), item.tolist()))):
            pair = (int(text[start[k]]), i)
            if pair not in found:
                n, first = len(self.words[i]), words.first[pair[0]]
                a, b = max(start[k] - n // 2, first), min(start[k] + n + n // 2, first + words.counts[pair[0]])
                edits, end = best_match(self.words[i].tolist(), hashes[a:b].tolist())
                if 100 * edits <= EDITS * n:
                    found[pair] = (edits, int(a - first) + end)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items found in documents: doc_id, item_id, edits, item_words and the word at which the stretch ends.

    Null and empty texts hold nothing, and null, empty or very short items are in no
    document. Repeated rows are reported as often as they occur. Other columns are ignored.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select("item_id", "text").filter("text is not null and item_id is not null")
    passes = 1 + benchmark.count() // ITEMS
    out = None
    for k in range(passes):
        rows = benchmark.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast(Items.build([r.item_id for r in rows], [r.text for r in rows]))

        def work(batch, shared=shared):
            items = shared.value
            found = np.array(items.find(batch["text"].to_pylist()), np.int64).reshape(-1, 4)
            sizes = np.array([len(w) for w in items.words] or [0])
            return {"doc_id": batch["doc_id"].take(found[:, 0]), "item_id": np.array(items.ids or [0])[found[:, 1]], "edits": found[:, 2], "item_words": sizes[found[:, 1]], "end_word": found[:, 3]}

        part = map_texts(docs.select("doc_id", "text"), work, "doc_id long, item_id long, edits long, item_words long, end_word long")
        out = part if out is None else out.union(part)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; null doc_ids stay."""
    found = find_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
