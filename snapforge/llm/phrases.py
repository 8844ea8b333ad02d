"""Phrases whose words stand together more often than apart.

Runs of words are counted by fingerprint first, in two rounds: pairs, then runs of all
lengths whose pairs are all frequent. A fingerprint is a polynomial over the hashes of the
words, taken from prefix sums, so that every run of a batch costs a few array operations.
Only frequent fingerprints are then looked up in the texts and written out as words. The
final counts are those of the words themselves, so fingerprints that collide do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapforge.llm.components import saved
from snapforge.llm.recurring import runs
from snapforge.llm.words import mix, slices, split_words

#: Bytes of text whose runs are counted together before they are sent on.
PACK_BYTES = 6 << 20
#: Words of the corpus for each task that adds up counts.
TASK_WORDS = 4_000_000
#: Bits that mark frequent fingerprints. More fingerprints make it less selective, never wrong.
MARKS = 1 << 27
#: Lower-cases A-Z and turns what ends a piece of text into a line break.
_PIECES = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in bytes(range(256)).lower())
_WORD = r"[^\x20\x09.,;:!?\x0A-\x0D]+"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
_BASE = np.uint64(_BASE)


class Runs:
    """The words of a pack of texts and the fingerprints of runs of them."""

    def __init__(self, texts: list[str | None], langs: list[str]):
        self.langs, code = np.unique(np.array(langs, object), return_inverse=True)
        own = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest()) for x in self.langs], np.uint64)
        self.words = split_words(texts, change=_PIECES)
        self.lang = code[self.words.text]
        self.salt = own[self.lang]
        piece = np.cumsum(self.words.data == 10)[self.words.start]
        self.joined = piece[1:] == piece[:-1]  # whether a word and the next are in one piece
        with np.errstate(over="ignore"):
            n = len(piece)
            self.power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]))
            falling = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _INVERSE)]))
            self.prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.words.hashes() * falling[:-1])])

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of the runs of ``size`` words from the given words on; they depend on the language."""
        with np.errstate(over="ignore"):
            return mix((self.prefix[at + size] - self.prefix[at]) * self.power[at] + self.salt[at] + np.uint64(size))

    def frequent(self, longest: int, marks: Marks) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Size, places and fingerprints of single words and of runs whose pairs are all marked."""
        at = np.arange(len(self.lang))
        yield 1, at, self.fingerprints(at, 1)
        at = np.flatnonzero(self.joined)
        ok = np.zeros(len(self.joined) + 1, bool)
        ok[at[marks.has(self.fingerprints(at, 2))]] = True
        here = ok
        for size in range(2, longest + 1):
            at = np.flatnonzero(here)
            yield size, at, self.fingerprints(at, size)
            here = here[:-1] & ok[size - 1 :]


class Marks:
    """A fixed number of bits that holds a set of fingerprints; others may look as if in it."""

    def __init__(self, tasks: int, rows: list):
        self.tasks, self.share = tasks, MARKS // tasks // 8 * 8
        self.bits = np.zeros(tasks * self.share // 8, np.uint8)
        for task, bits in rows:
            self.bits[task * self.share // 8 : (task + 1) * self.share // 8] = np.frombuffer(bits, np.uint8)

    def has(self, key: np.ndarray) -> np.ndarray:
        at = task_of(key, self.tasks) * self.share + place_of(key, self.share)
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def task_of(key: np.ndarray, tasks: int) -> np.ndarray:
    return ((key >> np.uint64(32)) % np.uint64(tasks)).astype(np.int64)


def place_of(key: np.ndarray, share: int) -> np.ndarray:
    return (key.astype(np.uint32) % np.uint32(share)).astype(np.int64)


def _packs(batches) -> Iterator[Runs]:
    texts, langs, size = [], [], 0
    for batch in slices(batches):
        texts += batch["text"].to_pylist()
        langs += batch["lang"].to_pylist()
        size += pc.sum(pc.binary_length(batch["text"])).as_py() or 0
        if size >= PACK_BYTES:
            yield Runs(texts, langs)
            texts, langs, size = [], [], 0
    if size:
        yield Runs(texts, langs)


def _marks(docs: DataFrame, keys_of, least: int, tasks: int) -> Marks:
    """Marks the fingerprints that ``keys_of`` gives at least ``least`` times in all texts."""

    def send(batches):
        for pack in _packs(batches):
            key = np.sort(np.concatenate(keys_of(pack)))
            at = runs(key)
            key, count = key[at[:-1]], np.diff(at).astype(np.int32)
            task = task_of(key, tasks)
            order = np.argsort(task, kind="stable")
            # The upper half has chosen the task. Of the few million fingerprints there, hardly any
            # share the lower half; those that do are looked up in vain, at worst.
            key, count, at = key[order].astype(np.uint32), count[order], runs(task[order])
            cells = [(task[order[a]], key[a:b].tobytes(), count[a:b].tobytes()) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*cells), (pa.int32(), pa.binary(), pa.binary()))] if cells else [pa.array([], pa.int32()), pa.array([], pa.binary()), pa.array([], pa.binary())], ["task", "keys", "counts"])

    share = MARKS // tasks // 8 * 8

    def add(table: pa.Table) -> pa.Table:
        key, count = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("keys", np.uint32), ("counts", np.int32)))
        order = np.argsort(key)
        at = runs(key[order])
        total = np.add.reduceat(count[order], at[:-1], dtype=np.int64)
        bits = np.zeros(share, bool)
        bits[place_of(key[order][at[:-1]][total >= least], share)] = True
        return pa.table({"task": table["task"][:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    sent = docs.mapInArrow(send, "task int, keys binary, counts binary")
    return Marks(tasks, sent.groupBy("task").applyInArrow(add, "task int, bits binary").collect())


def _spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of ``data`` one after the other, and where each of them starts."""
    at = np.concatenate([[0], np.cumsum(length)])
    return data[np.arange(at[-1]) + np.repeat(start - at[:-1], length)], at


def frequent_runs(docs: DataFrame, longest: int, least: int, tasks: int) -> DataFrame:
    """Columns lang, phrase and f: runs of up to ``longest`` words found ``least`` times or more in a language.

    ``docs`` has text and lang, which is never null.
    """
    pairs = _marks(docs, lambda pack: [pack.fingerprints(np.flatnonzero(pack.joined), 2)], least, tasks)
    known = docs.sparkSession.sparkContext.broadcast(pairs)
    often = _marks(docs, lambda pack: [key for _, _, key in pack.frequent(longest, known.value)], least, tasks)
    often = docs.sparkSession.sparkContext.broadcast(often)

    def write(batches):
        for pack in _packs(batches):
            words = pack.words
            # All words one after the other, each with a space behind it: a run is then one span.
            length = words.end - words.start + 1
            line, start = _spans(np.append(words.data, np.uint8(32)), words.start, length)
            line[start[1:] - 1] = 32
            for size, at, key in pack.frequent(longest, known.value):
                has = often.value.has(key)
                at, key = at[has], key[has]
                order = np.argsort(key, kind="stable")
                at, new = at[order], runs(key[order])
                first, count = at[new[:-1]], np.diff(new)
                text, cut = _spans(line, start[first], start[first + size] - 1 - start[first])
                phrase = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(cut.astype(np.int32)), pa.py_buffer(text)])
                yield pa.RecordBatch.from_pydict({"lang": pa.array(pack.langs[pack.lang[first]], pa.string()), "phrase": phrase, "f": count})

    found = docs.mapInArrow(write, "lang string, phrase string, f long")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).filter(F.col("f") >= least)


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language whose parts occur least often outside them.

    Texts are lower-cased (A-Z) and end a piece at ``. , ; : ! ?`` and line breaks; a phrase is 2 to
    ``longest`` words of one piece, found ``least`` times or more. Cut in two, it scores
    2,000,000 * a / (l + r), rounded down, for its own count a and the counts l and r of its parts;
    its lowest-scoring cut holds. A phrase is left out if a longer one that contains it has at least
    ``share`` % of its count. Columns: lang, rank, phrase, a, l, r, n (words of the language) and score.

    A null lang counts as ``und``, null texts as empty. Repeated rows count as often as they stand there;
    other columns are ignored. Without phrases the result is empty.
    """
    docs = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")).filter("text is not null")
    totals = saved(docs.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit(_WORD))).cast("long").alias("n")), "word-totals")
    words = totals.agg(F.sum("n")).first()[0] or 0
    counts = saved(frequent_runs(docs, longest, least, 1 + words // TASK_WORDS), "phrases")

    split = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).filter("size > 1")
    part = lambda a, b: F.array_join(F.slice("words", a, b), " ")
    cuts = split.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", F.col("f").alias("a"), "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.expr("div(cast(a as decimal(19,0)) * 2000000bd, cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda k: F.array_join(F.slice("words", k, n), " "))))
    held = split.filter("size > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    best = best.join(held, ["lang", "phrase"], "left").filter(F.coalesce(wide("longer") * 100 < wide("a") * share, F.lit(True)))

    # The first ones of every part of a language, then of the whole: no task ranks a language alone.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = best.select("lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("cut.score").alias("score"))
    some = best.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    some = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= top)
    first = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return first.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
