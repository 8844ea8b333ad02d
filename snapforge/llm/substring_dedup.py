"""Passages that repeat across documents, removed by repeated-phrase automata.

A window of 13 consecutive words is removed where the same words also start in a
document with a smaller doc_id. The work is split so that it stays linear:

1. Each window is filed under the least hash of the three-word phrases in it, so
   equal windows are filed together and neighbours mostly are too. Only phrases
   that are filed in two documents or more are looked at further.
2. The stretches of text around these phrases go to the shard of their phrase.
   Equal stretches go once. The shard confirms which windows recur, compiles them
   into an Aho-Corasick automaton and streams the stretches through it. A phrase
   that has too many stretches for one shard is given up: its windows go one by
   one, each to the shard of its own words.
3. The places found are cut out of the documents.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapforge.llm.components import saved
from snapforge.llm.recurring import recurring_keys
from snapforge.llm.words import Words, map_texts, split_words, window_hashes

WINDOW, PHRASE = 13, 3
#: Distinct stretches in one automaton, about; phrases in one counting task.
SHARD, TASK_PHRASES = 20_000, 2_000_000


def filed_windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same least phrase.

    Returns the phrase's hash, the text, the first window's first word and the number of windows.
    """
    value, _, start = window_hashes(words, words.hashes(), PHRASE)
    span = size - PHRASE + 1  # phrases in a window
    phrases, windows = np.maximum(words.counts - PHRASE + 1, 0), np.maximum(words.counts - size + 1, 0)
    text = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = (np.cumsum(phrases) - phrases)[text] + offset
    least, where = value[at], at.copy()
    for k in range(1, span):
        less = value[at + k] < least
        least[less] = value[at[less] + k]
        where[less] = at[less] + k
    new = np.flatnonzero(np.concatenate([[True], (where[1:] != where[:-1]) | (text[1:] != text[:-1])])) if len(at) else at
    return least[new], text[new], start[at[new]], np.diff(np.concatenate([new, [len(at)]]))


def _owners(size: int):
    """For a table of distinct stretches: by window, the smallest document of its words if several have them."""

    def run(table: pa.Table) -> pa.Table:
        ids: dict[str, str] = {}
        coded = ["".join([ids.setdefault(w, chr(len(ids) + 0xE000)) for w in t.split(" ")]) for t in table["words"].to_pylist()]
        least, most = {}, {}
        for text, first, last in zip(coded, table["first"].to_pylist(), table["last"].to_pylist()):
            for k in range(len(text) - size + 1):
                window = text[k : k + size]
                if first < least.get(window, first + 1):
                    least[window] = first
                if last > most.get(window, last - 1):
                    most[window] = last
        automaton = ahocorasick.Automaton()
        for window, first in least.items():
            if first < most[window]:
                automaton.add_word(window, first)
        found = []
        if len(automaton):
            automaton.make_automaton()
            for text in coded:
                own = [None] * (len(text) - size + 1)
                for end, first in automaton.iter(text):
                    own[end - size + 1] = first
                found.append(own)
        else:
            found = [[]] * len(coded)
        return pa.table({"stretch": table["stretch"], "owners": pa.array(found, pa.list_(pa.int64()))})

    return run


def _spread_common(stretches: DataFrame, size: int) -> DataFrame:
    """Cuts the stretches of very common phrases into single windows, filed under their own words."""
    common = stretches.groupBy("phrase").count().filter(F.col("count") > SHARD // 2).select("phrase")
    common = saved(common, "common-phrases")
    spelled = F.split("words", " ")
    windows = F.transform(F.sequence(F.lit(0), F.size(spelled) - size), lambda k: F.array_join(F.slice(spelled, k + 1, size), " "))
    cut = stretches.join(common, "phrase").select("doc_id", "copy", F.col("at").alias("first"), F.posexplode(windows).alias("k", "words"))
    own = F.xxhash64("words", F.lit(1))
    cut = cut.select("doc_id", "copy", (F.col("first") + F.col("k")).alias("at"), own.alias("phrase"), "words", own.alias("stretch"))
    return stretches.join(common, "phrase", "left_anti").select(cut.columns).union(cut)


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and ``kept``, the words left, joined by one space.

    Null and empty texts have no words. Rows that share a doc_id count as one document,
    and one with a null doc_id keeps all its words. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")

    def phrases_of(batch):
        batch = batch.filter(batch["doc_id"].is_valid())
        phrase, text, _, _ = filed_windows(split_words(batch["text"].to_pylist()), size)
        return phrase, batch["doc_id"].to_numpy(zero_copy_only=False)[text] + 1  # 0 has a meaning there

    total = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    found = recurring_keys(docs, phrases_of, 1 + total // 25 // TASK_PHRASES)
    found = found.select((F.col("owner") - 1).alias("doc_id"), "keys")

    def cut(batch):
        texts = batch["text"].to_pylist()
        words = split_words(texts)
        phrase, text, start, windows = filed_windows(words, size)
        keep = np.zeros(len(phrase), bool)
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        for k, keys in enumerate(batch["keys"].to_pylist()):
            own = slice(bounds[k], bounds[k + 1])
            keep[own] = np.isin(phrase[own], np.frombuffer(keys, np.uint64))
        phrase, text, start, windows = phrase[keep], text[keep], start[keep], windows[keep]
        data, last = words.data.tobytes(), start + windows + size - 2
        spelled = [b" ".join(data[a:b].split()) for a, b in zip(words.start[start].tolist(), words.end[last].tolist())]
        return {"doc_id": batch["doc_id"].take(pa.array(text)), "copy": batch["copy"].take(pa.array(text)), "at": start - words.first[text], "phrase": phrase.view(np.int64), "words": pa.array(spelled, pa.binary()).cast(pa.string())}

    keyed = docs.withColumn("copy", F.xxhash64("text"))
    stretches = map_texts(keyed.join(found, "doc_id"), cut, "doc_id long, copy long, at long, phrase long, words string")
    stretches = saved(stretches.withColumn("stretch", F.xxhash64("words", F.lit(1))), "stretches")
    stretches = _spread_common(stretches, size)
    distinct = stretches.groupBy("phrase", "stretch", "words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shards = 1 + stretches.count() // SHARD
    owners = distinct.groupBy(F.pmod("phrase", F.lit(shards)).alias("shard")).applyInArrow(_owners(size), "stretch long, owners array<long>")
    owners = saved(owners.filter("size(owners) > 0"), "owners")
    removed = stretches.select("doc_id", "copy", "at", "stretch").join(owners, "stretch")
    removed = removed.select("doc_id", "copy", F.expr("filter(transform(owners, (o, i) -> if(o < doc_id, at + i, null)), x -> x is not null)").alias("starts"))
    removed = saved(removed.filter("size(starts) > 0").groupBy("doc_id", "copy").agg(F.flatten(F.collect_list("starts")).alias("starts")), "removed")

    def take_out(batch):
        texts = batch["text"].to_pylist()
        words = split_words(texts)
        edge = np.zeros(len(words.start) + 1, np.int64)
        starts = batch["starts"]
        at = np.repeat(words.first, starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)) + starts.flatten().to_numpy(zero_copy_only=False)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + size, -1)
        gone = np.cumsum(edge[:-1]) > 0
        total = np.concatenate([[0], np.cumsum(gone)])
        n_removed = total[words.first + words.counts] - total[words.first]
        inside = np.zeros(len(words.data) + 1, np.int8)
        np.add.at(inside, words.start[gone], 1)
        np.add.at(inside, words.end[gone], -1)
        data = words.data.copy()
        data[np.cumsum(inside[:-1], dtype=np.int8) > 0] = 32
        data = data.tobytes()
        kept = [b" ".join(data[a:b].split()) for a, b in zip(words.text_at.tolist(), words.text_at[1:].tolist())]
        return {"doc_id": batch["doc_id"], "n_words": words.counts, "n_removed": n_removed, "kept": pa.array(kept, pa.binary()).cast(pa.string())}

    rows = keyed.join(removed, ["doc_id", "copy"], "left").select("doc_id", "text", "starts")
    return map_texts(rows, take_out, "doc_id long, n_words long, n_removed long, kept string")
