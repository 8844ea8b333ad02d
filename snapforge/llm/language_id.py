"""Language of a text by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long, with counts of
the byte that followed. A byte's probability comes from the longest context in
which it was seen, after the escapes from longer ones. The language whose frozen
tree gives the text the shortest code is predicted. ASCII capitals count as small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapforge.llm.words import map_texts

ORDER = 3
#: Texts of each language that the trees are learned from, about; the choice is by hash of doc_id.
TRAIN_TEXTS = 1_000
#: Longest-context counts kept for all languages together, the most frequent first.
MAX_GRAMS = 1_000_000
UNKNOWN = "und"


def _grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text with the three before it as one number, and texts' bounds."""
    pad = b"\n" * ORDER
    parts = [pad + (t or "").encode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    size = np.fromiter((len(p) for p in parts), np.int64, len(parts))
    gram = data.copy()
    for k in range(1, ORDER + 1):
        gram[k:] |= data[:-k] << np.uint32(8 * k)
    inside = np.ones(len(data), bool)
    starts = np.cumsum(size) - size
    for k in range(ORDER):
        inside[starts + k] = False
    return gram[inside], np.concatenate([[0], np.cumsum(size - ORDER)])


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return at, (table[at] == keys) if len(table) else np.zeros(len(keys), bool)


class ContextTree:
    """Counts of one language by context length, from counts of four-byte runs."""

    def __init__(self, gram: np.ndarray, count: np.ndarray):
        self.levels = []
        for order in range(ORDER + 1):
            key, at = np.unique(gram & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            seen = np.bincount(at, count, len(key))
            context, at, kinds = np.unique(key >> np.uint32(8), return_inverse=True, return_counts=True)
            self.levels.append((key, seen, context, np.bincount(at, seen, len(context)), kinds))

    def bits(self, gram: np.ndarray) -> np.ndarray:
        """Code length of each run's last byte after the bytes before it."""
        p = np.full(len(gram), 1 / 256)
        for order, (key, seen, context, total, kinds) in enumerate(self.levels):
            own = gram & np.uint32((1 << 8 * (order + 1)) - 1)
            at, has = _lookup(key, own)
            of, known = _lookup(context, own >> np.uint32(8))
            room = total[of] + kinds[of]
            p = np.where(has, seen[at] / room, np.where(known, kinds[of] / room, 1) * p)
        return -np.log2(p)


@dataclass
class LanguageModel:
    """Context trees by language, and the code lengths of all runs they have seen."""

    languages: list[str]
    trees: list[ContextTree]
    gram: np.ndarray
    cost: np.ndarray

    def code_lengths(self, texts: list[str | None]) -> np.ndarray:
        """Bits for each text under each language."""
        gram, bounds = _grams(texts)
        kind, at = np.unique(gram, return_inverse=True)
        where, has = _lookup(self.gram, kind)
        cost = self.cost[where]
        if not has.all():
            cost[~has] = np.stack([tree.bits(kind[~has]) for tree in self.trees], 1)
        out = np.zeros((len(texts), len(self.languages)))
        for k in range(len(self.languages)):
            out[:, k] = np.diff(np.concatenate([[0], np.cumsum(cost[at, k])])[bounds])
        return out


def learn_languages(labelled: DataFrame, texts: int = TRAIN_TEXTS) -> LanguageModel:
    """Learn from the columns doc_id, text and lang; rows with a null lang or text are left out."""
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()
    million = 1_000_000
    share = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(texts * million // r["count"] + 1)) for r in sizes], F.lit(0))
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(million)) < share)

    def count(batch):
        lang = batch["lang"].to_pylist()
        texts, out = batch["text"].to_pylist(), {"lang": [], "gram": [], "n": []}
        for name in sorted(set(lang)):
            gram, n = np.unique(_grams([t for t, x in zip(texts, lang) if x == name])[0], return_counts=True)
            out["lang"] += [name] * len(gram)
            out["gram"].append(gram.astype(np.int64))
            out["n"].append(n)
        return out | {k: np.concatenate(out[k]) for k in ("gram", "n")}

    counts = map_texts(chosen.select("text", "lang"), count, "lang string, gram long, n long")
    table = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "lang", "gram").limit(MAX_GRAMS).toPandas()
    languages = sorted(table["lang"].unique())
    trees = []
    for name in languages:
        own = table[table["lang"] == name]
        trees.append(ContextTree(own["gram"].to_numpy(np.uint32), own["n"].to_numpy(float)))
    gram = np.unique(table["gram"].to_numpy(np.uint32))
    cost = np.stack([t.bits(gram) for t in trees], 1) if trees else np.zeros((0, 0))
    return LanguageModel(languages, trees, gram, cost)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per text: doc_id, lang_pred and score, the language's share of the probability.

    Null texts, texts without letters, and all texts under a model that has learned
    no language get ``und`` with score 0. Only the columns doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch):
        model, texts = shared.value, batch["text"].to_pylist()
        known = np.array([bool(t and model.languages and any(map(str.isalpha, t))) for t in texts])
        lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any():
            bits = model.code_lengths([t for t, k in zip(texts, known) if k])
            best = bits.argmin(1)
            lang[known] = np.array(model.languages, object)[best]
            score[known] = 1 / np.exp2(np.maximum(bits.min(1)[:, None] - bits, -1000)).sum(1)
        return {"doc_id": batch["doc_id"], "lang_pred": pa.array(lang, pa.string()), "score": score}

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, lang_pred string, score double")
