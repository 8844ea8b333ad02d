"""Quality rules as a short-circuit cascade.

Every rule rejects texts on its own, so their order changes the cost and not the
result. The cascade first measures, on a sample, what each rule costs and how many
texts it rejects, and then runs the rules by rejections per second: a text that
one rule has rejected is not shown to the rest.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapforge.llm.words import map_texts, mix, slices, split_words, window_hashes

#: Texts on which the rules' cost and selectivity are measured.
SAMPLE_TEXTS = 2_000
SYMBOLS = "#*$%&|<>"


def _bytes_in(characters: str) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters.encode())] = True
    return found


_SYMBOL = _bytes_in(SYMBOLS)
_UPPER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER = _UPPER | _bytes_in("abcdefghijklmnopqrstuvwxyz")
_LETTER[128:] = True


class Texts:
    """A batch of texts whose measures are taken when a rule first asks for them."""

    def __init__(self, texts: list[str | None]):
        self.texts, self.known = texts, {}

    def take(self, keep: np.ndarray) -> Texts:
        """Some of the texts, with the measures that are known."""
        if keep.all():
            return self
        out = Texts([t for t, k in zip(self.texts, keep) if k])
        out.known = {name: value[keep] for name, value in self.known.items() if name != "words"}
        return out

    def __getattr__(self, name: str) -> np.ndarray:
        if name.startswith("_") or name not in MEASURES:
            raise AttributeError(name)
        if name not in self.known:
            self.known[name] = MEASURES[name](self)
        return self.known[name]


def _duplicate_lines(batch: Texts) -> np.ndarray:
    def count(text: str | None) -> int:
        lines = [x for x in (text or "").encode("utf-8", "replace").split(b"\n") if x and not x.isspace()]
        return len(lines) - len(set(lines))

    return np.fromiter(map(count, batch.texts), np.int64, len(batch.texts))


def _repeated_words(batch: Texts) -> np.ndarray:
    """Words inside three-word windows that the text has twice or more."""
    words = batch.words
    value, text, at = window_hashes(words, words.hashes(), 3)
    with np.errstate(over="ignore"):
        value = value ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(value)
    same = value[order][1:] == value[order][:-1]
    twice = at[order][np.concatenate([[False], same]) | np.concatenate([same, [False]])] if len(value) else at
    covered = np.zeros(len(words.start), bool)
    for k in range(3):
        covered[twice + k] = True
    total = np.concatenate([[0], np.cumsum(covered)])
    return total[words.first + words.counts] - total[words.first]


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "words": lambda b: split_words(b.texts),
    "n_words": lambda b: b.words.counts,
    "word_chars": lambda b: b.words.per_text(_in_words(b.words) & ((b.words.data & 0xC0) != 0x80)),
    "n_symbols": lambda b: b.words.per_text(_SYMBOL[b.words.data]),
    "n_upper": lambda b: b.words.per_text(_UPPER[b.words.data]),
    "n_letters": lambda b: b.words.per_text(_LETTER[b.words.data] & ((b.words.data & 0xC0) != 0x80)),
    "n_dup_lines": _duplicate_lines,
    "n_lines": lambda b: np.fromiter(((t or "").count("\n") + 1 for t in b.texts), np.int64, len(b.texts)),
    "n_repeat_words": _repeated_words,
}


def _in_words(words) -> np.ndarray:
    edge = np.zeros(len(words.data) + 1, np.int8)
    edge[words.start] += 1
    edge[words.end] -= 1
    return np.cumsum(edge[:-1], dtype=np.int8).astype(bool)


#: A text must have 50 words, of which at most half repeat.
BASE_RULES: dict[str, Callable[[Texts], np.ndarray]] = {
    "few_words": lambda b: b.n_words < 50,
    "repeated_words": lambda b: 100 * b.n_repeat_words > 50 * b.n_words,
}
RULES = BASE_RULES | {
    "symbols": lambda b: 10 * b.n_symbols > b.n_words,
    "word_length": lambda b: (b.word_chars < 3 * b.n_words) | (b.word_chars > 15 * b.n_words),
    "capitals": lambda b: 10 * b.n_upper > 4 * b.n_letters,
    "few_letters": lambda b: 10 * b.n_letters < 6 * b.word_chars,
    "repeated_lines": lambda b: 2 * b.n_dup_lines > b.n_lines,
}


def cascade_order(docs: DataFrame, rules: Iterable[str] = tuple(RULES), sample: int = SAMPLE_TEXTS) -> list[str]:
    """Rule names by rejections per second, as measured in tasks over sampled texts."""
    names = list(rules)
    total = docs.count()
    chosen = docs.select("text").sample(min(1.0, 1.2 * sample / max(total, 1)), seed=1).limit(sample)

    def measure(batch):
        texts, out = batch["text"].to_pylist(), {"rule": [], "seconds": [], "rejected": []}
        for name in names:
            began = time.perf_counter()
            rejected = int(RULES[name](Texts(texts)).sum())
            for key, value in (("rule", name), ("seconds", time.perf_counter() - began), ("rejected", rejected)):
                out[key].append(value)
        return out

    seen = map_texts(chosen, measure, "rule string, seconds double, rejected long")
    rate = {r.rule: r.n / r.s for r in seen.groupBy("rule").agg(F.sum("rejected").alias("n"), F.sum("seconds").alias("s")).collect()}
    return sorted(names, key=lambda name: (-rate.get(name, 0.0), name))


def passes(batch: Texts, order: Iterable[str]) -> np.ndarray:
    """Positions of the texts that no rule rejects; each rule sees only what the ones before it left."""
    alive = np.arange(len(batch.texts))
    for name in order:
        if not len(alive):
            break
        keep = ~RULES[name](batch)
        alive, batch = alive[keep], batch.take(keep)
    return alive


def keep_good_texts(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """The rows whose text no rule rejects, with all their columns.

    Null and empty texts have too few words and go; an empty table stays empty.
    """
    order = cascade_order(docs, sample=sample)

    def run(batches):
        for batch in slices(batches):
            yield batch.take(pa.array(passes(Texts(batch["text"].to_pylist()), order)))

    return docs.mapInArrow(run, docs.schema)


def score_rules(docs: DataFrame, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """Per text: its measures, whether the base rules reject it, and whether all rules keep it.

    Null and empty texts have no words: all measures are 0 and the base rules reject them.
    Only the columns doc_id and text are read.
    """
    order = [name for name in cascade_order(docs, sample=sample) if name not in BASE_RULES]
    shown = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def work(batch):
        texts = Texts(batch["text"].to_pylist())
        out = {"doc_id": batch["doc_id"]} | {name: getattr(texts, name) for name in shown}
        failed = BASE_RULES["few_words"](texts) | BASE_RULES["repeated_words"](texts)
        kept = np.zeros(len(failed), bool)
        kept[np.flatnonzero(~failed)[passes(texts.take(~failed), order)]] = True
        return out | {"base_failed": failed, "kept": kept}

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, " + ", ".join(f"{name} long" for name in shown) + ", base_failed boolean, kept boolean")
