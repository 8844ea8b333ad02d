"""A text-quality classifier: a small convolutional network over bytes, in NumPy.

A text is covered by overlapping chunks. Learned filters slide over each chunk's
bytes, the strongest answer of each filter in the chunk is kept, and the chunks'
mean answers are combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapforge.llm.words import map_texts

CHUNK, STEP = 512, 448
FILTERS, WIDTH = 8, 4
#: Labelled texts of each class to learn from, at most, and the chunks taken evenly from each.
TRAIN_TEXTS, TRAIN_CHUNKS = 750, 8
EPOCHS, BATCH, RATE = 30, 64, 0.02


def _chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, each text followed by line breaks; chunk starts; the chunks of each text."""
    data = np.frombuffer(b"".join(t + b"\n" * WIDTH for t in texts), np.uint8)
    size = np.fromiter((len(t) for t in texts), np.int64, len(texts))
    count = np.maximum(-(-(size - CHUNK) // STEP), 0) + 1
    first = np.cumsum(size + WIDTH) - (size + WIDTH)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return data, np.repeat(first, count) + step * STEP, count


@dataclass
class QualityModel:
    """``filters``: the answer to each byte at each place of a filter; then a logistic unit."""

    filters: np.ndarray
    bias: np.ndarray
    weight: np.ndarray
    offset: float

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Every filter's answer at every position."""
        n = len(data) - WIDTH + 1
        out = np.take(self.filters[0], data[:n], axis=0)
        for k in range(1, WIDTH):
            out += np.take(self.filters[k], data[k : k + n], axis=0)
        return out

    def pooled(self, data: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Each text's mean over chunks of the filters' strongest answers."""
        answers = self.answers(data)
        # Chunks are whole numbers of 64 positions apart and long, so they share maxima of 64.
        text_first = start[np.cumsum(count) - count]
        end = np.concatenate([text_first[1:], [len(data)]]) - WIDTH + 1
        pieces = np.maximum(-(-(end - text_first) // 64), 1)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        small = np.maximum.reduceat(answers, np.repeat(text_first, pieces) + 64 * step, axis=0)
        at = np.repeat(np.cumsum(pieces) - pieces, count) + (start - np.repeat(text_first, count)) // 64
        last = np.repeat(np.cumsum(pieces), count) - 1
        top = small[at]
        for k in range(1, CHUNK // 64):
            np.maximum(top, small[np.minimum(at + k, last)], out=top)
        top = np.maximum(top + self.bias, 0)
        return np.add.reduceat(top, np.cumsum(count) - count, axis=0) / count[:, None]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        logit = self.pooled(*_chunks(texts)) @ self.weight + self.offset
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50).astype(float)))


def fit(chunks: list[np.ndarray], label: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> QualityModel:
    """Learn by Adam from texts given as arrays of chunks (rows of ``CHUNK`` bytes)."""
    rng = np.random.default_rng(seed)
    model = QualityModel(rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.5, FILTERS).astype(np.float32), 0.0)
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (model.filters, model.bias, model.weight, np.zeros(1))]
    balance = np.where(label == 1, 0.5 / max(label.mean(), 1e-9), 0.5 / max(1 - label.mean(), 1e-9))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(chunks))
        for at in range(0, len(order), BATCH):
            own = order[at : at + BATCH]
            rows, count = np.concatenate([chunks[k] for k in own]), np.array([len(chunks[k]) for k in own])
            n, width = rows.shape
            answer = model.answers(rows.ravel())
            answer = np.concatenate([answer, np.full((WIDTH - 1, FILTERS), -np.inf, np.float32)]).reshape(n, width, FILTERS)[:, : width - WIDTH + 1]
            best = answer.argmax(1)
            top = np.take_along_axis(answer, best[:, None], 1)[:, 0] + model.bias
            text = np.repeat(np.arange(len(own)), count)
            mean = np.add.reduceat(np.maximum(top, 0), np.cumsum(count) - count, axis=0) / count[:, None]
            p = 1 / (1 + np.exp(-np.clip(mean @ model.weight + model.offset, -50, 50)))
            error = (p - label[own]) * balance[own] / len(own)
            d_top = (error[text] / count[text])[:, None] * model.weight * (top > 0)
            d_filters = np.zeros_like(model.filters)
            for k in range(WIDTH):
                seen = np.take_along_axis(rows, best + k, 1)
                np.add.at(d_filters[k], (seen, np.arange(FILTERS)), d_top)
            step += 1
            offset = np.array([model.offset])
            for (m, v), value, slope in zip(state, (model.filters, model.bias, model.weight, offset), (d_filters, d_top.sum(0), mean.T @ error, np.array([error.sum()]))):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                value -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            model.offset = float(offset[0])
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, texts: int = TRAIN_TEXTS) -> QualityModel:
    """Learn from a bounded sample of rows of ``labels`` (doc_id, quality) and their texts.

    Null labels and null texts are left out. With texts of one class only, or none,
    the model gives every text the share of label 1, or 0.5.
    """
    labels = labels.filter("doc_id is not null").select("doc_id", "quality")
    chosen = None
    for value in (0, 1):
        own = labels.filter(F.col("quality") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
        chosen = own if chosen is None else chosen.union(own)
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(chosen), "doc_id")  # at most 2 * texts rows

    def cut(batch):
        out = []
        for text in batch["text"].to_pylist():
            data, start, _ = _chunks([text.encode("utf-8", "replace")])
            start = start[np.unique(np.linspace(0, len(start) - 1, TRAIN_CHUNKS).astype(int))]
            out.append(b"".join(data[s : s + CHUNK].tobytes().ljust(CHUNK, b"\n") for s in start))
        return {"doc_id": batch["doc_id"], "quality": batch["quality"].cast("int32"), "chunks": pa.array(out, pa.binary())}

    sample = map_texts(rows, cut, "doc_id long, quality int, chunks binary").toPandas().sort_values(["doc_id", "chunks"])
    label = sample["quality"].to_numpy(float)
    if len(set(label)) < 2:
        flat = np.zeros((WIDTH, 256, FILTERS), np.float32)
        share = label.mean() if len(label) else 0.5
        return QualityModel(flat, np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), float(np.clip(np.log((share + 1e-9) / (1 - share + 1e-9)), -20, 20)))
    return fit([np.frombuffer(c, np.uint8).reshape(-1, CHUNK) for c in sample["chunks"]], label)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per text: doc_id, score (probability of label 1) and predicted (1 from 0.5 on).

    A null text is scored as an empty one. Only the columns doc_id and text are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch):
        score = shared.value.scores([(t or "").encode("utf-8", "replace") for t in batch["text"].to_pylist()])
        return {"doc_id": batch["doc_id"], "score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, score double, predicted int")
