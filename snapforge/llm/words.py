"""Words, shingles and windows of many texts at once, as NumPy arrays.

A word is a maximal run of bytes other than space and the control characters
9 to 13. Every function handles a batch of texts as one byte buffer, so a task
spends its time in NumPy and not in Python loops. Batches are cut by bytes,
which bounds a task's memory; a single longer text forms its own batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = bytes(range(256)).lower()
_BASE = np.uint64(0x9E3779B97F4A7C15)
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(30))
        x = x * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a batch of texts, text by text.

    ``data`` holds all bytes with a line break after each text, which starts at
    ``text_at``; ``start`` and ``end`` are the words' byte positions in it,
    ``counts`` the words of each text and ``first`` the index of its first word.
    """

    data: np.ndarray
    text_at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    counts: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags, one for each byte of ``data``, in each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.text_at])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes, taken eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        length = self.end - self.start
        with np.errstate(over="ignore"):
            out = length.astype(np.uint64) * _BASE
            left, at, rows = length, self.start, slice(None)
            while len(left):
                out[rows] = mix(out[rows] ^ (eight[at] & _KEEP[np.minimum(left, 8)]))
                more = np.flatnonzero(left > 8)
                left, at = left[more] - 8, at[more] + 8
                rows = more if isinstance(rows, slice) else rows[more]
        return out


def split_words(texts: Sequence[str | None], lower: bool = False, change: bytes | None = None) -> Words:
    """Cut texts into words, after replacing bytes by the table ``change`` or lower-casing A-Z."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    sizes = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
    text_at = np.concatenate([[0], np.cumsum(sizes)])
    data = b"\n".join([*parts, b""])
    if lower or change:
        data = data.translate(change or _LOWER)
    data = np.frombuffer(data, np.uint8)
    inside = ~_SPACE[data]
    edge = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(inside) and inside[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[0::2], edge[1::2]
    bound = np.searchsorted(start, text_at)
    return Words(data, text_at, start, end, np.diff(bound), bound[:-1])


def window_hashes(words: Words, hashes: np.ndarray, size: int, whole_if_shorter: bool = False):
    """Hashes of all runs of ``size`` consecutive words inside one text.

    Returns (hash, text index, index of the run's first word). With
    ``whole_if_shorter`` a text with fewer words gives one run, all its words.
    """
    counts, first = words.counts, words.first
    runs = np.maximum(counts - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), runs)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    at = first[text] + offset if len(text) else np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        value = np.zeros(len(at), np.uint64)
        for k in range(size):
            value = value * _BASE + hashes[at + k]
        if whole_if_shorter and (short := np.flatnonzero((counts > 0) & (counts < size))).size:
            extra = np.zeros(len(short), np.uint64)
            for k in range(size - 1):
                has = counts[short] > k
                extra[has] = extra[has] * _BASE + hashes[first[short][has] + k]
            extra += counts[short].astype(np.uint64)
            value, text, at = (np.concatenate(x) for x in ((value, extra), (text, short), (at, first[short])))
            order = np.argsort(text, kind="stable")
            value, text, at = value[order], text[order], at[order]
    return mix(value), text, at


def slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of about ``BATCH_BYTES`` of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(size, dtype=np.int64) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def map_texts(frame: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, column: str = "text") -> DataFrame:
    """Run ``work`` over byte-bounded pieces of a frame; it returns columns by name."""

    def run(batches):
        for piece in slices(batches, column):
            yield pa.RecordBatch.from_pydict(work(piece))

    return frame.mapInArrow(run, schema)


def distinct_per_text(value: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop repeated hashes within each text; sorted by text, then hash."""
    if not len(value):
        return value, text
    bits = np.uint64(int(text.max()).bit_length())
    # One sort by (text, leading bits of the hash) instead of two.
    key = (value >> bits) | (text.astype(np.uint64) << (np.uint64(64) - bits) if bits else np.uint64(0))
    order = np.argsort(key)
    value, text = value[order], text[order]
    keep = np.ones(len(value), bool)
    keep[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[keep], text[keep]
