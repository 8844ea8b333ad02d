"""Groups of texts whose SimHash fingerprints differ in few bits.

Pairs of near fingerprints are found by the generalised pigeonhole principle. The
64 bits are cut into parts, correlated bits together. If the parts of a fingerprint
are given thresholds whose sum is ``distance`` less the number of parts, plus one,
then every fingerprint within ``distance`` is within the threshold of some part; a
threshold of -1 leaves a part out. Each fingerprint gets the thresholds that promise
it the fewest candidates, so parts whose value is common are avoided.

Fingerprints that lie among so many others that no choice helps are tied by shared
neighbours instead: two of them differ in at most 2k bits exactly if some value lies
within k bits of both. That takes a fixed number of rows for each, however large the group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from snapforge.llm.components import connected_components, saved
from snapforge.llm.words import map_texts

SEED = 42
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16
#: Bits of a histogram from which candidates are estimated; 2,048 counts each.
HISTOGRAM_BITS = 11


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """SimHash of a text: a bit is set if it is in over half the hashes of its word shingles.

    Every occurrence of a shingle counts. A text with fewer words than ``size`` has one
    shingle, all its words; one without words, or no text, has the fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.concatenate([[0], end[:-1] + 1])
    n = max(1, len(words) - size + 1)
    start, end = start[:n], end[-n:]
    ones = np.zeros(64, np.int64)
    for k in range(0, n, CHUNK):
        spans = zip(start[k : k + CHUNK].tolist(), end[k : k + CHUNK].tolist())
        hashes = np.array([xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def text_fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """Per text: doc_id and its fingerprint as a signed long."""

    def work(batch: pa.RecordBatch) -> dict:
        found = [fingerprint(t, size) for t in batch["text"].to_pylist()]
        return {"doc_id": batch["doc_id"], "fingerprint": np.array(found, np.uint64).view(np.int64)}

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), work, "doc_id long, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each value, lowest bit first."""
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _totals(frame: DataFrame, count, length: int) -> np.ndarray:
    """Sum over all fingerprints of the ``length`` numbers that ``count`` gives for a batch."""

    def run(batches):
        total = np.zeros(length)
        for batch in batches:
            total += count(batch["fingerprint"].to_numpy())
        yield pa.RecordBatch.from_pydict({"at": np.arange(length), "n": total})

    rows = frame.select("fingerprint").mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n")).collect()
    out = np.zeros(length)
    for at, n in rows:
        out[at] = n
    return out


def grouped_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into parts of about equal size, correlated ones together.

    ``together`` counts, for every two bits, the fingerprints that have both. A part
    starts with the free bit that correlates most with others and takes the free bit that
    correlates most with those it has.
    """
    n = max(together[0, 0], 1)  # row and column 0 belong to a bit that is always set
    share = together[0, 1:] / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    like = np.abs((together[1:, 1:] / n - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(like, 0)
    free, out = list(range(64)), []
    for k in range(parts):
        part = [max(free, key=lambda b: like[b, free].sum())]
        free.remove(part[0])
        for _ in range(64 * (k + 1) // parts - 64 * k // parts - 1):
            part.append(max(free, key=lambda b: like[b, part].sum()))
            free.remove(part[-1])
        out.append(part)
    return out


def _masks(bits: list[int], radius: int) -> np.ndarray:
    """Every change of exactly ``radius`` of the bits, to be applied by exclusive or."""
    return np.array([sum(1 << b for b in c) for c in combinations(bits, radius)], np.uint64).view(np.int64)


class Thresholds:
    """Chooses thresholds of the parts for each fingerprint, from estimated candidates.

    A part is cut into histograms of at most ``HISTOGRAM_BITS`` bits; the number of
    fingerprints near a value is estimated as if these were independent.
    """

    def __init__(self, fingerprints: DataFrame, parts: list[list[int]], distance: int):
        self.parts, self.distance = parts, distance
        self.cells = [[p[k::(len(p) - 1) // HISTOGRAM_BITS + 1] for k in range((len(p) - 1) // HISTOGRAM_BITS + 1)] for p in parts]
        cells, width = [c for part in self.cells for c in part], 1 << HISTOGRAM_BITS
        count = lambda v: np.concatenate([np.bincount(self._value(v, c), minlength=width) for c in cells])
        found = _totals(fingerprints, count, width * len(cells)).reshape(-1, width)
        self.total = max(found[0].sum(), 1)
        near = []
        for histogram, cell in zip(found / self.total, cells):
            at = np.arange(width)
            near.append([sum(histogram[at ^ sum(1 << b for b in c)] for c in combinations(range(len(cell)), r)) + np.zeros(width) for r in range(distance + 1)])
        self.near = np.array(near)  # share of fingerprints, by histogram, distance and value

    @staticmethod
    def _value(values: np.ndarray, cell: list[int]) -> np.ndarray:
        return sum((values >> b & 1) << k for k, b in enumerate(cell))

    def choose(self, values: np.ndarray) -> np.ndarray:
        """A threshold for each value and part, -1 to leave the part out."""
        steps = self.distance + 1
        least = np.full((len(values), steps + 1), np.inf)
        least[:, 0] = 0
        chosen, cell_at = [], 0
        for part, cells in zip(self.parts, self.cells):
            share = np.zeros((len(values), steps))
            share[:, 0] = 1
            for cell in cells:
                near = self.near[cell_at][:, self._value(values, cell)]
                share = np.stack([sum(share[:, a] * near[r - a] for a in range(r + 1)) for r in range(steps)], 1)
                cell_at += 1
            probes = np.cumsum([len(_masks(part, r)) for r in range(steps)])
            cost = np.concatenate([np.zeros((len(values), 1)), probes + self.total * np.cumsum(share, 1)], 1)
            # Spend ``spent`` steps on the parts so far: the last of them takes ``own``.
            options = np.stack([np.stack([least[:, spent - own] + cost[:, own] if own <= spent else np.full(len(values), np.inf) for own in range(steps + 1)], 1) for spent in range(steps + 1)], 1)
            chosen.append(options.argmin(2))
            least = options.min(2)
        left, out = np.full(len(values), steps), np.zeros((len(values), len(self.parts)), int)
        for k in range(len(self.parts) - 1, -1, -1):
            own = chosen[k][np.arange(len(values)), left]
            out[:, k], left = own - 1, left - own
        return out


def near_links(classes: DataFrame, distance: int = 2, parts: int | None = None) -> DataFrame:
    """Ties (columns a and b) that join all ids whose fingerprints differ in ``distance`` bits or fewer.

    ``classes`` has each fingerprint once, with its ``id``. ``distance`` must be even. By default
    parts are about as wide as the logarithm of the number of fingerprints, so that a part's value
    is shared by few unrelated ones. Ids tied by a third one may lack a tie of their own.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    # A leading bit that is always set gives the number of fingerprints and of each bit.
    with_one = lambda v: np.concatenate([np.ones((len(v), 1), np.float32), _bits(v).astype(np.float32)], 1)
    together = _totals(classes, lambda v: (with_one(v).T @ with_one(v)).ravel(), 65 * 65).reshape(65, 65)
    parts = parts or int(np.clip(64 // max(np.log2(together[0, 0] + 1), 1), 2, 4))
    groups = grouped_bits(together, parts)
    thresholds = Thresholds(classes, groups, distance)
    whole = [int(_masks(g, len(g))[0]) for g in groups]

    def probe(batches):
        for batch in batches:
            value, ids = batch["fingerprint"].to_numpy(), batch["id"].to_numpy()
            chosen = thresholds.choose(value)
            for k, group in enumerate(groups):
                for r in range(distance + 1):
                    has, change = np.flatnonzero(chosen[:, k] >= r), _masks(group, r)
                    if len(has):
                        yield pa.RecordBatch.from_pydict({
                            "part": np.full(len(has) * len(change), k, np.int32),
                            "value": ((value[has] & whole[k])[:, None] ^ change).ravel(),
                            "id": np.repeat(ids[has], len(change)), "fingerprint": np.repeat(value[has], len(change))})

    cut = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(w)) for w in whole])).alias("part", "value")
    index = classes.select(cut, F.col("id").alias("other"), F.col("fingerprint").alias("found"))
    probes = saved(classes.select("fingerprint", "id").mapInArrow(probe, "part int, value long, id long, fingerprint long"), "probes")
    changes = [int(m) for r in range(distance // 2 + 1) for m in _masks(list(range(64)), r)]
    load = probes.join(index.groupBy("part", "value").agg(F.count("*").alias("n")), ["part", "value"]).groupBy("id").agg(F.sum("n").alias("n"))
    crowded = saved(load.filter(F.col("n") > len(changes)).select("id"), "crowded")

    met = probes.join(crowded, "id", "left_anti").join(index, ["part", "value"])
    met = met.filter((F.col("id") != F.col("other")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("found"))) <= distance))
    around = F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(c)) for c in changes])).alias("value")
    shared = classes.join(crowded, "id").select("id", around).groupBy("value").agg(F.collect_list("id").alias("ids"))
    shared = shared.filter(F.size("ids") > 1).select(F.array_min("ids").alias("a"), F.explode("ids").alias("b")).filter("a <> b")
    return met.select(F.col("id").alias("a"), F.col("other").alias("b")).union(shared).distinct()


def similar_fingerprints(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """Per text: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    component_id is the smallest doc_id reachable by links between fingerprints that differ in
    ``distance`` bits or fewer. Null and empty texts share the fingerprint zero and link like any
    other. A row without doc_id gets the component of equal fingerprints that have one, if any.
    Repeated rows give repeated results; other columns are ignored; an empty table gives none.
    """
    texts = saved(text_fingerprints(docs, size), "fingerprints")
    classes = texts.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    classes = saved(classes, "classes")
    # A repeated doc_id can stand for several fingerprints: it then ties them.
    groups = connected_components(near_links(classes, distance), "a", "b")
    labels = classes.join(groups, classes.id == groups.node, "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return texts.join(labels, "fingerprint", "left").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
