"""Near-duplicate texts: links by Jaccard similarity of word shingles, by signature trees.

Two texts link when their sets of five-word shingles overlap by at least 75 % of
their union. The join is exact and never forms all pairs:

1. Texts with the same set are one class; only classes are compared.
2. A class can link only if at least 75 % of its shingles occur in another class.
   Shingle hashes travel packed, many in one row, to be counted.
3. What is left is cut into blocks. Texts that can link share one of their rarest
   shingles (prefix filtering), so a block is what hangs together by those.
4. Within a block, signature trees find the links. A node holds the combined token
   bitmaps and size range of the sets below it. Two nodes are compared by the largest
   overlap that any of their sets can have, and dropped, with all that is below,
   if it is too small. Nodes that are already in one group are dropped as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapforge.llm.components import connected_components, saved
from snapforge.llm.recurring import recurring_keys, runs
from snapforge.llm.words import distinct_per_text, map_texts, mix, split_words, window_hashes

#: Shingles that one task holds at a time, when counting and when comparing.
TASK_SHINGLES = 2_000_000
#: Bits of a node's token bitmap, by 64, and children of a tree node.
BITMAP_WORDS, CHILDREN = 64, 8


def shingle_sets(texts: list, size: int):
    """Distinct shingle hashes with their text's index, and each text's number and set id."""
    words = split_words(texts, lower=True)
    value, text, _ = window_hashes(words, words.hashes(), size, whole_if_shorter=True)
    value, text = distinct_per_text(value, text)
    n = np.bincount(text, minlength=len(texts))
    with np.errstate(over="ignore"):
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(value), dtype=np.uint64)])
        at = np.concatenate([[0], np.cumsum(n)])
        set_id = mix((total[at[1:]] - total[at[:-1]]) * np.uint64(31) + n.astype(np.uint64))
    return value, text, n, set_id.view(np.int64)


def text_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """Per text: doc_id, n_shingles and set_id, which equal sets share (null without words)."""

    def work(batch):
        _, _, n, set_id = shingle_sets(batch["text"].to_pylist(), size)
        return {"doc_id": batch["doc_id"], "n_shingles": pa.array(n), "set_id": pa.array(set_id, mask=n == 0)}

    return map_texts(docs.select("doc_id", "text"), work, "doc_id long, n_shingles long, set_id long")


def _prefixes(found: DataFrame, share: int) -> DataFrame:
    """The rarest recurring shingles of each set that can link: columns key and set_id.

    A set of n shingles needs ``least`` = ceil(share * n / 100) in common with any
    partner. Ordered by rarity, two such sets share one of their first
    n - least + 1; those that no other set has need not be looked at.
    """

    def work(batches):
        for batch in batches:
            keys, owners = [], []
            for set_id, n, key, count in zip(*(batch[c].to_pylist() for c in ("set_id", "n_shingles", "keys", "counts"))):
                key, count = np.frombuffer(key, np.uint64), np.frombuffer(count, np.int32)
                spare = len(key) - (-(-share * n // 100))
                if spare >= 0:
                    first = key[np.lexsort((key, count))[: spare + 1]]
                    keys.append(first)
                    owners.append(np.full(len(first), set_id))
            if keys:
                yield pa.RecordBatch.from_pydict({"key": np.concatenate(keys).view(np.int64), "set_id": np.concatenate(owners)})

    return found.mapInArrow(work, "key long, set_id long")


class Groups:
    """Which of k sets hang together by the links found so far."""

    def __init__(self, k: int):
        self.parent = list(range(k))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def link(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)

    def labels(self) -> np.ndarray:
        return np.array([self.find(x) for x in range(len(self.parent))])


def _tree(value: np.ndarray, size: np.ndarray) -> list[dict]:
    """Levels of a signature tree over sets, leaves first; ``slack``: tokens beyond one a bit."""
    bits = np.zeros((len(size), BITMAP_WORDS * 64), bool)
    bits[np.repeat(np.arange(len(size)), size), (value >> np.uint64(20)) % np.uint64(BITMAP_WORDS * 64)] = True
    packed = np.packbits(bits, axis=1).view(np.uint64)
    levels = [{"bits": packed, "low": size, "high": size, "slack": size - bits.sum(1)}]
    while len(levels[-1]["low"]) > 1:
        at, low = np.arange(0, len(levels[-1]["low"]), CHILDREN), levels[-1]
        levels.append({"bits": np.bitwise_or.reduceat(low["bits"], at), "low": np.minimum.reduceat(low["low"], at), "high": np.maximum.reduceat(low["high"], at), "slack": np.maximum.reduceat(low["slack"], at)})
    return levels


def linked_groups(value: np.ndarray, size: np.ndarray, share: int) -> np.ndarray:
    """Group of each set under links of at least ``share`` % Jaccard similarity.

    ``value`` holds the sets' distinct hashes one set after the other, ``size`` their numbers.
    """
    at = np.concatenate([[0], np.cumsum(size)])
    order = np.argsort(np.minimum.reduceat(value, at[:-1]), kind="stable")  # similar sets tend to meet
    sets = [value[at[k] : at[k + 1]] for k in order]
    size = size[order]
    tree, groups = _tree(np.concatenate(sets), size), Groups(len(size))
    top = len(tree) - 1
    todo = [(top, np.zeros(1, int), np.zeros(1, int))]
    while todo:  # depth first, so that groups form early and whole nodes can be skipped
        level, x, y = todo.pop()
        node, labels = tree[level], groups.labels()
        starts = np.arange(0, len(size), CHILDREN**level)
        low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
        # |A and B| >= share/100 * |A or B|  <=>  (100 + share) * |A and B| >= share * (|A| + |B|)
        overlap = np.bitwise_count(node["bits"][x] & node["bits"][y]).sum(1, dtype=np.int64) + np.maximum(node["slack"][x], node["slack"][y])
        overlap = np.minimum(overlap, np.minimum(node["high"][x], node["high"][y]))
        can = (100 + share) * overlap >= share * (node["low"][x] + node["low"][y])
        can &= (100 * node["high"][x] >= share * node["low"][y]) & (100 * node["high"][y] >= share * node["low"][x])
        can &= (low[x] != high[x]) | (low[y] != high[y]) | (low[x] != low[y])
        x, y, overlap = x[can], y[can], overlap[can]
        if level:
            child = np.arange(CHILDREN)
            cx = np.repeat(x[:, None] * CHILDREN + child, CHILDREN, axis=1).ravel()
            cy = np.tile(y[:, None] * CHILDREN + child, (1, CHILDREN)).ravel()
            count = len(tree[level - 1]["low"])
            keep = (cx < count) & (cy < count) & ((cx < cy) | ((cx == cy) & (level > 1)))
            cx, cy = cx[keep], cy[keep]
            todo += [(level - 1, cx[k : k + 4096], cy[k : k + 4096]) for k in range(0, len(cx), 4096)][::-1]
            continue
        for i, j in zip(x.tolist(), y.tolist()):
            if groups.find(i) != groups.find(j):
                common = np.intersect1d(sets[i], sets[j], assume_unique=True).size
                if (100 + share) * common >= share * int(size[i] + size[j]):
                    groups.link(i, j)
    out = np.empty(len(size), int)
    out[order] = order[groups.labels()]
    return out


def near_duplicates(docs: DataFrame, size: int = 5, share: int = 75) -> DataFrame:
    """Per text: doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Texts without words, null ones included, have 0 shingles and link with nothing.
    Rows whose doc_id repeats or is null are compared like any other; other columns
    are ignored. An empty table gives an empty result.
    """
    texts = saved(text_sets(docs, size), "text-sets")
    classes = texts.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    classes = saved(classes, "classes")
    total = classes.agg(F.sum("n_shingles")).first()[0] or 0

    def shingles_of(batch):
        value, text, _, set_id = shingle_sets(batch["text"].to_pylist(), size)
        return value, set_id[text]

    found = recurring_keys(docs.select("text"), shingles_of, 1 + total // TASK_SHINGLES).withColumnRenamed("owner", "set_id")
    found = found.join(classes.select("set_id", "n_shingles"), "set_id").filter(F.col("n") * 100 >= F.col("n_shingles") * share)
    prefixes = saved(_prefixes(found, share), "prefixes")
    hubs = prefixes.groupBy("key").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    blocks = connected_components(prefixes.join(hubs, "key").select("set_id", "hub").distinct(), "set_id", "hub")

    members = blocks.join(classes, blocks.node == classes.set_id).select("component", "set_id", "doc_id", "n_shingles")
    weight = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    members = members.join(weight, "component")
    links = saved(_block_links(docs, members, size, share), "links")
    groups = connected_components(links, "a", "b")

    texts = texts.join(groups, texts.set_id == groups.node, "left").withColumn("component", F.coalesce("component", "set_id"))
    first = texts.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return texts.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _block_links(docs: DataFrame, members: DataFrame, size: int, share: int) -> DataFrame:
    """Links that tie together each group of sets: columns a and b.

    Small blocks share tasks. A large one is dealt into parts, and each two parts
    meet in one task, so every pair of its sets is looked at and no task holds it whole.
    """
    spark = docs.sparkSession
    parts = F.ceil(F.col("weight") / (TASK_SHINGLES // 2))
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    small = int(max(total // (TASK_SHINGLES // 4), spark.sparkContext.defaultParallelism)) + 1
    members = members.withColumn("parts", parts).withColumn("part", F.pmod("set_id", "parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(F.least(p, "part").alias("p"), F.greatest(p, "part").alias("q")))
    members = members.withColumn("pair", F.explode(pairs))
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(small))).otherwise(F.xxhash64("component", "pair"))
    members = saved(members.select("doc_id", "set_id", "component", task.alias("task")), "members")
    rows = docs.select("doc_id", "text").join(members, "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(table["component"].to_numpy(), kind="stable")
        table = table.take(order)
        a, b = [], []
        block, set_id = table["component"].to_numpy(), table["set_id"].to_numpy()
        at = runs(block)
        for lo, hi in zip(at[:-1], at[1:]):
            value, _, n, found = shingle_sets(table["text"].slice(lo, hi - lo).to_pylist(), size)
            own = found == set_id[lo:hi]  # a repeated doc_id can bring another text along
            value, n, ids = value[np.repeat(own, n)], n[own], set_id[lo:hi][own]
            if len(ids) > 1:
                group = linked_groups(value, n, share)
                a.append(ids)
                b.append(ids[group])
        return pa.table({"a": np.concatenate([*a, np.zeros(0, np.int64)]), "b": np.concatenate([*b, np.zeros(0, np.int64)])})

    return rows.groupBy("task").applyInArrow(compare, "a long, b long").filter("a <> b")


def drop_near_duplicates(docs: DataFrame, size: int = 5, share: int = 75) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest doc_id, with all columns.

    Texts without words and rows with a null doc_id stay.
    """
    gone = near_duplicates(docs, size, share).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)
