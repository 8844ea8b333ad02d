"""Mixing sources to target weights by entropy balancing, with DataFrame functions only.

Each source has a target number of words. Document rates between 0 and 2 copies are
sought that meet the targets and stay as close to the documents' prior odds as they
can, in the sense of entropy over words. The solution tilts the odds of a source's
documents by one common factor, exp(tilt). Newton steps on the convex dual find the
tilts; each step is an aggregation over the corpus. Rates are then rounded to whole
copies, and what rounding adds or leaves out is carried over to the next document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapforge.llm.components import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating; the mix's words by the corpus's; copies at most.
WEIGHTS, SHARE, MOST = (3, 1, 2), 1.5, 2
#: Documents whose rounding is balanced together, about.
GROUP = 256
STEPS, NEAR = 50, 1e-9


def source_targets(sizes: dict[str | None, int], weights=WEIGHTS, share: float = SHARE) -> dict[str | None, float]:
    """Words to take from each source, at most ``MOST`` times its own.

    What is above a source's limit is shared among the others by weight, until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, target, rest = share * sum(sizes.values()), {}, [s for s in names if sizes[s]]
    while rest:
        part = left / sum(weight[s] for s in rest)
        full = [s for s in rest if part * weight[s] >= MOST * sizes[s]]
        if not full:
            target |= {s: part * weight[s] for s in rest}
            break
        target |= {s: float(MOST * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        rest = [s for s in rest if s not in target]
    return {s: target.get(s, 0.0) for s in names}


def _rate(odds: Column, tilt: Column) -> Column:
    return F.lit(float(MOST)) / (1 + F.exp(-tilt) / odds)


def copies(docs: DataFrame, prior: Column | None = None) -> DataFrame:
    """Copies of each document in the mix.

    Per row: doc_id, text_id (hash of the text), size (words), source, source_size,
    target (words to take from the source), copies and taken (copies * size). ``prior``
    gives odds above 0 by which documents of a source are preferred; alike by default.
    Null texts have no words. Null is a source of its own, the last. A source without
    words has target 0. Reruns give the same rows. The table of sources, one row each,
    passes through the driver.
    """
    spark = docs.sparkSession
    odds = F.lit(1.0) if prior is None else prior.cast("double")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), odds.alias("odds"))
    rows = saved(rows, "sizes")
    summed = saved(rows.groupBy("source", "odds").agg(F.sum("size").alias("size"), F.count("*").alias("n")), "summed")
    totals = {r.source: (r.size_, r.n) for r in summed.groupBy("source").agg(F.sum("size").alias("size_"), F.sum("n").alias("n")).collect()}
    targets = source_targets({s: size for s, (size, _) in totals.items()})

    def table(tilts: dict) -> DataFrame:
        found = [(s, size, n, targets[s], float(tilts[s])) for s, (size, n) in totals.items()]
        return spark.createDataFrame(found, "name string, source_size long, n_docs long, target double, tilt double")

    tilts = {s: 40.0 if targets[s] >= MOST * size * (1 - NEAR) else 0.0 for s, (size, _) in totals.items()}
    open_ = {s for s, t in tilts.items() if t == 0}
    for _ in range(STEPS):
        if not open_:
            break
        rated = summed.join(table(tilts), F.col("source").eqNullSafe(F.col("name"))).withColumn("rate", _rate(F.col("odds"), F.col("tilt")))
        taken = F.sum(F.col("size") * F.col("rate"))
        slope = F.sum(F.col("size") * F.col("rate") * (1 - F.col("rate") / MOST))
        for r in rated.groupBy("source").agg(taken.alias("taken"), slope.alias("slope")).collect():
            if r.source in open_:
                miss = targets[r.source] - r.taken
                if abs(miss) <= NEAR * max(targets[r.source], 1):
                    open_.discard(r.source)
                else:
                    tilts[r.source] += math.copysign(min(abs(miss) / max(r.slope, 1e-300), 2.0), miss)

    rated = rows.join(table(tilts), F.col("source").eqNullSafe(F.col("name"))).withColumn("rate", _rate(F.col("odds"), F.col("tilt")))
    group = F.pmod(F.xxhash64("doc_id", "text_id"), F.ceil(F.col("n_docs") / GROUP))
    dealt = rated.groupBy("source", "source_size", "target", group.alias("part")).agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "text_id", "rate")), asc=False).alias("docs"))
    # Large documents first, so that the small ones settle what is left over.
    rounded = F.expr("""
        aggregate(docs, struct(0D as over, cast(array() as array<int>) as copies), (state, d) -> struct(
            state.over + d.size * (d.rate - if(state.over + d.size * (d.rate - floor(d.rate) - 0.5D) > 0, ceil(d.rate), floor(d.rate))) as over,
            array_append(state.copies, cast(if(state.over + d.size * (d.rate - floor(d.rate) - 0.5D) > 0, ceil(d.rate), floor(d.rate)) as int)) as copies
        )).copies""")
    each = dealt.withColumn("copies", rounded).select("source", "source_size", "target", F.explode(F.arrays_zip("docs", "copies")).alias("d"))
    return each.select("d.docs.doc_id", "d.docs.text_id", "d.docs.size", "source", "source_size", "target", "d.copies", (F.col("d.copies") * F.col("d.docs.size")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken, numbered by ``copy``.

    A column ``copy`` of the input, as a mix made earlier has, is replaced.

    Rows with the same doc_id and text get the same number of copies; a null doc_id is a value like others.
    """
    chosen = copies(docs).filter("copies > 0").groupBy(F.col("doc_id").alias("mix_doc"), F.col("text_id").alias("mix_text")).agg(F.max("copies").alias("mix_copies"))
    rows = docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("mix_doc")) & (F.xxhash64("text") == F.col("mix_text")))
    return rows.select(*[c for c in docs.columns if c != "copy"], F.explode(F.sequence(F.lit(1), "mix_copies")).alias("copy"))
