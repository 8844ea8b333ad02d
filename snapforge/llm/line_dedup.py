"""Lines that repeat across a corpus, exactly or nearly, with DataFrame functions only.

A line counts by its words in small letters, without punctuation. Lines with the same
words are one. The others get keys: their rarest words, each with the words beside it,
and in lines of few words also pairs of runs of characters. Lines that share a key are
compared if it stands at about the same place. Lines with a widespread passage share its
keys however unlike they are, so they are compared by their rarest words outside of it.
Pairs whose edit distance is small enough are links, and of each connected group of lines
only the first occurrence, by doc_id and place, stays.

Only keys and hashes of lines are moved to find candidates. The keys are worked out from
the texts when they are needed, because storing them takes more room than the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapforge.llm.components import connected_components, saved
from snapforge.operators.joins import broadcast_if_small

#: Edits allowed in a hundred characters, and the length from which that is one edit at least.
EDITS, MIN_CHARS = 10, 10
#: Rare words of a line that make keys. Lines with fewer words than the last number also get keys from so many runs.
RARE_WORDS, RUNS, FEW_WORDS = 8, 6, 10
#: Most unlike lines, or groups of near ones, with one key before it counts as widespread.
CROWD = 16
#: Most lines whose places are sent to the texts; of more, the texts move.
SENT_PLACES = 500_000
#: Letters beyond which a longer word is not preferred further.
LONGEST = 16
#: What is compared of two lines with the same key.
_COMPARED = ["line", "chars", "p", "q", "bits"]
_BREAKS = "".join(chr(c) for c in range(127) if not chr(c).isalnum() and chr(c) != "\0")


def _words(line: Column) -> Column:
    """Words of a line in small letters, cut at ASCII white space and punctuation."""
    return F.array_remove(F.split(F.translate(F.lower(line), _BREAKS, " " * len(_BREAKS)), " "), "")


def _rank(word: Column) -> Column:
    """A hash that each letter halves, so long words, which are rarer, come first."""
    return F.call_function("shiftrightunsigned", F.xxhash64(word), F.least(F.length(word), F.lit(LONGEST)))


def _word_keys(number: int = RARE_WORDS) -> Column:
    """Keys of the rarest words: each with the word before and after it, and where the three stand."""
    ranked = F.transform("words", lambda x, k: F.struct(_rank(x).alias("h"), k.alias("k")))
    three = lambda f: F.slice("padded", f["k"] + 1, 3)
    place = lambda f: F.call_function("instr", F.col("spelled"), F.trim(F.array_join(three(f), " ")))
    return F.transform(F.slice(F.sort_array(ranked), 1, number), lambda f: F.struct(F.xxhash64(three(f)).alias("key"), place(f).alias("p"), F.lit(0).alias("q")))


def _run_keys() -> Column:
    """Keys of lines with few words, as in scripts without spaces: pairs of runs of three characters, and their places."""
    least = F.slice(F.sort_array(F.transform("runs", lambda x: F.struct(_rank(x).alias("h"), x.alias("x")))), 1, RUNS)
    least = F.transform(least, lambda f: F.struct(f["h"].alias("h"), F.call_function("instr", F.col("dense"), f["x"]).alias("at")))
    pair = lambda x, y: F.struct(F.xxhash64(x["h"], y["h"]).alias("key"), x["at"].alias("p"), y["at"].alias("q"))
    return F.flatten(F.transform(least, lambda x, k: F.transform(F.slice(least, k + 2, RUNS), lambda y: pair(x, y))))


def _run_bits() -> Column:
    """192 bits as three numbers; each run of characters sets one bit."""
    at = F.transform("runs", lambda x: F.pmod(F.hash(x), F.lit(192)))
    bit = lambda k, x: F.when(F.floor(x / 64) == k, F.call_function("shiftleft", F.lit(1).cast("long"), x % 64)).otherwise(F.lit(0).cast("long"))
    return F.when(F.col("runs").isNotNull(), F.array(*[F.aggregate(at, F.lit(0).cast("long"), lambda bits, x: bits.bitwiseOR(bit(k, x))) for k in range(3)]))


def _most_edits(a: str, b: str) -> Column:
    """Edits allowed between lines of the lengths ``a`` and ``b``."""
    return F.floor(F.greatest(a, b) * EDITS / 100).cast("int")


def _spelled_out(lines: DataFrame) -> DataFrame:
    """Lines with their ``words`` as one text, ``spelled``, and between two empty words, ``padded``."""
    ends = F.array(F.lit(""))
    return lines.withColumn("spelled", F.array_join("words", " ")).withColumn("padded", F.concat(ends, "words", ends))


def _keyed(texts: DataFrame) -> DataFrame:
    """Lines by each key that several of them have, with the key's least line as ``head``.

    ``p`` and ``q`` are the places of the key's parts; ``bits`` tells which runs of characters
    a line of few words has, and is null in others. Each key moves once.
    """
    few = F.size("words") < FEW_WORDS
    lines = _spelled_out(_lines(texts)).withColumn("dense", F.when(few, F.array_join("words", "")))
    lines = lines.withColumn("runs", F.array_distinct(F.split(F.regexp_replace("dense", "(.)(?=(.)(.))", "$1$2$3 "), " ")))
    keys = F.when(F.col("runs").isNull(), _word_keys()).otherwise(F.concat(_word_keys(), _run_keys()))
    # Short lines get no keys here: a filter would cut every line into words twice.
    keys = F.when(F.length("spelled") >= MIN_CHARS, keys)
    keyed = lines.select("line", F.length("spelled").alias("chars"), _run_bits().alias("bits"), F.inline(keys))
    same = Window.partitionBy("key")
    keyed = keyed.withColumn("head", F.min(F.struct(*_COMPARED)).over(same)).withColumn("last", F.max("line").over(same))
    return saved(keyed.filter("head.line < last").drop("last").distinct(), "line-keys")


def _close() -> Column:
    """Whether two lines, the second's columns named other_, can be within the edits allowed:
    no edit moves a place, or changes the length, by more than one, or takes or adds more than three runs."""
    most = _most_edits("chars", "other_chars")
    changed = sum(F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("other_bits")[k])) for k in range(3))
    near = [F.abs(F.col(c) - F.col(f"other_{c}")) <= most for c in ("chars", "p", "q")]
    return near[0] & near[1] & near[2] & F.coalesce(changed <= 6 * most, F.lit(True))


def _spelled(wanted: DataFrame, lines: DataFrame, texts: DataFrame) -> DataFrame:
    """The words of the lines ``wanted``, joined by spaces: line, spelled."""
    places = saved(lines.join(wanted, "line").select("line", "doc_id", "text_id", "at"), "places")
    # A few lines go to the texts; only if there are many do the texts move.
    spelled = texts.join(broadcast_if_small(places, SENT_PLACES), ["doc_id", "text_id"]).select("line", F.array_join(_words(F.element_at(F.split("text", "\n"), F.col("at") + 1)), " ").alias("spelled"))
    return saved(spelled.groupBy("line").agg(F.first("spelled").alias("spelled")), "spelled")


def _links(pairs: DataFrame, lines: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs a, b of lines that are within the edits allowed."""
    pairs = saved(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "line-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    spelled = _spelled(wanted, lines, texts)
    both = pairs.join(spelled.select(F.col("line").alias("a"), F.col("spelled").alias("x")), "a").join(spelled.select(F.col("line").alias("b"), F.col("spelled").alias("y")), "b")
    most = F.floor(F.greatest(F.length("x"), F.length("y")) * EDITS / 100).cast("int")
    # Given the edits allowed, Spark compares only places near each other; the distance is -1 beyond them.
    # Most near copies have few edits, which a look at fewer places shows.
    within = lambda edits: F.call_function("levenshtein", F.col("x"), F.col("y"), edits) >= 0
    return saved(both.filter(within(F.floor(most / 8).cast("int")) | within(most)).select("a", "b"), "line-links")


def _outside_passages(apart: DataFrame, lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Keys of lines that are apart, with those of widespread passages replaced by the next rarest words'.

    Only lines that have too few words beside such passages keep their keys, so that every
    line meets others by as many keys as before.
    """
    crowds = lambda keyed: keyed.groupBy("key").agg(F.count_distinct("component").alias("n")).filter(F.col("n") > CROWD).select("key", F.lit(True).alias("crowd"))
    # Lines of few words are told apart by their runs of characters.
    worded = apart.filter("bits is null")
    again = saved(worded.join(crowds(worded), "key").select("line", "component").distinct(), "crowded-lines")
    words = _spelled_out(_spelled(again.select("line"), lines, texts).select("line", F.split("spelled", " ").alias("words")))
    keyed = words.select("line", F.length("spelled").alias("chars"), F.inline(_word_keys(3 * RARE_WORDS)))
    keyed = saved(keyed.join(again, "line").withColumn("bits", F.lit(None).cast("array<long>")), "more-keys")
    keyed = keyed.join(crowds(keyed), "key", "left")
    free = F.count_if(F.col("crowd").isNull()).over(Window.partitionBy("line"))
    keyed = keyed.withColumn("free", free).filter((F.col("free") < RARE_WORDS) | F.col("crowd").isNull())
    return apart.join(again, "line", "left_anti").select("key", "component", *_COMPARED).union(keyed.select("key", "component", *_COMPARED))


def _near(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Links a, b between the distinct lines of the texts; ``lines`` has their first places (line, doc_id, text_id, at).

    Lines are compared with the head of each of their keys first. That joins most copies of
    a widespread line; then all lines with a common key that are still apart are compared.
    """
    keyed = _keyed(texts)
    to_head = keyed.select("*", *[F.col(f"head.{c}").alias(f"other_{c}") for c in _COMPARED])
    links = _links(to_head.filter((F.col("line") != F.col("other_line")) & _close()).select(F.col("line").alias("a"), F.col("other_line").alias("b")), lines, texts)
    groups = connected_components(links).select(F.col("node").alias("line"), "component")
    apart = keyed.filter("line <> head.line").drop("head").join(groups, "line", "left").withColumn("component", F.coalesce("component", "line"))
    apart = saved(apart, "lines-apart")
    mixed = apart.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most").select("key")
    apart = saved(_outside_passages(apart.join(mixed, "key"), lines, texts), "lines-apart")
    other = apart.select("key", *[F.col(c).alias(f"other_{c}") for c in (*_COMPARED, "component")])
    rest = apart.join(other, "key").filter((F.col("component") < F.col("other_component")) & _close())
    return links.union(_links(rest.select(F.col("line").alias("a"), F.col("other_line").alias("b")), lines, texts))


def _lines(texts: DataFrame) -> DataFrame:
    """Lines of texts: doc_id, text_id, ``at``, the number from 0, ``line``, the hash of the words, and ``words``."""
    lines = texts.select("doc_id", "text_id", F.posexplode(F.split("text", "\n")).alias("at", "line")).withColumn("words", _words(F.col("line")))
    return lines.select("doc_id", "text_id", "at", F.xxhash64("words").alias("line"), "words")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Places of lines that go: doc_id, text_id (hash of the text), and the array ``gone`` of line numbers from 0."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").filter("doc_id is not null and text is not null")
    # Lines without words go after the write: a filter before it would cut every line into words twice.
    hashed = saved(_lines(texts).select("doc_id", "text_id", "at", "line", (F.size("words") > 0).alias("worded")), "lines").filter("worded").drop("worded")
    first = F.min(F.struct("doc_id", "text_id", "at")).alias("first")
    distinct = saved(hashed.groupBy("line").agg(first, F.count("*").alias("n")).select("line", "first.*", "n"), "distinct-lines")
    groups = connected_components(_near(distinct, texts))
    lead = distinct.join(groups, distinct.line == groups.node).groupBy("component").agg(first)
    lead = groups.join(lead, "component").select(F.col("node").alias("line"), F.col("first").alias("lead"))
    keep = distinct.select("line", "n", F.struct("doc_id", "text_id", "at").alias("own")).join(lead, "line", "left")
    # A line that occurs once and has no near copy stays.
    keep = keep.filter("n > 1 or lead is not null").select("line", F.coalesce("lead", "own").alias("keep"))
    gone = hashed.join(keep, "line").filter(F.struct("doc_id", "text_id", "at") != F.col("keep"))
    return gone.groupBy("doc_id", "text_id").agg(F.collect_set("at").alias("gone"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines that an earlier document, or place, has; all columns stay.

    Documents that lose lines and have no word left go. Null texts, lines
    without words and documents with a null doc_id stay as they are. Rows with
    the same doc_id and text count as one and keep the same lines. A column ``n_chars``
    is set to the new length.
    """
    gone = repeated_lines(docs).select(F.col("doc_id").alias("line_doc"), F.col("text_id").alias("line_text"), F.col("gone").alias("line_gone"))
    rows = docs.join(gone, (F.col("doc_id") == F.col("line_doc")) & (F.xxhash64("text") == F.col("line_text")), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains("line_gone", at)), "\n")
    rows = rows.withColumn("text", F.when(F.col("line_gone").isNull(), F.col("text")).otherwise(left))
    rows = rows.filter(F.col("line_gone").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("line_gone").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return rows.select(docs.columns)
