"""Small corpora for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, set_id string"


def sentence(rng, words=12, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(words))


def corpus(spark, more=()):
    """Documents with copies, near copies, shared passages, odd rows and columns whose names clash."""
    rng = random.Random(4)
    texts = ["\n".join(sentence(rng) for _ in range(rng.randint(5, 9))) for _ in range(24)]
    passage = sentence(rng, 20)
    texts += [texts[0], texts[0].upper(), texts[1] + " one more ending", texts[2].replace("\n", " ")]
    texts += [f"{sentence(rng, 30)} {passage} {sentence(rng, 30)}" for _ in range(3)]
    texts += [None, "", " \n\t ", "two words", "a b c d e", "a b c d e", " ", "é " * 60, sentence(rng, 9000), "x" * 70_000]
    texts += list(more)
    rows = [(k, t, ("en", "fr", None)[k % 3], ("b", "a", None, "b")[k % 4], len(t or ""), 1, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
