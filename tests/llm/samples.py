"""Small made-up documents for the tests: prose, copies, edits and odd rows."""

import random

from pyspark.sql import types as T

SYLLABLES = ["ta", "ri", "no", "ves", "kel", "mu", "sho", "é", "ß", "lan", "dor", "pi"]

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(rng, n):
    text = ""
    for i, word in enumerate(words(rng, n)):
        text += ("\n" if i and i % 17 == 0 else " " if i else "") + word
    return text


def edit(rng, text, changes):
    own = text.split(" ")
    for _ in range(changes):
        own[rng.randrange(len(own))] = "".join(rng.choices(SYLLABLES, k=3))
    return " ".join(own)


def corpus(seed=3, n=40):
    """Texts with copies, near copies, shared passages and odd cases; None among them."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([3, 12, 60, 120, 300])) for _ in range(n)]
    texts += [texts[4]] * 3 + [edit(rng, texts[i % 12], k) for i, k in enumerate([1, 2, 3, 5, 8] * 4)]
    passage = prose(rng, 70)
    texts += [prose(rng, 40) + " " + passage + " " + prose(rng, 20) for _ in range(6)]
    texts += [None, "", " \t\n ", "one", "two words", "  led by spaces", "ends in spaces  ", "a\u2581b \u2581 c"]
    texts += ["la " * 400, "x" * 900, "tabs\tand\x0bothers\x1fhere\u00a0", "#### $$ 12 | <b>", prose(rng, 9000)]
    return texts


def rows(texts, sources=("b", "a", None, "é", "c")):
    return [
        (i, t, "en", sources[i % len(sources)], len(t) if t is not None else None)
        for i, t in enumerate(texts)
    ]


def table(spark, texts, **extra):
    """The texts as a table of documents, with extra constant columns."""
    from pyspark.sql import functions as F

    frame = spark.createDataFrame(rows(texts), DOCUMENTS).repartition(5)
    return frame.withColumns({n: F.lit(v) for n, v in extra.items()})


#: Columns whose names the operators also use for their results or inside.
CLASHING = {
    "id": "x", "key": "x", "kept": "x", "size": "x", "score": "x", "removed": "x", "n_words": "x",
    "_key": "x", "_size": "x", "_group": "x", "version": "x", "target": "x", "predicted": "x", "length": "x",
}
