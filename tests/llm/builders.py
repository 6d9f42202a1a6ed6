"""Invented texts for the tests of the training-data operators."""

import random


def prose(seed, n, vocabulary=4000):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def changed(text, every, word="other"):
    """The text with one word in ``every`` replaced."""
    return " ".join(word if k % every == every - 1 else w for k, w in enumerate(text.split(" ")))


DOCS = "doc_id long, text string, lang string, source string, n_chars long, copies string, component_id string"


def documents(spark, texts, source=lambda k: f"s{k % 3}"):
    """A documents table whose extra columns clash with names that the operators add."""
    rows = [(k, t, "en" if k % 4 else None, source(k) if k % 7 else None, len(t or ""), "x", "y") for k, t in texts]
    return spark.createDataFrame(rows, DOCS)
