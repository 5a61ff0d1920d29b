"""Small made-up documents, with the odd rows that every operator must take."""

import random

import pytest

SCHEMA = "doc_id long, text string, source string, id long, size string, hash string, share double"


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """Documents with nulls, empty and very long texts, exact copies, a repeated row and shared passages."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(1, 80)) for _ in range(60)]
    shared = sentence(rng, 30)
    texts[10:20] = [f"{sentence(rng, 9)} {shared}\n{sentence(rng, 9)}" for _ in range(10)]
    texts[20:26] = [texts[0]] * 6
    texts[30:36] = [None, "", "   \n", "one", "Ünï cödé  two", sentence(rng, 60_000)]
    out = [(i, t, rng.choice(["a", "a", "a", "b", None]), 7, "x", None, 0.5) for i, t in enumerate(texts)]
    return [*out, out[5], (None, texts[0], None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
