import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents with nulls, blanks, a very long text, copies and repeated rows."""
    rng = random.Random(4)
    words = ["sun", "moon", "river", "stone", "Field", "under", "over", "quiet", "loud", "green"]

    def text(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base = text(120)
    rows = [
        (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \t\n ", "en", "a", 4), (4, base, "en", "a", 1),
        (5, base.replace(" ", "\n ", 7), "en", "b", 1), (6, base + " end", "en", "b", 1), (7, text(60_000), "en", None, 1),
        (8, "one two", "en", "b", 7), (8, "one two", "en", "b", 7), (9, "one  two", None, "c", 8), (10, "9 % !", "en", "c", 5),
        (11, "line x\nline x\n\nline x\r\n", "en", "c", 1), (12, "x" * 150_000, "en", "c", 1), (None, base, "en", "a", 1),
        (13, "a b c a b c a b c", "en", "c", 1), (14, " word word", "en", "c", 1),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
