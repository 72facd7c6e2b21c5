"""Small document tables with the odd rows that every operator must take."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    """Made-up prose: n words drawn by a simple rule."""
    parts = ["the", "of", "ra", "tion", "Ment", "é", "ñor", "sch", "x1", "ing", "lo", "berg"]
    out = []
    for _ in range(n):
        seed = (seed * 1103515245 + 12345) % 2**31
        out.append(parts[seed // 7 % 12] + parts[seed // 1000 % 12])
    return " ".join(out)


def odd_texts() -> list:
    long_text = words(9, 3000)
    near = words(3, 400)
    return [
        None, "", None, " \n\t ", "a", "one two", "same text here", "same text here", "Same text here",
        "tie", "tie", long_text, long_text + " end", near, near.replace(" ", "\n", 1), near + "!", words(5, 40), "x" * 5000, "…▁▁   é́ \U0001f600",
    ]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(k, text, None if k % 5 == 0 else "en", f"src{k % 3}", None) for k, text in enumerate(odd_texts())]
    rows += [(None, "no id", "en", None, 1), (None, None, None, None, None), (6, "same text here", "en", "src0", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing_documents(odd_documents):
    """Extra columns named like those that operators work with."""
    from pyspark.sql import functions as F

    names = ["id", "digest", "row", "rank", "copies", "kept", "score", "print", "cell", "shard", "line", "site", "hash", "words", "found", "size", "text_hash", "component"]
    return odd_documents.select("*", *[F.lit(k).alias(name) for k, name in enumerate(names)])
