"""Small document tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, mark string, n_words long"
LABELS = "doc_id long, quality int, toxic int"


def prose(seed: int, words: int) -> str:
    """Made-up prose with common words in it."""
    draw = random.Random(seed)
    stems = ["ka", "lo", "mi", "ter", "van", "os", "in", "dre", "pul", "sha"]
    return " ".join(draw.choice(["the", "of", "and", "is"]) if draw.random() < 0.3 else "".join(draw.choices(stems, k=draw.randint(2, 4)))
                    for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    base = prose(1, 200)
    shared = prose(2, 40)
    return [
        base, base, base, base.replace("the", "a", 1), f"{prose(3, 30)} {shared} {prose(4, 30)}", f"{shared} {prose(5, 50)}",
        f"{prose(6, 9)}{shared}", None, "", " \t\n", "one", "one two", "one two", "ab " * 200, "x" * 350, "xy" * 120,
        "\n".join(["a line of menu | text"] * 30), "zwölf Boxkämpfer jagen — Viktor quer über den großen Sylter Deich " * 4,
        "日本語 テキスト ΣΑΣ İstanbul é́ \x85 <|endoftext|>", prose(7, 6000), prose(7, 6000) + " end",
    ] + [prose(100 + i, 20 + 7 * i) for i in range(30)] + [prose(100, 20)] * 12


@pytest.fixture(scope="session")
def documents(spark, texts):
    """Documents with columns that clash with those the operators use."""
    rows = [(i, text, "en", "web" if i % 3 else None, len(text or ""), "clash", -1) for i, text in enumerate(texts)]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5)


@pytest.fixture(scope="session")
def odd_rows(spark, documents):
    """The same with a null doc_id, one row twice and one doc_id with two texts."""
    more = [(None, prose(8, 60), None, None, None, None, None), (None, None, None, None, None, None, None),
            (2, prose(1, 200), "en", "web", 3, "clash", -1), (4, prose(9, 70), None, "web", 3, None, None)]
    return documents.union(spark.createDataFrame(more, DOCUMENTS))


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)
