"""Small tables built for these tests; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def prose():
    """Makes sentences of invented words, a few to a line."""
    syllables = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "te", "vi", "zu", "é", "ß"]

    def make(seed: int, words: int = 120) -> str:
        own = random.Random(seed)
        text = ["".join(own.choices(syllables, k=own.randint(1, 4))) for _ in range(words)]
        for i in range(7, words, 8):
            text[i] += own.choice([".", ".", ".\n", ", it's"])
        return " ".join(text).replace("\n ", "\n") + "."

    return make


@pytest.fixture(scope="session")
def odd_texts(prose) -> list[str | None]:
    """Null, empty, blank, short, very long and repeated texts, among plain ones."""
    return [
        None,
        "",
        " \t\n \r\n",
        "One",
        "one two three",
        "\x00 \x0b\x1f",
        "And " * 3000,
        "x" * 5000,
        prose(1, 20000),
        prose(2),
        prose(2),
        prose(3) + "\nAll rights reserved.",
        "日本語の文 " * 30,
        "\n".join(["a | b | c | d | e | f"] * 12),
    ]


@pytest.fixture()
def documents(spark, odd_texts):
    """The odd texts, with a repeated row and columns whose names operators use inside."""
    rows = [(i, text, "en", "s", len(text or "")) for i, text in enumerate(odd_texts)]
    table = spark.createDataFrame([*rows, rows[9]], DOCUMENTS)
    return table.selectExpr("*", "'x' as id", "'x' as words", "'x' as chunks", "'x' as value")


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
