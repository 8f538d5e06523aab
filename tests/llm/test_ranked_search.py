"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from earshot.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]+", lambda x: x[0].lower(), word) for word in WORD.findall(text or "")]


def by_scoring_all(texts: list[str | None], queries: list[str | None], best: int = 10) -> list[tuple[int, int, int, int]]:
    counted = [Counter(words(text)) for text in texts]
    documents, length = sum(map(bool, counted)), sum(sum(x.values()) for x in counted)
    having = Counter(word for x in counted for word in x)
    out = []
    for item, query in enumerate(queries):
        scores = []
        for i, found in enumerate(counted):
            factor = 25 + 75 * sum(found.values()) * documents // max(length, 1)
            score = 0
            for word in words(query):
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * having[word] + 1)))
                score += weight * (1_000_000_000 * found[word] // (1000 * found[word] + 8 * factor))
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return out


def ranked(spark, texts, queries) -> list[tuple[int, int, int, int]]:
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([*enumerate(queries)], "item_id long, text string")
    return sorted(map(tuple, ranked_search.rank_documents(documents, items).collect()))


@pytest.fixture()
def texts(prose) -> list[str]:
    """Made-up texts of very different length, some of them equal."""
    own = random.Random(3)
    made = [prose(i, own.choice([1, 5, 40, 300, 2500])) for i in range(200)]
    few = [" ".join(own.choices(["ka", "ba", "lo", "mi", "nu", "ra", "so"], k=20_000)) for _ in range(3)]
    return made + made[:12] * 3 + ["ka " * 700 + "BA", "Ka, ka; ba!"] + few


def test_ranks_are_those_of_scoring_all_documents(spark, texts, prose):
    queries = [prose(500 + i, 3 + 4 * i) for i in range(9)] + [texts[7], "ka ka ba", "", None, "nowhere1", "KA " * 3000]
    assert ranked(spark, texts, queries) == by_scoring_all(texts, queries)


def test_small_blocks_give_the_same_ranks(spark, texts, prose, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 300)
    monkeypatch.setattr(ranked_search, "SCORED_FIRST", 1)
    monkeypatch.setattr(ranked_search, "MOST_BROADCAST", 1)
    queries = [prose(600 + i, 20) for i in range(6)]
    assert ranked(spark, texts, queries) == by_scoring_all(texts, queries)


def test_odd_rows(spark, documents, odd_texts):
    queries = ["one two", "日本語の文", "And x", odd_texts[9]]
    items = spark.createDataFrame([*enumerate(queries)], "item_id long, text string").selectExpr("*", "1 as id", "2 as query", "3 as rank")
    rows = ranked_search.rank_documents(documents, items).collect()
    expected = by_scoring_all([*odd_texts, odd_texts[9]], queries)
    repeated = len(odd_texts)  # the last row repeats row 9
    assert [(r.item_id, r.rank, r.score) for r in sorted(rows)] == [(a, b, d) for a, b, _, d in expected]
    assert {(r.item_id, r.doc_id) for r in rows} == {(a, 9 if c == repeated else c) for a, _, c, _ in expected}


def test_empty_tables(spark, no_documents, documents):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_search.rank_documents(no_documents, items).collect() == []
    found = ranked_search.rank_documents(documents, items.limit(0))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.collect() == []


def test_bounds_are_never_below_the_score():
    times, factors = np.arange(1, 2000), np.full(1999, 77)
    level = np.searchsorted(ranked_search.LEVELS, times, "right") - 1
    highest = ranked_search.saturated(np.minimum(ranked_search.LEVELS[level + 1] - 1, 3000), factors)
    assert (highest >= ranked_search.saturated(times, factors)).all()
