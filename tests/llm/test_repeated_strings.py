"""Removal of repeated byte strings against a brute-force version."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from earshot.llm import repeated_strings


def by_brute_force(texts: list[str | None], length: int) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    data = [(text or "").encode() for text in texts]
    seen = Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))
    out = []
    for x in data:
        gone = [False] * (len(x) + 1)
        for i in range(len(x) - length + 1):
            if seen[x[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans, begin = [], None
        for i, flag in enumerate(gone):
            if flag and begin is None:
                begin = i
            elif not flag and begin is not None:
                spans.append((begin, i))
                begin = None
        out.append((len(x), spans, bytes(b for b, flag in zip(x, gone, strict=False) if not flag)))
    return out


def result(table) -> list[tuple[int, list[tuple[int, int]], bytes]]:
    rows = sorted(table.collect(), key=lambda row: row.doc_id)
    return [(row.n_bytes, [tuple(x) for x in row.removed], bytes(row.kept)) for row in rows]


@pytest.fixture()
def texts(prose) -> list[str | None]:
    """Made-up texts that quote each other, themselves, or nobody."""
    own = random.Random(5)
    quotes = [prose(i, 50)[: own.choice([199, 200, 201, 260])] for i in range(6)]
    made = [None, "", "x" * 199, "y" * 200, "z" * 201, "ab" * 900, "né" * 250, quotes[1], quotes[1]]
    for i in range(60):
        made.append(prose(100 + i, own.randint(1, 90)) + own.choice(quotes) + prose(200 + i, own.randint(1, 90)))
    made.append(prose(300, 40) + quotes[2] + quotes[2] + prose(301, 40) + quotes[3])
    changed = prose(302, 400)
    made += [changed, changed[:900] + "!" + changed[901:], changed[3:]]
    return made


@pytest.mark.parametrize("part_bytes", [3_000, 1 << 23])
def test_removed_strings_are_those_of_brute_force(spark, texts, part_bytes):
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = result(repeated_strings.remove_repeated_strings(table, part_bytes=part_bytes))
    assert found == by_brute_force(texts, 200)


def test_other_lengths_and_long_texts(spark, prose):
    long = prose(1, 40_000)
    texts = [long, prose(2, 20_000) + long[150_000:170_000], long[200_031:200_131]]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert result(repeated_strings.remove_repeated_strings(table, 100)) == by_brute_force(texts, 100)


def test_odd_rows(documents, odd_texts):
    left = repeated_strings.remove_repeated_strings(documents)
    assert left.columns == ["doc_id", "n_bytes", "removed", "kept"]
    expected = by_brute_force([*odd_texts[:10], odd_texts[9], *odd_texts[10:]], 200)
    assert result(left) == expected


def test_null_ids_and_no_rows(spark, prose, no_documents):
    table = spark.createDataFrame([(None, prose(1)), (None, prose(1)), (None, prose(2))], "doc_id long, text string")
    assert sorted(len(row.removed) for row in repeated_strings.remove_repeated_strings(table).collect()) == [0, 1, 1]
    assert repeated_strings.remove_repeated_strings(no_documents).collect() == []


def test_digests_of_documents(spark, texts, tmp_path):
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = repeated_strings.documents_without_repeated_strings(spark, str(tmp_path)).collect()
    expected = {
        i: (size, sum(b - a for a, b in spans), len(spans), hashlib.sha256(kept).hexdigest())
        for i, (size, spans, kept) in enumerate(by_brute_force(texts, 200))
    }
    assert {row.doc_id: tuple(row)[1:] for row in rows} == expected
