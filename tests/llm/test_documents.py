"""Operators on documents against plain-Python versions of what they compute."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from earshot.llm import contamination, line_chunks, near_duplicates, ngram_model, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORD.findall(lowered(text))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_all_pairs(texts: dict[int, str | None], width: int) -> dict[int, int]:
    sets = {i: shingles(text, width) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {i: new if x == old else x for i, x in group.items()}
    return group


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicate_groups_are_those_of_all_pairs(spark, prose, width):
    texts = {}
    for family in range(12):
        words = prose(family, 60 + 40 * family).split(" ")
        for copy in range(6):  # each copy differs from the last one in one more place
            texts[len(texts)] = " ".join(words)
            words[5 + 7 * copy] = f"changed{copy}"
    quoted = prose(99, 80)
    texts |= {len(texts) + i: f"{quoted} {prose(200 + i, 30 + i)}" for i in range(40)}
    table = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(table, width=width).collect()
    assert {row.doc_id: row.component_id for row in found} == groups_by_all_pairs(texts, width)
    assert {row.doc_id: row.n_shingles for row in found} == {i: len(shingles(x, width)) for i, x in texts.items()}


def test_near_duplicates_of_odd_rows(documents, odd_texts):
    rows = near_duplicates.near_duplicate_groups(documents).collect()
    assert len(rows) == documents.count()
    expected = groups_by_all_pairs(dict(enumerate(odd_texts)), 5)
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert expected[10] == 9 and all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_null_ids_are_kept_alone(spark, prose):
    table = spark.createDataFrame([(None, prose(1)), (None, prose(1)), (5, prose(1))], "doc_id long, text string")
    assert all(row.kept for row in near_duplicates.near_duplicate_groups(table).collect())


def test_quality_statistics(documents, odd_texts):
    for row in quality_rules.clean_documents(documents).collect():
        text = odd_texts[row.doc_id] or ""
        words, windows = WORD.findall(text), defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        repeated = {i + k for found in windows.values() if len(found) > 1 for i in found for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n_words == len(words) and row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(text.count(x) for x in "#*$%&|<>")
        assert row.n_dup_lines == len(lines) - len(set(lines)) and row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_lines_that_are_no_prose_are_removed(spark, prose):
    good = prose(4).replace("\n", " ")
    bad = ["Home", "Enat### onwh*** thst$$$ re&&&", "THE!! REST!! OF!! IT!!", "© 2020 Copyright 2020 Example"]
    table = spark.createDataFrame([(1, "\n".join([*bad, good])), (2, "\n".join(bad * 6)), (3, good)], "doc_id long, text string")
    rows = {row.doc_id: row for row in quality_rules.clean_documents(table).collect()}
    assert rows[1].clean_text == rows[3].clean_text == good
    assert [rows[i].kept for i in (1, 2, 3)] == [True, False, True]


def test_notices_count_as_lost_text(spark, prose):
    line = prose(6, 16).replace("\n", " ")
    notices = ["This site uses cookies.", "© 2020 Copyright 2020 Example", "See our terms of use for details."]
    licence = "This work is licensed under the GNU General Public License, version 3."
    texts = [
        "\n".join([*notices * 17, line]),
        f"{line}\n{licence}",
        f"Two words.\n{licence}",
    ]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = {row.doc_id: row for row in quality_rules.clean_documents(table).collect()}
    assert [rows[i].kept for i in range(3)] == [False, True, False]
    assert rows[0].lost_percent > 90 and rows[1].lost_percent == 0 and rows[1].clean_text == line


def test_repeated_passages_stay_once(spark, prose):
    passage = "\n".join(prose(50 + i, 30).replace("\n", " ") for i in range(3))
    texts = {i: f"{prose(i, 25)}\n{passage}\n{prose(i + 20, 25)}" for i in range(8)}
    table = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    rows = {row.doc_id: row for row in line_chunks.remove_repeated_chunks(table).collect()}
    assert rows[0].text == texts[0] and rows[0].n_removed == 0
    for i in range(1, 8):
        assert rows[i].text == texts[i].replace(passage + "\n", "") and rows[i].n_removed == 3


def test_passages_of_short_lines_stay_once(spark, prose):
    short = lambda seed, n: [prose(1000 * seed + i, 6).replace("\n", " ")[:35].strip() for i in range(n)]
    common = short(90, 12)
    for size in (5, 10, 20):
        passage = "\n".join(short(60 + size, size))
        around = {i: ("\n".join(short(i + 1, 6)), "\n".join(short(i + 31, 6))) for i in range(8)}
        texts = {i: f"{before}\n{passage}\n{after}" for i, (before, after) in around.items()}
        # Single lines of the others, in an order of their own, are no passage.
        texts[8] = "\n".join(line for i, x in enumerate(common) for line in (x, texts[i % 8].split("\n")[0]))
        texts[9] = "\n".join(reversed(common))
        table = spark.createDataFrame([*texts.items()], "doc_id long, text string")
        rows = {row.doc_id: row for row in line_chunks.remove_repeated_chunks(table).collect()}
        assert all(rows[i].text == texts[i] for i in (0, 8, 9))
        for i in range(1, 8):
            assert rows[i].text == "\n".join(around[i]) and rows[i].n_removed == size


def test_a_text_that_repeats_itself_keeps_its_first_passage(spark, prose):
    line = lambda seed, size: prose(seed, 40).replace("\n", " ")[:size]
    pair, passage = [line(1, 20), line(2, 25)], "\n".join(line(i, 50) for i in range(3, 6))
    texts = {0: "\n".join(pair * 20), 1: "\n".join([passage] * 5), 2: "\n".join([line(9, 30)] * 30), 3: f"{passage}\nend"}
    table = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    rows = {row.doc_id: row.text for row in line_chunks.remove_repeated_chunks(table).collect()}
    assert all(texts[i].startswith(rows[i]) and 100 <= len(rows[i]) < 200 for i in (0, 2))
    assert rows[1] == passage and rows[3] == "end"


def test_line_removal_on_odd_rows(documents, odd_texts):
    rows = line_chunks.remove_repeated_chunks(documents).collect()
    assert len(rows) == documents.count()
    for row in rows:
        text = odd_texts[row.doc_id] or ""
        assert len(row.text) + row.removed_chars == len(text)
        assert row.doc_id == 10 or row.n_removed or row.text == text
    assert {row.text.strip() for row in rows if row.doc_id == 10} != {odd_texts[10]}


def test_benchmark_matches(spark, documents, odd_texts, prose):
    items = {1: prose(2)[100:400], 2: prose(77), 3: "Three", 10: "one, TWO", 4: "", 5: None, 6: "\n".join([prose(3)] * 2)}
    benchmark = spark.createDataFrame([*items.items(), (None, prose(2))], "item_id long, text string")
    alphanumeric = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items.items():
        words = alphanumeric.findall(lowered(text))
        width = min(13, len(words))
        for i in range(len(words) - width + 1 if width else 0):
            windows[tuple(words[i : i + width])].add(str(item))
    for row in contamination.benchmark_matches(documents, benchmark).collect():
        words, hit, found = alphanumeric.findall(lowered(odd_texts[row.doc_id])), set(), set()
        for width in {len(x) for x in windows}:
            for i in range(len(words) - width + 1):
                if names := windows.get(tuple(words[i : i + width])):
                    found |= names
                    hit.update(range(i, i + width))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found))
        assert {i for span in row.spans for i in range(span.begin, span.end)} == hit
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(words))
        assert [x.item for x in row.matches] == row["items"]
        for match in row.matches:
            item = alphanumeric.findall(lowered(items[int(match.item)]))
            assert match[1:] == longest_match(words, item)


def longest_match(words, item):
    """First word in the item and in the text, and number of words, of the longest run that both have."""
    best, sizes = (0, 0, 0), {}
    for i, word in enumerate(words):
        sizes = {j: sizes.get(j - 1, 0) + 1 for j, other in enumerate(item) if word == other}
        best = min([best, *((-size, i - size + 1, j - size + 1) for j, size in sizes.items())])
    return best[2], best[1], -best[0]


def test_longest_matches_in_texts_that_repeat_words(spark):
    texts = ["a " * 40, "x " + "a " * 15 + "b " + "a " * 20 + "c", "c b " * 9 + "a " * 13, "b", "a " * 12]
    items = ["a " * 14 + "b " + "a " * 14, "a " * 30, "b", "c b " * 8]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for row in contamination.benchmark_matches(table, benchmark).collect():
        for match in row.matches:
            assert match[1:] == longest_match(texts[row.doc_id].split(), items[int(match.item)].split())
        assert row["items"] == [["0", "1"], ["0", "1", "2"], ["0", "1", "2", "3"], ["2"], []][row.doc_id]


def test_blocks_of_a_benchmark_add_up(documents, spark, prose, monkeypatch):
    rows = [(i, prose(2)[i * 60 : i * 60 + 200]) for i in range(6)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    whole = sorted(contamination.benchmark_matches(documents, benchmark).drop("text").collect(), key=str)
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 300)
    assert sorted(contamination.benchmark_matches(documents, benchmark).collect(), key=str) == whole


def discounts(counts) -> list[float]:
    seen = [sum(x == k for x in counts) for k in (1, 2, 3, 4)]
    if not all(seen):
        return [0, 0.5, 1, 1.5]
    share = seen[0] / (seen[0] + 2 * seen[1])
    found = [k + 1 - (k + 2) * share * seen[k + 1] / seen[k] for k in range(3)]
    return [0, *(min(max(x, 0.05), i + 0.95) for i, x in enumerate(found))]


def test_bigram_model(spark, prose):
    texts = [prose(i, 400) for i in range(12)] + ["", None, "unseen words only"]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    tokens = [[*WORD.findall(lowered(text)), "\n"] for text in texts]
    counts, pairs = Counter(), Counter()
    for words in tokens[:9]:
        counts.update(words)
        pairs.update(zip(["\n", *words], words, strict=False))
    follows = Counter(word for _, word in pairs)
    own, lower = discounts(pairs.values()), discounts(follows.values())
    taken = Counter()
    for (first, _), count in pairs.items():
        taken[first] += own[min(count, 3)]
    spread = sum(lower[min(x, 3)] for x in follows.values()) / len(pairs)

    def probability(first: str, word: str) -> float:
        known = follows[word]
        single = (known - lower[min(known, 3)]) / len(pairs) + spread / (len(counts) + 1)
        if first not in counts:
            return single
        count = pairs[first, word]
        return (count - own[min(count, 3)] + taken[first] * single) / counts[first]

    first = tokens[0][0]
    assert sum(probability(first, word) for word in counts) + probability(first, "unseen") == pytest.approx(1)
    model = ngram_model.train_model(table.where("doc_id < 9"))
    for row in ngram_model.score_texts(table, model).collect():
        words = tokens[row.doc_id]
        total = sum(counts.values())
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(x in counts for x in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in words))
        expected = sum(math.log10(probability(*pair)) for pair in zip(["\n", *words], words, strict=False))
        assert row.score == pytest.approx(expected, rel=1e-5)


def test_scores_of_odd_rows(documents):
    rows = ngram_model.score_texts(documents, ngram_model.train_model(documents)).collect()
    assert len(rows) == documents.count() and all(row.score < 0 and row.n_known == row.n_tokens for row in rows)


def test_empty_tables(spark, no_documents):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model = ngram_model.train_model(no_documents)
    for empty in (
        near_duplicates.near_duplicate_groups(no_documents),
        quality_rules.clean_documents(no_documents),
        line_chunks.remove_repeated_chunks(no_documents),
        contamination.benchmark_matches(no_documents, benchmark),
        ngram_model.score_texts(no_documents, model),
    ):
        assert empty.count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert ngram_model.score_texts(one, model).first().score == 0
    assert not contamination.benchmark_matches(one, benchmark).first().contaminated
