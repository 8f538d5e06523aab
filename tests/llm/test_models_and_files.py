"""Operators with vocabularies, fitted models or own files."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from earshot.llm import archives, byte_pairs, language, quality_model, shared_files, token_counts
from tokenizers import Tokenizer, models

PAGES = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def tricky_texts():
    own = random.Random(3)
    letters = "ab1' \n\té!.sdtlrev 　日½\u0085"
    return [
        "it's we'll they'RE 'sam ''s !'s 's't's'",
        "a  b \n c\n\n",
        "<|endoftext|>x <|endoftext|> <|endof",
        "text|>",
        *("".join(own.choices(letters, k=own.randint(1, 50))) for _ in range(1500)),
    ]


def test_encoding_equals_the_tokenizer_library(spark, documents, odd_texts, tricky_texts, vocabulary_folder):
    path = f"{vocabulary_folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    ids, bounds = byte_pairs.codec(path).encode(pa.array(tricky_texts))
    for i, text in enumerate(tricky_texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids
    encoded = byte_pairs.encode_texts(documents, path)
    rows = byte_pairs.decode_texts(encoded, path).collect()
    assert len(rows) == documents.count()
    for row in rows:
        text = odd_texts[row.doc_id] or ""
        assert row.text == text and row.ids == library.encode(text, add_special_tokens=False).ids


def test_broken_utf8_decodes_like_the_library(vocabulary_folder):
    path = f"{vocabulary_folder}/byte_bpe_50k.json"
    ids = Tokenizer.from_file(path).encode("日本é", add_special_tokens=False).ids
    for cut in (ids[1:], ids[:-1], ids[::-1]):
        assert byte_pairs.codec(path).decode(np.array(cut)) == Tokenizer.from_file(path).decode(cut, skip_special_tokens=False)


def test_round_trip_digests(documents, no_documents, odd_texts, vocabulary_folder):
    path = f"{vocabulary_folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    for row in byte_pairs.round_trip(documents, path).collect():
        ids = library.encode(odd_texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((odd_texts[row.doc_id] or "").encode()).hexdigest()
    assert byte_pairs.round_trip(no_documents, path).collect() == []


def test_encoding_and_decoding_in_one_pass(documents, odd_texts, vocabulary_folder, monkeypatch):
    monkeypatch.setattr(byte_pairs, "MOST_PIECES_KEPT", 3)  # pieces are forgotten and encoded again
    path = f"{vocabulary_folder}/byte_bpe_50k.json"
    rows = byte_pairs.encode_and_decode(documents, path).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, byte_pairs.decode_texts(byte_pairs.encode_texts(documents, path), path).collect()))
    assert all(row.text == (odd_texts[row.doc_id] or "") for row in rows)


def unigram_tokenizer(pieces: dict[str, float]) -> Tokenizer:
    least = min(pieces.values())
    bytes_too = [("<unk>", least), *((f"<0x{i:02X}>", least) for i in range(256)), *pieces.items()]
    return Tokenizer(models.Unigram(bytes_too, unk_id=0, byte_fallback=True))


def test_token_counts_equal_a_unigram_tokenizer(documents, odd_texts, vocabulary_folder):
    path = f"{vocabulary_folder}/piece_bpe_32k.model"
    for scores in (token_counts.read_pieces(path), token_counts.learn_scores(documents, path)):
        library, known = unigram_tokenizer(scores), {}
        for row in token_counts.count_tokens(documents, scores).collect():
            words = re.findall(r"[^\x20\x09-\x0D]+", odd_texts[row.doc_id] or "")
            known |= {word: len(library.encode("▁" + word).ids) for word in {*words} - {*known}}
            assert (row.n_words, row.n_tokens) == (len(words), sum(known[word] for word in words))


def test_scores_are_learnt_from_all_words(spark, no_documents, vocabulary_folder):
    path = f"{vocabulary_folder}/piece_bpe_32k.model"
    texts = ["the cat and the dog", "The thing\nis the other thing", None, "", "the" * 3, "\U0001f9ff the"]
    start, counts = token_counts.read_pieces(path), Counter()
    library = unigram_tokenizer(start)
    for word in " ".join(filter(None, texts)).split():
        counts.update(piece for piece in library.encode("▁" + word).tokens if piece in start)
    scores = token_counts.learn_scores(spark.createDataFrame([(x,) for x in texts], "text string"), path)
    total = counts.total() + len(start)
    assert scores == pytest.approx({piece: math.log((counts[piece] + 1) / total) for piece in start})
    unseen = token_counts.learn_scores(no_documents, path)
    assert len({*unseen.values()}) == 1 and token_counts.count_tokens(no_documents, unseen).count() == 0


def test_pages_come_back_from_the_archives(spark, prose):
    long, other = prose(1, 400), prose(2, 400)
    pages = [
        (1, "http://a.example/1", long), (7, "http://a.example/2", long), (3, None, long), (3, None, long),
        (4, "http://b.example/with space\r\n", "short"), (5, "", "short"), (6, "x", None), (8, "é", ""),
        (9, "http://c.example", other), (None, "http://d.example", long), (10, "y", "é" * 600 + "\r\n\r\n"),
    ]
    table = spark.createDataFrame(pages, PAGES).selectExpr("*", "'x' as digest", "1 as size")
    index = archives.write_archives(table, shared_files.new_folder(spark, "test"))
    rows = archives.read_records(index).collect()
    assert len(rows) == len(pages)
    texts = {page_id: (html or "").encode() for page_id, _, html in pages}
    for row in rows:
        payload = texts[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.refers_to == (7 if row.page_id in (1, 3) else None)
        assert row.record_type == ("revisit" if row.refers_to else "response")
        assert row.payload == (None if row.refers_to else payload)
    some = archives.read_records(index.where("page_id in (4, 9)")).collect()
    assert {(row.page_id, row.url) for row in some} == {(4, "http://b.example/with%20space%0D%0A"), (9, "http://c.example")}
    assert archives.read_records(archives.write_archives(table.limit(0), shared_files.new_folder(spark, "test"))).count() == 0


def test_near_records_share_a_read():
    places = [(0, 10), (10, 10), (20 + archives.SKIPPED_BYTES, 5), (10**9, 5), (10**9 + 5, archives.READ_BYTES)]
    assert [len(run) for run in archives.neighbours(iter(places))] == [3, 1, 1]


def test_quality_of_unseen_documents(spark, prose, documents):
    def poor(seed: int) -> str:
        words = prose(seed, 60).split(" ")
        return " ".join([word + "$%*"[seed % 3] * 3 for word in words] if seed % 2 else words[:3] * 20)

    texts = [(i, poor(i) if i % 3 == 0 else prose(i, 40 + i)) for i in range(600)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(None, 1), (1, None)], "doc_id long, quality int")
    rows = quality_model.score_quality(table, labels).where("held_out").collect()
    right = [row.predicted == int(row.doc_id % 3 > 0) for row in rows]
    assert len(right) > 100 and sum(right) >= 0.97 * len(right)
    scores = quality_model.score_quality(documents, labels).collect()
    assert len(scores) == documents.count() and all(0 <= row.score <= 1 for row in scores)
    assert quality_model.score_quality(documents.limit(0), labels).count() == 0


def test_isotonic_curve():
    assert quality_model.isotonic([0.1, 0.5, 0.3, 0.9], [1, 1, 3, 1]) == pytest.approx([0.1, 0.35, 0.35, 0.9])


def test_languages_of_pages(spark):
    words = {"aa": "lorin tam sevo kinta peru", "bb": "gruz wemp holdt yix zwan"}
    own = random.Random(5)
    text = lambda name, size: " ".join(own.choices(words[name].split(), k=size))
    documents = spark.createDataFrame([(text(name, 50), name) for name in words for _ in range(20)], "text string, lang string")
    pages = [(i, f"https://site{i % 4}.example/{i}", f"<html lang='{name}'><p>{text(name, 20)}</p>") for i, name in enumerate(["aa", "aa", "bb", "bb"] * 10)]
    odd = [(100, "https://site0.example/x", None), (101, None, "<html lang=bb><script>lorin tam</script>"), (102, "no address", ""), (None, None, None), (0, *pages[0][1:])]
    found = language.page_languages(spark.createDataFrame([*pages, *odd], PAGES), language.train_text_model(documents)).collect()
    assert len(found) == len(pages) + len(odd)
    languages = {row.page_id: row.language for row in found}
    assert all(languages[i] == ("aa" if i % 4 < 2 else "bb") for i in range(40))
    assert languages[100] == "aa" and languages[101] == "bb"
    assert all(0 < row.probability <= 1 + 1e-9 for row in found)
