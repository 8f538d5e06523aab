"""Token counts of texts under a unigram tokenizer.

The best split of a word into vocabulary pieces has the highest sum of scores.
The best sum up to a letter depends only on the letters before it, so words
that begin alike share the work: distinct words are put in order, which visits
their trie depth first, and only the letters beyond the prefix shared with the
last word are computed. The token count of each word is kept for all its
occurrences.

The vocabulary is given, the scores of its pieces are learnt: they are the log
probabilities of the pieces in the best splits of all words of the corpus.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from earshot.llm.byte_pairs import EXACT
from earshot.llm.words import BLANK_SEPARATED, slices, span_hashes, text_bytes, word_spans

WORD_START = "▁"
MOST_WORDS_KEPT = 1 << 20
#: An unknown letter scores so much less than the rarest piece.
UNKNOWN_PENALTY = 10.0


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a SentencePiece file with scores to start learning from.

    Such files rank pieces by frequency. By Zipf's law the log probability of a
    piece falls with the logarithm of its rank.
    """
    model = SentencePieceProcessor(model_file=path)
    usual = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {model.id_to_piece(i): -math.log(rank + 2) for rank, i in enumerate(usual)}


class TokenCounter:
    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces = pieces
        #: Scores of all endings of pieces, so that a search from a letter back can stop where no piece goes on.
        self.endings = {piece[i:]: -math.inf for piece in pieces for i in range(len(piece))} | pieces
        self.unknown = min(pieces.values(), default=0.0) - UNKNOWN_PENALTY
        self.kept: dict[int, int] = {}

    def _best_splits(self, words: Iterable[str]) -> Iterator[tuple[str, list[int], list[int]]]:
        """Each distinct word with the tokens up to each letter and where the last piece up to there begins."""
        last, endings = "", self.endings
        best, tokens, begins = [0.0], [0], [0]
        for word in sorted(set(words)):
            same = len(os.path.commonprefix((last, word)))
            del best[same + 1 :], tokens[same + 1 :], begins[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                top, start = -math.inf, end - 1
                for begin in range(end - 1, -1, -1):
                    score = endings.get(word[begin:end])
                    if score is None:
                        break
                    if best[begin] + score >= top:
                        top, start = best[begin] + score, begin
                number = tokens[start] + 1
                if word[end - 1] not in self.pieces and best[end - 1] + self.unknown > top:
                    top, number, start = best[end - 1] + self.unknown, tokens[end - 1] + len(word[end - 1].encode()), end - 1
                best.append(top)
                tokens.append(number)
                begins.append(start)
            yield word, tokens, begins
            last = word

    def count_words(self, words: Iterable[str]) -> dict[str, int]:
        """Tokens of each word; an unknown letter is as many tokens as it has bytes."""
        return {word: tokens[-1] for word, tokens, _ in self._best_splits(words)}

    def count_pieces(self, words: dict[str, int]) -> Counter[str]:
        """How often each piece occurs in words that occur so many times. Unknown letters are no pieces."""
        found: Counter[str] = Counter()
        for word, _, begins in self._best_splits(words):
            end = len(word)
            while end:
                if (piece := word[begins[end] : end]) in self.pieces:
                    found[piece] += words[word]
                end = begins[end]
        return found

    def count_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of each text."""
        data, bounds = text_bytes(texts)
        starts, ends = word_spans(data, bounds, BLANK_SEPARATED)
        distinct, example, which = np.unique(
            span_hashes(data, starts, ends, EXACT), return_index=True, return_inverse=True
        )
        if len(self.kept) > MOST_WORDS_KEPT:
            self.kept.clear()
        keys, spans = distinct.tolist(), [*zip(starts[example].tolist(), ends[example].tolist(), strict=True)]
        new = {
            key: WORD_START + data[begin:end].tobytes().decode()
            for key, (begin, end) in zip(keys, spans, strict=True)
            if key not in self.kept
        }
        counts = self.count_words([*new.values()])
        self.kept |= {key: counts[word] for key, word in new.items()}
        found = np.fromiter((self.kept[key] for key in keys), np.int64, len(keys))
        first = np.searchsorted(starts, bounds)
        upto = np.concatenate([[0], np.cumsum(found[which])])
        return np.diff(first), np.diff(upto[first])


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of some megabytes of text at a time, with the mark of a word's start, and their number."""
    for batch in batches:
        for begin, end in slices(batch.column(0)):
            data, bounds = text_bytes(batch.column(0).slice(begin, end - begin))
            starts, ends = word_spans(data, bounds, BLANK_SEPARATED)
            _, example, counts = np.unique(span_hashes(data, starts, ends, EXACT), return_index=True, return_counts=True)
            spans = zip(starts[example].tolist(), ends[example].tolist(), strict=True)
            words = pa.array([WORD_START + data[a:b].tobytes().decode() for a, b in spans], pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array(counts, pa.int64())], ["word", "number"])


def _pieces(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(read_pieces(path))
    for batch in batches:
        found = counter.count_pieces(dict(zip(*(column.to_pylist() for column in batch.columns), strict=True)))
        columns = [pa.array([*found], pa.string()), pa.array([*found.values()], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["piece", "number"])


def learn_scores(documents: DataFrame, vocabulary: str, text_column: str = "text") -> dict[str, float]:
    """The log probability of each piece of ``vocabulary`` in the texts.

    Each distinct word is split once for all of them. Pieces count one more
    than they are found, so that none is impossible. The result is as large as
    the vocabulary.
    """
    words = documents.select(documents[text_column].cast("string")).mapInArrow(_words, "word string, number long")
    found = (
        words.groupBy("word")
        .agg(F.sum("number").alias("number"))
        .repartition(documents.sparkSession.sparkContext.defaultParallelism, "word")  # few bytes, but long work
        .mapInArrow(partial(_pieces, path=vocabulary), "piece string, number long")
        .groupBy("piece")
        .agg(F.sum("number").alias("number"))
    )
    counts = dict.fromkeys(read_pieces(vocabulary), 0) | {row.piece: row.number for row in found.collect()}
    total = sum(counts.values()) + len(counts)
    return {piece: math.log((number + 1) / total) for piece, number in counts.items()}


def _count(batches: Iterator[pa.RecordBatch], scores: Broadcast) -> Iterator[pa.RecordBatch]:
    counter = TokenCounter(scores.value)
    for batch in batches:
        for begin, end in slices(batch.column(1)):
            part = batch.slice(begin, end - begin)
            words, tokens = counter.count_texts(part.column(1))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_words", "n_tokens"]
            )


def count_tokens(
    documents: DataFrame, scores: dict[str, float], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id_column``, ``n_words`` and ``n_tokens`` of each text, one row per row of ``documents``.

    Words are runs of anything but ASCII white space and are split with a mark
    for the word's start in front. ``scores`` has the score of each piece, as from
    :func:`learn_scores`. Null and blank texts have no tokens. Ids may be null or
    repeat.
    """
    pieces = documents.sparkSession.sparkContext.broadcast(scores)
    kind = documents.schema[id_column].dataType.simpleString()
    return (
        documents.select(documents[id_column].alias("id"), documents[text_column].cast("string").alias("text"))
        .mapInArrow(partial(_count, scores=pieces), f"id {kind}, n_words long, n_tokens long")
        .withColumnRenamed("id", id_column)
    )


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of the table ``documents``, under scores learnt from all of it.

    ``vocabulary`` is a SentencePiece file that all workers have. It defaults to
    ``piece_bpe_32k.model`` in the folder that the environment variable
    TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(documents, learn_scores(documents, vocabulary))
