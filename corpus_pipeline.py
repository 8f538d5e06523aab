"""Turns a table of raw documents into token lists for training.

Each stage gets the documents that the last one kept, and every stage's result
is written to the shared folder before the next one reads it. Run all stages
with ``run(spark, folder)`` on a folder with the tables ``documents`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.byte_pairs import default_vocabulary, encode_and_decode
from earshot.llm.contamination import benchmark_matches
from earshot.llm.line_chunks import remove_repeated_chunks
from earshot.llm.near_duplicates import near_duplicate_groups
from earshot.llm.quality_rules import clean_documents
from earshot.session import job_folder


def _with_text(changed: DataFrame, text: str, kept: Column, like: DataFrame) -> DataFrame:
    """The rows to keep, with the columns of ``like``, another text, and the length that goes with it.

    Rows are dropped by way of an empty array. A filter would be moved before
    the expressions that it depends on, and repeat them for each use.
    """
    own = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    row = F.struct(*(own.get(name, F.col(name)).alias(name) for name in like.columns))
    return changed.select(F.explode_outer(F.when(kept, F.array(row))).alias("row")).where("row is not null").select("row.*")


def _others(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that aren't prose, and documents that lose too much with them."""
    return _with_text(clean_documents(docs, also=_others(docs)), "clean_text", F.col("kept"), docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that an earlier document holds too, and documents that consist of nothing else."""
    left = remove_repeated_chunks(docs, also=_others(docs))
    return _with_text(left, "text", F.col("text").rlike(r"[^ \t-\r]"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return docs.join(near_duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    found = benchmark_matches(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, their number, and the text that they decode to."""
    decoded = encode_and_decode(docs, default_vocabulary())
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
