"""Removal of passages of lines that repeat across documents.

Lines are compared together with their neighbours. Around every line lie two
windows: the fewest lines from it onwards, and the fewest lines up to it, that
have ``LEAST_CHARS`` characters. A passage of that many characters is covered
by windows that lie wholly inside it, whatever the lengths of its lines, and
these are the same in every document that holds the passage. Short lines that
repeat one by one, in other company each time, are no passage and stay.

Windows are compared by their SHA-256 digests, so only digests and line numbers
are shuffled for it. The first place of each window, by document id and
position, stays, and the lines of the others are removed, but for those that
overlap with it, as in a text that says the same again and again. Every line
removed is therefore still there in an earlier place. All of it is DataFrame
operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.session import shared_folder

LEAST_CHARS = 100
#: At the start of a line, the fewest whole lines that have ``LEAST_CHARS`` characters with their line feeds.
WINDOW = rf"(?s)(?<![^\n])(?=(.{{{LEAST_CHARS}}}[^\n]*+))[^\n]*+\n?"


def _windows(texts: DataFrame) -> DataFrame:
    """``id``, first line ``begin``, last line ``end`` and ``digest`` of every window."""
    feeds = lambda text: F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    found = lambda text: F.regexp_extract_all(text, F.lit(WINDOW), F.lit(1))

    def row(begin: Column, end: Column, text: Column) -> Column:
        digest = F.unhex(F.sha2(text, 256))
        return F.struct(begin.cast("int").alias("begin"), end.cast("int").alias("end"), digest.alias("digest"))

    # Windows up to a line are those from it onwards in the reversed text. Most are found in both directions.
    only_back = lambda text: F.length(text) - F.length(F.substring_index(text, "\n", 1)) > LEAST_CHARS
    onwards = F.transform(found(F.col("text")), lambda text, i: row(i, i + feeds(text), text))
    back = F.transform(
        found(F.reverse("text")),
        lambda text, i: F.when(only_back(text), row(F.col("last") - i - feeds(text), F.col("last") - i, F.reverse(text))),
    )
    # The outer form of inline keeps Spark from filtering on the array first, which would look for windows twice.
    return (
        texts.withColumn("last", feeds(F.col("text")))
        .select("id", F.inline_outer(F.concat(onwards, F.filter(back, lambda x: x.isNotNull()))))
        .where("digest is not null")
    )


def remove_repeated_chunks(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", also: Sequence[str] = ()
) -> DataFrame:
    """Each document without the passages that an earlier document, or an earlier part of it, holds too.

    Passages are whole lines, of ``LEAST_CHARS`` characters or more together.
    Returns one row per row of ``documents``: ``id_column``, ``n_chunks`` (its
    lines), ``n_removed`` (lines removed), ``removed_chars`` and ``text``, the
    lines that stay. Null texts count as empty. Rows with a null id are
    returned as they are. Rows that repeat an id count as one document, so they
    don't lose lines to each other. Of other columns, those named in ``also``
    come first in the result.
    """
    shared_folder(documents.sparkSession)
    all_rows = documents.select(
        F.struct(*(documents[name] for name in also), documents[id_column]).alias("own"),
        documents[id_column].cast("long").alias("id"),
        F.coalesce(documents[text_column], F.lit("")).alias("text"),
    )
    windows = _windows(all_rows.drop("own").where("id is not null"))
    # A place is one number, as only numbers can be summed up in a hash table before the shuffle.
    place = F.col("id").cast("decimal(19,0)") * F.lit(10**10).cast("decimal(11,0)") + F.col("begin")
    firsts = (
        windows.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    )
    removed = (
        windows.join(firsts.drop("last"), "digest")
        # Equal windows have as many lines. Those that reach into the first one would take its end away.
        .where(place > F.col("first") + F.col("end") - F.col("begin"))
        .groupBy("id")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("begin", "end")))).alias("gone"))
    )
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    stay = F.array_except(every, F.coalesce("gone", F.array().cast("array<int>")))
    return (
        all_rows.join(removed, "id", "left")
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("stay", stay)
        .withColumn("left", F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n"))
        .select(
            "own.*",
            F.size("lines").cast("long").alias("n_chunks"),
            (F.size("lines") - F.size("stay")).cast("long").alias("n_removed"),
            (F.length("text") - F.length("left")).cast("long").alias("removed_chars"),
            F.col("left").alias("text"),
        )
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` without passages that repeat."""
    return remove_repeated_chunks(spark.read.parquet(f"{folder}/documents.parquet"))
