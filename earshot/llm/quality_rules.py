"""Cleaning of documents line by line, and rejection of those that lose too much.

Every line is judged by itself first: symbols in place of punctuation,
capitals throughout, link bars of a site's navigation, and notices that sites
repeat on every page. All of these lines are removed. A document is rejected if
more than half of its text went with them, if it has hardly any words or is left
with hardly any, or if much of it repeats itself. One notice isn't held against a
document, as short texts often end with a licence or copyright line. All of it is SQL
expressions on single rows, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_LOST_PERCENT = 50

#: Notices that sites add to their pages.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|copyright (©|\(c\)|\d{4})|licensed under|released under the|"
    r"terms (of use|of service|and conditions)|privacy policy|cookie (policy|settings)|(uses?|accept) cookies|"
    r"enable javascript|subscribe to our newsletter)"
)
#: Labels of links that stand alone on a line.
NAVIGATION = (
    r"(?i)^\W*(home|menu|search|log ?in|sign (in|up)|register|next|previous|back to top|read more|"
    r"contact( us)?|about( us)?|share|skip to (main )?content)\W*$"
)


def _count(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def line_fails(line: Column) -> Column:
    """Whether a line is something other than prose."""
    size = F.length(line)
    symbols = _count(line, "#*$%&|<>{}") * 20 > size
    capitals = (size >= 10) & (_count(line, r"\p{Lu}") * 2 > _count(line, r"\p{L}"))
    links = (size <= 40) & line.rlike(NAVIGATION)
    return symbols | capitals | links


def is_notice(line: Column) -> Column:
    """Whether a line is a notice of the site. Long paragraphs that mention such words aren't."""
    return (F.length(line) <= 200) & line.rlike(BOILERPLATE)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more."""
    window = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    return F.when(
        F.size(words) > WINDOW, F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), window)
    ).otherwise(F.array().cast("array<long>"))


def _with_repeats(df: DataFrame) -> DataFrame:
    """``n_repeat_words`` from ``windows``. Only texts with a repeated window are looked at further."""
    same = lambda order, i, j: F.get(order, i)["hash"] == F.get(order, j)["hash"]
    order = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    found = F.filter(
        F.transform(
            "by_hash",
            lambda x, i: F.when(
                F.coalesce(same(F.col("by_hash"), i, i - 1), F.lit(False))
                | F.coalesce(same(F.col("by_hash"), i, i + 1), F.lit(False)),
                x["at"],
            ),
        ),
        lambda at: at.isNotNull(),
    )
    covered = F.transform(
        "repeats", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("repeats"), i + 1) - at, F.lit(WINDOW)))
    )
    return (
        df.withColumn("by_hash", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), order))
        .withColumn("repeats", F.sort_array(found))
        .withColumn(
            "n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))
        )
    )


def clean_documents(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", also: Sequence[str] = ()
) -> DataFrame:
    """Text statistics, the cleaned text and a verdict for each document.

    Words are runs of anything but ASCII white space. Returns one row per row
    of ``documents``: ``id_column``, ``n_words``, ``word_chars``, ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal to
    an earlier line), ``n_repeat_words`` (words in five-word windows found
    twice or more), ``base_failed`` (too few words or too many repeated),
    ``lost_percent`` (characters of removed lines, in percent of all lines, both
    without the longest notice), ``kept`` and ``clean_text``. Null and blank texts have
    no words, and fail. Ids may be null or repeat. Of other columns, those named
    in ``also`` come first in the result.
    """
    text = F.coalesce(documents[text_column].cast("string"), F.lit(""))
    counted = (
        documents.select(F.struct(*(documents[name] for name in also), documents[id_column]).alias("own"), text.alias("body"))
        .withColumn("trimmed", F.btrim("body", F.lit(BLANKS)))
        .withColumn("words", F.when(F.col("trimmed") != "", F.split("trimmed", "[ \\t-\\r]+")).otherwise(F.array()))
        .withColumn("lines", F.filter(F.split("body", "\n"), lambda x: x.rlike("[^ \\t-\\r]")))
        .withColumn("notices", F.filter("lines", is_notice))
        .withColumn("clean_lines", F.filter("lines", lambda x: ~is_notice(x) & ~line_fails(x)))
        .withColumn("windows", _repeated_words(F.col("words")))
    )
    excused = F.coalesce(F.array_max(F.transform("notices", lambda x: F.length(x))), F.lit(0))
    total, left = F.length(F.array_join("lines", "")) - excused, F.length(F.array_join("clean_lines", ""))
    return (
        _with_repeats(counted)
        .select(
            "own.*",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            _count(F.col("body"), "#*$%&|<>").cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            "n_repeat_words",
            F.when(total > 0, 100 * (total - left) / total).otherwise(100.0).alias("lost_percent"),
            F.array_join("clean_lines", "\n").alias("clean_text"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        )
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.col("lost_percent") <= MOST_LOST_PERCENT)
            & F.col("clean_text").rlike(rf"([^ \t-\r]+[ \t-\r]+){{{LEAST_WORDS - 1}}}[^ \t-\r]"),
        )
    )


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdicts for the table ``documents``."""
    return clean_documents(spark.read.parquet(f"{folder}/documents.parquet")).drop("clean_text")
