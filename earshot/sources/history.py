"""Listening-history input: parsed history rows and raw CSV files.

History files come in an export dialect (``ts``, ``master_metadata_*``,
``ms_played``), a short dialect (``timestamp``, ``track_name``, ...) or a mix
of both. Each file has its own header, so a file's cells are bound to names by
that header only.

:func:`parse_history_csv` splits whole-file texts into records inside the JVM
with regular expressions: records end at LF or CRLF outside quotes, cells are
comma separated, a quote opens a quoted cell only at the start of the cell,
doubled quotes inside a quoted cell stand for one quote, and quoted cells may
hold commas and line breaks. A leading byte-order mark is dropped and blank
lines are skipped. One file is one row, so files parse in parallel.

:func:`read_history_folder` gives the same rows for files on disk of any size.
Several tasks share a large file, as its lines are read in blocks. Whether a
block begins inside a quoted cell, and with which record, follows from short
summaries of the blocks before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from earshot.session import shared_folder

# The cell columns of a history row, in table order.
HISTORY_COLUMNS = [
    "ts",
    "timestamp",
    "master_metadata_track_name",
    "track_name",
    "master_metadata_album_artist_name",
    "artist_name",
    "master_metadata_album_album_name",
    "album_name",
    "ms_played",
    "duration_ms",
    "platform",
    "conn_country",
    "reason_end",
]

_QUOTED = r'"(?:[^"]++|"")*+"?'
_CELL = rf"(?:{_QUOTED}[^,\r\n]*+|[^,\r\n]*+)"
_RECORD = rf"{_CELL}(?:,{_CELL})*+"
# A cell starts at the record start or right after a separator; the separator itself
# is not consumed, so an empty cell never hides the comma that follows it.
_CELL_IN_RECORD = rf'(?:^|(?<=,))({_QUOTED}[^,]*+|[^,]*+)'
_UNQUOTE = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'
# A line that begins outside quotes and ends inside a quoted cell.
_LEFT_OPEN = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+$'


def read_history_rows(spark: SparkSession, path: str) -> DataFrame:
    """History rows as stored: ``file_name, line_no`` and the thirteen cell texts."""
    return spark.read.parquet(path)


def read_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw history files stored as a table: ``file_name, content``."""
    return spark.read.parquet(path)


def read_csv_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """History CSV files on disk as ``file_name, content``, one row per file.

    Each file is read whole (UTF-8) so that quoted cells spanning lines and
    each file's own header survive; files are spread over tasks, one file per
    row, and :func:`parse_history_csv` turns them into records.
    """
    return (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("content"))
    )


def _cells(record):
    raw = F.regexp_extract_all(record, F.lit(_CELL_IN_RECORD), F.lit(1))
    return F.transform(
        raw,
        lambda c: F.when(
            c.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(c, _UNQUOTE, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(c, _UNQUOTE, 2),
            ),
        ).otherwise(c),
    )


def _places(header: Column) -> Column:
    """Where the cell of each history column lies, from 0; null for columns that the header lacks."""
    last = lambda name: F.size(header) - F.array_position(F.reverse(header), F.lit(name))
    return F.array(*(F.when(F.array_contains(header, name), last(name).cast("int")) for name in HISTORY_COLUMNS))


def _named_cells(places: Column, cells: Column) -> list[Column]:
    """The thirteen cell columns of a record."""
    return [
        F.when(F.get(places, F.lit(i)).isNotNull(), F.coalesce(F.get(cells, F.get(places, F.lit(i))), F.lit(""))).alias(name)
        for i, name in enumerate(HISTORY_COLUMNS)
    ]


def parse_history_csv(files: DataFrame) -> DataFrame:
    """One row per CSV record: ``file_name, record_no`` and the thirteen cell columns.

    A column named in the file's header gets the cell text as written
    (unquoted, untrimmed); a cell missing from a short record gives ``''``;
    a column the header lacks gives null. When a name repeats in the header
    the last such column is used. Extra cells are ignored.
    """
    content = F.regexp_replace(F.col("content"), "^\ufeff", "")
    records = F.filter(
        F.regexp_extract_all(content, F.lit(_RECORD), F.lit(0)), lambda r: r != ""
    )
    return (
        files.select("file_name", records.alias("_records"))
        .select("file_name", "_records", _cells(F.get(F.col("_records"), 0)).alias("_header"))
        .select(
            "file_name",
            _places(F.col("_header")).alias("_places"),
            F.posexplode(F.slice(F.col("_records"), 2, 2**31 - 1)).alias("_pos", "_record"),
        )
        .select(
            "file_name",
            (F.col("_pos") + 1).cast("bigint").alias("record_no"),
            "_places",
            _cells(F.col("_record")).alias("_cells"),
        )
        .select("file_name", "record_no", *_named_cells(F.col("_places"), F.col("_cells")))
    )


def _odd(count: Column) -> Column:
    return F.coalesce(count, F.lit(0)) % 2 == 1


def _follow_quotes(pieces: DataFrame, within: list[str], order: str) -> DataFrame:
    """Add what is known of the quotes before and after each piece of text.

    ``from_outside`` and ``from_inside`` say whether a piece ends inside a
    quoted cell, by where it begins. If both agree, the end is certain; if they
    are the other way round, the piece turns inside into outside and back.
    Adds ``turns`` and ``known`` up to the end of the piece, and the same before
    it as ``turns_before`` and ``known_before``; see :func:`_inside`.
    """
    so_far = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    previous = Window.partitionBy(*within).orderBy(order)
    turned = F.col("from_outside") & ~F.col("from_inside")
    certain = F.when(F.col("from_outside") == F.col("from_inside"), F.col("from_inside") != _odd(F.col("turns")))
    return (
        pieces.withColumn("turns", F.sum(turned.cast("int")).over(so_far))
        .withColumn("known", F.last(certain, ignorenulls=True).over(so_far))
        .withColumn("turns_before", F.lag("turns").over(previous))
        .withColumn("known_before", F.lag("known").over(previous))
    )


def _inside(begins_inside: Column, when: str = "") -> Column:
    """Whether a place is inside a quoted cell, if the first piece begins as given."""
    return F.coalesce(F.col(f"known{when}"), begins_inside) != _odd(F.col(f"turns{when}"))


def _records_of_lines(lines: DataFrame) -> DataFrame:
    """Join ``file_name, block, at, line`` to records: ``file_name, record_no`` (0 for the header) and ``record``."""
    line, quoted = F.col("line"), F.col("line").contains('"')
    lines = _follow_quotes(
        lines.withColumn("from_outside", quoted & line.rlike(_LEFT_OPEN)).withColumn(
            "from_inside", ~quoted | F.concat(F.lit('"'), line).rlike(_LEFT_OPEN)
        ),
        ["file_name", "block"],
        "at",
    )
    begins = lambda inside: ~_inside(inside, "_before") & ~line.isin("", "\r")
    count = lambda inside: F.count_if(begins(F.lit(inside)))
    end = lambda inside: F.max_by(_inside(F.lit(inside)), "at")
    blocks = lines.groupBy("file_name", "block").agg(
        end(False).alias("from_outside"), end(True).alias("from_inside"), count(False).alias("n"), count(True).alias("n_inside")
    )
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        _follow_quotes(blocks, ["file_name"], "block")
        .withColumn("begins_inside", _inside(F.lit(False), "_before"))
        .withColumn("n", F.when(F.col("begins_inside"), F.col("n_inside")).otherwise(F.col("n")))
        .select("file_name", "block", "begins_inside", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"))
    )
    so_far = Window.partitionBy("file_name", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    begin = begins(F.col("begins_inside"))
    numbered = (
        lines.join(starts, ["file_name", "block"])
        .withColumn("record_no", F.col("n_before") + F.count_if(begin).over(so_far) - 1)
        .withColumn("whole", begin & ~_inside(F.col("begins_inside")))
        .where(begin | _inside(F.col("begins_inside"), "_before"))
    )
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    joined = (
        numbered.where(~F.col("whole"))
        .groupBy("file_name", "record_no")
        .agg(F.array_join(F.transform(parts, lambda x: x["line"]), "\n").alias("record"))
    )
    records = numbered.where("whole").select("file_name", "record_no", line.alias("record")).unionByName(joined)
    return records.withColumn("record", F.regexp_replace("record", "\r$", ""))


def read_history_folder(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """The records of all history CSV files in a folder, as :func:`parse_history_csv` returns them.

    Files may be larger than a task can hold: they are read line by line, in
    blocks of ``spark.sql.files.maxPartitionBytes``. Only a single record has
    to fit in memory, which is the rest of the file where a quote is never
    closed. Records end at LF or CRLF; a carriage return elsewhere is text. A
    line feed that ends the file is never part of a cell.
    The records are written once to the session's shared folder, as each needs
    the header of its file.
    """
    shared_folder(spark)
    lines = (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
        )
    )
    records = _records_of_lines(lines).checkpoint()
    headers = (
        records.where("record_no = 0")
        .select("file_name", _cells(F.col("record")).alias("header"))
        .select("file_name", _places(F.col("header")).alias("places"))
    )
    return (
        records.where("record_no > 0")
        .join(headers, "file_name")
        .select("file_name", "record_no", "places", _cells(F.col("record")).alias("cells"))
        .select("file_name", "record_no", *_named_cells(F.col("places"), F.col("cells")))
    )
