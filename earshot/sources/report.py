"""The window report sink: report lines as UTF-8 text files, or the console."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_report_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ``line`` column as text files, one line per row, nothing cut."""
    lines.select("line").write.mode(mode).option("lineSep", "\n").text(path)


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """A report folder read back as ``line`` rows."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def print_report_lines(lines: DataFrame) -> None:
    """Print every report line to standard output (the console sink), one partition at a time."""
    for row in lines.select("line").toLocalIterator():
        print(row.line)
