"""Column expressions: integer text, rounding, hour labels and report lines."""

from __future__ import annotations

import random

import model
from pyspark.sql import functions as F

from earshot.functions import  int_from_text, minutes
from earshot.operators.windows import report_line


def _column(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_text_follows_python_int(spark):
    values = [
        "12", " 12 ", "+5", "-5", "0", "007", "1_000", "1__0", "_1", "1_", "12.5", "1e3", "abc",
        "", " ", "\t7\n", " 8　", "１２", "٣", "9223372036854775807",
        "9223372036854775808", "-9223372036854775808", "-9223372036854775809",
        "99999999999999999999999", "4 500", "0x10", "+-1", "١_٢",
    ]
    got = _column(spark, values, "string", lambda c: int_from_text("v"))
    assert got == [model.py_int(v) for v in values]



def test_rounding_table(spark):
    ms = [300, 900, 1500, 2700, 4500, 7500, 22500, 0, -300, -900, 2274523]
    got = _column(spark, ms, "bigint", minutes)
    assert got == [model.minutes(m) for m in ms]
    assert got[:7] == [0.01, 0.01, 0.03, 0.04, 0.07, 0.12, 0.38]


def test_report_line(spark):
    # Artist names below are made up for the test.
    rows = [("Mirelo", 150000), (None, 5), ("x" * 50, -1234567), ("リネハラ🎵", 10**12), ("", 0)]
    df = spark.createDataFrame(rows, "a string, t bigint")
    got = [r[0] for r in df.select(report_line(F.col("a"), F.col("t"))).collect()]
    assert got == [model.report_line(a, t) for a, t in rows]
    assert got[0] == "🎵 Artist: Mirelo" + " " * 34 + " | Total ms:    150,000 | Minutes:    2.5"
