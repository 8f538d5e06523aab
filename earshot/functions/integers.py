"""Reading integer text the way Python's ``int()`` reads it.

Play events carry durations as text (CSV cells, JSON strings). A value is an
integer when it is optional white space, an optional sign, decimal digits of
any script with single underscores between digits, and optional white space;
it must also fit in 64 bits. Everything is a JVM-side column expression.
"""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from earshot.functions.sqltext import lit

# Characters Python treats as white space around a number (str.isspace).
_PY_SPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

_INT_TEXT = rf"^{_PY_SPACE_CLASS}*([+-]?[0-9]+(?:_[0-9]+)*){_PY_SPACE_CLASS}*$"



@functools.lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII digit.

    The table is derived from the Unicode database by rule rather than listed.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits_sql(text: str) -> str:
    """SQL: replace decimal digits of every script by their ASCII counterparts."""
    src, dst = _digit_translation()
    return f"translate({text}, {lit(src)}, {lit(dst)})"


def int_from_text_sql(text: str) -> str:
    """SQL: bigint value of integer text ``text``, or null when it is not an integer.

    ``' 12 '``, ``'+5'``, ``'-5'``, ``'1_000'`` and full-width digits read;
    ``'12.5'``, ``'1e3'``, ``''`` and values past 64 bits give null. Plain
    ASCII digits, the common case, need neither translation nor extraction.
    """
    digits = f"regexp_extract({ascii_digits_sql(text)}, {lit(_INT_TEXT)}, 1)"
    return (
        f"CASE WHEN {text} RLIKE '^[0-9]{{1,18}}$' THEN CAST({text} AS BIGINT) "
        f"ELSE TRY_CAST(regexp_replace(nullif({digits}, ''), '_', '') AS BIGINT) END"
    )


def int_from_text(column: str) -> Column:
    """Column version of :func:`int_from_text_sql` for a named column."""
    return F.expr(int_from_text_sql(f"`{column}`"))
