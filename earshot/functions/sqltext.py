"""Helpers for writing column expressions as Spark SQL text.

Large expression trees (the message decoder has hundreds of nodes per
column) are cheaper to hand to Spark as SQL text, parsed once inside the
JVM, than to assemble node by node from Python.
"""

from __future__ import annotations


def lit(value: str) -> str:
    """A Spark SQL string literal holding exactly ``value``."""
    out = []
    for ch in value:
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ord(ch) < 0x20:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def ident(name: str) -> str:
    """A quoted column name."""
    return "`" + name.replace("`", "``") + "`"
