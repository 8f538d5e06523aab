"""Parsing message values as JSON and reading their members with Python semantics.

A message value is parsed into a VARIANT once; members are read with
``try_variant_get(..., 'variant')``, which is SQL null only when the member is
absent, while a JSON ``null`` member is a variant null. That keeps *absent*,
*null* and *empty* apart, as the event producers and consumers do.

Strictness:

* the text is parsed as the first of two array elements, the second being the
  text's own hash. It must come back as that, so trailing text, a second value
  or a bracket that ends the array early is an error;
* duplicate member names are accepted and the last one wins (see
  :func:`allow_duplicate_keys`);
* the bare number literals ``NaN``, ``Infinity`` and ``-Infinity`` are
  accepted as values. The VARIANT parser refuses them, so when a first parse
  fails they are rewritten outside string literals into marker strings and
  parsed again; the markers read back as the literal's JSON text and never
  as a number. A marker holds the hash of the whole text, so that no string
  in the text is taken for one.

Expressions are written as SQL text (see :mod:`earshot.functions.sqltext`)
and every intermediate value is its own column, computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.integers import int_from_text_sql
from earshot.functions.sqltext import ident, lit

# Marker prefix for non-finite number literals (NUL cannot occur raw in valid JSON text).
_NONFINITE_MARK = "\u0000"

# A JSON string literal, matched whole so that nothing inside it is rewritten.
_STRING_LITERAL = r'("(?:[^"\\]++|\\.)*+")'
# A non-finite literal as a whole word that isn't a member name; the parser checks its place.
_NONFINITE_VALUE = r"(?<![\w.+-])(-?Infinity|NaN)(?![\w.+-])(?![ \t\n\r]*+:)"
_SPLIT = "\u0001"
# Java replacement text for a tagged literal, before and after the hash: the JSON string "\u0000<hash><literal>".
_MARKED_REPLACEMENT = ('"' + "\\\\" + "u0000", '$1"')


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let ``parse_json`` accept repeated member names, the last one winning.

    Message values may repeat a member (the last occurrence is the one that
    counts), which the VARIANT parser refuses unless this session setting is
    on. The setting is read whenever a plan holding the parse is analyzed,
    which can happen again later (for example when the frame takes part in a
    self-join), so it stays on for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _rewrite_nonfinite(text: str, hashed: str) -> str:
    """SQL: bare NaN / Infinity values turned into marker strings with the hash of ``hashed``, string literals left alone.

    Step one tags every string literal and every non-finite literal with a
    separator byte; step two turns tagged literals into marker
    strings; step three drops the remaining tags.
    """
    pattern = lit(_STRING_LITERAL + "|" + _NONFINITE_VALUE)
    tagged = f"regexp_replace({text}, {pattern}, {lit('$1' + _SPLIT + '$2')})"
    before, after = map(lit, _MARKED_REPLACEMENT)
    marker = f"concat({before}, xxhash64({hashed}), {after})"
    marked = f"regexp_replace({tagged}, {lit(_SPLIT + '(-?Infinity|NaN)')}, {marker})"
    return f"regexp_replace({marked}, {lit(_SPLIT)}, '')"


def with_single_json(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``, the array VARIANT ``[value, hash of the text]`` parsed from JSON text ``text_col``.

    The retry with non-finite literals rewritten only runs for texts whose
    first parse failed. Call :func:`allow_duplicate_keys` first. Use
    :func:`is_single_value_sql` and :func:`single_value_sql` on the result.
    """
    text = ident(text_col)
    wrapped = f"concat('[', {text}, ',', xxhash64({text}), ']')"
    first = df.selectExpr("*", f"try_parse_json({wrapped}) AS _first_parse")
    return first.selectExpr(
        "*",
        f"CASE WHEN _first_parse IS NOT NULL THEN _first_parse "
        f"WHEN NOT contains({text}, {lit(_SPLIT)}) AND {text} RLIKE 'NaN|Infinity' "
        f"THEN try_parse_json({_rewrite_nonfinite(wrapped, text)}) END AS {ident(out_col)}",
    ).drop("_first_parse")


def is_single_value_sql(wrapper: str, text: str) -> str:
    """SQL: true when the wrapper holds one value and the hash of ``text``, and nothing else."""
    return (
        f"({wrapper} IS NOT NULL AND try_variant_get({wrapper}, '$[0]', 'variant') IS NOT NULL "
        f"AND coalesce(try_variant_get({wrapper}, '$[1]', 'bigint') = xxhash64({text}), false) "
        f"AND try_variant_get({wrapper}, '$[2]', 'variant') IS NULL)"
    )


def single_value_sql(wrapper: str) -> str:
    return f"try_variant_get({wrapper}, '$[0]', 'variant')"


def starts_object_sql(text: str) -> str:
    """SQL: true when the first non-blank character of JSON text opens an object."""
    return f"{text} RLIKE {lit(chr(94) + '[ ' + chr(9) + chr(10) + chr(13) + ']*' + chr(92) + '{')}"


def with_members(df: DataFrame, obj_col: str, names: list[str]) -> DataFrame:
    """Stage members of a VARIANT object as columns, each looked up once.

    For member ``n`` adds ``_m_n`` (the member VARIANT), ``_t_n`` (its type,
    from ``schema_of_variant``: ``STRING``, ``VOID`` for JSON null, a number
    type, ``BOOLEAN``, ``ARRAY<...>`` or ``OBJECT<...>``; null when absent) and
    ``_s_n`` (its value when it is a string). The :class:`Member` accessors
    dispatch on the type, so JSON text is rendered only for the rare
    non-string values that need it.
    """
    obj = ident(obj_col)
    looked_up = df.selectExpr(
        "*",
        *[f"try_variant_get({obj}, {lit('$.' + n)}, 'variant') AS {ident('_m_' + n)}" for n in names],
    )
    typed = looked_up.selectExpr(
        "*", *[f"schema_of_variant({ident('_m_' + n)}) AS {ident('_t_' + n)}" for n in names]
    )
    return typed.selectExpr(
        "*",
        *[
            f"CASE WHEN {ident('_t_' + n)} = 'STRING' "
            f"THEN try_variant_get({ident('_m_' + n)}, '$', 'string') END AS {ident('_s_' + n)}"
            for n in names
        ],
    )


def member_types(df: DataFrame, obj_col: str, columns: list[str]) -> DataFrame:
    """One row per member of a VARIANT object: its name ``field`` and JSON ``type``, after the ``columns``.

    The type is ``null``, ``boolean``, ``string``, ``array``, ``object``, ``integer`` or ``float``. VARIANT keeps
    whole floats and very long integers alike, so the text ``_text`` is read again for members of these kinds only.
    """
    kept = [ident(c) for c in columns]
    members = df.selectExpr(
        *kept, "_text", f"explode(try_variant_get({ident(obj_col)}, '$', 'map<string,variant>')) AS (field, _member)"
    )
    typed = members.selectExpr("*", "schema_of_variant(_member) AS _type")
    string = "try_variant_get(_member, '$', 'string')"
    written = "element_at(filter(map_entries(from_json(_text, 'map<string,string>')), x -> x.key = field), -1).value"
    return typed.selectExpr(
        *kept,
        "field",
        "CASE WHEN _type = 'VOID' THEN 'null' WHEN _type = 'BOOLEAN' THEN 'boolean' WHEN _type = 'BIGINT' THEN 'integer' "
        f"WHEN _type = 'STRING' THEN CASE WHEN ({_nonfinite_text(string)}) IS NULL THEN 'string' ELSE 'float' END "
        "WHEN _type LIKE 'ARRAY%' THEN 'array' WHEN _type LIKE 'OBJECT%' THEN 'object' "
        f"WHEN (_type = 'DOUBLE' OR _type LIKE '%,0)') AND {written} RLIKE '^-?[0-9]+$' THEN 'integer' "
        "ELSE 'float' END AS type",
    )


def _nonfinite_text(s: str) -> str:
    """SQL: the JSON text of a marked non-finite literal, else null. ``_text`` is the whole text."""
    literal = f"substring({s}, 2 + length(CAST(xxhash64(_text) AS STRING)), 12)"
    return (
        f"CASE WHEN startswith({s}, {lit(_NONFINITE_MARK)}) "
        f"AND startswith({s}, concat({lit(_NONFINITE_MARK)}, xxhash64(_text))) THEN {literal} END"
    )


class Member:
    """Python-semantics views, as SQL text, of a member staged by :func:`with_members`."""

    def __init__(self, name: str):
        self.name = name
        self.m = ident(f"_m_{name}")
        self.t = ident(f"_t_{name}")
        self.s = ident(f"_s_{name}")

    @property
    def present(self) -> str:
        return f"({self.t} IS NOT NULL)"

    def _container(self) -> str:
        return f"({self.t} LIKE 'ARRAY%' OR {self.t} LIKE 'OBJECT%')"

    @property
    def string(self) -> str:
        """The value if it is a string, else null."""
        return f"CASE WHEN ({_nonfinite_text(self.s)}) IS NULL THEN {self.s} END"

    @property
    def text(self) -> str:
        """Strings as they are, JSON null as null, other values as compact JSON text."""
        return (
            f"CASE WHEN {self.t} = 'VOID' THEN CAST(NULL AS STRING) "
            f"WHEN {self.t} = 'STRING' THEN coalesce({_nonfinite_text(self.s)}, {self.s}) "
            f"WHEN {self.t} IS NOT NULL THEN {self._json_text()} END"
        )

    def _json_text(self) -> str:
        """The value as written in the payload column ``_text``, or rebuilt where that reads another value."""
        written = f"get_json_object(_text, {lit('$.' + self.name)})"
        return f"CASE WHEN to_json(try_parse_json({written})) = to_json({self.m}) THEN {written} ELSE to_json({self.m}) END"

    @property
    def truthy(self) -> str:
        """Python truthiness: absent, null, false, 0, 0.0, '', [] and {} are falsy."""
        t, m = self.t, self.m
        return (
            f"CASE WHEN {t} IS NULL OR {t} = 'VOID' THEN false "
            f"WHEN {t} = 'STRING' THEN {self.s} <> '' "
            f"WHEN {t} = 'BOOLEAN' THEN coalesce(try_variant_get({m}, '$', 'boolean'), false) "
            f"WHEN {self._container()} THEN to_json({m}) NOT IN ('[]', '{{}}') "
            f"ELSE coalesce(try_variant_get({m}, '$', 'double') <> 0, true) END"
        )

    @property
    def integer(self) -> str:
        """``int(value)`` as bigint, or null where Python's ``int`` would fail.

        Integers stay, finite fractions truncate toward zero, ``true`` is 1 and
        ``false`` 0, integer text is read; null, other text, non-finite numbers,
        arrays, objects and values past 64 bits give null.
        """
        t, s = self.t, self.s
        return (
            f"CASE WHEN {t} = 'STRING' THEN CASE WHEN ({_nonfinite_text(s)}) IS NULL "
            f"THEN {int_from_text_sql(s)} END "
            f"WHEN {t} IS NULL OR {t} = 'VOID' OR {self._container()} THEN CAST(NULL AS BIGINT) "
            f"ELSE try_variant_get({self.m}, '$', 'bigint') END"
        )
