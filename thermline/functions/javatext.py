"""String splitting and length with the rules of ``java.lang.String``.

Readings and word lines were produced and consumed by JVM programs, so the
operators reproduce Java's ``String.split`` (trailing empty pieces dropped) and
its UTF-16 ``length()`` exactly, using only built-in Spark expressions so the
work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_split_tokens(value: Column | str, sep: str = " ") -> Column:
    """``value.split(sep)`` for a single literal separator character.

    Leading and inner empty tokens are kept, trailing empty tokens are
    dropped, an empty string gives ``[""]`` and a string made only of
    separators gives ``[]``. Null stays null.
    """
    v = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(v, F.lit(sep))
    return (
        F.when(v.isNull(), F.lit(None))
        .when((v != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _regex_escape(sep), -1))
    )


def java_split_nonempty_fields(value: Column | str, sep: str = ",") -> Column:
    """Fields of ``value.split(sep)``: the same rule as :func:`java_split_tokens`."""
    return java_split_tokens(value, sep)


def utf16_length(value: Column | str) -> Column:
    """Number of UTF-16 code units, as Java's ``String.length()`` counts them.

    Spark's ``length`` counts code points, so characters outside the Basic
    Multilingual Plane would count 1 instead of 2.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (F.octet_length(F.encode(v, "UTF-16BE")) / F.lit(2)).cast("int")


def _regex_escape(sep: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\-/" else c for c in sep)
