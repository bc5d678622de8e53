"""Number parsing and printing with the rules of ``java.lang.Long`` and ``Double``.

Sensor lines are written as ``id,timestamp,temperature`` by JVM gateways and
read back with ``Long.valueOf`` / ``Double.valueOf``; messages carry
temperatures printed by ``Double.toString``. Spark's own casts are more
lenient (``" 5"`` is a valid long, ``inf`` a valid double) and, on JDK 17,
``cast(double as string)`` is not always the shortest round-trip form
(``1e23`` prints as ``9.999999999999999E22``). These expressions close both
gaps with built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (end of input): Java's $ would also match before a final
# line terminator, so "5\r" would pass as a number.
# Characters that Java's String.trim() removes: every code point up to U+0020.
_JAVA_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Long.valueOf: optional sign and ASCII decimal digits, nothing else.
_LONG_RE = r"^[+-]?[0-9]+\z"
# Double.valueOf after trim: signed decimal with optional fraction, exponent
# and float/double suffix, or NaN / Infinity.
_DOUBLE_RE = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\z"


def _c(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_java_long(value: Column | str) -> Column:
    """True when ``Long.valueOf(value)`` would succeed (sign, digits, 64-bit range)."""
    v = _c(value)
    return F.coalesce(v.rlike(_LONG_RE) & v.try_cast("bigint").isNotNull(), F.lit(False))


def parse_java_long(value: Column | str) -> Column:
    """``Long.valueOf(value)``, or null where Java would throw."""
    v = _c(value)
    return F.when(v.rlike(_LONG_RE), v.try_cast("bigint"))


def _java_trim(v: Column) -> Column:
    return F.regexp_replace(v, _JAVA_TRIM, "")


def is_java_double(value: Column | str) -> Column:
    """True when ``Double.valueOf(value)`` would succeed (decimal forms only)."""
    return F.coalesce(_java_trim(_c(value)).rlike(_DOUBLE_RE), F.lit(False))


def parse_java_double(value: Column | str) -> Column:
    """``Double.valueOf(value)``, or null where Java would throw."""
    t = _java_trim(_c(value))
    body = F.regexp_replace(t, r"[fFdD]\z", "")
    return F.when(t.rlike(_DOUBLE_RE), body.try_cast("double"))


def java_double_string(value: Column | str) -> Column:
    """``String.valueOf(Double)``: Java's text for a double, ``null`` for null.

    Shortest digits that read back to the same value, at least one fractional
    digit, plain notation for magnitudes in [1e-3, 1e7) and ``d.dddE±n``
    otherwise, plus ``NaN``, ``Infinity`` and ``-Infinity``.
    """
    x = _c(value)
    jvm = x.cast("string")
    mantissa_digits = F.regexp_replace(F.regexp_replace(jvm, "E.*$", ""), "[^0-9]", "")
    significant = F.length(F.regexp_replace(mantissa_digits, "^0+|0+$", ""))
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))) | (x == F.lit(0.0)), jvm)
        # Java's text always has a '.', so 16 characters hold at most 15 digits.
        .when(F.length(jvm) <= 16, jvm)
        .when(significant <= 15, jvm)
        .otherwise(_shortest_java_text(x))
    )


def _shortest_java_text(x: Column) -> Column:
    """Shortest round-trip text for finite non-zero doubles, in Java's layout.

    The first of 15, 16 or 17 significant digits that reads back to ``x`` is
    the shortest form (Java keeps two digits where one would do, as in
    ``4.9E-324``). Intermediate values are bound once through
    ``transform`` over a one-element array, which keeps this rarely taken
    branch small enough for whole-stage code generation of the caller.
    """
    f15 = F.format_string("%.14e", x)
    f16 = F.format_string("%.15e", x)
    f17 = F.format_string("%.16e", x)
    # Java's %e rounds an already rounded digit string, so the neighbour
    # obtained by truncating the 17-digit form is tried as well.
    t16 = F.regexp_replace(f17, "[0-9]e", "e")
    t15 = F.regexp_replace(f17, "[0-9]{2}e", "e")
    f = (
        F.when(f15.cast("double") == x, f15)
        .when(t15.cast("double") == x, t15)
        .when(f16.cast("double") == x, f16)
        .when(t16.cast("double") == x, t16)
        .otherwise(f17)
    )
    sci_parts = F.struct(
        x.alias("x"),
        F.regexp_replace(
            F.concat(F.regexp_extract(f, r"^-?([0-9])\.", 1), F.regexp_extract(f, r"\.([0-9]*)e", 1)),
            "(?<=.)0+$",
            "",
        ).alias("d"),
        F.regexp_extract(f, r"e([+-][0-9]+)$", 1).cast("int").alias("e"),
    )
    return F.element_at(F.transform(F.array(sci_parts), lambda p: _render(p["x"], p["d"], p["e"])), 1)


def _render(x: Column, digits: Column, e: Column) -> Column:
    """Java's layout of ``digits`` (d1d2…dk) times 10^(``e`` - k + 1)."""
    k = F.length(digits)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    plain_pos = F.concat(
        F.when(k > e + 1, F.substr(digits, F.lit(1), e + 1)).otherwise(F.rpad(digits, e + 1, F.lit("0"))),
        F.lit("."),
        F.when(k > e + 1, _tail(digits, e + 2)).otherwise(F.lit("0")),
    )
    plain_neg = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    sci = F.concat(
        F.substr(digits, F.lit(1), F.lit(1)),
        F.lit("."),
        F.when(k > 1, _tail(digits, F.lit(2))).otherwise(F.lit("0")),
        F.lit("E"),
        e.cast("string"),
    )
    ax = F.abs(x)
    body = F.when((ax >= F.lit(1e-3)) & (ax < F.lit(1e7)), F.when(e >= 0, plain_pos).otherwise(plain_neg)).otherwise(
        sci
    )
    return F.concat(sign, body)


def _tail(s: Column, start: Column) -> Column:
    """Suffix of ``s`` from 1-based position ``start`` (both columns)."""
    return F.substr(s, start, F.length(s))
