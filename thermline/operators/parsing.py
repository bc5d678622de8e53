"""Parsing raw ``id,timestamp,temperature`` lines into typed readings.

The rule is Java's: ``line.split(",")`` (trailing empty fields dropped), then
``Long.valueOf`` on the second field and ``Double.valueOf`` on the third.
Extra fields are ignored; the id is the first field exactly as sent. Lines are
never trimmed as a whole, so a byte-order mark stays part of the id and a
header line or a lone carriage return is simply a bad line.

Everything is a projection over built-in expressions, so the same function
serves batch tables and streaming frames, and Catalyst can push any later
filter on the raw columns into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermline.functions import (
    is_java_double,
    java_split_nonempty_fields,
    parse_java_double,
    parse_java_long,
)

MODES = ("keep", "drop", "fail")


def _fields(value: Column) -> tuple[Column, Column, Column, Column, Column]:
    parts = java_split_nonempty_fields(value, ",")
    n = F.size(parts)
    f0 = F.get(parts, 0)
    f1 = F.get(parts, 1)
    f2 = F.get(parts, 2)
    return parts, n, f0, f1, f2


def _split_once(lines: DataFrame, keep: list[str], value_col: str) -> DataFrame:
    """Project the comma fields once, then the typed fields once.

    Two projections (fields ``_n``, ``_f0``, ``_f1``, ``_f2``; then ``_ts`` and
    ``_t``) keep each regular expression evaluated once per line and keep the
    generated code small; the parse expressions below only test nulls.
    """
    _, n, f0, f1, f2 = _fields(F.col(value_col))
    fields = lines.select(*keep, F.col(value_col), n.alias("_n"), f0.alias("_f0"), f1.alias("_f1"), f2.alias("_f2"))
    return fields.select(
        *keep,
        F.col(value_col),
        "_n",
        "_f0",
        "_f2",
        parse_java_long(F.col("_f1")).alias("_ts"),
        parse_java_double(F.col("_f2")).alias("_t"),
    )


def parse_fields(default_zero: bool = False) -> dict[str, Column]:
    """Parse expressions over the columns made by :func:`_split_once`."""
    n, ts, t, f2 = F.col("_n"), F.col("_ts"), F.col("_t"), F.col("_f2")
    head_ok = (n >= 2) & ts.isNotNull()
    temperature = t
    if default_zero:
        missing = (n == 2) | ((n >= 3) & (f2 == F.lit("")))
        ok = head_ok & (((n >= 3) & t.isNotNull()) | missing)
        temperature = F.when(missing, F.lit(0.0)).otherwise(t)
    else:
        ok = head_ok & (n >= 3) & t.isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    return {
        "ok": ok,
        "sensor_id": F.when(ok, F.col("_f0")),
        "ts": F.when(ok, ts),
        "temperature": F.when(ok, temperature).cast("double"),
    }


def parse_columns(value: Column, default_zero: bool = False) -> dict[str, Column]:
    """Expressions ``ok``, ``sensor_id``, ``ts``, ``temperature`` for one line.

    With ``default_zero`` a missing or empty third field reads as 0.0, as the
    lenient parser variant does; a third field of spaces or text is still bad.
    """
    _, n, f0, f1, f2 = _fields(value)
    return _parse(n, f0, f1, f2, default_zero)


def _parse(n: Column, f0: Column, f1: Column, f2: Column, default_zero: bool) -> dict[str, Column]:
    ts = parse_java_long(f1)
    head_ok = (n >= 2) & ts.isNotNull()
    temp_ok = (n >= 3) & is_java_double(f2)
    temperature = parse_java_double(f2)
    if default_zero:
        missing = (n == 2) | ((n >= 3) & (f2 == F.lit("")))
        ok = head_ok & (temp_ok | missing)
        temperature = F.when(missing, F.lit(0.0)).otherwise(temperature)
    else:
        ok = head_ok & temp_ok
    ok = F.coalesce(ok, F.lit(False))
    return {
        "ok": ok,
        "sensor_id": F.when(ok, f0),
        "ts": F.when(ok, ts),
        "temperature": F.when(ok, temperature).cast("double"),
    }


def parse_sensor_lines(
    lines: DataFrame,
    value_col: str = "value",
    keep: list[str] | None = None,
    mode: str = "keep",
    default_zero: bool = False,
) -> DataFrame:
    """Parse non-empty lines into ``keep + [ok, sensor_id, ts, temperature]``.

    ``mode``: ``keep`` flags bad lines (``ok`` false, typed fields null),
    ``drop`` returns only good lines without ``ok``, ``fail`` raises a query
    error at the first bad line. Null and empty values are skipped.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    keep = list(keep) if keep is not None else [c for c in lines.columns if c != value_col]
    v = F.col(value_col)
    fields = _split_once(lines.where(v.isNotNull() & (v != F.lit(""))), keep, value_col)
    cols = parse_fields(default_zero=default_zero)
    if mode == "drop":
        # A filter on ``ok`` would be pushed below the parsing and repeat it.
        parsed = F.array(F.struct(*[expr.alias(name) for name, expr in cols.items()]))
        return fields.select(*keep, F.inline(F.filter(parsed, lambda p: p["ok"]))).drop("ok")
    out = fields.select(*keep, F.col(value_col), *[expr.alias(name) for name, expr in cols.items()])
    if mode != "fail":
        out = out.drop(value_col)
    if mode == "fail":
        # A filter, not a projection: a dropped check column would be pruned.
        check = F.when(F.col("ok"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unparsable sensor line: "), F.col(value_col))).cast("boolean")
        )
        return out.where(check).drop("ok", value_col)
    return out


def flag_lines(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Every non-empty line with ``keep``, the raw value, ``ok`` and the typed fields.

    Parse once with this (and persist it) when both the good readings and the
    quarantined lines are needed: :func:`good_rows` and :func:`bad_rows` are
    then plain filters.
    """
    keep = list(keep) if keep is not None else [c for c in lines.columns if c != value_col]
    v = F.col(value_col)
    fields = _split_once(lines.where(v.isNotNull() & (v != F.lit(""))), keep, value_col)
    cols = parse_fields()
    return fields.select(*keep, F.col(value_col), *[expr.alias(name) for name, expr in cols.items()])


def good_rows(flagged: DataFrame, value_col: str = "value") -> DataFrame:
    """Parsed readings from :func:`flag_lines`."""
    return flagged.where("ok").drop("ok", value_col)


def bad_rows(flagged: DataFrame, keep: list[str], value_col: str = "value") -> DataFrame:
    """Quarantined lines, unchanged, from :func:`flag_lines`."""
    return flagged.where(~F.col("ok")).select(*keep, value_col)


def quarantine(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """The non-empty lines that do not parse, unchanged, with ``keep`` columns."""
    keep = list(keep) if keep is not None else [c for c in lines.columns if c != value_col]
    v = F.col(value_col)
    fields = _split_once(lines.where(v.isNotNull() & (v != F.lit(""))), keep, value_col)
    return fields.where(~parse_fields()["ok"]).select(*keep, v.alias(value_col))


def parse_or_error(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per line, empty ones included: lenient parse plus an ``error`` text.

    Lines the zero-default parser accepts carry a null ``error``; all others
    carry null fields and a description of why they failed.
    """
    keep = list(keep) if keep is not None else [c for c in lines.columns if c != value_col]
    v = F.col(value_col)
    cols = parse_columns(v, default_zero=True)
    _, n, _, f1, _ = _fields(v)
    reason = (
        F.when(v.isNull(), F.lit("null line"))
        .when(v == F.lit(""), F.lit("empty line"))
        .when(n < 2, F.lit("missing fields"))
        .when(parse_java_long(f1).isNull(), F.lit("bad timestamp"))
        .otherwise(F.lit("bad temperature"))
    )
    ok = F.coalesce(cols["ok"], F.lit(False))
    return lines.select(
        *keep,
        cols["sensor_id"].alias("sensor_id"),
        cols["ts"].alias("ts"),
        cols["temperature"].alias("temperature"),
        F.when(~ok, reason).alias("error"),
    )
