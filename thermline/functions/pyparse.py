"""Per-row Python versions of the line rules, for the user-function surfaces.

These mirror :mod:`thermline.functions.numbers` and
:mod:`thermline.functions.javatext` one row at a time. The built-in operators
never use them; they exist so that caller-style functions (a map, a
predicate, a flat-map) can apply the same rules inside Arrow batches.
"""

from __future__ import annotations

import re

_LONG = re.compile(r"[+-]?[0-9]+\Z")
_DOUBLE = re.compile(r"[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\Z")
_JAVA_TRIM = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+\Z")
_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1


def java_split(s: str, sep: str) -> list[str]:
    """``s.split(sep)`` for a one-character literal separator."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_long(s: str | None) -> int | None:
    if s is None or not _LONG.match(s):
        return None
    v = int(s)
    return v if _LONG_MIN <= v <= _LONG_MAX else None


def java_double(s: str | None) -> float | None:
    if s is None:
        return None
    t = _JAVA_TRIM.sub("", s)
    if not _DOUBLE.match(t):
        return None
    body = t.rstrip("fFdD") if t[-1:] in "fFdD" and not t.endswith("Infinity") else t
    if body.lstrip("+-") == "NaN":
        return float("nan")
    if body.lstrip("+-") == "Infinity":
        return float("-inf") if body.startswith("-") else float("inf")
    return float(body)


def parse_line_default_zero(line: str | None) -> dict:
    """The lenient line parser: a missing or empty temperature reads as 0.0.

    Returns sensor_id, ts, temperature and error (null when the line parses).
    """
    bad = {"sensor_id": None, "ts": None, "temperature": None}
    if line is None or line == "":
        return {**bad, "error": "empty line"}
    parts = java_split(line, ",")
    if len(parts) < 2:
        return {**bad, "error": "missing fields"}
    ts = java_long(parts[1])
    if ts is None:
        return {**bad, "error": "bad timestamp"}
    if len(parts) == 2 or parts[2] == "":
        return {"sensor_id": parts[0], "ts": ts, "temperature": 0.0, "error": None}
    t = java_double(parts[2])
    if t is None:
        return {**bad, "error": "bad temperature"}
    return {"sensor_id": parts[0], "ts": ts, "temperature": t, "error": None}
