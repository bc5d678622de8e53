"""Java-compatible splitting, parsing, formatting and lengths."""

from __future__ import annotations

import math
import random
import struct

import pytest

from thermline.functions import (
    is_java_double,
    java_double_string,
    java_split_tokens,
    parse_java_double,
    parse_java_long,
    utf16_length,
)
from thermline.functions.pyparse import java_split, parse_line_default_zero


def one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_split_tokens_like_java(spark):
    lines = ["a b  ", " a  b", "", "  ", "a\tb c", "x"]
    got = one(spark, java_split_tokens("v", " "), lines)
    assert got == [["a", "b"], ["", "a", "", "b"], [""], [], ["a\tb", "c"], ["x"]]
    assert [java_split(s, " ") for s in lines] == got


def test_parse_long_rules(spark):
    values = ["1", "+5", "-5", " 5", "5 ", "1.5", "9223372036854775807", "9223372036854775808", "", "0x10"]
    got = one(spark, parse_java_long("v"), values)
    assert got == [1, 5, -5, None, None, None, 9223372036854775807, None, None, None]


def test_parse_double_rules(spark):
    values = ["35.0", " 21.5", "1e3", "1.5d", "2F", "NaN", "-Infinity", "+Infinity", "n/a", "inf", "33,8", "1.", ".5", "."]
    got = one(spark, parse_java_double("v"), values)
    expect = [35.0, 21.5, 1000.0, 1.5, 2.0, float("nan"), float("-inf"), float("inf"), None, None, None, 1.0, 0.5, None]
    for g, e in zip(got, expect):
        if e is None:
            assert g is None
        elif math.isnan(e):
            assert math.isnan(g)
        else:
            assert g == e
    assert one(spark, is_java_double("v"), ["35.0\r", "﻿1"]) == [True, False]


def java_text(x: float) -> str:
    """Java's Double.toString, derived from Python's shortest repr."""
    if x != x:
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    mantissa, _, exp = repr(abs(x)).partition("e")
    e = int(exp or 0)
    ip, _, fp = mantissa.partition(".")
    digits = (ip + fp).lstrip("0").rstrip("0") or "0"
    e += len(ip.lstrip("0")) - 1 if ip.strip("0") else -((len(fp) - len(fp.lstrip("0"))) + 1)
    if 1e-3 <= abs(x) < 1e7:
        if e >= 0:
            return sign + digits[: e + 1].ljust(e + 1, "0") + "." + (digits[e + 1 :] or "0")
        return sign + "0." + "0" * (-e - 1) + digits
    return sign + digits[0] + "." + (digits[1:] or "0") + "E" + str(e)


def test_java_double_text_examples(spark):
    values = [35.0, -127.0, 85.0, 1e7, 9999999.0, 1e-3, 9.99e-4, 21.8, 1e23, 123456789.123, float("nan"), float("inf"), -0.0]
    got = one(spark, java_double_string("v"), values, "v double")
    assert got[:10] == ["35.0", "-127.0", "85.0", "1.0E7", "9999999.0", "0.001", "9.99E-4", "21.8", "1.0E23", "1.23456789123E8"]
    assert got[10:] == ["NaN", "Infinity", "-0.0"]
    assert one(spark, java_double_string("v"), [None], "v double") == ["null"]


def test_java_double_text_matches_shortest_repr(spark):
    rnd = random.Random(11)
    values = [round(rnd.uniform(-150, 150), 1) for _ in range(2000)]
    values += [rnd.uniform(-1, 1) * 10 ** rnd.randint(-12, 15) for _ in range(2000)]
    values += [struct.unpack("d", struct.pack("Q", rnd.getrandbits(64)))[0] for _ in range(500)]
    values = [v for v in values if v == v and not math.isinf(v) and abs(v) > 1e-300]
    got = one(spark, java_double_string("v"), values, "v double")
    wrong = [(v, g) for v, g in zip(values, got) if g != java_text(v)]
    # Two 16-digit candidates can both read back; the rare upper pick is a known limit.
    assert len(wrong) <= len(values) // 1000, wrong[:5]
    one_decimal = [g for v, g in zip(values[:2000], got[:2000]) if g != java_text(v)]
    assert one_decimal == []


def test_utf16_length(spark):
    values = ["", "ab", "é", "é", "\U0001F600x", " a "]
    assert one(spark, utf16_length("v"), values) == [0, 2, 2, 1, 3, 3]


@pytest.mark.parametrize(
    "line,expected",
    [
        ("a,1", ("a", 1, 0.0)),
        ("a,1,", ("a", 1, 0.0)),
        ("a,1,,x", ("a", 1, 0.0)),
        ("a,1,2.0,x", ("a", 1, 2.0)),
        ("a, 1,2.0", None),
        ("a,1,  ", None),
        ("a", None),
        ("", None),
    ],
)
def test_python_line_parser(line, expected):
    r = parse_line_default_zero(line)
    if expected is None:
        assert r["error"] is not None and r["sensor_id"] is None
    else:
        assert (r["sensor_id"], r["ts"], r["temperature"]) == expected and r["error"] is None


def test_trailing_carriage_return_stays_a_token(spark):
    lines = ["a b \r", "x\r", " \r"]
    got = one(spark, java_split_tokens("v", " "), lines)
    assert got == [["a", "b", "\r"], ["x\r"], ["", "\r"]]
    assert [java_split(s, " ") for s in lines] == got
    assert one(spark, parse_java_long("v"), ["5\r", "5"]) == [None, 5]
