"""Parsing raw sensor lines into readings."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException

from thermline.operators import parsing

# Made-up gateway lines covering the faults seen in landed files.
LINES = [
    (1, "Sensor_1,1547718291,11.4"),
    (2, "id,timestamp,temperature"),
    (3, "﻿Sensor_2,1547718291,32.5"),
    (4, "Sensor_3,1547718292,33.0\r"),
    (5, "\r"),
    (6, "Sensor_4,1547718293,"),
    (7, "Sensor_5,1547718294"),
    (8, "Sensor_6, 1547718295,1.0"),
    (9, "Sensor_7,1547718296,NaN"),
    (10, "Sensor_8,1547718297,n/a"),
    (11, "Sensor_9,1547718298.5,1.0"),
    (12, "Sensor_10;1547718299;20,4"),
    (13, "Sensor_11,1547718300,21.5,ok"),
    (14, ""),
    (15, ",1547718301,1e3"),
    (16, "Sensor_12,1547718302,,x"),
    (17, "Sensor_13,+1547718303,-Infinity"),
    (18, ",,,"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "line_no bigint, value string")


def rows(df, cols):
    return {r["line_no"]: tuple(r[c] for c in cols) for r in df.collect()}


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def test_keep_mode_flags_bad_lines(lines):
    out = rows(parsing.parse_sensor_lines(lines, mode="keep"), ["ok", "sensor_id", "ts", "temperature"])
    assert 14 not in out  # empty lines are skipped
    good = {k for k, v in out.items() if v[0]}
    assert good == {1, 3, 4, 9, 13, 15, 17}
    assert out[3][1] == "﻿Sensor_2"
    assert out[4][3] == 33.0
    assert math.isnan(out[9][3])
    assert out[15][1:] == ("", 1547718301, 1000.0)
    assert out[17][2:] == (1547718303, float("-inf"))
    assert all(v[1:] == (None, None, None) for k, v in out.items() if k not in good)


def test_drop_mode_and_quarantine_partition_the_lines(lines):
    good = parsing.parse_sensor_lines(lines, mode="drop")
    bad = parsing.quarantine(lines)
    assert "ok" not in good.columns
    g = {r["line_no"] for r in good.collect()}
    b = {r["line_no"]: r["value"] for r in bad.collect()}
    assert g.isdisjoint(b) and g | set(b) == {n for n, v in LINES if v}
    assert b[5] == "\r"


def test_default_zero_mode(lines):
    out = rows(parsing.parse_sensor_lines(lines, mode="drop", default_zero=True), ["sensor_id", "ts", "temperature"])
    assert out[6] == ("Sensor_4", 1547718293, 0.0)
    assert out[7] == ("Sensor_5", 1547718294, 0.0)
    assert out[16] == ("Sensor_12", 1547718302, 0.0)
    assert 10 not in out and 8 not in out


def test_fail_mode_raises(spark):
    ok = spark.createDataFrame([(1, "a,1,2.0")], "line_no bigint, value string")
    assert parsing.parse_sensor_lines(ok, mode="fail").count() == 1
    bad = spark.createDataFrame([(1, "a,1,2.0"), (2, "a, 1,2.0")], "line_no bigint, value string")
    with pytest.raises(PySparkException):
        parsing.parse_sensor_lines(bad, mode="fail").collect()


def test_parse_or_error_covers_every_line(lines):
    out = rows(parsing.parse_or_error(lines), ["sensor_id", "error"])
    assert len(out) == len(LINES)
    assert out[14][1] == "empty line" and out[6] == ("Sensor_4", None)
    assert out[8][1] == "bad timestamp" and out[10][1] == "bad temperature"


def test_label_selection_matches_labels(spark):
    from thermline.operators import routing

    df = spark.createDataFrame(
        [(1, 30.0), (2, 30.1), (3, float("nan")), (4, None), (5, -1.0), (6, float("inf"))], "seq bigint, temperature double"
    )
    labelled = routing.threshold_labels(df)
    for wanted in (["High"], ["Low"], ["High", "Low"], []):
        via_labels = sorted(r.seq for r in routing.select_by_labels(labelled, wanted).collect())
        direct = sorted(r.seq for r in routing.select_high_readings(df, wanted).collect())
        assert via_labels == direct
    assert sorted(r.seq for r in routing.select_high_readings(df).collect()) == [2, 6]


def test_canonical_sensor_ids(spark):
    from thermline.operators import quality

    # Made-up ids in the forms gateways send.
    ids = ["Sensor_9", "SENSOR_9", "sensor_17", " Sensor_3 ", "Sensör_9", "Sensor_x", "", "Sensor_"]
    df = spark.createDataFrame([(i,) for i in ids], "sensor_id string")
    got = [r.c for r in df.select(quality.canonical_sensor_id("sensor_id").alias("c")).collect()]
    assert got == ["Sensor_9", "Sensor_9", "Sensor_17", "Sensor_3", None, None, None, None]
    variants = {r.sensor_id: r.canonical_id for r in quality.id_variants(df).collect()}
    assert variants == {"SENSOR_9": "Sensor_9", "sensor_17": "Sensor_17", " Sensor_3 ": "Sensor_3"}


def test_carriage_return_is_not_a_missing_field(spark):
    # Made-up Windows-style lines: the trailing CR belongs to the last field.
    lines = spark.createDataFrame(
        [(1, "Sensor_1,1772661973,\r"), (2, "Sensor_722;1772661544;22,5\r"), (3, "a,1,2.5\r"), (4, "a,1\r")],
        "line_no bigint, value string",
    )
    lenient = {r.line_no for r in parsing.parse_sensor_lines(lines, mode="drop", default_zero=True).collect()}
    strict = {r.line_no: r.temperature for r in parsing.parse_sensor_lines(lines, mode="drop").collect()}
    assert lenient == {3} and strict == {3: 2.5}
    from thermline.functions.pyparse import parse_line_default_zero

    assert [parse_line_default_zero(v)["error"] is None for v in ["Sensor_1,1772661973,\r", "a,1\r", "a,1,2.5\r"]] == [False, False, True]
