"""Time windows, sessions and count windows."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from thermline.operators import windows
from thermline.operators.rolling import usable

OFF = 1547718000


def with_clock(df):
    """Use the reading's own timestamp as the window clock."""
    return df.withColumn("clock", F.timestamp_seconds("ts"))


def test_tumbling_mean_and_count_on_sample(sample_readings):
    df = with_clock(sample_readings)
    mean = windows.tumbling_mean(df, 15, "clock", decimal_scale=1)
    got = {(r.sensor_id, r.window_end_ms // 1000 - OFF): r.mean_temperature for r in mean.collect()}
    assert got == {
        ("Sensor_1", 300): pytest.approx(37.35), ("Sensor_1", 315): 22.0, ("Sensor_1", 330): 20.5,
        ("Sensor_2", 300): 32.5, ("Sensor_2", 315): 31.0, ("Sensor_2", 330): 35.9,
    }
    cnt = windows.tumbling_count(df, 15, "clock")
    got = {(r.sensor_id, r.window_end_ms // 1000 - OFF): r["count"] for r in cnt.collect()}
    assert got == {
        ("Sensor_1", 300): 4, ("Sensor_1", 315): 1, ("Sensor_1", 330): 1,
        ("Sensor_2", 300): 2, ("Sensor_2", 315): 1, ("Sensor_2", 330): 1,
    }


def test_event_on_window_end_belongs_to_next(spark):
    df = spark.createDataFrame([("a", 15, 1.0), ("a", 14, 2.0)], "sensor_id string, ts bigint, temperature double")
    out = windows.tumbling_count(with_clock(df), 15, "clock").collect()
    assert sorted((r.window_end_ms, r["count"]) for r in out) == [(15000, 1), (30000, 1)]


def test_sliding_windows_on_sample(sample_readings):
    out = windows.sliding_mean(with_clock(sample_readings), 5, 2, "clock").collect()
    assert len(out) == 19
    df = with_clock(sample_readings).withColumn("w", F.window("clock", "5 seconds", "2 seconds"))
    assert df.count() == 22


def test_sessions_on_sample_and_edges(spark, sample_readings):
    out = {r.sensor_id: r for r in windows.session_mean(sample_readings, 60).collect()}
    s1, s2 = out["Sensor_1"], out["Sensor_2"]
    assert (s1.session_start_ms // 1000 - OFF, s1.session_end_ms // 1000 - OFF, s1.row_count) == (291, 375, 6)
    assert s1.mean_temperature == pytest.approx(31.983333333)
    assert (s2.session_start_ms // 1000 - OFF, s2.session_end_ms // 1000 - OFF, s2.row_count) == (291, 377, 4)
    assert s2.mean_temperature == pytest.approx(32.975)
    edge = spark.createDataFrame(
        [(1, "a", 0, 1.0), (2, "a", 60, 2.0), (3, "a", 121, 3.0)], "seq bigint, sensor_id string, ts bigint, temperature double"
    )
    got = sorted((r.session_start_ms, r.session_end_ms) for r in windows.session_mean(edge, 60).collect())
    assert got == [(0, 120000), (121000, 181000)]


def brute_sessions(rows, gap):
    pdf = pd.DataFrame(rows, columns=["seq", "sensor_id", "ts", "temperature"])
    pdf = pdf[pdf.temperature.notna()]
    out = set()
    for sid, g in pdf.groupby("sensor_id"):
        g = g.sort_values(["ts", "seq"])
        start = last = None
        n = 0
        for t in g.ts:
            if start is None or t - last > gap:
                if start is not None:
                    out.add((sid, start, last + gap, n))
                start, n = t, 0
            last = t
            n += 1
        out.add((sid, start, last + gap, n))
    return out


@pytest.mark.parametrize("rows_per_bucket", [3, 1_000_000])
def test_sessions_match_brute_force(spark, rows_per_bucket):
    rnd = random.Random(5)
    rows = [(i, rnd.choice(["hot", "hot", "b", "c"]), rnd.choice([0, 1000, 2000]) + rnd.randint(0, 200), 1.0) for i in range(400)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts bigint, temperature double")
    got = {
        (r.sensor_id, r.session_start_ms // 1000, r.session_end_ms // 1000, r.row_count)
        for r in windows.session_mean(df, 20, rows_per_bucket=rows_per_bucket).collect()
    }
    assert got == brute_sessions(rows, 20)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 3])
def test_count_windows_on_sample(sample_readings, rows_per_bucket):
    out = windows.count_window_mean(sample_readings, 10, 2, decimal_scale=1, rows_per_bucket=rows_per_bucket)
    got = sorted((r.sensor_id, r.seq, r.row_count, round(r.mean_temperature, 6)) for r in out.collect())
    assert got == [
        ("Sensor_1", 3, 2, 24.7), ("Sensor_1", 6, 4, 37.35), ("Sensor_1", 9, 6, 31.983333),
        ("Sensor_2", 4, 2, 32.5), ("Sensor_2", 10, 4, 32.975),
    ]
    tumbling = windows.count_window_tumbling_mean(sample_readings, 2, rows_per_bucket=rows_per_bucket).collect()
    assert sorted((r.sensor_id, r.block_no, r.first_seq, r.last_seq) for r in tumbling) == [
        ("Sensor_1", 1, 1, 3), ("Sensor_1", 2, 5, 6), ("Sensor_1", 3, 8, 9), ("Sensor_2", 1, 2, 4), ("Sensor_2", 2, 7, 10),
    ]


def test_count_window_chunks_match_brute_force(spark):
    rnd = random.Random(9)
    rows = [(i, rnd.choice(["hot", "hot", "hot", "x"]), 0, round(rnd.uniform(0, 30), 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts bigint, temperature double")
    got = {
        r.seq: (r.row_count, round(r.mean_temperature, 9))
        for r in windows.count_window_mean(df, 10, 2, decimal_scale=1, rows_per_bucket=4).collect()
    }
    expect = {}
    for sid in {"hot", "x"}:
        vals = [(s, t) for s, k, _, t in rows if k == sid]
        for k in range(2, len(vals) + 1, 2):
            w = [t for _, t in vals[max(0, k - 10) : k]]
            expect[vals[k - 1][0]] = (len(w), round(sum(w) / len(w), 9))
    assert got == expect


def test_mean_decimal_scale_is_order_free(spark):
    vals = [0.1] * 10 + [0.2] * 7 + [123.4, -5.5]
    df = spark.createDataFrame([("a", v) for v in vals], "k string, t double").repartition(7)
    got = df.groupBy("k").agg(windows.mean_of("t", 1).alias("m")).collect()[0].m
    assert got == float(sum(int(round(v * 10)) for v in vals)) / 10 / len(vals)
    assert usable(df, "t").count() == len(vals)
