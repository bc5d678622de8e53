"""Watermarks, late readings and windows that fire again."""

from __future__ import annotations

import random

import pytest
from thermline.operators import watermarks

OFF = 1547718000


def test_lateness_example_window():
    # Event time 1547718799 with a 2 s bound: watermark 1547718797, window [795, 810) of 15 s.
    start = (1547718799 * 1000 // 15000) * 15000
    assert (start // 1000, start // 1000 + 15) == (1547718795, 1547718810)


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 3])
def test_event_time_min_by_on_sample(sample_readings, rows_per_bucket):
    out = watermarks.event_time_min_by(sample_readings, 5000, 2000, rows_per_bucket=rows_per_bucket)
    assert sorted(r.seq for r in out.collect()) == [1, 2, 3, 4, 7, 8, 9, 10]


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 2])
def test_late_status_on_sample(sample_readings, rows_per_bucket):
    c = watermarks.classify_late(sample_readings, 5000, 2000, 0, rows_per_bucket=rows_per_bucket)
    status = {r.seq: r.status for r in c.collect()}
    assert [s for s, v in status.items() if v == "too_late"] == [5]
    assert set(status.values()) == {"on_time", "too_late"}


def test_allowed_lateness_refires(sample_readings):
    firings, too_late = watermarks.refiring_window_means(sample_readings, 5000, 2000, 60000, decimal_scale=1)
    s1 = sorted((r.firing, r.row_count, r.mean_temperature) for r in firings.collect()
                if r.sensor_id == "Sensor_1" and r.window_start_ms // 1000 - OFF == 290)
    assert s1 == [(1, 1, 11.4), (2, 2, pytest.approx(30.7))]
    assert too_late.count() == 0
    firings0, too_late0 = watermarks.refiring_window_means(sample_readings, 5000, 2000, 0)
    assert [r.seq for r in too_late0.collect()] == [5]


@pytest.mark.parametrize("rows_per_bucket", [4, 1_000_000])
def test_prior_max_matches_brute_force(spark, rows_per_bucket):
    rnd = random.Random(rows_per_bucket)
    rows = [(i * 3 + 7, rnd.randint(0, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "seq bigint, ts bigint")
    got = {r.seq: r.prior_max for r in watermarks.prior_max(df, "ts", rows_per_bucket=rows_per_bucket).collect()}
    best = None
    for seq, ts in rows:
        assert got[seq] == best
        best = ts if best is None else max(best, ts)


def test_out_of_order_and_watermark_law(spark):
    rows = [(1, "a", 10), (2, "a", 12), (3, "b", 11), (4, "a", 12), (5, "b", 5)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts bigint")
    ooo = sorted((r.seq, r.prior_max_ts) for r in watermarks.out_of_order(df).collect())
    assert ooo == [(3, 12), (5, 12)]
    wm = [r.watermark_ms for r in watermarks.bounded_watermark(df, 2000).orderBy("seq").collect()]
    assert wm == [None, 8000, 10000, 10000, 10000]


def test_watermarked_sessions_drop_readings_behind(spark):
    rows = [(1, "a", 100, 1.0), (2, "a", 130, 2.0), (3, "b", 90, 5.0), (4, "a", 127, 3.0)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts bigint, temperature double")
    out = sorted((r.sensor_id, r.row_count) for r in watermarks.watermarked_session_mean(df, 60, 2000).collect())
    # Before seq 3 and 4 the watermark is 130 s - 2 s = 128 s: ts 90 and 127 are behind it.
    assert out == [("a", 2)]


@pytest.mark.parametrize("rows_per_bucket", [5, 1_000_000])
def test_watermark_counts_copies_once(spark, rows_per_bucket):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 500)) for i in range(200)]
    # Made-up redelivered copies: every seventh row arrives twice.
    df = spark.createDataFrame(rows + rows[::7], "seq bigint, ts bigint")
    got = {
        r.seq: r.watermark_ms
        for r in watermarks.bounded_watermark(df, 2000, rows_per_bucket=rows_per_bucket, distinct_rows=True).collect()
    }
    assert len(got) == len(rows)
    best = None
    for seq, ts in rows:
        assert got[seq] == (None if best is None else best * 1000 - 2000)
        best = ts if best is None else max(best, ts)
