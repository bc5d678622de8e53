"""Rolling aggregates, running counts and jump alerts, including the
multi-bucket path that spreads a hot key over many tasks."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from thermline.operators import rolling, routing

OFF = 1547718000


def by_seq(df, cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 2])
def test_sample_rolling_results(sample_readings, rows_per_bucket):
    mx = by_seq(rolling.rolling_max(sample_readings, rows_per_bucket=rows_per_bucket), ["first_ts", "max_temperature"])
    assert {s: (t - OFF, m) for s, (t, m) in mx.items()} == {
        1: (291, 11.4), 2: (291, 32.5), 3: (291, 38.0), 4: (291, 32.5), 5: (291, 50.0),
        6: (291, 50.0), 7: (291, 32.5), 8: (291, 50.0), 9: (291, 50.0), 10: (291, 35.9),
    }
    mb = by_seq(rolling.rolling_max_by(sample_readings, rows_per_bucket=rows_per_bucket), ["max_ts", "max_temperature"])
    assert {s: (t - OFF, m) for s, (t, m) in mb.items()} == {
        1: (291, 11.4), 2: (291, 32.5), 3: (295, 38.0), 4: (291, 32.5), 5: (291, 50.0),
        6: (291, 50.0), 7: (291, 32.5), 8: (291, 50.0), 9: (291, 50.0), 10: (317, 35.9),
    }
    nb = by_seq(rolling.rolling_min_by(sample_readings, rows_per_bucket=rows_per_bucket), ["min_ts", "min_temperature"])
    assert {s: (t - OFF, m) for s, (t, m) in nb.items()} == {
        1: (291, 11.4), 2: (291, 32.5), 3: (291, 11.4), 4: (291, 32.5), 5: (291, 11.4),
        6: (291, 11.4), 7: (308, 31.0), 8: (291, 11.4), 9: (291, 11.4), 10: (308, 31.0),
    }
    red = by_seq(rolling.rolling_latest_time_max(sample_readings, rows_per_bucket=rows_per_bucket), ["ts", "max_temperature"])
    assert {s: (t - OFF, m) for s, (t, m) in red.items()} == {
        1: (291, 11.4), 2: (291, 32.5), 3: (295, 38.0), 4: (297, 32.5), 5: (291, 50.0),
        6: (298, 50.0), 7: (308, 32.5), 8: (309, 50.0), 9: (315, 50.0), 10: (317, 35.9),
    }
    cnt = by_seq(rolling.keyed_running_count(sample_readings, rows_per_bucket=rows_per_bucket), ["count"])
    assert [cnt[s][0] for s in range(1, 11)] == [1, 1, 2, 2, 3, 4, 3, 5, 6, 4]
    alerts = rolling.temperature_jump_alert(sample_readings, 10.0, rows_per_bucket=rows_per_bucket).collect()
    assert sorted((r.previous_temperature, r.temperature) for r in alerts) == [(11.4, 38.0), (38.0, 50.0), (50.0, 22.0)]


def test_jump_alert_edges(spark):
    # Made-up readings: exact threshold, NaN on both sides, null skipped, infinities.
    data = [
        (1, "a", 0, 10.0), (2, "a", 0, 20.0), (3, "a", 0, float("nan")), (4, "a", 0, 50.0),
        (5, "a", 0, None), (6, "a", 0, 70.0), (7, "b", 0, float("inf")), (8, "b", 0, float("inf")),
        (9, "b", 0, 1.0), (10, "Sensor_10", 0, 5.0), (11, "Sensor_10", 0, 15.0),
    ]
    df = spark.createDataFrame(data, "seq bigint, sensor_id string, ts bigint, temperature double")
    got = sorted((r.seq, r.previous_temperature, r.temperature) for r in rolling.temperature_jump_alert(df, 10.0).collect())
    assert got == [(6, 50.0, 70.0), (9, float("inf"), 1.0)]


def random_readings(n: int, seed: int):
    """Made-up readings: one hot sensor, ties, NaN and nulls, seq not in ts order."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        sensor = "hot" if rnd.random() < 0.4 else f"s{rnd.randint(0, 6)}"
        t = rnd.choice([None, float("nan")]) if rnd.random() < 0.05 else round(rnd.uniform(0, 40), 1)
        if rnd.random() < 0.1:
            t = 25.0
        rows.append((1_000_000 + i * 7 + rnd.randint(0, 3), sensor, 1000 + rnd.randint(0, 300), t))
    # seq must be unique
    seen, out = set(), []
    for r in rows:
        if r[0] not in seen:
            seen.add(r[0])
            out.append(r)
    return out


def brute(rows):
    pdf = pd.DataFrame(rows, columns=["seq", "sensor_id", "ts", "temperature"]).sort_values("seq")
    res = {}
    for sid, g in pdf.groupby("sensor_id"):
        cnt = 0
        best_max = best_min = None
        mx = None
        first_ts = None
        prev = None
        for r in g.itertuples():
            cnt += 1
            t = r.temperature
            res.setdefault(r.seq, {})["count"] = cnt
            if t is not None and not (isinstance(t, float) and math.isnan(t)) and not pd.isna(t):
                if first_ts is None:
                    first_ts = r.ts
                mx = t if mx is None else max(mx, t)
                if best_max is None or t > best_max[0]:
                    best_max = (t, r.seq, r.ts)
                if best_min is None or t < best_min[0]:
                    best_min = (t, r.seq, r.ts)
                res[r.seq].update(max=mx, first=first_ts, maxby=best_max, minby=best_min)
    return res


@pytest.mark.parametrize("rows_per_bucket", [7, 50])
def test_bucketed_scans_match_brute_force(spark, rows_per_bucket):
    rows = random_readings(600, seed=rows_per_bucket)
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts bigint, temperature double")
    exp = brute(rows)
    cnt = by_seq(rolling.keyed_running_count(df, rows_per_bucket=rows_per_bucket), ["count"])
    assert {s: v[0] for s, v in cnt.items()} == {s: v["count"] for s, v in exp.items()}
    mx = by_seq(rolling.rolling_max(df, rows_per_bucket=rows_per_bucket), ["max_temperature", "first_ts"])
    assert mx == {s: (v["max"], v["first"]) for s, v in exp.items() if "max" in v}
    mb = by_seq(rolling.rolling_max_by(df, rows_per_bucket=rows_per_bucket), ["max_temperature", "max_seq", "max_ts"])
    assert mb == {s: v["maxby"] for s, v in exp.items() if "maxby" in v}
    nb = by_seq(rolling.rolling_min_by(df, rows_per_bucket=rows_per_bucket), ["min_temperature", "min_seq", "min_ts"])
    assert nb == {s: v["minby"] for s, v in exp.items() if "minby" in v}
    g = by_seq(rolling.global_running_count(df, rows_per_bucket=rows_per_bucket), ["count"])
    assert [g[s][0] for s in sorted(g)] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("rows_per_bucket", [5, 1_000_000])
def test_bucketed_jump_alert_matches_brute_force(spark, rows_per_bucket):
    rows = random_readings(500, seed=3)
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts bigint, temperature double")
    got = sorted(
        (r.seq, r.previous_temperature, r.temperature)
        for r in rolling.temperature_jump_alert(df, 10.0, rows_per_bucket=rows_per_bucket).collect()
    )
    expect = []
    last = {}
    for seq, sid, _, t in sorted(rows):
        if t is None:
            continue
        p = last.get(sid)
        if p is not None and abs(t - p) > 10.0 and not math.isnan(abs(t - p)):
            expect.append((seq, p, t))
        last[sid] = t
    assert got == expect


def test_previous_value_with_composite_order(spark):
    # Made-up messages ordered by (time, partition, offset); bucket on time.
    rows = [(t // 3, p, o, "x", float(v)) for v, (t, p, o) in enumerate([(9, 1, 5), (3, 0, 1), (3, 1, 0), (6, 0, 2), (0, 2, 9)])]
    df = spark.createDataFrame(rows, "t long, p int, o long, sensor_id string, temperature double")
    out = rolling.previous_value(df, ["sensor_id"], ["t", "p", "o"], rows_per_bucket=1)
    got = {(r.t, r.p, r.o): r.previous_temperature for r in out.collect()}
    assert got == {(0, 2, 9): None, (1, 0, 1): 4.0, (1, 1, 0): 1.0, (2, 0, 2): 2.0, (3, 1, 5): 3.0}


def test_single_bucket_plan_has_one_window_and_pruned_scan(spark, data_dir):
    from thermline.sources.tables import sensor_readings

    r = sensor_readings(spark, f"{data_dir}/sf0.001", ["seq", "sensor_id", "temperature"])
    plan = rolling.temperature_jump_alert(r)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" not in plan
    assert "ts:" not in plan.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("rows_per_bucket", [6, 1_000_000])
def test_distinct_rows_inside_the_scan(spark, rows_per_bucket):
    rows = random_readings(300, seed=4)
    # Made-up copies: every fifth reading delivered again as an identical row.
    doubled = rows + rows[::5]
    df = spark.createDataFrame(doubled, "seq bigint, sensor_id string, ts bigint, temperature double")
    got = sorted(
        (r.seq, r.previous_temperature, r.temperature)
        for r in rolling.temperature_jump_alert(df, 10.0, rows_per_bucket=rows_per_bucket, distinct_rows=True).collect()
    )
    once = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts bigint, temperature double")
    assert got == sorted((r.seq, r.previous_temperature, r.temperature) for r in rolling.temperature_jump_alert(once, 10.0).collect())


@pytest.mark.parametrize("rows_per_bucket", [5, 1_000_000])
def test_null_keys_are_a_key_like_any_other(spark, rows_per_bucket):
    rnd = random.Random(8)
    # Made-up readings where some sensor ids are missing altogether.
    rows = [(i, rnd.choice([None, "a", "", None]), i, float(rnd.randint(0, 40))) for i in range(200)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts bigint, temperature double")
    got = {r.seq: r["count"] for r in rolling.keyed_running_count(df, rows_per_bucket=rows_per_bucket).collect()}
    seen = {}
    for seq, sid, _, _ in rows:
        seen[sid] = seen.get(sid, 0) + 1
        assert got[seq] == seen[sid]
    alerts = rolling.temperature_jump_alert(df, 10.0, rows_per_bucket=rows_per_bucket).collect()
    last, expect = {}, []
    for seq, sid, _, t in rows:
        if sid in last and abs(t - last[sid]) > 10.0:
            expect.append(seq)
        last[sid] = t
    assert sorted(r.seq for r in alerts) == expect


def test_record_breakers_skip_odd_rows_and_span_buckets(spark):
    rows = [(1, "a", "2024-03-30 01:00", 5.0), (2, "a", "2024-03-31 01:30", 5.0), (3, "a", "2024-03-31 02:30", 7.0)]
    rows += [(4, "a", "2024-04-01 00:00", float("nan")), (5, "a", None, 99.0), (6, None, "2024-04-01 00:00", 99.0)]
    rows += [(7, "a", "2024-04-02 00:00", 6.0), (8, "a", "2024-04-03 00:00", 9.0), (9, "b", "2024-01-01 00:00", 1.0)]
    df = spark.createDataFrame(rows, "id int, who string, at string, worth double").withColumn("at", F.col("at").cast("timestamp_ntz"))
    for size in (1000, 1):
        got = rolling.record_breakers(df, "who", "worth", ["at", "id"], {"old_id": "id", "old": "worth"}, size)
        assert sorted((r.id, r.old_id, r.old) for r in got.collect()) == [(3, 1, 5.0), (8, 3, 7.0)]


def test_rows_go_to_every_stream_of_their_labels(spark):
    df = spark.createDataFrame([(1, ["x", "y"]), (2, ["y", "z"]), (3, None), (4, [None]), (5, [])], "id int, tags array<string>")
    shape = lambda name: F.struct("id", F.lit(name).alias("stream"))
    got = routing.route_and_merge(df, F.col("tags"), [(["x"], shape("one")), (["y", "z"], shape("two"))])
    assert sorted(map(tuple, got.collect())) == [(1, "one"), (1, "two"), (2, "two")]
