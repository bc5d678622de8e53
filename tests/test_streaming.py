"""Streaming jobs give the batch result for any cut into micro-batches and
after a stop and restart from their checkpoint."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType
from thermline.plans import streams
from thermline.streaming.runtime import  read_batches, run_to_end
from thermline.streaming.windows import merge_intervals

READINGS = StructType(
    [
        StructField("seq", LongType()),
        StructField("sensor_id", StringType()),
        StructField("ts", LongType()),
        StructField("temperature", DoubleType()),
    ]
)


def made_up_readings(n=300, seed=2):
    """Made-up readings: a hot sensor, nulls, NaN and an empty id."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        t = None if rnd.random() < 0.03 else (float("nan") if rnd.random() < 0.03 else round(rnd.uniform(0, 45), 1))
        out.append((10 * i + 5, rnd.choice(["Sensor_1", "Sensor_1", "Sensor_2", "sensor_2", ""]), 100 + i, t))
    return out


def land_in_chunks(spark, rows, schema, folder, chunks):
    """Write ``rows`` as ``chunks`` files, oldest first, for a file stream to pick up in order."""
    size = (len(rows) + chunks - 1) // chunks
    for c in range(chunks):
        part = rows[c * size : (c + 1) * size]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)


def stream_of(spark, folder, schema, per_trigger=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def out_of_order_readings(n=240, seed=12):
    """Made-up readings whose event times jump back and forth (late arrivals)."""
    rnd = random.Random(seed)
    rows, clock = [], 1000
    for i in range(n):
        clock += rnd.choice([0, 1, 1, 2, 3])
        ts = clock - (rnd.choice([0, 0, 0, 1, 3, 7, 90]) if rnd.random() < 0.3 else 0)
        t = float("nan") if rnd.random() < 0.02 else round(rnd.uniform(10, 30), 1)
        rows.append((i + 1, rnd.choice(["hot", "hot", "b", "c"]), ts, t))
    return rows


@pytest.mark.parametrize("chunks", [1, 4])
def test_event_window_stream_equals_replay(spark, scratch, chunks):
    from thermline.operators import watermarks
    from thermline.streaming import windows as sw

    rows = out_of_order_readings()
    land_in_chunks(spark, rows, READINGS, f"{scratch}/in", chunks)
    w = sw.event_window_min_by_writer(stream_of(spark, f"{scratch}/in", READINGS), f"{scratch}/out", f"{scratch}/state")
    run_to_end(w, f"{scratch}/ckpt")
    schema = StructType(
        [StructField("sensor_id", StringType()), StructField("window_start_ms", LongType()), StructField("window_end_ms", LongType()),
         StructField("seq", LongType()), StructField("ts", LongType()), StructField("temperature", DoubleType())]
    )
    got = sorted(map(tuple, sw.event_window_results(spark, f"{scratch}/out", f"{scratch}/state", schema, ["sensor_id"], 5000, ["seq", "ts", "temperature"]).collect()))
    exp = sorted(map(tuple, watermarks.event_time_min_by(spark.createDataFrame(rows, READINGS)).collect()))
    assert got == exp
    if chunks > 1:
        emitted = read_batches(spark, f"{scratch}/out", schema).count()
        assert 0 < emitted <= len(exp)


@pytest.mark.parametrize("chunks", [1, 4])
def test_session_stream_equals_replay(spark, scratch, chunks):
    from thermline.operators import watermarks
    from thermline.streaming import windows as sw

    rows = [(s, k, ts if k != "c" else ts * 3, t) for s, k, ts, t in out_of_order_readings(300, 5)]
    land_in_chunks(spark, rows, READINGS, f"{scratch}/in", chunks)
    w = sw.session_writer(stream_of(spark, f"{scratch}/in", READINGS), f"{scratch}/out", f"{scratch}/state", gap_s=4, decimal_scale=1)
    run_to_end(w, f"{scratch}/ckpt")
    schema = StructType(
        [StructField("sensor_id", StringType()), StructField("session_start_ms", LongType()), StructField("session_end_ms", LongType()),
         StructField("row_count", LongType()), StructField("mean_temperature", DoubleType())]
    )
    got = sorted(map(tuple, sw.session_results(spark, f"{scratch}/out", f"{scratch}/state", schema, ["sensor_id"], 4).collect()))
    exp = sorted(map(tuple, watermarks.watermarked_session_mean(spark.createDataFrame(rows, READINGS), 4, 2000, decimal_scale=1).collect()))
    assert got == exp


@pytest.mark.parametrize("chunks", [1, 4])
def test_refiring_window_stream_equals_replay(spark, scratch, chunks):
    from thermline.operators import watermarks
    from thermline.streaming import windows as sw

    rows = out_of_order_readings(300, 21)
    land_in_chunks(spark, rows, READINGS, f"{scratch}/in", chunks)
    w = sw.refiring_window_writer(
        stream_of(spark, f"{scratch}/in", READINGS), f"{scratch}/out", f"{scratch}/side", f"{scratch}/state", 2000, 2000, 6000,
        decimal_scale=1,
    )
    run_to_end(w, f"{scratch}/ckpt")
    schema = StructType(
        [StructField("sensor_id", StringType()), StructField("window_start_ms", LongType()), StructField("window_end_ms", LongType()),
         StructField("firing", IntegerType()), StructField("row_count", LongType()), StructField("mean_temperature", DoubleType())]
    )
    got = sorted(map(tuple, sw.refiring_results(spark, f"{scratch}/out", f"{scratch}/state", schema, ["sensor_id"], 2000).collect()))
    firings, too_late = watermarks.refiring_window_means(spark.createDataFrame(rows, READINGS), 2000, 2000, 6000, decimal_scale=1)
    assert got == sorted(map(tuple, firings.collect()))
    side = sorted(r.seq for r in read_batches(spark, f"{scratch}/side", READINGS).collect())
    assert side == sorted(r.seq for r in too_late.collect()) and side


@pytest.mark.parametrize("chunks", [1, 5])
def test_count_windows_stream_equal_batch(spark, scratch, chunks):
    from thermline.operators import windows
    from thermline.streaming import windows as sw

    rows = made_up_readings(260, 17)
    land_in_chunks(spark, rows, READINGS, f"{scratch}/in", chunks)
    run_to_end(sw.count_window_writer(stream_of(spark, f"{scratch}/in", READINGS), f"{scratch}/slide", f"{scratch}/s1", 10, 2, decimal_scale=1), f"{scratch}/c1")
    run_to_end(
        sw.count_window_writer(stream_of(spark, f"{scratch}/in", READINGS), f"{scratch}/tumble", f"{scratch}/s2", 10, tumbling=True, decimal_scale=1),
        f"{scratch}/c2",
    )
    df = spark.createDataFrame(rows, READINGS)
    slide_schema = windows.count_window_mean(df, 10, 2, decimal_scale=1).schema
    got = sorted(map(tuple, read_batches(spark, f"{scratch}/slide", slide_schema).select(*slide_schema.fieldNames()).collect()))
    assert got == sorted(map(tuple, windows.count_window_mean(df, 10, 2, decimal_scale=1).collect()))
    tumble_schema = windows.count_window_tumbling_mean(df, 10, decimal_scale=1).schema
    got = sorted(map(tuple, read_batches(spark, f"{scratch}/tumble", tumble_schema).select(*tumble_schema.fieldNames()).collect()))
    assert got == sorted(map(tuple, windows.count_window_tumbling_mean(df, 10, decimal_scale=1).collect()))


def test_session_stream_survives_restart(spark, scratch):
    from thermline.operators import watermarks
    from thermline.streaming import windows as sw

    rows = out_of_order_readings(300, 9)
    half = len(rows) // 2
    schema = StructType(
        [StructField("sensor_id", StringType()), StructField("session_start_ms", LongType()), StructField("session_end_ms", LongType()),
         StructField("row_count", LongType()), StructField("mean_temperature", DoubleType())]
    )

    def run():
        w = sw.session_writer(stream_of(spark, f"{scratch}/in", READINGS), f"{scratch}/out", f"{scratch}/state", gap_s=4, decimal_scale=1)
        run_to_end(w, f"{scratch}/ckpt")

    land_in_chunks(spark, rows[:half], READINGS, f"{scratch}/in", 2)
    run()
    land_in_chunks(spark, rows[half:], READINGS, f"{scratch}/in", 2)
    run()  # a new query on the same checkpoint continues with the carried sessions
    got = sorted(map(tuple, sw.session_results(spark, f"{scratch}/out", f"{scratch}/state", schema, ["sensor_id"], 4).collect()))
    exp = sorted(map(tuple, watermarks.watermarked_session_mean(spark.createDataFrame(rows, READINGS), 4, 2000, decimal_scale=1).collect()))
    assert got == exp


def test_tumbling_mean_runs_on_a_stream(spark, scratch):
    from thermline.operators import windows

    rows = made_up_readings(200, 23)
    land_in_chunks(spark, rows, READINGS, f"{scratch}/in", 2)
    stream = stream_of(spark, f"{scratch}/in", READINGS).withColumn("clock", F.timestamp_seconds("ts"))
    agg = windows.tumbling_mean(stream, 15, "clock", decimal_scale=1)

    def keep(df, batch_id):
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{scratch}/updates")

    run_to_end(agg.writeStream.outputMode("update").foreachBatch(keep), f"{scratch}/ckpt")
    updates = spark.read.parquet(f"{scratch}/updates")
    latest = updates.groupBy("sensor_id", "window_start_ms").agg(F.max_by("mean_temperature", "batch_id").alias("m"))
    got = sorted((r.sensor_id, r.window_start_ms, r.m) for r in latest.collect())
    batch = windows.tumbling_mean(spark.createDataFrame(rows, READINGS).withColumn("clock", F.timestamp_seconds("ts")), 15, "clock", decimal_scale=1)
    assert got == sorted((r.sensor_id, r.window_start_ms, r.mean_temperature) for r in batch.collect())


@pytest.mark.parametrize(
    "job",
    [
        streams.temperature_jump_alert_stream,
        streams.keyed_running_count_stream,
        streams.user_keyed_state_jump,
        streams.stream_session_mean_watermark,
        streams.late_window_mean_side_output,
    ],
)
def test_job_called_again_reads_only_new_files(spark, scratch, job):
    rows = made_up_readings()
    folder, work = f"{scratch}/tables/sensor_readings.parquet", f"{scratch}/work"
    land_in_chunks(spark, rows[:100], READINGS, folder, 1)
    job(spark, f"{scratch}/tables", work=work)
    land_in_chunks(spark, rows[100:], READINGS, folder, 3)
    resumed = job(spark, f"{scratch}/tables", work=work, files_per_batch=2)
    at_once = job(spark, f"{scratch}/tables")
    # The last digits of a mean depend on the order in which doubles were added.
    text = lambda df: sorted(repr([round(v, 9) if isinstance(v, float) else v for v in r]) for r in df.collect())
    assert text(resumed) == text(at_once) != []
    assert len(spark.read.text(f"{work}/_ckpt/commits").select("_metadata.file_path").distinct().collect()) == 3


@pytest.mark.parametrize("gap", [0, 7])
def test_sessions_merge_by_time_bucket_before_sorting(spark, gap):
    rng = random.Random(11)
    rows = [(k, t, t + rng.choice([0, 0, 0, 12]), 1, float(k or 0)) for k in (1, 2, None) for t in rng.choices(range(-300, 900), k=150)]
    expected = []
    for k, start, last, n, s in sorted(rows, key=lambda r: (str(r[0]), r[1:])):
        if expected and expected[-1][0] == k and start - expected[-1][2] <= gap:
            _, first, end, m, total = expected.pop()
            start, last, n, s = first, max(last, end), m + n, total + s
        expected.append((k, start, last, n, s))
    intervals = spark.createDataFrame(rows, "k int, start bigint, last bigint, n bigint, s double")
    merged = merge_intervals(intervals, ["k"], gap, DoubleType())
    assert sorted(map(repr, map(tuple, merged.select("k", "start", "last", "n", "s").collect()))) == sorted(map(repr, expected))
    # The window sorts sums, not single readings.
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Aggregate") > plan.rindex("Window")
