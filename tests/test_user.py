"""User-function surfaces agree with the built-in operators."""

from __future__ import annotations

import glob
import math
import random

import pytest
from pyspark.sql import functions as F

from thermline.functions.pyparse import java_split
from thermline.operators import rolling, user, windows
from thermline.streaming.keyed import jump_alert_fn


def test_map_filter_flat_map_keep_nan_and_null(spark):
    df = spark.createDataFrame([(1, "a,1,NaN"), (2, "b,2,"), (3, "c,x,1"), (4, "")], "line_no bigint, value string")
    from thermline.functions.pyparse import parse_line_default_zero

    mapped = user.map_rows(
        df,
        lambda r: {"line_no": r["line_no"], **parse_line_default_zero(r["value"])},
        "line_no bigint, sensor_id string, ts bigint, temperature double, error string",
    )
    got = {r.line_no: r for r in mapped.collect()}
    assert math.isnan(got[1].temperature) and got[2].temperature == 0.0 and got[3].temperature is None
    assert got[4].error == "empty line"
    kept = user.filter_rows(df, lambda r: None if r["line_no"] == 1 else "a" in r["value"] or r["line_no"] == 2)
    assert [r.line_no for r in kept.collect()] == [2]
    toks = user.flat_map_rows(
        df, lambda r: ({"line_no": r["line_no"], "word": w} for w in java_split(r["value"], " ")), "line_no bigint, word string"
    )
    assert toks.count() == 4


def readings(spark, n=400, seed=1):
    rnd = random.Random(seed)
    rows = [(1000 + i, rnd.choice(["hot", "hot", "x", "y"]), rnd.randint(0, 100), round(rnd.uniform(0, 40), 1)) for i in range(n)]
    return spark.createDataFrame(rows, "seq bigint, sensor_id string, ts bigint, temperature double")


@pytest.mark.parametrize("rows_per_bucket", [1_000_000, 9])
def test_reduce_by_key_matches_rolling(spark, rows_per_bucket):
    df = readings(spark)

    def fold(prev, row):
        return {**row, "temperature": max(prev["temperature"], row["temperature"])}

    got = {r.seq: (r.ts, r.temperature) for r in user.reduce_by_key(df, fold, rows_per_bucket=rows_per_bucket).collect()}
    exp = {r.seq: (r.ts, r.max_temperature) for r in rolling.rolling_latest_time_max(df).collect()}
    assert got == exp


def test_keyed_state_batch_and_stream_match_alert(spark, scratch):
    df = readings(spark, 300, 4).withColumn(
        "temperature", F.when(F.col("seq") % 17 == 0, F.lit(float("nan"))).otherwise(F.col("temperature"))
    )
    schema = "seq bigint, sensor_id string, previous_temperature double, temperature double"
    exp = sorted(map(tuple, rolling.temperature_jump_alert(df, 10.0).collect()))
    batch = sorted(map(tuple, user.process_keyed(df, jump_alert_fn(10.0), schema).collect()))
    assert batch == exp
    df.write.parquet(f"{scratch}/in")
    from thermline.streaming.keyed import process_keyed_stream
    from thermline.streaming.runtime import rocksdb_state, run_to_end

    stream = spark.readStream.schema(df.schema).parquet(f"{scratch}/in")
    out = process_keyed_stream(stream, jump_alert_fn(10.0), schema)
    with rocksdb_state(spark):
        run_to_end(out.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/ckpt")
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect())) == exp


def test_keyed_state_on_a_stream_goes_on_after_a_restart(spark, scratch):
    from thermline.streaming.keyed import process_keyed_stream, running_count_fn
    from thermline.streaming.runtime import rocksdb_state, run_to_end

    schema = "seq bigint, sensor_id string, temperature double"
    big = 2**53 + 1
    batches = [[(big, "a", None), (1, "b", float("nan"))], [(big + 2, "a", 1.5), (big + 1, "a", None), (2, None, 0.0)]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        out = process_keyed_stream(stream, running_count_fn, f"{schema}, count bigint")
        with rocksdb_state(spark):
            run_to_end(out.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/ckpt")
    got = sorted(map(str, map(tuple, spark.read.parquet(f"{scratch}/out").collect())))
    assert got == sorted(map(str, [(big, "a", None, 1), (1, "b", float("nan"), 1), (big + 1, "a", None, 2), (big + 2, "a", 1.5, 3), (2, None, 0.0, 1)]))


def test_window_aggregate_and_apply_match_builtins(spark):
    df = readings(spark, 500, 7).withColumn("clock", F.timestamp_seconds("ts")).withColumn(
        "window", F.window("clock", "15 seconds")
    )
    agg = user.window_aggregate(df, user.MeanAggregate(), "temperature")
    got = {(r.sensor_id, r.window_start): r.result for r in agg.collect()}
    built = windows.tumbling_mean(df, 15, "clock", decimal_scale=1)
    exp = {(r.sensor_id, r.window_start_ms): r.mean_temperature for r in built.collect()}
    assert {(k, int(w.timestamp() * 1000)): v for (k, w), v in got.items()} == exp

    def count_rows(key, win, rows):
        yield {"sensor_id": key[0], "n": len(rows)}

    applied = user.window_apply(df, count_rows, "sensor_id string, n bigint")
    assert sum(r.n for r in applied.collect()) == 500


def test_a_window_comes_in_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        df = readings(spark, 700, 3).withColumn("window", F.window(F.timestamp_seconds("ts"), "1 hour"))

        def first_and_size(key, window, batches):
            sizes, first = [], None
            for batch in batches:
                sizes.append(batch.num_rows)
                first = first or batch.column("seq")[0].as_py()
            yield {"sensor_id": key[0], "start": window["start"], "first": first, "n": sum(sizes), "largest": max(sizes)}

        schema = "sensor_id string, start timestamp, first bigint, n bigint, largest bigint"
        got = user.window_apply_batches(df, first_and_size, schema, order=["seq"]).collect()
        exp = df.groupBy("sensor_id", F.col("window.start").alias("start")).agg(F.min("seq"), F.count("*")).collect()
        instant = lambda t: t.timestamp()
        assert {(r.sensor_id, instant(r.start), r.first, r.n) for r in got} == {(r[0], instant(r[1]), r[2], r[3]) for r in exp}
        assert max(r.largest for r in got) <= 50 < max(r.n for r in got)
        # A function that stops early does not disturb the next window.
        some = user.window_apply_batches(df, lambda key, window, batches: [{"n": next(batches).num_rows}], "n bigint")
        assert some.count() == len(exp)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_sink_partitions_opens_and_closes_once_per_partition(spark, scratch):
    df = spark.range(50).repartition(3)

    def opened(pid):
        return open(f"{scratch}/p{pid}.txt", "w")

    def write(fh, row):
        fh.write(f"{row['id']}\n")

    def closed(fh, err):
        fh.close()

    user.sink_partitions(df, opened, write, closed)
    files = glob.glob(f"{scratch}/p*.txt")
    assert len(files) == 3
    assert sorted(int(x) for f in files for x in open(f).read().split()) == list(range(50))


@pytest.mark.parametrize("chunks", [1, 3])
def test_keyed_state_writer_across_batches(spark, scratch, chunks):
    import time

    from thermline.streaming.keyed import keyed_state_writer
    from thermline.streaming.runtime import read_batches, run_to_end

    df = readings(spark, 300, 12).withColumn(
        "temperature", F.when(F.col("seq") % 13 == 0, F.lit(float("nan"))).otherwise(F.col("temperature"))
    )
    rows = sorted(map(tuple, df.collect()))
    size = (len(rows) + chunks - 1) // chunks
    for c in range(chunks):
        spark.createDataFrame(rows[c * size : (c + 1) * size], df.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        time.sleep(1.1)
    schema = "seq bigint, sensor_id string, previous_temperature double, temperature double"
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    run_to_end(keyed_state_writer(stream, jump_alert_fn(10.0), schema, f"{scratch}/out", f"{scratch}/state"), f"{scratch}/ckpt")
    out_schema = spark.createDataFrame([], schema).schema
    got = sorted(map(tuple, read_batches(spark, f"{scratch}/out", out_schema).select(*out_schema.fieldNames()).collect()))
    assert got == sorted(map(tuple, rolling.temperature_jump_alert(df, 10.0).collect()))


def test_sink_stream_writes_every_row_through_the_writer(spark, scratch):
    from thermline.streaming.runtime import run_to_end

    spark.range(40).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("id long").parquet(f"{scratch}/in")

    def opened(pid):
        return open(f"{scratch}/w-{pid}-{id(object())}.txt", "w")

    def write(fh, row):
        fh.write(f"{row['id']}\n")

    def closed(fh, err):
        fh.close()

    run_to_end(user.sink_stream(stream, opened, write, closed), f"{scratch}/ckpt")
    got = sorted(int(x) for f in glob.glob(f"{scratch}/w-*.txt") for x in open(f).read().split())
    assert got == list(range(40))


def test_partial_accumulators_are_handed_on_before_they_pile_up(spark, monkeypatch):
    monkeypatch.setattr(user, "MAX_ACCUMULATORS", 5)
    rows = spark.range(40, numPartitions=1).selectExpr(
        "'s' AS sensor_id", "double(id) AS temperature", "window(timestamp_seconds((id % 10) * 15), '15 seconds') AS window"
    )
    # Ten windows take turns four times, and a worker holds five at most.
    assert user.partial_accumulators(rows, user.MeanAggregate(), "temperature").count() == 40
    means = user.window_aggregate(rows, user.MeanAggregate(), "temperature").orderBy("window_start").collect()
    assert [r["result"] for r in means] == [15.0 + i for i in range(10)]


def test_latest_temperature_writers_work_side_by_side(scratch):
    import sqlite3

    from thermline.plans.user import SqliteLatestTemperatureWriter

    db = f"{scratch}/latest.db"
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE sensor_temp (id TEXT PRIMARY KEY, temp REAL)")
    con.execute("INSERT INTO sensor_temp VALUES ('a', 1.0), ('old', 2.0)")
    con.commit()
    writer = SqliteLatestTemperatureWriter(db)
    first, second, failing = writer.open(0), writer.open(1), writer.open(2)
    for handle, sensor, values in ((first, "a", [5.0, 6.0]), (second, "b", [7.0, None, float("nan")]), (failing, "old", [9.0])):
        for t in values:
            writer.write(handle, {"sensor_id": sensor, "temperature": t})
    writer.close(second, None)
    writer.close(failing, ValueError("stopped"))
    writer.close(first, None)
    assert sorted(con.execute("SELECT id, temp FROM sensor_temp")) == [("a", 6.0), ("b", 7.0), ("old", 2.0)]
    con.close()
