"""File, broker-record and generated sources, and the text sinks."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from thermline.sinks.text import read_lines, write_lines
from thermline.sources import files, generated
from thermline.streaming.runtime import read_batches, run_to_end


def land(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write(text)


def test_text_sink_round_trips_carriage_returns(spark, scratch):
    df = spark.createDataFrame([("a\rb",), ("tab\there",), ("",)], "line string")
    write_lines(df, "line", f"{scratch}/txt")
    assert sorted(r.value for r in read_lines(spark, f"{scratch}/txt").collect()) == ["", "a\rb", "tab\there"]


def test_random_walk_is_reproducible_and_continues(spark, scratch):
    sensors = spark.createDataFrame([(f"sensor_{i}",) for i in range(1, 11)], "id string")
    clock = generated.round_clock(spark, live=False, rounds=50, start_ms=0)
    run_to_end(generated.walk_writer(clock, sensors, f"{scratch}/out", f"{scratch}/state", seed=7), f"{scratch}/ckpt")
    out = read_batches(spark, f"{scratch}/out", generated.READING).select(*generated.READING.fieldNames())
    rows = sorted((r.sensor_id, r.round, r.ts, r.temperature) for r in out.collect())
    assert len(rows) == 500 and {r[1] for r in rows} == set(range(50))
    assert all(r[2] == r[1] * 1000 for r in rows)
    steps = [b[3] - a[3] for a, b in zip(rows, rows[1:]) if a[0] == b[0]]
    mean = sum(steps) / len(steps)
    var = sum((s - mean) ** 2 for s in steps) / len(steps)
    assert abs(mean) < 0.2 and 0.75 < var < 1.3
    expected = generated.walk_rows(sensors, [(0, 0)], 7).select("sensor_id", (F.col("init") + F.col("step")).alias("t"))
    first = {r.sensor_id: r.t for r in expected.collect()}
    assert all(math.isclose(first[s], t) for s, rnd, _, t in rows if rnd == 0)


def test_jdbc_upsert_stages_last_arrival_per_id(spark):
    from thermline.sinks.jdbc import JdbcUpsert

    sink = JdbcUpsert("jdbc:example://db", "sensor_temp", {"user": "u"})
    assert sink.statement.startswith("MERGE INTO sensor_temp t USING sensor_temp_staging s ON t.id = s.id")
    mysql = JdbcUpsert("jdbc:example://db", "sensor_temp", {}, dialect="mysql")
    assert "ON DUPLICATE KEY UPDATE temp = VALUES(temp)" in mysql.statement
    batch = spark.createDataFrame(
        [(1, "a", 1.0), (3, "a", float("nan")), (2, "a", 2.0), (4, "b ", None), (5, "", 7.5)],
        "seq bigint, sensor_id string, temperature double",
    )
    assert sorted(map(tuple, sink.latest(batch).collect())) == [("", 7.5), ("a", 2.0)]


def test_table_streams_read_files_and_folders(spark, scratch):
    from thermline.sources.tables import table_stream

    df = spark.createDataFrame([(i, f"s{i % 3}") for i in range(30)], "seq bigint, sensor_id string")
    df.coalesce(1).write.parquet(f"{scratch}/as_folder/readings.parquet")
    single = [f for f in os.listdir(f"{scratch}/as_folder/readings.parquet") if f.endswith(".parquet")][0]
    os.makedirs(f"{scratch}/as_file")
    with open(f"{scratch}/as_folder/readings.parquet/{single}", "rb") as src, open(f"{scratch}/as_file/readings.parquet", "wb") as dst:
        dst.write(src.read())
    for folder in ("as_folder", "as_file"):
        stream = table_stream(spark, f"{scratch}/{folder}", "readings")
        run_to_end(stream.writeStream.format("parquet").option("path", f"{scratch}/{folder}_out"), f"{scratch}/{folder}_ckpt")
        assert sorted(r.seq for r in spark.read.parquet(f"{scratch}/{folder}_out").collect()) == list(range(30))


def test_live_processing_windows_account_for_every_reading(spark, data_dir):
    from thermline.plans import streams
    from thermline.sources.tables import sensor_readings

    out = streams.live_processing_window_mean(spark, f"{data_dir}/sf0.001").collect()
    readings = sensor_readings(spark, f"{data_dir}/sf0.001").where("temperature IS NOT NULL AND NOT isnan(temperature)")
    expect = {r.sensor_id: (r.n, r.s) for r in readings.groupBy("sensor_id").agg(F.count("*").alias("n"), F.sum("temperature").alias("s")).collect()}
    got: dict = {}
    for r in out:
        n, s = got.get(r.sensor_id, (0, 0.0))
        got[r.sensor_id] = (n + r.row_count, s + r.mean_temperature * r.row_count)
        assert r.window_end_ms - r.window_start_ms == 15000
    assert set(got) == set(expect)
    assert all(got[k][0] == expect[k][0] and math.isclose(got[k][1], expect[k][1], rel_tol=1e-9, abs_tol=1e-6) for k in expect)


def test_partition_tag_job_keeps_rows_and_tags_by_sensor(spark, data_dir):
    from thermline.plans import user as user_plans
    from thermline.sources.tables import sensor_readings

    out = user_plans.rich_map_partition_tag(spark, f"{data_dir}/sf0.001").collect()
    src = sensor_readings(spark, f"{data_dir}/sf0.001", ["seq", "sensor_id"]).collect()
    assert sorted((r.seq, r.sensor_id) for r in out) == sorted((r.seq, r.sensor_id) for r in src)
    index: dict = {}
    for r in out:
        assert 0 <= r.partition_index < 4
        assert index.setdefault(r.sensor_id, r.partition_index) == r.partition_index


def test_many_tasks_number_the_lines_of_one_file(spark, scratch):
    os.mkdir(f"{scratch}/in")
    texts = {"a.txt": "".join(f"line {i}\r\n" if i % 5 else "\n" for i in range(3000)), "b.txt": "one\n\nlast", "c.txt": "", "d.txt": "\n\n"}
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = files.read_large_text_lines(spark, f"{scratch}/in", f"{scratch}/work")
        assert spark.read.parquet(f"{scratch}/work").select("path", "start").distinct().count() > 20
        got = sorted(map(tuple, lines.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted(map(tuple, files.read_text_lines(spark, f"{scratch}/in").collect()))


def test_an_older_batch_does_not_replace_a_newer_value(spark):
    import duckdb

    from thermline.sinks.jdbc import JdbcUpsert

    sink = JdbcUpsert("jdbc:example://db", "latest", {}, order=("timestamp", "offset"), table_order=("arrived", "place"))
    db = duckdb.connect()
    db.execute("CREATE TABLE latest (id VARCHAR, temp DOUBLE, arrived BIGINT, place BIGINT)")
    db.execute("INSERT INTO latest VALUES ('old', 1.0, NULL, NULL)")
    for rows in [[("a", 5.0, 2, 7), ("a", 4.0, 2, 6), ("old", 2.0, 1, 1)], [("a", 9.0, 2, 5), ("b", 3.0, 1, 1)], [("a", 6.0, 2, 8), ("b", 0.0, 0, 9)]]:
        batch = spark.createDataFrame(rows, "sensor_id string, temperature double, timestamp bigint, offset bigint")
        staged = sink.latest(batch).toPandas()
        db.register("staged", staged)
        db.execute("CREATE OR REPLACE TABLE latest_staging AS SELECT * FROM staged")
        db.execute(sink.statement)
    assert db.execute("SELECT * FROM latest ORDER BY id").fetchall() == [("a", 6.0, 2, 8), ("b", 3.0, 1, 1), ("old", 2.0, 1, 1)]
