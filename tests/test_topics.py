"""Jobs over a topic give the same rows however the topic is cut into micro-batches. The messages are made up."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from thermline.operators import watermarks
from thermline.plans import streams, topics
from thermline.sources.arrival import ArchivedTopic
from thermline.sources.messages import RECORD_SCHEMA

# Partition, append second, sensor, event second, temperature; partition 1 is slow to arrive.
FIRST = [(0, 1, "a", 1, "5.0"), (0, 14, "a", 2, "27.5"), (0, 31, "b", 3, "0.0")]
SLOW = [(1, 2, "a", 40, "16.25"), (1, 12, "a", 41, "NaN"), (1, 13, "a", 4, "1.0"), (1, 16, "b", 5, "NaN")]
LAST = [(0, 40, "a", 42, "7.0"), (0, 61, "b", 43, "-0.0"), (1, 62, "a", 44, "Infinity"), (1, 63, "a", 45, "-1.0")]


def land(spark, folder, *files):
    """One file for each list of messages, every record twice as from a restarted copier."""
    for rows in files:
        records = [(None, f"{s},{ts},{t}".encode(), "sensor-readings", p, at, None, 0) for p, at, s, ts, t in rows]
        df = spark.createDataFrame(records, RECORD_SCHEMA).withColumn("timestamp", F.timestamp_seconds("offset"))
        df.union(df).coalesce(1).write.mode("append").parquet(f"{folder}/sensor_messages.parquet")
        time.sleep(0.02)  # files are read in the order of their times


def rows_of(df):
    return sorted(str(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("job", [streams.kafka_stream_jump_alerts, streams.kafka_event_window_min_by, topics.topic_sensor_extremes, topics.topic_window_report])
def test_one_file_per_micro_batch_equals_one_batch(spark, scratch, job):
    land(spark, f"{scratch}/one", FIRST + SLOW + LAST)
    land(spark, f"{scratch}/many", FIRST, LAST[:2], SLOW, LAST[2:])
    assert rows_of(job(spark, f"{scratch}/many", files_per_batch=1)) == rows_of(job(spark, f"{scratch}/one"))


def test_alerts_follow_the_order_of_arrival_over_partitions(spark, scratch):
    land(spark, scratch, FIRST, SLOW)
    alerts = streams.kafka_stream_jump_alerts(spark, scratch, files_per_batch=1)
    assert rows_of(alerts) == rows_of(spark.createDataFrame([(1, 2, "a", 5.0, 16.25), (0, 14, "a", 1.0, 27.5)], alerts.schema))


def test_windows_are_reported_once(spark, scratch):
    land(spark, scratch, FIRST, SLOW, LAST)
    got = [(r[0], r[1] // 1000, r[3], r[4]) for r in topics.topic_window_report(spark, scratch, files_per_batch=1).collect()]
    assert sorted(got) == [
        ("a", 0, 5, 49.75 / 4), ("a", 30, 1, 7.0), ("a", 60, 2, float("inf")),
        ("b", 15, 1, None), ("b", 30, 1, 0.0), ("b", 60, 1, 0.0),
    ]


def test_a_job_goes_on_where_it_stopped(spark, scratch):
    land(spark, scratch, FIRST, SLOW)
    job = lambda finish: topics.topic_sensor_extremes(spark, scratch, f"{scratch}/work", 1, finish)
    # Partition 1 has come as far as second 16, so the message of second 31 has to wait.
    assert sorted(r.offset for r in job(False).collect()) == [1, 2, 13, 14]
    land(spark, scratch, LAST)
    whole = rows_of(job(True))
    assert whole == rows_of(topics.topic_sensor_extremes(spark, scratch))
    with pytest.raises(ValueError, match="has ended"):
        job(True)


def test_records_that_come_again_are_dropped(spark, scratch):
    land(spark, scratch, FIRST, SLOW, LAST, FIRST, SLOW)
    topic = ArchivedTopic(spark, f"{scratch}/sensor_messages.parquet", f"{scratch}/work", 1)
    topic.run(topic.records.writeStream.format("parquet").option("path", f"{scratch}/out"))
    offsets = [(r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(offsets) == sorted((p, at) for p, at, *_ in FIRST + SLOW + LAST)


def readings_table(spark, folder, *files):
    for rows in files:
        df = spark.createDataFrame(rows, "seq bigint, sensor_id string, ts bigint, temperature double")
        df.withColumn("arrival_time", F.timestamp_seconds("seq")).coalesce(1).write.mode("append").parquet(f"{folder}/sensor_readings.parquet")
        time.sleep(0.02)


def test_arrival_windows_appear_once_when_they_close(spark, scratch):
    readings_table(spark, scratch, [(1, "a", 0, 20.25), (2, "a", 0, 20.25)], [(20, "b", 0, 1.0), (50, "b", 0, None)])
    job = lambda finish: streams.processing_tumbling_mean_stream(spark, scratch, f"{scratch}/work", 1, finish)
    # Sensor a has fallen silent; b's readings close its window.
    assert sorted(tuple(r) for r in job(False).collect()) == [("a", 0, 15_000, 20.25), ("b", 15_000, 30_000, 1.0)]
    readings_table(spark, scratch, [(58, "b", 0, 3.0)])
    assert sorted(tuple(r) for r in job(True).collect()) == [("a", 0, 15_000, 20.25), ("b", 15_000, 30_000, 1.0), ("b", 45_000, 60_000, 3.0)]
    counts = streams.processing_window_count_stream(spark, scratch, files_per_batch=1)
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 15_000, 2), ("b", 30_000, 1), ("b", 60_000, 2)]


@pytest.mark.parametrize("values, mean", [([20.25, 20.25], 20.25), ([float("inf"), 20.0], float("inf"))])
def test_stream_means_are_not_rounded(spark, scratch, values, mean):
    readings_table(spark, scratch, [(i, "a", 100, v) for i, v in enumerate(values)])
    assert [r.mean_temperature for r in streams.stream_session_mean_watermark(spark, scratch).collect()] == [mean]
    assert [r.mean_temperature for r in streams.late_window_mean_side_output(spark, scratch).collect()] == [mean]


def test_a_corrupt_time_does_not_stop_a_stream(spark, scratch):
    land(spark, scratch, [(0, 1, "a", 1, "5.0"), (0, 2, "a", 10**17, "1.0"), (0, 3, "a", 2, "4.0")])
    assert [tuple(r) for r in streams.kafka_event_window_min_by(spark, scratch).collect()] == [("a", 0, 5000, 0, 3, 2, 4.0)]
    marked = watermarks.bounded_watermark(spark.createDataFrame([(1, 5), (2, 10**17), (3, 6)], "seq bigint, ts bigint"))
    assert {r.seq: r.watermark_ms for r in marked.collect()} == {1: None, 2: 3000, 3: 3000}
