"""Values, order and replays that small tidy inputs do not exercise."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from thermline.operators import partitioning, user, windows
from thermline.sources import messages
from thermline.streaming import runtime
from thermline.functions.javatext import java_split_tokens

BIG = 2**53 + 1
ROWS = [(BIG, "a", 1.5), (None, "a", None), (BIG + 2, "b", float("nan"))]
SCHEMA = "seq bigint, sensor_id string, temperature double"


def same(rows, expected):
    text = lambda r: sorted(map(str, map(tuple, r)))
    assert text(rows) == text(expected)


def test_user_functions_keep_large_integers_null_and_nan(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).coalesce(1)
    same(user.map_rows(df, lambda r: r, SCHEMA).collect(), ROWS)
    same(user.filter_rows(df, lambda r: True).collect(), ROWS)
    same(user.flat_map_rows(df, lambda r: [r, r], SCHEMA).collect(), ROWS + ROWS)
    same(user.process_keyed(df, lambda r, s: [r], SCHEMA).collect(), ROWS)


def test_stored_values_do_not_change_later_rows(spark):
    def previous(row, state):
        yield {"seq": row["seq"], "before": state.value()}
        state.update(row["seq"])

    none = spark.createDataFrame([], "sensor_id string, _value binary")
    first = user.process_keyed_carrying(spark.createDataFrame(ROWS[:1], SCHEMA), previous, "seq bigint, before bigint", none)
    stored = first.where("_kind = 'state'").select(F.col("_key_0").alias("sensor_id"), "_value")
    second = user.process_keyed_carrying(spark.createDataFrame([(BIG + 4, "a", 2.0)], SCHEMA), previous, "seq bigint, before bigint", stored)
    assert [tuple(r) for r in second.where("_kind = 'out'").select("seq", "before").collect()] == [(BIG + 4, BIG)]


@pytest.mark.parametrize("values, mean", [([20.25, 20.25], 20.25), ([float("inf"), 20.0], float("inf"))])
def test_means_are_not_rounded(spark, values, mean):
    at = datetime.datetime(2026, 3, 2)
    df = spark.createDataFrame([("a", v, at) for v in values], "sensor_id string, temperature double, arrival_time timestamp")
    assert windows.tumbling_mean(df, 15, "arrival_time").collect()[0].mean_temperature == mean


def test_archived_records_come_once_whatever_their_order(spark, scratch):
    """Three files, the newest first, one per micro-batch, days apart and overlapping."""
    day = lambda d: datetime.datetime(2026, 3, d)
    for i, days in enumerate([(9, 8), (5, 8), (2, 5)]):
        rows = [(None, b"x", "t", 0, d, day(d), 0) for d in days]
        spark.createDataFrame(rows, messages.RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream = messages.dedupe_records(messages.archive_stream(spark, f"{scratch}/in", 1))
    runtime.run_to_end(stream.writeStream.format("parquet").option("path", f"{scratch}/out"), f"{scratch}/ckpt")
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/out").collect()) == [2, 5, 8, 9]


def test_an_unfinished_write_is_left_alone(spark, scratch):
    df = spark.createDataFrame([(1, "a", 1.0)], SCHEMA)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/batch=7")
    runtime.write_batch(df, scratch, 7)
    runtime.write_batch(df, scratch, 7)
    assert runtime.read_batches(spark, scratch, df.schema).count() == 1
    assert runtime.latest_committed(spark, scratch) == 7


def test_n_partitions_all_have_rows(spark):
    df = partitioning.repartition_n(spark.range(0, 4, 1, 4), 4)
    assert df.select(F.spark_partition_id()).distinct().count() == 4
    assert sorted(r.id for r in df.collect()) == [0, 1, 2, 3]


def test_long_runs_of_spaces_split_in_linear_time(spark):
    df = spark.createDataFrame([("a" + " " * 100_000 + "b  ",)], "value string")
    assert df.select(F.size(java_split_tokens("value"))).collect()[0][0] == 100_001
