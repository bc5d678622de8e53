"""Layout operators: invariants rather than exact placements."""

from __future__ import annotations

import collections
import glob

from pyspark.sql import functions as F

from thermline.operators import partitioning


def test_shuffle_random_is_even_and_keeps_rows(spark):
    # Made-up lines, a third of them from one hot sensor.
    rows = [(f"f{i % 7}", i, ("Sensor_1" if i % 3 == 0 else f"Sensor_{i}") + ",1,2.0") for i in range(8000)]
    df = spark.createDataFrame(rows, "path string, line_no bigint, value string")
    out = partitioning.shuffle_random(df, 4)
    sizes = collections.Counter(r.p for r in out.select(F.spark_partition_id().alias("p")).collect())
    assert len(sizes) == 4 and all(abs(v - 2000) <= 200 for v in sizes.values())
    assert sorted(map(tuple, out.collect())) == sorted(rows)


def test_repartition_by_key_colocates_keys(spark):
    rows = [(i, ["a", "A", "a ", ""][i % 4]) for i in range(200)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string")
    out = partitioning.repartition_by_key(df, ["sensor_id"], 5).withColumn("p", F.spark_partition_id())
    parts = collections.defaultdict(set)
    for r in out.collect():
        parts[r.sensor_id].add(r.p)
    assert all(len(v) == 1 for v in parts.values()) and len(parts) == 4


def test_tag_partition_runs_hooks_and_tags_by_key(spark, scratch):
    rows = [(i, f"s{i % 9}") for i in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, sensor_id string")

    def opened(pid):
        open(f"{scratch}/open-{pid}", "w").close()
        return {"pid": pid}

    def closed(res):
        open(f"{scratch}/close-{res['pid']}", "w").close()

    out = partitioning.tag_partition(df, 3, ["sensor_id"], ["seq", "sensor_id"], opened, closed).collect()
    idx = collections.defaultdict(set)
    for r in out:
        idx[r.sensor_id].add(r.partition_index)
    assert all(len(v) == 1 and next(iter(v)) in range(3) for v in idx.values())
    assert sorted((r.seq, r.sensor_id) for r in out) == rows
    opens = {p.rsplit("-", 1)[1] for p in glob.glob(f"{scratch}/open-*")}
    closes = {p.rsplit("-", 1)[1] for p in glob.glob(f"{scratch}/close-*")}
    assert opens == closes and opens
    single = partitioning.tag_partition(df, 1).select("partition_index").distinct().collect()
    assert [r.partition_index for r in single] == [0]


def test_repartition_n_writes_n_files(spark, scratch):
    df = spark.range(100).withColumnRenamed("id", "seq")
    partitioning.repartition_n(df, 3).write.parquet(f"{scratch}/out")
    assert len(glob.glob(f"{scratch}/out/part-*.parquet")) == 3
    assert spark.read.parquet(f"{scratch}/out").count() == 100
