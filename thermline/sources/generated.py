"""Random-walk sensor readings, generated on the cluster.

Each sensor starts at ``60 + 20·N(0,1)`` and adds an ``N(0,1)`` step before
every reading, one reading per sensor per round. Normal deviates come from a
Box-Muller transform of hashes of ``(seed, sensor id, round)``, so a
reading is the same whichever task or retry computes it (``randn`` would
depend on partitioning).

Rounds come from a clock stream: Spark's ``rate`` source gives one round per
second of wall-clock time, ``rate-micro-batch`` gives reproducible rounds
for replays. Every micro-batch carries each sensor's last temperature
forward through versioned state (see :mod:`thermline.streaming.runtime`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from thermline.streaming.runtime import VersionedState, committed_dir, write_batch

START_MEAN = 60.0
START_SD = 20.0
_MASK53 = (1 << 53) - 1


def _uniform(seed: int, salt: int, *cols: Column) -> Column:
    h = F.xxhash64(F.lit(seed), F.lit(salt), *cols)
    return (h.bitwiseAND(F.lit(_MASK53)).cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def gaussian(seed: int, salt: int, *cols: Column) -> Column:
    """A standard normal deviate determined by ``(seed, salt, cols)``."""
    u1 = _uniform(seed, 2 * salt, *cols)
    u2 = _uniform(seed, 2 * salt + 1, *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)


def round_clock(spark: SparkSession, live: bool = True, rounds: int = 5, start_ms: int = 0) -> DataFrame:
    """Clock stream of rounds: ``value`` (round number) and ``timestamp``.

    ``live`` ticks once per wall-clock second; otherwise each micro-batch
    holds ``rounds`` rounds one second apart starting at ``start_ms``.
    """
    if live:
        return spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    clock = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", rounds)
        .option("startTimestamp", start_ms)
        .option("advanceMillisPerBatch", rounds * 1000)
        .load()
    )
    # The source stamps a whole batch with one time; rounds are one second apart.
    return clock.withColumn("timestamp", F.timestamp_millis(F.lit(start_ms) + F.col("value") * 1000))


READING = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("round", LongType()),
        StructField("ts", LongType()),
        StructField("temperature", DoubleType()),
    ]
)


def walk_rows(sensors: DataFrame, ticks: list[tuple[int, int]], seed: int) -> DataFrame:
    """Rows for ``ticks`` ((round, epoch ms) pairs) for every sensor in ``sensors`` (``id``):
    sensor_id, round, ts and ``step`` (the N(0,1) increment), plus ``init`` (start value)."""
    tick_array = F.array(*[F.struct(F.lit(r).cast("long").alias("r"), F.lit(t).cast("long").alias("t")) for r, t in ticks])
    rows = sensors.select(F.col("id").alias("sensor_id"), F.explode(tick_array).alias("k"))
    return rows.select(
        "sensor_id",
        F.col("k.r").alias("round"),
        F.col("k.t").alias("ts"),
        gaussian(seed, 1, F.col("sensor_id"), F.col("k.r")).alias("step"),
        (F.lit(START_MEAN) + F.lit(START_SD) * gaussian(seed, 0, F.col("sensor_id"))).alias("init"),
    )


def walk_writer(
    clock: DataFrame, sensors: DataFrame, out_dir: str, state_dir: str, seed: int = 42
) -> DataStreamWriter:
    """Emit one reading per sensor per clock round, continuing each walk across batches."""
    state = VersionedState(
        state_dir, StructType([StructField("sensor_id", StringType()), StructField("_last", DoubleType())])
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The clock ticks of one micro-batch: a handful of (round, epoch ms) pairs.
        ticks = [(r["value"], r["ms"]) for r in batch.select("value", F.unix_millis("timestamp").alias("ms")).collect()]
        if not ticks:
            return
        prev = state.before(spark, batch_id)
        rows = walk_rows(sensors, ticks, seed).join(prev, on="sensor_id", how="left")
        w = Window.partitionBy("sensor_id").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
        base = F.coalesce(F.col("_last"), F.col("init"))
        out = rows.select("sensor_id", "round", "ts", (base + F.sum("step").over(w)).alias("temperature"))
        write_batch(out, out_dir, batch_id)
        written = spark.read.schema(READING).parquet(committed_dir(spark, out_dir, batch_id))
        last = written.groupBy("sensor_id").agg(F.max_by("temperature", "round").alias("_last"))
        state.write(prev.join(last.select("sensor_id"), "sensor_id", "left_anti").unionByName(last), batch_id)

    return clock.writeStream.foreachBatch(run)
