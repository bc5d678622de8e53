"""Data-quality views of the readings: redeliveries and hourly summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermline.operators.windows import mean_of

# Values sensors send instead of a measurement when a probe fails.
FAULT_CODES = (-127.0, 85.0)


def redelivered(readings: DataFrame, keys=("sensor_id", "ts", "temperature")) -> DataFrame:
    """Readings that repeat an earlier reading (same ``keys``, null equal to null).

    One row per repeat: its columns, ``first_seq`` (the earliest copy) and
    ``delay_ms`` (arrival gap to the earliest copy). The earliest copy per
    key comes from a grouped aggregate (combined map-side, so a huge group of
    copies is not gathered in one task) joined back null-safely; adaptive
    execution splits a skewed join partition.
    """
    keys = list(keys)
    first = readings.groupBy(*keys).agg(
        F.min("seq").alias("first_seq"), F.min_by("arrival_time", "seq").alias("_first_arrival")
    )
    renamed = first.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "first_seq", "_first_arrival")
    joined = readings.join(renamed, on=[readings[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys], how="inner")
    return joined.where(F.col("seq") != F.col("first_seq")).select(
        *readings.columns,
        "first_seq",
        F.floor((F.unix_micros("arrival_time") - F.unix_micros("_first_arrival")) / 1000).cast("long").alias("delay_ms"),
    )


def hourly_summary(readings: DataFrame, decimal_scale: int | None = None) -> DataFrame:
    """Per sensor and hour of event time: counts of readings, valid, fault-code and
    missing (null or NaN) readings, and min, max and mean of the valid ones."""
    t = F.col("temperature")
    missing = t.isNull() | F.isnan(t)
    fault = t.isin(*FAULT_CODES)
    valid = ~missing & ~fault
    vt = F.when(valid, t)
    hour = F.floor(F.col("ts") / 3600).cast("long") * 3600 * 1000
    return readings.groupBy("sensor_id", hour.alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(vt).alias("valid"),
        F.sum(F.coalesce(fault & ~missing, F.lit(False)).cast("long")).alias("faults"),
        F.sum(missing.cast("long")).alias("missing"),
        F.min(vt).alias("min_temperature"),
        F.max(vt).alias("max_temperature"),
        mean_of(vt, decimal_scale).alias("mean_temperature"),
    )


def canonical_sensor_id(sensor_id: Column | str) -> Column:
    """``Sensor_<digits>`` for ids that differ from it only by letter case or
    surrounding spaces; null for ids of any other form."""
    c = F.col(sensor_id) if isinstance(sensor_id, str) else sensor_id
    digits = F.regexp_extract(c, r"^ *(?i:sensor)_([0-9]+) *\z", 1)
    return F.when(digits != F.lit(""), F.concat(F.lit("Sensor_"), digits))


def id_variants(readings: DataFrame) -> DataFrame:
    """Stored sensor ids that are variants of a canonical id, with their reading counts.

    One row per stored id whose canonical form differs from it: sensor_id,
    canonical_id, readings. Counting is a grouped aggregate (map-side
    combined), so a hot id costs one partial row per task.
    """
    counts = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings"))
    canon = canonical_sensor_id("sensor_id")
    return counts.select("sensor_id", canon.alias("canonical_id"), "readings").where(
        F.col("canonical_id").isNotNull() & (F.col("canonical_id") != F.col("sensor_id"))
    )


def file_summary(flagged_lines: DataFrame, resend_prefix: str = "landing/resend/") -> DataFrame:
    """Per landed file: lines, empty lines, parsed and quarantined lines, and whether
    it was re-sent. ``flagged_lines`` has path, value and ok (null for empty lines)."""
    return flagged_lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum((F.col("value") == F.lit("")).cast("long")).alias("empty"),
        F.sum(F.coalesce(F.col("ok"), F.lit(False)).cast("long")).alias("parsed"),
        F.sum((F.col("ok") == F.lit(False)).cast("long")).alias("quarantined"),
    ).withColumn("resent", F.col("path").startswith(resend_prefix))


def first_arrivals(readings: DataFrame, keys=("sensor_id", "ts", "temperature"), order: str = "seq") -> DataFrame:
    """Readings with redeliveries collapsed: per ``keys`` (null equal to null) the
    earliest arrival in ``order``. A grouped ``min_by`` combined map-side, so even
    a huge group of copies costs one partial row per task."""
    cols = readings.columns
    first = readings.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col(order)).alias("_r"))
    return first.select(*[F.col(f"_r.{c}").alias(c) for c in cols])
