"""Range buckets over an arrival order: the skew-safe basis of ordered scans.

Rolling aggregates, running counts, jump alerts and watermarks all need "every
earlier row" in some order. A window partitioned only by sensor puts a hot
sensor (or, for watermarks, the whole table) into one task. Instead the order
column is cut into contiguous ranges ("buckets") of roughly equal row counts.
An ordered scan then runs in three bounded steps:

1. aggregate each (key, bucket) into one summary row, combined map-side on a
   scan pruned to the key, order and value columns;
2. prefix-scan the small summary table per key, giving each bucket the state
   carried in from all earlier buckets;
3. shuffle the rows once on (key, bucket) into tasks of bounded size, join the
   carried state there and finish with a window over the same partitioning.

No task ever holds more than one bucket of one key, whatever the key skew.
Bucket bounds come from approximate quantiles, so only ``buckets - 1`` numbers
reach the driver; the bucket count is capped, which also bounds the size of
a per-bucket summary table that is broadcast. The scans themselves live in
:func:`thermline.operators.rolling.ordered_scan`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

# Default bucket size: a few hundred MB of readings per sort.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Rows that a task of a large scan gets on average; bounds the memory of its sorts.
ROWS_PER_TASK = 250_000
# Hard cap on the bucket count; bounds the driver-side bound list and the
# per-key summary tables.
MAX_BUCKETS = 1 << 16


# Quantiles gathered in the sizing pass; up to this many buckets need no
# second pass over the data.
GRID = 512


def bucketize(
    df: DataFrame,
    order_col: str | Column,
    bucket_col: str = "_bucket",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> tuple[DataFrame, int]:
    """Add ``bucket_col``: a non-decreasing int function of ``order_col``.

    Equal values of ``order_col`` always share a bucket, so the bucket order is
    consistent with any composite order that starts with ``order_col``.
    ``order_col`` must be numeric or a timestamp. One aggregate job yields the
    row count and a grid of quantiles; a second quantile job runs only when
    more than :data:`GRID` buckets are needed. Returns the frame and the
    number of buckets (1 means the scan can run as a single window per key).
    """
    from pyspark.ml.feature import Bucketizer

    if rows_per_bucket < 1:
        raise ValueError("rows_per_bucket must be at least 1")
    order = F.col(order_col) if isinstance(order_col, str) else order_col
    key = "_bucket_key"
    dtype = df.select(order.alias(key)).schema[key].dataType.simpleString()
    if dtype in ("string", "binary", "boolean") or dtype.startswith(("struct", "array", "map")):
        n = df.count()
        if math.ceil(n / rows_per_bucket) > 1:
            raise ValueError(f"cannot cut a {dtype} order into ranges; lead the order with a numeric column")
        return df.withColumn(bucket_col, F.lit(0)), 1
    as_double = F.unix_micros(order) if dtype == "timestamp" else order
    if dtype in ("date", "timestamp_ntz"):
        # Local times have no instant; a cast to one could go back where clocks change.
        as_double = F.unix_date(order.cast("date")) * F.lit(86400)
    if dtype == "timestamp_ntz":
        as_double = as_double + F.hour(order) * 3600 + F.minute(order) * 60 + F.second(order)
    keyed = df.withColumn(key, as_double.cast("double"))
    grid = [i / GRID for i in range(1, GRID)]
    stats = keyed.agg(
        F.count(F.col(key)).alias("n"),
        F.percentile_approx(key, grid, 4 * GRID * 8).alias("q"),
    ).collect()[0]
    n = stats["n"]
    k = min(max_buckets, max(1, math.ceil(n / rows_per_bucket)))
    if k <= 1:
        return keyed.drop(key).withColumn(bucket_col, F.lit(0)), 1
    if k <= GRID:
        step = GRID / k
        bounds = [stats["q"][round(i * step) - 1] for i in range(1, k)]
    else:
        bounds = keyed.approxQuantile(key, [i / k for i in range(1, k)], 1.0 / (4 * k))
    inner = sorted({b for b in bounds if b is not None and not math.isnan(b)})
    splits = [float("-inf")] + inner + [float("inf")]
    if len(splits) < 3:
        return keyed.drop(key).withColumn(bucket_col, F.lit(0)), 1
    bucketizer = Bucketizer(splits=splits, inputCol=key, outputCol=bucket_col, handleInvalid="keep")
    out = bucketizer.transform(keyed)
    return out.withColumn(bucket_col, F.col(bucket_col).cast("int")).drop(key), len(splits) - 1


def spread(df: DataFrame, rows: int, columns: list[str]) -> DataFrame:
    """Shuffle ``df`` on ``columns`` into tasks of about :data:`ROWS_PER_TASK` of its ``rows`` rows.

    The number of tasks follows the rows and not the session's shuffle setting, so that a
    task's memory stays the same as tables grow. What fits one task is left to Spark.
    """
    tasks = math.ceil(rows / ROWS_PER_TASK)
    return df.repartition(tasks, *columns) if tasks > 1 else df.repartition(*columns)


def fixed_width(df: DataFrame) -> bool:
    """True if Spark can update all columns of ``df`` in place, as its hash aggregates need; others sort their input."""
    return all(isinstance(f.dataType, (NumericType, BooleanType, DatetimeType)) for f in df.schema.fields)


def order_key(order: list[str]) -> Column:
    """The ordering argument for ``max_by``/``min_by``: the column itself for a
    single-column order (hash-aggregatable), a struct otherwise."""
    return F.col(order[0]) if len(order) == 1 else F.struct(*order)


def carried(summary: DataFrame, keys: list[str], bucket_col: str, aggs: dict[str, Column]) -> DataFrame:
    """Per (keys, bucket): aggregates over all *earlier* buckets of the same keys.

    ``aggs`` maps output names to aggregate expressions over the summary
    columns (for example ``F.sum("n")``); each is evaluated over the frame of
    strictly earlier buckets. ``summary`` holds one row per (keys, bucket).
    """
    w = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    if keys:
        w = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(*keys, bucket_col, *[expr.over(w).alias(name) for name, expr in aggs.items()])
