"""Time and count windows per sensor.

Tumbling and sliding windows are epoch-aligned and half-open (a reading on a
window end belongs to the next window); empty windows emit nothing. They are
grouped aggregates, so a hot sensor is spread over its many windows and
combined map-side. Session and count windows depend on row order; they use
the range-bucket scan of :mod:`thermline.operators.ordering` so no task holds
more than one bucket of one sensor.

Means take an optional ``decimal_scale``: with it, values are summed exactly
as decimals and the mean is ``double(sum) / count``, which makes results
independent of summation order (and identical across engines) for readings
recorded with that many decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermline.operators.ordering import DEFAULT_ROWS_PER_BUCKET, ROWS_PER_TASK, spread
from thermline.operators.rolling import keyed_running_count, ordered_scan, usable

B = "_bucket"


def mean_of(col: str | Column, decimal_scale: int | None = None) -> Column:
    """Aggregate mean of ``col`` (nulls ignored), exact-decimal with a scale."""
    c = F.col(col) if isinstance(col, str) else col
    if decimal_scale is None:
        return F.avg(c)
    return F.sum(c.cast(f"decimal(38,{decimal_scale})")).cast("double") / F.count(c)


def millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def _interval(seconds: float) -> str:
    return f"{int(seconds * 1000)} milliseconds"


def tumbling_mean(
    readings: DataFrame,
    size_s: float = 15,
    time_col: str = "arrival_time",
    keys=("sensor_id",),
    decimal_scale: int | None = None,
) -> DataFrame:
    """Mean temperature per key and tumbling window of ``time_col``."""
    w = F.window(time_col, _interval(size_s))
    return (
        usable(readings)
        .groupBy(*keys, w.alias("w"))
        .agg(mean_of("temperature", decimal_scale).alias("mean_temperature"))
        .select(
            *keys,
            millis(F.col("w.start")).alias("window_start_ms"),
            millis(F.col("w.end")).alias("window_end_ms"),
            "mean_temperature",
        )
    )


def tumbling_count(
    readings: DataFrame, size_s: float = 15, time_col: str = "arrival_time", keys=("sensor_id",)
) -> DataFrame:
    """Row count per key and tumbling window, reported with the window end (ms)."""
    w = F.window(time_col, _interval(size_s))
    return (
        readings.groupBy(*keys, w.alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(*keys, millis(F.col("w.end")).alias("window_end_ms"), "count")
    )


def sliding_mean(
    readings: DataFrame,
    size_s: float = 5,
    slide_s: float = 2,
    time_col: str = "arrival_time",
    keys=("sensor_id",),
    decimal_scale: int | None = None,
) -> DataFrame:
    """Mean temperature per key over windows of ``size_s`` sliding by ``slide_s``."""
    w = F.window(time_col, _interval(size_s), _interval(slide_s))
    return (
        usable(readings)
        .groupBy(*keys, w.alias("w"))
        .agg(mean_of("temperature", decimal_scale).alias("mean_temperature"))
        .select(
            *keys,
            millis(F.col("w.start")).alias("window_start_ms"),
            millis(F.col("w.end")).alias("window_end_ms"),
            "mean_temperature",
        )
    )


def session_ids(
    readings: DataFrame,
    gap_s: int = 60,
    keys=("sensor_id",),
    ts_col: str = "ts",
    tie=("seq",),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``session_start``: the first ``ts`` of the row's session.

    Per key, rows sorted by ``ts`` start a new session where ``ts`` exceeds the
    previous ``ts`` by more than ``gap_s``; rows exactly one gap apart share a
    session. Rows are bucketed by ``ts`` ranges; each bucket learns the last
    ``ts`` and the open session start of earlier buckets from two small
    per-(key, bucket) summaries.
    """
    keys = list(keys)
    order = [ts_col, *tie]
    j, part, multi = ordered_scan(readings, keys, order, {"_mx": F.max(ts_col)}, {"_prev_ts": F.max("_mx")}, rows_per_bucket)
    wl = Window.partitionBy(*part).orderBy(*order)
    prev = F.coalesce(F.lag(ts_col).over(wl), F.col("_prev_ts").cast("long"))
    marked = j.withColumn(
        "_start", F.when(prev.isNull() | (F.col(ts_col) - prev > F.lit(gap_s)), F.col(ts_col))
    ).drop("_prev_ts")
    local = F.last("_start", ignorenulls=True).over(wl.rowsBetween(Window.unboundedPreceding, 0))
    if not multi:
        return marked.withColumn("session_start", local).select(*readings.columns, "session_start")
    stand_in = part[:-1]
    w_b = Window.partitionBy(*stand_in).orderBy(B).rowsBetween(Window.unboundedPreceding, -1)
    s2 = marked.groupBy(*part).agg(F.max("_start").alias("_ls"))
    c2 = s2.select(*part, F.max("_ls").over(w_b).alias("_open"))
    j2 = marked.join(c2.hint("shuffle_hash"), on=part, how="left")
    return j2.withColumn("session_start", F.coalesce(local, F.col("_open"))).select(*readings.columns, "session_start")


def session_mean(
    readings: DataFrame,
    gap_s: int = 60,
    keys=("sensor_id",),
    decimal_scale: int | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """One row per session: start and end (last ts + gap) in ms, row count and mean."""
    s = session_ids(usable(readings), gap_s, keys, rows_per_bucket=rows_per_bucket)
    return s.groupBy(*keys, "session_start").agg(
        (F.col("session_start") * 1000).alias("session_start_ms"),
        ((F.max("ts") + F.lit(gap_s)) * 1000).alias("session_end_ms"),
        F.count(F.lit(1)).alias("row_count"),
        mean_of("temperature", decimal_scale).alias("mean_temperature"),
    ).drop("session_start")


def count_window_mean(
    readings: DataFrame,
    size: int = 10,
    slide: int = 2,
    keys=("sensor_id",),
    order=("seq",),
    decimal_scale: int | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """On every ``slide``-th row of a key, the mean of its last ``size`` rows.

    Rows are numbered per key (``k``) with the bucketed running count, then
    cut into chunks of numbers that fit one task; the last ``size - 1`` rows
    of each chunk are copied into the next one as context, so each chunk's
    sliding frame is complete without a task ever holding a whole key.
    """
    keys = list(keys)
    used = usable(readings)
    numbered = keyed_running_count(used, keys, order, "_k", rows_per_bucket).withColumn("_ctx", F.lit(False))
    return sliding_count_means(numbered, size, slide, keys, order, decimal_scale, rows_per_bucket, used.count())


def sliding_count_means(
    numbered: DataFrame,
    size: int,
    slide: int,
    keys: list[str],
    order: list[str],
    decimal_scale: int | None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    rows: int = 0,
) -> DataFrame:
    """Count-window means over rows numbered per key (``_k``, from 1).

    Rows flagged ``_ctx`` only serve as earlier readings of a window (for
    example those carried over from a previous micro-batch) and are not
    emitted themselves. ``rows``, if known, is the number of rows: tasks then
    stay the same size as it grows.
    """
    chunk = max(min(rows_per_bucket, ROWS_PER_TASK), size)
    c = F.floor((F.col("_k") - 1) / F.lit(chunk))
    in_tail = ((F.col("_k") - 1) % F.lit(chunk)) >= F.lit(chunk - (size - 1))
    # One pass: every row stays in its chunk; the last size - 1 rows of a
    # chunk are also emitted, as context, into the next one.
    copies = F.when(in_tail & F.lit(size > 1), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    allrows = (
        numbered.withColumn("_copy", F.explode(copies))
        .withColumn("_chunk", c + F.col("_copy"))
        .withColumn("_ctx", F.col("_ctx") | (F.col("_copy") == 1))
    )
    allrows = spread(allrows, rows, [*keys, "_chunk"])
    w = Window.partitionBy(*keys, "_chunk").orderBy("_k").rowsBetween(-(size - 1), 0)
    if decimal_scale is None:
        mean = F.avg("temperature").over(w)
    else:
        dec = F.col("temperature").cast(f"decimal(38,{decimal_scale})")
        mean = F.sum(dec).over(w).cast("double") / F.count("temperature").over(w)
    return (
        allrows.withColumn("row_count", F.count(F.lit(1)).over(w))
        .withColumn("mean_temperature", mean)
        .where(~F.col("_ctx") & (F.col("_k") % F.lit(slide) == 0))
        .select(*keys, *order, "row_count", "mean_temperature")
    )


def count_window_tumbling_mean(
    readings: DataFrame,
    size: int = 10,
    keys=("sensor_id",),
    order=("seq",),
    decimal_scale: int | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Mean of each full block of ``size`` consecutive rows per key; a short tail emits nothing."""
    keys = list(keys)
    numbered = keyed_running_count(usable(readings), keys, order, "_k", rows_per_bucket)
    blocks = numbered.withColumn("block_no", F.floor((F.col("_k") - 1) / F.lit(size)).cast("long") + 1)
    return (
        blocks.groupBy(*keys, "block_no")
        .agg(
            F.min(order[0]).alias("first_seq"),
            F.max(order[0]).alias("last_seq"),
            F.count(F.lit(1)).alias("_n"),
            mean_of("temperature", decimal_scale).alias("mean_temperature"),
        )
        .where(F.col("_n") == F.lit(size))
        .select(*keys, "block_no", "first_seq", "last_seq", "mean_temperature")
    )
