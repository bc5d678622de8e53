"""Event-time watermarks, late readings and windows that fire again.

The watermark before a reading is the largest event time among all earlier
arrivals (every sensor together) minus an out-of-order bound; it never goes
back. This module computes it exactly per record from the arrival order, as
a replay of the stream would see it: a global prefix maximum, evaluated with
range buckets over the arrival order (per-bucket maxima, a prefix over the
bucket table, a window inside each bucket) so that it never funnels the table
through one task.

On top of it: out-of-order detection, on-time/late/too-late status, the
event-time coldest reading per window, window means that fire once on time
and again for each allowed late reading, and session means that drop
readings behind the watermark. Structured Streaming forms live in
:mod:`thermline.streaming.windows`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermline.operators.ordering import DEFAULT_ROWS_PER_BUCKET, spread
from thermline.operators.rolling import ordered_scan, usable
from thermline.operators.windows import session_mean

B = "_bucket"
ON_TIME = "on_time"
LATE_OK = "late_ok"
TOO_LATE = "too_late"


def prior_max(
    df: DataFrame,
    value: Column | str,
    order=("seq",),
    out_col: str = "prior_max",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    distinct_rows: bool = False,
) -> DataFrame:
    """Add ``out_col``: the largest ``value`` among rows strictly earlier in ``order``.

    Null for the first row. The carried table has one row per bucket (at most
    :data:`~thermline.operators.ordering.MAX_BUCKETS`), so it is broadcast.
    With ``distinct_rows`` identical rows count once, removed inside the scan's
    own shuffle.
    """
    order = list(order)
    v = F.col(value) if isinstance(value, str) else value
    j, part, _ = ordered_scan(
        df.withColumn("_v", v), [], order, {"_mx": F.max("_v")}, {"_cmx": F.max("_mx")}, rows_per_bucket, distinct_rows
    )
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    vtype = df.select(v.alias("_t")).schema["_t"].dataType
    return j.withColumn(out_col, F.greatest(F.col("_cmx").cast(vtype), F.max("_v").over(w))).drop("_v", "_cmx", B)


def bounded_watermark(
    readings: DataFrame,
    bound_ms: int = 2000,
    ts_ms: Column | None = None,
    order=("seq",),
    out_col: str = "watermark_ms",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    distinct_rows: bool = False,
) -> DataFrame:
    """Add ``out_col``: max earlier event time (ms) minus ``bound_ms``; null first.

    A ``ts`` too large for milliseconds does not move the watermark. With ``distinct_rows`` identical rows count once (see :func:`prior_max`).
    """
    t = ts_ms if ts_ms is not None else F.try_multiply("ts", F.lit(1000))
    pm = prior_max(readings, t, order, "_pm", rows_per_bucket, distinct_rows)
    return pm.withColumn(out_col, F.col("_pm") - F.lit(bound_ms)).drop("_pm")


def out_of_order(
    readings: DataFrame, order=("seq",), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Readings whose ``ts`` is below the largest earlier ``ts``, with that maximum."""
    pm = prior_max(readings, "ts", order, "prior_max_ts", rows_per_bucket)
    return pm.where(F.col("ts") < F.col("prior_max_ts"))


def window_start_ms(ts_ms: Column, size_ms: int) -> Column:
    """Epoch-aligned start of the tumbling window holding ``ts_ms``."""
    return F.floor(ts_ms / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def late_status(watermark: Column, window_last_ms: Column, lateness_ms: int) -> Column:
    """``too_late`` / ``late_ok`` / ``on_time`` for a window ending at ``window_last_ms``."""
    return (
        F.when(watermark.isNull(), F.lit(ON_TIME))
        .when(window_last_ms + F.lit(lateness_ms) <= watermark, F.lit(TOO_LATE))
        .when(window_last_ms <= watermark, F.lit(LATE_OK))
        .otherwise(F.lit(ON_TIME))
    )


def classify_late(
    readings: DataFrame,
    size_ms: int = 5000,
    bound_ms: int = 2000,
    lateness_ms: int = 0,
    order=("seq",),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``watermark_ms``, ``window_start_ms`` and ``status`` to every reading."""
    wm = bounded_watermark(readings, bound_ms, order=order, rows_per_bucket=rows_per_bucket)
    start = window_start_ms(F.col("ts") * 1000, size_ms)
    return wm.withColumn("window_start_ms", start).withColumn(
        "status", late_status(F.col("watermark_ms"), F.col("window_start_ms") + F.lit(size_ms - 1), lateness_ms)
    )


def event_time_min_by(
    readings: DataFrame,
    size_ms: int = 5000,
    bound_ms: int = 2000,
    keys=("sensor_id",),
    order=("seq",),
    record=("seq", "ts", "temperature"),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """The coldest kept reading per key and event-time window; late readings dropped.

    A tie goes to the earliest arrival. Every window fires at end of input.
    """
    c = classify_late(usable(readings), size_ms, bound_ms, 0, order, rows_per_bucket)
    kept = c.where(F.col("status") == F.lit(ON_TIME))
    best = F.min(
        F.struct(
            F.col("temperature").alias("_t"),
            *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
            *[F.col(r) for r in record],
        )
    )
    out = kept.groupBy(*keys, "window_start_ms").agg(best.alias("_best"))
    return out.select(
        *keys,
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        *[F.col(f"_best.{r}").alias(r) for r in record],
    )


def refiring_window_means(
    readings: DataFrame,
    size_ms: int = 5000,
    bound_ms: int = 2000,
    lateness_ms: int = 60000,
    keys=("sensor_id",),
    order=("seq",),
    decimal_scale: int | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> tuple[DataFrame, DataFrame]:
    """Window means with allowed lateness: ``(firings, too_late_readings)``.

    Per key and window, firing 1 covers the on-time readings (if any); each
    late-but-allowed reading, in arrival order, adds a firing covering every
    kept reading of the window up to it. All windows fire at end of input.
    Readings too late for their window go, unchanged, to the second frame.
    """
    keys = list(keys)
    cols = readings.columns
    used = usable(readings)
    c = classify_late(used, size_ms, bound_ms, lateness_ms, order, rows_per_bucket)
    too_late = c.where(F.col("status") == F.lit(TOO_LATE)).select(*cols)
    win = [*keys, "window_start_ms"]
    kept = spread(c.where(F.col("status") != F.lit(TOO_LATE)), used.count(), win)
    late = F.col("status") == F.lit(LATE_OK)
    on = F.col("status") == F.lit(ON_TIME)
    # The watermark never goes back, so a window's on-time readings all come before its
    # late ones and one sort serves both: the running values at the last on-time reading
    # are those of the on-time firing.
    w = Window.partitionBy(*win).orderBy(*order, late)
    w_run = w.rowsBetween(Window.unboundedPreceding, 0)
    t = F.col("temperature")
    if decimal_scale is None:
        summ, to_mean = t, (lambda s, n: s / n)
    else:
        summ, to_mean = t.cast(f"decimal(38,{decimal_scale})"), (lambda s, n: s.cast("double") / n)
    marked = kept.select(
        *win,
        late.alias("_late"),
        F.max(on.cast("int")).over(w_run).alias("_has_on"),
        F.sum(late.cast("int")).over(w_run).alias("_late_rank"),
        F.count(F.lit(1)).over(w_run).alias("_run_n"),
        F.sum(summ).over(w_run).alias("_run_s"),
        F.lead(late, 1, True).over(w).alias("_late_next"),
    )
    # The last on-time reading of a window carries the on-time firing, each late
    # reading carries its own firing.
    fire = marked.where(F.col("_late") | F.col("_late_next"))
    firings = fire.select(
        *keys,
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        (F.col("_has_on") + F.col("_late_rank")).cast("int").alias("firing"),
        F.col("_run_n").alias("row_count"),
        to_mean(F.col("_run_s"), F.col("_run_n")).alias("mean_temperature"),
    )
    return firings, too_late


def watermarked_session_mean(
    readings: DataFrame,
    gap_s: int = 60,
    bound_ms: int = 2000,
    keys=("sensor_id",),
    order=("seq",),
    decimal_scale: int | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Session means over readings that are not behind the watermark on arrival.

    A reading is dropped when its event time (ms) is below the watermark in
    force when it arrives. A dropped reading never raises the watermark (its
    event time is below an earlier maximum), so the watermark over all usable
    readings equals the one over kept readings.
    """
    wm = bounded_watermark(usable(readings), bound_ms, order=order, rows_per_bucket=rows_per_bucket)
    kept = wm.where(F.col("watermark_ms").isNull() | (F.col("ts") * 1000 >= F.col("watermark_ms")))
    return session_mean(kept.drop("watermark_ms"), gap_s, keys, decimal_scale, rows_per_bucket)
