"""Event-time windows and sessions on a stream, exact for any micro-batch cut.

The watermark before a reading is the largest earlier event time (all keys)
minus a bound, as in :mod:`thermline.operators.watermarks`. Spark's own
``withWatermark`` advances only between micro-batches, so it keeps readings
that arrive behind the watermark inside one batch. These jobs instead carry,
in versioned state (see :mod:`thermline.streaming.runtime`):

* the largest event time seen so far (one row), and
* the open windows or sessions per key, as small summaries.

Each micro-batch computes the per-reading watermark (bucketed prefix maximum
inside the batch, combined with the carried maximum), drops late readings,
merges the rest into the open state, and emits every window or session the
new watermark has closed; a closed one can never change again. At the end of
a bounded input, :func:`flush_open` emits what is still open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType, DoubleType, LongType, StructField, StructType

from thermline.operators.rolling import usable
from thermline.operators.watermarks import prior_max, window_start_ms
from thermline.streaming.runtime import VersionedState, committed_dir, latest_committed, read_batches, skip_empty, write_batch

LARGEST_TS = 9 * 10**15
MAX_SCHEMA = StructType([StructField("_max_ms", LongType())])


def timed(batch: DataFrame) -> DataFrame:
    """Usable readings whose ``ts`` (seconds) fits into milliseconds; a corrupt one must not stop a stream."""
    return usable(batch).where(F.abs("ts") < LARGEST_TS)


def _with_watermark(batch: DataFrame, carried_max: DataFrame, t_ms: Column, order: list[str], bound_ms: int) -> DataFrame:
    """Add ``_wm``: the watermark in force when each row arrives."""
    pm = prior_max(batch, t_ms, order, "_pm")
    cm = carried_max.agg(F.max("_max_ms").alias("_cm")).withColumn("_one", F.lit(1))
    j = pm.withColumn("_one", F.lit(1)).join(F.broadcast(cm), "_one", "left").drop("_one")
    return j.withColumn("_wm", F.greatest(F.col("_pm"), F.col("_cm")) - F.lit(bound_ms)).drop("_pm", "_cm")


def _new_max(batch: DataFrame, carried_max: DataFrame, t_ms: Column) -> DataFrame:
    both = batch.select(t_ms.cast("long").alias("_max_ms")).unionByName(carried_max)
    return both.agg(F.max("_max_ms").alias("_max_ms"))


def event_window_min_by_writer(
    readings: DataFrame,
    out_dir: str,
    state_dir: str,
    size_ms: int = 5000,
    bound_ms: int = 2000,
    keys=("sensor_id",),
    order=("seq",),
    record=("seq", "ts", "temperature"),
) -> DataStreamWriter:
    """Coldest reading per key and event-time window (event time ``ts`` seconds).

    Readings with null or NaN temperature are ignored; a reading is dropped if
    its window's last millisecond is at or behind the watermark on arrival.
    Ties go to the earliest arrival in ``order``.
    """
    keys, order, record = list(keys), list(order), list(record)
    best_fields = ["_t", *[f"_o{i}" for i in range(len(order))], *record]
    rec_types = {f.name: f.dataType for f in readings.schema.fields}
    best_type = StructType(
        [StructField("_t", rec_types["temperature"])]
        + [StructField(f"_o{i}", rec_types[o]) for i, o in enumerate(order)]
        + [StructField(r, rec_types[r]) for r in record]
    )
    open_schema = StructType(
        [*[StructField(k, rec_types[k]) for k in keys], StructField("window_start_ms", LongType()), StructField("_best", best_type)]
    )
    maxes = VersionedState(f"{state_dir}/max", MAX_SCHEMA)
    opened = VersionedState(f"{state_dir}/open", open_schema)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        u = timed(batch).persist()
        try:
            cmax = maxes.before(spark, batch_id)
            t_ms = F.col("ts") * 1000
            wm = _with_watermark(u, cmax, t_ms, order, bound_ms)
            start = window_start_ms(t_ms, size_ms)
            kept = wm.withColumn("window_start_ms", start).where(
                F.col("_wm").isNull() | (F.col("window_start_ms") + F.lit(size_ms - 1) > F.col("_wm"))
            )
            best = F.struct(
                F.col("temperature").alias("_t"),
                *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)],
                *[F.col(r) for r in record],
            )
            batch_best = kept.groupBy(*keys, "window_start_ms").agg(F.min(best).alias("_best"))
            merged = (
                opened.before(spark, batch_id)
                .unionByName(batch_best)
                .groupBy(*keys, "window_start_ms")
                .agg(F.min("_best").alias("_best"))
            )
            new_max = _new_max(u, cmax, t_ms).persist()
            wm_now = new_max.select((F.col("_max_ms") - F.lit(bound_ms)).alias("_wm_now"))
            flagged = (
                merged.withColumn("_one", F.lit(1))
                .join(F.broadcast(wm_now.withColumn("_one", F.lit(1))), "_one")
                .drop("_one")
            )
            closed = F.col("window_start_ms") + F.lit(size_ms - 1) <= F.col("_wm_now")
            flagged = flagged.withColumn("_closed", F.coalesce(closed, F.lit(False))).persist()
            write_batch(_window_rows(flagged.where("_closed"), keys, size_ms, record), out_dir, batch_id)
            opened.write(flagged.where(~F.col("_closed")).select(*keys, "window_start_ms", "_best"), batch_id)
            maxes.write(new_max, batch_id)
            flagged.unpersist()
            new_max.unpersist()
        finally:
            u.unpersist()

    return readings.writeStream.foreachBatch(skip_empty(run))


def _window_rows(df: DataFrame, keys: list[str], size_ms: int, record: list[str]) -> DataFrame:
    return df.select(
        *keys,
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        *[F.col(f"_best.{r}").alias(r) for r in record],
    )


def event_window_results(
    spark: SparkSession, out_dir: str, state_dir: str, schema: StructType, keys, size_ms: int, record
) -> DataFrame:
    """Emitted windows plus, for a bounded input that has ended, the still-open ones."""
    emitted = read_batches(spark, out_dir, schema).select(*schema.fieldNames())
    last = latest_committed(spark, f"{state_dir}/open")
    if last is None:
        return emitted
    rest = spark.read.parquet(committed_dir(spark, f"{state_dir}/open", last))
    return emitted.unionByName(_window_rows(rest, list(keys), size_ms, list(record)))


SESSION_OPEN = [
    ("start", LongType()),
    ("last", LongType()),
    ("n", LongType()),
]


def session_writer(
    readings: DataFrame,
    out_dir: str,
    state_dir: str,
    gap_s: int = 60,
    bound_ms: int = 2000,
    keys=("sensor_id",),
    order=("seq",),
    decimal_scale: int | None = None,
) -> DataStreamWriter:
    """Session means per key on event time ``ts`` (seconds), with a bounded watermark.

    A reading is dropped when ``ts * 1000`` is below the watermark on arrival.
    A session is emitted once the watermark passes its end (last ts + gap),
    when no later reading can join or bridge it.
    """
    keys, order = list(keys), list(order)
    key_fields = [readings.schema[k] for k in keys]
    sum_type = DoubleType() if decimal_scale is None else DecimalType(38, decimal_scale)
    open_schema = StructType(
        [*key_fields, *[StructField(n, t) for n, t in SESSION_OPEN], StructField("s", sum_type)]
    )
    maxes = VersionedState(f"{state_dir}/max", MAX_SCHEMA)
    opened = VersionedState(f"{state_dir}/open", open_schema)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        u = timed(batch).persist()
        try:
            cmax = maxes.before(spark, batch_id)
            t_ms = F.col("ts") * 1000
            wm = _with_watermark(u, cmax, t_ms, order, bound_ms)
            kept = wm.where(F.col("_wm").isNull() | (t_ms >= F.col("_wm")))
            points = kept.select(
                *keys,
                F.col("ts").alias("start"),
                F.col("ts").alias("last"),
                F.lit(1).cast("long").alias("n"),
                F.col("temperature").cast(sum_type).alias("s"),
            )
            merged = merge_intervals(opened.before(spark, batch_id).unionByName(points), keys, gap_s, sum_type)
            new_max = _new_max(u, cmax, t_ms).persist()
            wm_now = new_max.select((F.col("_max_ms") - F.lit(bound_ms)).alias("_wm_now")).withColumn("_one", F.lit(1))
            flagged = (
                merged.withColumn("_one", F.lit(1))
                .join(F.broadcast(wm_now), "_one")
                .drop("_one")
                .withColumn("_closed", F.coalesce((F.col("last") + F.lit(gap_s)) * 1000 < F.col("_wm_now"), F.lit(False)))
                .persist()
            )
            write_batch(_session_rows(flagged.where("_closed"), keys, gap_s), out_dir, batch_id)
            opened.write(flagged.where(~F.col("_closed")), batch_id)
            maxes.write(new_max, batch_id)
            flagged.unpersist()
            new_max.unpersist()
        finally:
            u.unpersist()

    return readings.writeStream.foreachBatch(skip_empty(run))


def merge_intervals(intervals: DataFrame, keys: list[str], gap_s: int, sum_type) -> DataFrame:
    """Merge (start, last, n, s) intervals per key into sessions.

    Sorted by start, an interval opens a new session when its start exceeds
    the largest earlier ``last`` by more than ``gap_s``. Intervals that start within
    one gap of each other always share a session, so they are summed per key and
    time bucket first; only one row per bucket is sorted, however many a key has.
    """
    bucket = (F.col("start") - F.pmod("start", F.lit(gap_s + 1))).alias("_bucket")
    intervals = intervals.groupBy(*keys, bucket).agg(*_merged_interval(sum_type)).drop("_bucket")
    w = Window.partitionBy(*keys).orderBy("start", "last")
    prev_last = F.max("last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.withColumn("_new", F.when(prev_last.isNull() | (F.col("start") - prev_last > F.lit(gap_s)), 1).otherwise(0))
    sid = marked.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sid.groupBy(*keys, "_sid").agg(*_merged_interval(sum_type)).drop("_sid")


def _merged_interval(sum_type) -> list[Column]:
    return [F.min("start").alias("start"), F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("s").cast(sum_type).alias("s")]


def _session_rows(df: DataFrame, keys: list[str], gap_s: int) -> DataFrame:
    return df.select(
        *keys,
        (F.col("start") * 1000).alias("session_start_ms"),
        ((F.col("last") + F.lit(gap_s)) * 1000).alias("session_end_ms"),
        F.col("n").alias("row_count"),
        (F.col("s").cast("double") / F.col("n")).alias("mean_temperature"),
    )


def session_results(spark: SparkSession, out_dir: str, state_dir: str, schema: StructType, keys, gap_s: int) -> DataFrame:
    """Emitted sessions plus, for a bounded input that has ended, the still-open ones."""
    emitted = read_batches(spark, out_dir, schema).select(*schema.fieldNames())
    last = latest_committed(spark, f"{state_dir}/open")
    if last is None:
        return emitted
    rest = spark.read.parquet(committed_dir(spark, f"{state_dir}/open", last))
    return emitted.unionByName(_session_rows(rest, list(keys), gap_s))


def refiring_window_writer(
    readings: DataFrame,
    out_dir: str,
    side_dir: str,
    state_dir: str,
    size_ms: int = 5000,
    bound_ms: int = 2000,
    lateness_ms: int = 60000,
    keys=("sensor_id",),
    order=("seq",),
    decimal_scale: int | None = None,
) -> DataStreamWriter:
    """Window means that fire on time and again for each allowed late reading.

    Per key and event-time window (``ts`` seconds): firing 1 covers the on-time
    readings and is emitted once the watermark passes the window; every late
    reading (window already passed, but by less than ``lateness_ms``) emits a
    firing at once, covering all kept readings of the window up to it.
    Readings later than that go, unchanged, to ``side_dir``. A window's state
    is kept until the watermark passes its end plus the lateness.
    """
    keys, order = list(keys), list(order)
    cols = readings.columns
    sum_type = DoubleType() if decimal_scale is None else DecimalType(38, decimal_scale)
    key_fields = [readings.schema[k] for k in keys]
    win_schema = StructType(
        [
            *key_fields,
            StructField("window_start_ms", LongType()),
            StructField("n", LongType()),
            StructField("s", sum_type),
            StructField("on_n", LongType()),
            StructField("on_s", sum_type),
            StructField("late_count", LongType()),
            StructField("on_fired", LongType()),
        ]
    )
    maxes = VersionedState(f"{state_dir}/max", MAX_SCHEMA)
    wins = VersionedState(f"{state_dir}/windows", win_schema)
    last_ms = F.col("window_start_ms") + F.lit(size_ms - 1)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        u = timed(batch).persist()
        try:
            cmax = maxes.before(spark, batch_id)
            t_ms = F.col("ts") * 1000
            wm = _with_watermark(u, cmax, t_ms, order, bound_ms).withColumn("window_start_ms", window_start_ms(t_ms, size_ms))
            status = (
                F.when(F.col("_wm").isNull(), F.lit(0))
                .when(last_ms + F.lit(lateness_ms) <= F.col("_wm"), F.lit(2))
                .when(last_ms <= F.col("_wm"), F.lit(1))
                .otherwise(F.lit(0))
            )
            c = wm.withColumn("_status", status).persist()
            write_batch(c.where(F.col("_status") == 2).select(*cols), side_dir, batch_id)
            kept = c.where(F.col("_status") < 2).withColumn("_v", F.col("temperature").cast(sum_type))
            prev = wins.before(spark, batch_id)
            win = [*keys, "window_start_ms"]
            w_all = Window.partitionBy(*win)
            w_run = Window.partitionBy(*win).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
            on = F.col("_status") == 0
            late = F.col("_status") == 1
            ranked = (
                kept.withColumn("_b_on", F.max(on.cast("long")).over(w_all))
                .withColumn("_late_run", F.sum(late.cast("long")).over(w_run))
                .withColumn("_n_run", F.count(F.lit(1)).over(w_run))
                .withColumn("_s_run", F.sum("_v").over(w_run))
            )
            p = prev.select(*[F.col(k).alias(f"_p_{k}") for k in win], *[F.col(x).alias(f"_p_{x}") for x in win_schema.fieldNames()[len(win):]])
            joined = ranked.join(p, on=[ranked[k].eqNullSafe(p[f"_p_{k}"]) for k in win], how="left")
            n0, s0 = F.coalesce(F.col("_p_n"), F.lit(0)), F.coalesce(F.col("_p_s"), F.lit(0).cast(sum_type))
            has_on = ((F.coalesce(F.col("_p_on_n"), F.lit(0)) > 0) | (F.col("_b_on") > 0)).cast("int")
            late_fire = joined.where(late).select(
                *keys,
                "window_start_ms",
                (has_on + F.coalesce(F.col("_p_late_count"), F.lit(0)) + F.col("_late_run")).cast("int").alias("firing"),
                (n0 + F.col("_n_run")).alias("row_count"),
                ((s0 + F.col("_s_run")).cast(sum_type).cast("double") / (n0 + F.col("_n_run"))).alias("mean_temperature"),
            )
            batch_win = kept.groupBy(*win).agg(
                F.count(F.lit(1)).alias("n"),
                F.sum("_v").cast(sum_type).alias("s"),
                F.sum(on.cast("long")).alias("on_n"),
                F.sum(F.when(on, F.col("_v"))).cast(sum_type).alias("on_s"),
                F.sum(late.cast("long")).alias("late_count"),
                F.lit(0).cast("long").alias("on_fired"),
            )
            merged = prev.unionByName(batch_win).groupBy(*win).agg(
                F.sum("n").alias("n"),
                F.sum("s").cast(sum_type).alias("s"),
                F.sum("on_n").alias("on_n"),
                F.coalesce(F.sum("on_s"), F.lit(0).cast(sum_type)).cast(sum_type).alias("on_s"),
                F.sum("late_count").alias("late_count"),
                F.max("on_fired").alias("on_fired"),
            )
            new_max = _new_max(u, cmax, t_ms).persist()
            wm_now = new_max.select((F.col("_max_ms") - F.lit(bound_ms)).alias("_wm_now")).withColumn("_one", F.lit(1))
            flagged = (
                merged.withColumn("_one", F.lit(1)).join(F.broadcast(wm_now), "_one").drop("_one")
                .withColumn("_due", (F.col("on_n") > 0) & (F.col("on_fired") == 0) & F.coalesce(last_ms <= F.col("_wm_now"), F.lit(False)))
                .persist()
            )
            on_fire = flagged.where("_due").select(
                *keys,
                "window_start_ms",
                F.lit(1).alias("firing"),
                F.col("on_n").alias("row_count"),
                (F.col("on_s").cast("double") / F.col("on_n")).alias("mean_temperature"),
            )
            write_batch(_firing_rows(late_fire.unionByName(on_fire), keys, size_ms), out_dir, batch_id)
            done = F.coalesce(last_ms + F.lit(lateness_ms) <= F.col("_wm_now"), F.lit(False))
            keep_state = flagged.withColumn("on_fired", F.when(F.col("_due"), F.lit(1).cast("long")).otherwise(F.col("on_fired")))
            keep_state = keep_state.where(~(done & ((F.col("on_fired") == 1) | (F.col("on_n") == 0))))
            wins.write(keep_state.select(*win_schema.fieldNames()), batch_id)
            maxes.write(new_max, batch_id)
            flagged.unpersist()
            new_max.unpersist()
            c.unpersist()
        finally:
            u.unpersist()

    return readings.writeStream.foreachBatch(skip_empty(run))


def _firing_rows(df: DataFrame, keys: list[str], size_ms: int) -> DataFrame:
    return df.select(
        *keys,
        "window_start_ms",
        (F.col("window_start_ms") + F.lit(size_ms)).alias("window_end_ms"),
        F.col("firing").cast("int"),
        "row_count",
        "mean_temperature",
    )


def refiring_results(spark: SparkSession, out_dir: str, state_dir: str, schema: StructType, keys, size_ms: int) -> DataFrame:
    """Emitted firings plus, for a bounded input that has ended, the on-time firings still pending."""
    emitted = read_batches(spark, out_dir, schema).select(*schema.fieldNames())
    last = latest_committed(spark, f"{state_dir}/windows")
    if last is None:
        return emitted
    rest = spark.read.parquet(committed_dir(spark, f"{state_dir}/windows", last)).where((F.col("on_n") > 0) & (F.col("on_fired") == 0))
    pending = rest.select(
        *keys,
        "window_start_ms",
        F.lit(1).alias("firing"),
        F.col("on_n").alias("row_count"),
        (F.col("on_s").cast("double") / F.col("on_n")).alias("mean_temperature"),
    )
    return emitted.unionByName(_firing_rows(pending, list(keys), size_ms))


def count_window_writer(
    readings: DataFrame,
    out_dir: str,
    state_dir: str,
    size: int = 10,
    slide: int = 2,
    keys=("sensor_id",),
    order=("seq",),
    decimal_scale: int | None = None,
    tumbling: bool = False,
) -> DataStreamWriter:
    """Count windows per key on a stream (null and NaN temperatures ignored).

    Sliding (``tumbling=False``): on every ``slide``-th reading of a key, the
    mean of its last ``size`` readings. Tumbling: the mean of each full block of
    ``size`` consecutive readings. The state per key is its reading count and
    its last ``size - 1`` readings, carried as context into the next batch.
    """
    from thermline.operators.rolling import keyed_running_count
    from thermline.operators.windows import mean_of, sliding_count_means

    keys, order = list(keys), list(order)
    fields = {f.name: f for f in readings.schema.fields}
    state_schema = StructType(
        [*[fields[k] for k in keys], StructField("_k", LongType()), *[fields[o] for o in order], fields["temperature"]]
    )
    state = VersionedState(state_dir, state_schema)
    keep = max(size - 1, 1)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = state.before(spark, batch_id)
        base = prev.groupBy(*keys).agg(F.max("_k").alias("_base"))
        local = keyed_running_count(usable(batch), keys, order, "_lk")
        numbered = (
            local.join(base, on=keys, how="left")
            .withColumn("_k", F.coalesce(F.col("_base"), F.lit(0)) + F.col("_lk"))
            .select(*state_schema.fieldNames())
            .withColumn("_ctx", F.lit(False))
        )
        allrows = numbered.unionByName(prev.withColumn("_ctx", F.lit(True))).persist()
        try:
            if tumbling:
                blocks = allrows.withColumn("block_no", F.floor((F.col("_k") - 1) / F.lit(size)).cast("long") + 1)
                out = (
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
            else:
                out = sliding_count_means(allrows, size, slide, keys, order, decimal_scale)
            write_batch(out, out_dir, batch_id)
            w = Window.partitionBy(*keys).orderBy(F.col("_k").desc())
            tail = allrows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep)
            state.write(tail.select(*state_schema.fieldNames()), batch_id)
        finally:
            allrows.unpersist()

    return readings.writeStream.foreachBatch(skip_empty(run))
