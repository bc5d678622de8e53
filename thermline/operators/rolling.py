"""Rolling (per-arrival) aggregates over keyed readings.

Each operator emits one row per input row, in the sense of a keyed stream
that updates on every arrival: running counts, running maxima, the whole
record of the hottest or coldest reading so far, the latest time with the
highest temperature, and the jump alert that compares each reading with the
previous one of its sensor.

Arrival order is a column (``seq`` by default). Batch frames are scanned with
the range-bucket method of :mod:`thermline.operators.ordering`: when the
input fits one bucket the scan is a single window per key; otherwise each
(key, bucket) is summarised, the summaries are prefix-scanned per key, and
the carried-in state is combined with a window inside each (key, bucket), so
a sensor holding a third of all rows is spread over many tasks. Streaming
frames are handled by :mod:`thermline.streaming.jobs` with versioned state.

Ties follow the keyed-stream rule: the earliest arrival wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermline.operators.ordering import DEFAULT_ROWS_PER_BUCKET, ROWS_PER_TASK, bucketize, carried, fixed_width, order_key, spread

B = "_bucket"


def usable(readings: DataFrame, col: str = "temperature") -> DataFrame:
    """Readings whose temperature is neither null nor NaN."""
    t = F.col(col)
    return readings.where(t.isNotNull() & ~F.isnan(t))


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    summary: dict[str, Column],
    carry: dict[str, Column],
    rows_per_bucket: int,
    distinct_rows: bool = False,
) -> tuple[DataFrame, list[str], bool]:
    """Bucket ``df`` by ``order[0]`` and attach state carried from earlier buckets.

    ``summary`` aggregates one (key, bucket); ``carry`` aggregates those
    summaries over all earlier buckets of the key. Returns the frame with the
    ``carry`` columns (null where nothing came before), the columns to
    partition the finishing window by, and whether there was more than one
    bucket. With one bucket the carry columns are
    null literals, nothing is summarised and the window is per key.

    Otherwise the summary comes from a pruned scan aggregated map-side, and
    the rows are shuffled once, on (key, bucket): the equi-join with the carry
    table and the finishing window share that partitioning. A summary that holds
    records or compares them sorts its input, so it is made after that shuffle,
    where tasks are of bounded size, and not over whole input files. Null keys take a
    non-null stand-in plus a null flag, so they join and group like values.
    With ``distinct_rows`` rows identical in every column count once; copies
    share key and bucket, so they are removed inside that same shuffle.
    Without keys a bucket is one window, so buckets are smaller.
    """
    if not keys:
        rows_per_bucket = min(rows_per_bucket, 2 * ROWS_PER_TASK)
    b, k = bucketize(df, order[0], B, rows_per_bucket)
    if k == 1:
        out = b
        if distinct_rows:
            out = (out.repartition(*[F.col(c) for c in keys]) if keys else out).dropDuplicates()
        for name in carry:
            out = out.withColumn(name, F.lit(None))
        return out, [*keys, B], False
    stand_in = []
    for i, key in enumerate(keys):
        dtype = b.schema[key].dataType
        b = b.withColumn(f"_kv{i}", F.coalesce(F.col(key), _zero(dtype))).withColumn(f"_kn{i}", F.col(key).isNull())
        stand_in += [f"_kv{i}", f"_kn{i}"]
    part = [*stand_in, B]
    # A stand-in and its flag hold the key, which therefore need not travel as well.
    main = spread(b.drop(*keys), k * rows_per_bucket, part)
    for i, key in enumerate(keys):
        main = main.withColumn(key, F.when(~F.col(f"_kn{i}"), F.col(f"_kv{i}")))
    aggregates = [expr.alias(name) for name, expr in summary.items()]
    s = b.groupBy(*part).agg(*aggregates)
    if len(order) > 1 or not fixed_width(s.drop(*part)):
        s = main.groupBy(*part).agg(*aggregates)
    c = carried(s, stand_in, B, carry)
    if distinct_rows:
        main = main.dropDuplicates()
    # With keys the carry table grows with the rows: it is joined in place, not sent through the driver.
    right = c.hint("shuffle_hash") if keys else F.broadcast(c)
    return main.join(right, on=part, how="left"), part, True


def _zero(dtype) -> Column:
    """A non-null stand-in value of ``dtype`` (a null flag tells it apart)."""
    name = dtype.simpleString()
    if name == "string":
        return F.lit("")
    if name in ("boolean",):
        return F.lit(False)
    if name.startswith(("timestamp", "date")):
        return F.lit(0).cast("timestamp").cast(dtype)
    return F.lit(0).cast(dtype)


def _local(part: list[str], order: list[str]):
    return Window.partitionBy(*part).orderBy(*order)


def _running(part: list[str], order: list[str], to: int = 0):
    return _local(part, order).rowsBetween(Window.unboundedPreceding, to)


def keyed_running_count(
    readings: DataFrame,
    keys=("sensor_id",),
    order=("seq",),
    out_col: str = "count",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``out_col``: the number of rows of the same key at or before each row.

    With ``keys=()`` this is the global running count of all rows.
    """
    keys, order = list(keys), list(order)
    j, part, _ = ordered_scan(
        readings, keys, order, {"_n": F.count(F.lit(1))}, {"_before": F.sum("_n")}, rows_per_bucket
    )
    local = F.row_number().over(_local(part, order))
    return j.select(*readings.columns, (F.coalesce(F.col("_before"), F.lit(0)) + local).alias(out_col))


def global_running_count(
    readings: DataFrame, order=("seq",), out_col: str = "count", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``out_col``: how many rows of the whole input come at or before each row."""
    return keyed_running_count(readings, (), order, out_col, rows_per_bucket)


def rolling_max(
    readings: DataFrame,
    keys=("sensor_id",),
    order=("seq",),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``max_temperature`` (running maximum) and ``first_ts`` (ts of the key's first row).

    Rows with null or NaN temperature are dropped first and affect nothing.
    """
    keys, order = list(keys), list(order)
    j, part, _ = ordered_scan(
        usable(readings),
        keys,
        order,
        {"_max": F.max("temperature"), "_first": F.min_by("ts", order_key(order))},
        {"_cmax": F.max("_max"), "_cfirst": F.first("_first")},
        rows_per_bucket,
    )
    w = _running(part, order)
    return j.select(
        *readings.columns,
        F.greatest(F.col("_cmax").cast("double"), F.max("temperature").over(w)).alias("max_temperature"),
        F.coalesce(F.col("_cfirst").cast("long"), F.first("ts").over(w)).alias("first_ts"),
    )


def _rolling_best(
    readings: DataFrame, keys, order, rows_per_bucket: int, best: Column, pick: Callable
) -> DataFrame:
    keys, order = list(keys), list(order)
    r = usable(readings)
    j, part, _ = ordered_scan(r, keys, order, {"_best": pick(best)}, {"_cbest": pick("_best")}, rows_per_bucket)
    combine = F.greatest if pick is F.max else F.least
    local = pick(best).over(_running(part, order))
    return j.withColumn("_best", combine(F.col("_cbest").cast(r.select(best).schema[0].dataType), local))


def rolling_max_by(
    readings: DataFrame, keys=("sensor_id",), order=("seq",), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``max_seq``, ``max_ts``, ``max_temperature``: the hottest record so far.

    A tie keeps the earliest ``seq`` (``bitwise_not`` reverses the seq order
    without overflow).
    """
    best = F.struct(
        F.col("temperature").alias("t"),
        F.bitwise_not("seq").alias("tie"),
        F.col("seq").alias("s"),
        F.col("ts").alias("ts"),
    )
    out = _rolling_best(readings, keys, order, rows_per_bucket, best, F.max)
    return out.select(
        *readings.columns,
        F.col("_best.s").alias("max_seq"),
        F.col("_best.ts").alias("max_ts"),
        F.col("_best.t").alias("max_temperature"),
    )


def rolling_min_by(
    readings: DataFrame, keys=("sensor_id",), order=("seq",), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``min_seq``, ``min_ts``, ``min_temperature``: the coldest record so far (earliest wins ties)."""
    best = F.struct(F.col("temperature").alias("t"), F.col("seq").alias("s"), F.col("ts").alias("ts"))
    out = _rolling_best(readings, keys, order, rows_per_bucket, best, F.min)
    return out.select(
        *readings.columns,
        F.col("_best.s").alias("min_seq"),
        F.col("_best.ts").alias("min_ts"),
        F.col("_best.t").alias("min_temperature"),
    )


def rolling_latest_time_max(
    readings: DataFrame, keys=("sensor_id",), order=("seq",), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """The reduce ``(latest ts, highest temperature so far)``: ``ts`` stays the row's own."""
    keys, order = list(keys), list(order)
    j, part, _ = ordered_scan(
        usable(readings), keys, order, {"_max": F.max("temperature")}, {"_cmax": F.max("_max")}, rows_per_bucket
    )
    local = F.max("temperature").over(_running(part, order))
    return j.select(*readings.columns, F.greatest(F.col("_cmax").cast("double"), local).alias("max_temperature"))


def previous_value(
    readings: DataFrame,
    keys=("sensor_id",),
    order=("seq",),
    value_col: str = "temperature",
    out_col: str = "previous_temperature",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    distinct_rows: bool = False,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the key's previous row (null for its first).

    With ``distinct_rows`` identical rows count once (see :func:`ordered_scan`).
    """
    keys, order = list(keys), list(order)
    vtype = readings.schema[value_col].dataType
    j, part, _ = ordered_scan(
        readings,
        keys,
        order,
        {"_last": F.max_by(value_col, order_key(order)), "_lo": F.max(order_key(order))},
        {"_carry": F.max_by("_last", "_lo")},
        rows_per_bucket,
        distinct_rows,
    )
    prev = F.coalesce(F.lag(value_col).over(_local(part, order)), F.col("_carry").cast(vtype))
    return j.select(*readings.columns, prev.alias(out_col))


def last_value(
    readings: DataFrame, keys, order, rows: int, value_col: str = "temperature", out_col: str = "_last"
) -> DataFrame:
    """``out_col``: the non-null ``value_col`` of each key's last row; ``rows`` is about how many there are.

    An order of several columns is compared as a record, for which Spark sorts its input. Such
    rows are first dealt into tasks of bounded size.
    """
    keys, order = list(keys), list(order)
    if len(order) > 1:
        readings = spread(readings.select(*keys, *order, value_col), rows, [*keys, *order])
        return readings.groupBy(*keys).agg(F.max_by(value_col, order_key(order)).alias(out_col))
    # A key whose rows have no place in the order still has a value.
    last = F.coalesce(F.max_by(value_col, order_key(order)), F.first(value_col))
    return readings.groupBy(*keys).agg(last.alias(out_col))


def jump_exceeds(previous: Column, current: Column, threshold: float) -> Column:
    """``|current - previous| > threshold`` with Java semantics: NaN never alerts."""
    diff = F.abs(current - previous)
    return previous.isNotNull() & (diff > F.lit(threshold)) & ~F.isnan(diff)


def temperature_jump_alert(
    readings: DataFrame,
    threshold: float = 10.0,
    keys=("sensor_id",),
    order=("seq",),
    out_cols=("seq", "sensor_id"),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    distinct_rows: bool = False,
) -> DataFrame:
    """Alert rows ``out_cols + (previous_temperature, temperature)``.

    A reading alerts when it differs from its sensor's previous reading by
    more than ``threshold``, up or down. Null temperatures are skipped
    entirely; NaN never alerts but becomes the next previous value.
    """
    r = readings.where(F.col("temperature").isNotNull())
    prev = previous_value(r, keys, order, "temperature", "previous_temperature", rows_per_bucket, distinct_rows)
    return prev.where(jump_exceeds(F.col("previous_temperature"), F.col("temperature"), threshold)).select(
        *out_cols, "previous_temperature", "temperature"
    )


def record_breakers(
    rows: DataFrame, key: str, field: str, order, record: dict[str, str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Rows whose ``field`` exceeds that of every earlier row of ``key``, with the record they beat.

    ``record`` maps output names to columns of the beaten row. Rows with a null in
    ``key``, ``field`` or ``order`` or a NaN ``field`` are skipped; a key's first row beats nothing.
    """
    order = list(order)
    used = rows.dropna(subset=[key, field, *order])
    if rows.schema[field].dataType.typeName() in ("double", "float"):
        used = used.where(~F.isnan(field))
    j, part, _ = ordered_scan(used, [key], order, {"_max": F.max(field)}, {"_cmax": F.max("_max")}, rows_per_bucket)
    best = F.greatest(F.col("_cmax").cast(rows.schema[field].dataType), F.max(field).over(_running(part, order, -1)))
    records = j.withColumn("_before", best).where(F.col("_before").isNull() | (F.col(field) > F.col("_before")))
    # Each record replaces the one before it, so the beaten row is the previous record.
    records = records.select(*rows.columns, F.struct(*[F.col(c).alias(name) for name, c in record.items()]).alias("_record"))
    beaten = previous_value(records, [key], order, "_record", "_beaten", rows_per_bucket)
    return beaten.where(F.col("_beaten").isNotNull()).select(*rows.columns, "_beaten.*")


def extreme_records(rows: DataFrame, field: str, record: list[str], order: list[str]) -> tuple[Column, Column]:
    """Structs whose maximum and minimum are the records with the highest and lowest ``field``; the earliest wins ties."""
    place = [F.unix_micros(c) if rows.schema[c].dataType.typeName() == "timestamp" else F.col(c).cast("long") for c in order]
    taken = F.struct(*record).alias("record")
    value = F.col(field).alias("value")
    return (
        F.struct(value, F.struct(*[F.bitwise_not(p).alias(c) for p, c in zip(place, order)]).alias("place"), taken),
        F.struct(value, F.struct(*[p.alias(c) for p, c in zip(place, order)]).alias("place"), taken),
    )


def rolling_extremes(
    rows: DataFrame, field: str, record: list[str], keys, order, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Add ``_highest`` and ``_lowest``: the key's extreme records so far (see :func:`extreme_records`).

    Rows whose ``field`` is null or NaN are dropped first.
    """
    keys, order = list(keys), list(order)
    high, low = extreme_records(rows, field, record, order)
    marked = usable(rows, field).withColumn("_high", high).withColumn("_low", low)
    summary = {"_h": F.max("_high"), "_l": F.min("_low")}
    j, part, _ = ordered_scan(marked, keys, order, summary, {"_ch": F.max("_h"), "_cl": F.min("_l")}, rows_per_bucket)
    w, kind = _running(part, order), marked.schema
    return j.select(
        *rows.columns,
        F.greatest(F.col("_ch").cast(kind["_high"].dataType), F.max("_high").over(w)).alias("_highest"),
        F.least(F.col("_cl").cast(kind["_low"].dataType), F.min("_low").over(w)).alias("_lowest"),
    )
