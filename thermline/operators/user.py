"""Surfaces for a caller's own functions.

These run user code written in Python over a table or stream: one-to-one
maps, predicates, one-to-many maps, per-partition functions with set-up and
tear-down, ordered per-key folds, keyed state, mergeable window aggregates,
whole-window functions and per-partition writers. All of them hand data to
Python in Arrow batches; none collects a
group or a table on the driver. The built-in operators never route through
them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import itertools
import pickle
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from thermline.operators.ordering import DEFAULT_ROWS_PER_BUCKET, bucketize


def _nan_safe(out_schema: StructType) -> tuple[StructType, Callable[[list[dict]], pd.DataFrame], Callable]:
    """Keep NaN apart from null in Python output.

    Arrow conversion of pandas output turns NaN into null, so every double
    column travels with a companion flag, set from the Python values before
    pandas sees them, that restores NaN on the JVM side. Returns the wire
    schema, the rows-to-pandas encoder and the DataFrame decoder.
    """
    names = out_schema.fieldNames()
    doubles = [f.name for f in out_schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    wire = StructType([*out_schema.fields, *[StructField(f"_nan_{c}", BooleanType()) for c in doubles]])
    wire_names = wire.fieldNames()

    def encode(rows: list[dict]) -> pd.DataFrame:
        out = []
        for r in rows:
            row = [r.get(n) for n in names]
            for c in doubles:
                v = r.get(c)
                row.append(isinstance(v, float) and v != v)
            out.append(row)
        return pd.DataFrame(out, columns=wire_names)

    def decode(sdf: DataFrame) -> DataFrame:
        for c in doubles:
            sdf = sdf.withColumn(c, F.when(F.col(f"_nan_{c}"), F.lit(float("nan"))).otherwise(F.col(c)))
        return sdf.drop(*[f"_nan_{c}" for c in doubles])

    return wire, encode, decode


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    """Row dicts as an Arrow batch: 64-bit integers, null and NaN stay what they are."""
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` (one row dict in, one row dict out) to every row."""
    return flat_map_rows(df, lambda row: (fn(row),), schema)


def filter_rows(df: DataFrame, predicate: Callable[[dict], bool | None]) -> DataFrame:
    """Keep rows for which ``predicate`` returns true; false and None drop the row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([predicate(r) is True for r in batch.to_pylist()], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` (one row dict in, any number of row dicts out) to every row."""
    out_schema = _schema(df, schema)
    arrow = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([o for r in batch.to_pylist() for o in fn(r)], arrow)

    return df.mapInArrow(run, out_schema)


def rich_map_partitions(
    df: DataFrame,
    fn: Callable[[pd.DataFrame, dict], pd.DataFrame],
    schema: StructType | str,
    open_fn: Callable[[int], Any] | None = None,
    close_fn: Callable[[Any], None] | None = None,
) -> DataFrame:
    """Per-partition map with life-cycle hooks and task context.

    ``open_fn(partition_index)`` runs once before the partition's first batch
    and its result is passed to ``fn`` as ``ctx["resource"]``; ``close_fn``
    runs once after the last batch, also when the task fails.
    """
    out_schema = _schema(df, schema)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        tc = TaskContext.get()
        pid = tc.partitionId() if tc else 0
        resource = open_fn(pid) if open_fn else None
        try:
            ctx = {"partition_index": pid, "resource": resource, "attempt": tc.attemptNumber() if tc else 0}
            for pdf in batches:
                yield fn(pdf, ctx)
        finally:
            if close_fn:
                close_fn(resource)

    return df.mapInPandas(run, out_schema)


def _type(t: DataType | str) -> DataType:
    if isinstance(t, DataType):
        return t
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(t)


def _schema(df: DataFrame, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return _type(schema)


def reduce_by_key(
    df: DataFrame,
    fn: Callable[[dict, dict], dict],
    keys=("sensor_id",),
    order=("seq",),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Ordered fold per key that emits every step; the first row passes through.

    ``fn(previous_result, arriving_row)`` returns a record with the input's
    fields (a reduce keeps the record type). The fold must be associative,
    as keyed reduces are: each (key, range bucket of ``order``) is folded in
    parallel, the bucket results are folded per key into the value carried
    into each bucket, and every bucket then replays its rows from that value.
    No task holds more than one bucket of one key.
    """
    keys, order = list(keys), list(order)
    cols = df.columns
    b, buckets = bucketize(df, order[0], "_b", rows_per_bucket)
    group = [*keys, "_b"]
    wire, encode, decode = _nan_safe(df.schema)

    def fold_rows(rows: list[dict], start: dict | None) -> list[dict]:
        acc, out = start, []
        for r in rows:
            acc = dict(r) if acc is None else fn(acc, r)
            out.append(acc)
        return out

    if buckets == 1:
        whole = lambda key, pdf: fold_rows(pdf.to_dict("records"), None)
        return decode(grouped_runs(df, keys, whole, encode, wire, order))

    # 1. one folded record per (key, bucket)
    summary_schema = StructType([*b.schema.fields])
    s_wire, s_encode, s_decode = _nan_safe(summary_schema)

    def fold_bucket(key: tuple, pdf: pd.DataFrame) -> list[dict]:
        last = fold_rows(pdf[cols].to_dict("records"), None)[-1]
        return [{**last, "_b": key[-1]}]

    summary = s_decode(grouped_runs(b, group, fold_bucket, s_encode, s_wire, order))

    # 2. the record carried into each bucket: fold of all earlier buckets.
    # It travels pickled, so 64-bit ids and nulls survive pandas exactly.
    carry_schema = StructType([*b.select(*group).schema.fields, StructField("_carry", BinaryType())])

    def carry_in(key: tuple, pdf: pd.DataFrame) -> list[dict]:
        acc, out = None, []
        for r in pdf.to_dict("records"):
            out.append({**{k: r[k] for k in keys}, "_b": r["_b"], "_carry": pickle.dumps(acc)})
            rec = {c: r[c] for c in cols}
            acc = rec if acc is None else fn(acc, rec)
        return out

    carry = grouped_runs(summary, keys, carry_in, lambda rows: pd.DataFrame(rows, columns=carry_schema.fieldNames()), carry_schema, ["_b"])
    joined = b.join(carry, on=group, how="left")

    # 3. every bucket replays its rows from the carried record
    def replay(key: tuple, pdf: pd.DataFrame) -> list[dict]:
        raw = pdf["_carry"].iloc[0]
        start = pickle.loads(raw) if raw is not None else None
        return fold_rows(pdf[cols].to_dict("records"), start)

    return decode(grouped_runs(joined, group, replay, encode, wire, order))


class KeyedValue:
    """One persistent value per key, with an optional default."""

    def __init__(self, value: Any = None, default: Any = None):
        self._value = value
        self._default = default
        self._set = value is not None

    def value(self) -> Any:
        return self._value if self._set else self._default

    def update(self, value: Any) -> None:
        self._value, self._set = value, True

    def clear(self) -> None:
        self._value, self._set = None, False

    @property
    def exists(self) -> bool:
        return self._set


def process_keyed(
    df: DataFrame,
    fn: Callable[[dict, KeyedValue], Iterable[dict]],
    schema: StructType | str,
    keys=("sensor_id",),
    order=("seq",),
    default: Any = None,
) -> DataFrame:
    """Run ``fn(row, state)`` over each key's rows in ``order`` with one value per key.

    ``fn`` may read, update or clear the state and yields output rows. In a
    batch the state lives while the key's rows stream through one task; on a
    stream use :func:`thermline.streaming.keyed.process_keyed_stream`, which
    keeps the same value in the checkpointed state store.
    """
    out_schema = _schema(df, schema)
    arrow = to_arrow_schema(out_schema)
    placed = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *order)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = None
        state = None
        for batch in batches:
            out = []
            for r in batch.to_pylist():
                k = tuple(r[c] for c in keys)
                if k != last_key:
                    last_key, state = k, KeyedValue(default=default)
                out.extend(fn(r, state))
            yield _batch(out, arrow)

    return placed.mapInArrow(run, out_schema)


def process_keyed_carrying(
    df: DataFrame,
    fn: Callable[[dict, KeyedValue], Iterable[dict]],
    schema: StructType | str,
    state: DataFrame,
    keys=("sensor_id",),
    order=("seq",),
    default: Any = None,
) -> DataFrame:
    """:func:`process_keyed` that starts from stored values and returns the new ones.

    ``state`` holds ``keys`` and ``_value`` (the pickled value per key). The
    stored value of a key is placed before the key's rows in the same sorted
    partition, so the function streams through the partition with one key's
    value in memory. The result has the output columns plus ``_kind``
    (``"out"`` for output rows, ``"state"`` for a key's final value, whose
    pickled form is in ``_value``; a cleared value gives no state row).
    """
    keys, order = list(keys), list(order)
    wire = StructType(
        [
            *_schema(df, schema).fields,
            StructField("_kind", StringType()),
            *[StructField(f"_key_{i}", df.schema[k].dataType) for i, k in enumerate(keys)],
            StructField("_value", BinaryType()),
        ]
    )
    arrow = to_arrow_schema(wire)
    rows = df.withColumn("_state_first", F.lit(1)).withColumn("_value", F.lit(None).cast("binary"))
    stored = state.select(*keys, "_value").withColumn("_state_first", F.lit(0))
    for c in df.columns:
        if c not in keys:
            stored = stored.withColumn(c, F.lit(None).cast(df.schema[c].dataType))
    both = rows.unionByName(stored.select(*rows.columns))
    placed = both.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, "_state_first", *order)
    in_cols = list(df.columns)

    def final(key: tuple | None, value: KeyedValue | None) -> list[dict]:
        if value is None or not value.exists:
            return []
        return [{**{f"_key_{i}": k for i, k in enumerate(key)}, "_value": pickle.dumps(value.value()), "_kind": "state"}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, value = None, None
        for batch in batches:
            out: list[dict] = []
            for r in batch.to_pylist():
                k = tuple(r[c] for c in keys)
                if k != last_key:
                    out.extend(final(last_key, value))
                    last_key, value = k, KeyedValue(default=default)
                if r["_state_first"] == 0:
                    value.update(pickle.loads(r["_value"]))
                    continue
                out.extend({**o, "_kind": "out"} for o in fn({c: r[c] for c in in_cols}, value))
            yield _batch(out, arrow)
        yield _batch(final(last_key, value), arrow)

    return placed.mapInArrow(run, wire)


class MeanAggregate:
    """A mergeable mean with accumulator ``(sum, count)``.

    The sum is an exact ``Decimal`` of each value's shortest decimal text, so
    the result does not depend on how partial accumulators are split and
    merged; null and NaN values are not added.
    """

    def create(self):
        return (Decimal(0), 0)

    def add(self, acc, value):
        if value is None or value != value:
            return acc
        return (acc[0] + Decimal(repr(float(value))), acc[1] + 1)

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, acc):
        return float(acc[0]) / acc[1] if acc[1] else None


def grouped_runs(
    df: DataFrame,
    keys: list[str],
    fn: Callable[[tuple, pd.DataFrame], list[dict]],
    encode: Callable[[list[dict]], pd.DataFrame],
    schema: StructType,
    order: list[str] | None = None,
    hide: list[str] | None = None,
) -> DataFrame:
    """Call ``fn(key, rows)`` once per distinct ``keys`` value, with all its rows.

    Rows are hash-placed by key and sorted by (key, ``order``) inside each
    partition; one Python worker per partition then walks the sorted Arrow
    batches and cuts them into groups (slices, no per-group Arrow round
    trip). ``fn`` returns output row dicts, which ``encode`` turns into one
    pandas frame per input batch; columns in ``hide`` are left out of the
    rows handed to ``fn``. Memory holds one group at a time.
    """
    placed = df.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys, *(order or []))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        pending_key = None
        for pdf in batches:
            if pdf.empty:
                continue
            out: list[dict] = []
            cols = [pdf[k].to_numpy(dtype=object) for k in keys]
            if hide:
                pdf = pdf.drop(columns=hide)
            n = len(pdf)
            change = np.zeros(n, dtype=bool)
            change[0] = True
            for c in cols:
                change[1:] |= c[1:] != c[:-1]
            bounds = [*np.flatnonzero(change).tolist(), n]
            for start, stop in zip(bounds[:-1], bounds[1:]):
                key = tuple(c[start] for c in cols)
                part = pdf.iloc[start:stop]
                if pending and key != pending_key:
                    out.extend(fn(pending_key, pd.concat(pending, ignore_index=True) if len(pending) > 1 else pending[0]))
                    pending = []
                pending.append(part)
                pending_key = key
            if out:
                yield encode(out)
        if pending:
            last = fn(pending_key, pd.concat(pending, ignore_index=True) if len(pending) > 1 else pending[0])
            if last:
                yield encode(last)

    return placed.mapInPandas(run, schema)


# Accumulators that a worker holds at a time while it builds partial ones.
MAX_ACCUMULATORS = 20_000


def partial_accumulators(
    df: DataFrame, agg: Any, value_col: str, keys=("sensor_id",), window_col: str = "window"
) -> DataFrame:
    """Pickled partial accumulators per (keys, window) (map-side combine).

    A worker hands on what it holds at :data:`MAX_ACCUMULATORS` windows and starts anew, so
    its memory does not grow with the windows of its partition; a window may then have
    several partial accumulators from one partition.
    """
    keys = list(keys)
    key_cols = [*keys, f"{window_col}_start", f"{window_col}_end"]
    flat = df.select(
        *keys,
        F.col(f"{window_col}.start").alias(f"{window_col}_start"),
        F.col(f"{window_col}.end").alias(f"{window_col}_end"),
        F.col(value_col).alias("_v"),
    )
    key_schema = flat.select(*key_cols).schema
    partial_schema = StructType([*key_schema.fields, StructField("_acc", BinaryType())])

    most = MAX_ACCUMULATORS

    def pickled(accs: dict) -> pd.DataFrame:
        return pd.DataFrame([(*k, pickle.dumps(a)) for k, a in accs.items()], columns=partial_schema.fieldNames())

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        accs: dict = {}
        for pdf in batches:
            for r in pdf.itertuples(index=False):
                k = tuple(r[:-1])
                if k not in accs and len(accs) >= most:
                    yield pickled(accs)
                    accs = {}
                accs[k] = agg.add(accs[k] if k in accs else agg.create(), r[-1])
        yield pickled(accs)

    return flat.mapInPandas(partial, partial_schema)


def window_aggregate(
    df: DataFrame,
    agg: Any,
    value_col: str,
    keys=("sensor_id",),
    window_col: str = "window",
    result_type: str = "double",
) -> DataFrame:
    """Apply a mergeable aggregate per (keys, window).

    Partial accumulators are built per input partition and (key, window) in
    ``mapInPandas`` (map-side combine) and shuffled as pickled bytes; the
    partials of each (key, window) are then merged and finished in one pass
    over sorted partitions. A hot key reaches the merge as a few
    partials per input partition and window. On a stream use
    :func:`thermline.streaming.jobs.window_aggregate_writer`.
    """
    key_cols = [*keys, f"{window_col}_start", f"{window_col}_end"]
    partials = partial_accumulators(df, agg, value_col, keys, window_col)
    key_schema = StructType(partials.schema.fields[: len(key_cols)])
    out_schema = StructType([*key_schema.fields, StructField("result", _type(result_type))])
    wire, encode, decode = _nan_safe(out_schema)

    def final(key: tuple, pdf: pd.DataFrame) -> list[dict]:
        acc = agg.create()
        for a in pdf["_acc"]:
            acc = agg.merge(acc, pickle.loads(a))
        return [{**dict(zip(key_cols, key)), "result": agg.result(acc)}]

    return decode(grouped_runs(partials, key_cols, final, encode, wire))


def window_apply(
    df: DataFrame,
    fn: Callable[[tuple, dict, pd.DataFrame], Iterable[dict]],
    schema: StructType | str,
    keys=("sensor_id",),
    window_col: str = "window",
) -> DataFrame:
    """Call ``fn(key, window, rows)`` once per (keys, window) with all its rows.

    One window's rows are held in memory. Use :func:`window_apply_batches` for
    windows that may be larger, and :func:`window_aggregate` where the logic is mergeable.
    """
    out_schema = _schema(df, schema)
    names = out_schema.fieldNames()
    wire, encode, decode = _nan_safe(out_schema)
    flat = df.withColumn("_ws", F.col(f"{window_col}.start")).withColumn("_we", F.col(f"{window_col}.end")).drop(
        window_col
    )
    keys = list(keys)

    def run(key: tuple, pdf: pd.DataFrame) -> list[dict]:
        win = {"start": key[len(keys)], "end": key[len(keys) + 1]}
        return list(fn(key[: len(keys)], win, pdf))

    return decode(grouped_runs(flat, [*keys, "_ws", "_we"], run, encode, wire, hide=["_ws", "_we"]))


def window_apply_batches(
    df: DataFrame,
    fn: Callable[[tuple, dict, Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: StructType | str,
    keys=("sensor_id",),
    window_col: str = "window",
    order=(),
) -> DataFrame:
    """Call ``fn(key, window, batches)`` once per (keys, window), with its rows as Arrow batches.

    The batches come one after the other, sorted by ``order``, and the rows that ``fn``
    yields are sent on as they come, so a window may be larger than a worker's memory. ``fn``
    need not read all of them. Rows with a null window are left out.
    """
    out_schema = _schema(df, schema)
    arrow_schema = to_arrow_schema(out_schema)
    keys = list(keys)
    group = [*keys, "_ws", "_we"]
    flat = df.where(F.col(window_col).isNotNull()).select(
        F.col(f"{window_col}.start").alias("_ws"), F.col(f"{window_col}.end").alias("_we"), *[c for c in df.columns if c != window_col]
    )
    placed = flat.repartition(*group).sortWithinPartitions(*group, *order)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for value, run in itertools.groupby(zip(*[batch.column(c).to_pylist() for c in group])):
                n = sum(1 for _ in run)
                yield value, batch.slice(start, n).drop_columns(["_ws", "_we"])
                start += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = itertools.groupby(pieces(batches), key=lambda piece: piece[0])
        found = (
            row for value, parts in windows for row in fn(value[: len(keys)], {"start": value[-2], "end": value[-1]}, (part for _, part in parts))
        )
        while rows := list(itertools.islice(found, 10_000)):
            yield _batch(rows, arrow_schema)

    return placed.mapInArrow(run, out_schema)


def sink_partitions(
    df: DataFrame,
    open_fn: Callable[[int], Any],
    write_fn: Callable[[Any, dict], None],
    close_fn: Callable[[Any, BaseException | None], None],
) -> None:
    """Write every row through a caller's writer: one ``open`` per partition,
    ``write`` per row, ``close`` at the end, also after a failure."""

    def run(rows: Iterator) -> None:
        from pyspark import TaskContext

        tc = TaskContext.get()
        handle = open_fn(tc.partitionId() if tc else 0)
        err = None
        try:
            for r in rows:
                write_fn(handle, r.asDict())
        except BaseException as e:
            err = e
            raise
        finally:
            close_fn(handle, err)

    df.foreachPartition(run)


__all__ = [
    "map_rows",
    "filter_rows",
    "flat_map_rows",
    "rich_map_partitions",
    "reduce_by_key",
    "KeyedValue",
    "process_keyed",
    "MeanAggregate",
    "window_aggregate",
    "window_apply",
    "window_apply_batches",
    "sink_partitions",
    "PartitionWriter",
    "sink_stream",
]


class PartitionWriter:
    """Adapter from (open, write, close) functions to Spark's streaming ``foreach`` writer.

    ``open_fn(partition_index)`` returns a handle once per partition and
    micro-batch, ``write_fn(handle, row_dict)`` runs per row and
    ``close_fn(handle, error)`` runs at the end, also after a failure.
    """

    def __init__(self, open_fn, write_fn, close_fn):
        self.open_fn, self.write_fn, self.close_fn = open_fn, write_fn, close_fn
        self.handle = None

    def open(self, partition_id, epoch_id):
        self.handle = self.open_fn(partition_id)
        return True

    def process(self, row):
        self.write_fn(self.handle, row.asDict())

    def close(self, error):
        self.close_fn(self.handle, error)


def sink_stream(df: DataFrame, open_fn, write_fn, close_fn):
    """Streaming form of :func:`sink_partitions`: returns the configured writer."""
    return df.writeStream.foreach(PartitionWriter(open_fn, write_fn, close_fn))
