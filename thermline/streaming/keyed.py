"""A caller's per-key function with one persistent value per key, on a stream.

:func:`keyed_state_writer` streams each micro-batch through sorted partitions
with the stored values first, so memory holds one value per key, and keeps the
values in versioned state. :func:`process_keyed_stream` keeps them in Spark's own state
store instead, which writes only the keys that a micro-batch has changed. It gathers and
sorts a key's rows of one micro-batch in memory, so micro-batches should be bounded at
the source.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BinaryType, StructField, StructType

from thermline.operators.user import KeyedValue, _schema

STATE_SCHEMA = StructType([StructField("value", BinaryType())])


class KeyedFunction(StatefulProcessor):
    """Runs ``fn(row, value)`` over each key's rows in order, with the key's stored value."""

    def __init__(self, fn: Callable[[dict, KeyedValue], Iterable[dict]], names: list[str], order: list[str], default: Any):
        self.fn, self.names, self.order, self.default = fn, names, order, default

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stored = handle.getValueState("value", STATE_SCHEMA)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        value = KeyedValue(default=self.default)
        if self.stored.exists():
            value.update(pickle.loads(self.stored.get()[0]))
        # Nulls come first, as in Spark's own order.
        place = lambda row: [(row[c] is not None, row[c]) for c in self.order]
        for row in sorted(rows, key=place):
            for out in self.fn(row.asDict(), value):
                yield Row(**{n: out.get(n) for n in self.names})
        if value.exists:
            self.stored.update((pickle.dumps(value.value()),))
        else:
            self.stored.clear()

    def close(self) -> None:
        pass


def process_keyed_stream(
    df: DataFrame,
    fn: Callable[[dict, KeyedValue], Iterable[dict]],
    schema: StructType | str,
    keys=("sensor_id",),
    order=("seq",),
    default: Any = None,
) -> DataFrame:
    """Streaming form of :func:`thermline.operators.user.process_keyed` (append mode).

    Needs the RocksDB state store: start the query with ``spark.sql.streaming.stateStore.providerClass``
    set to it, or within :func:`thermline.streaming.runtime.rocksdb_state`.
    """
    out_schema = _schema(df, schema)
    processor = KeyedFunction(fn, out_schema.fieldNames(), list(order), default)
    return df.groupBy(*keys).transformWithState(processor, out_schema, "append", "None")


def running_count_fn(row: dict, count: KeyedValue) -> Iterable[dict]:
    """The running count of a key's rows as a keyed-state function."""
    count.update((count.value() if count.exists else 0) + 1)
    return [{**row, "count": count.value()}]


def jump_alert_fn(threshold: float = 10.0) -> Callable[[dict, KeyedValue], Iterable[dict]]:
    """The temperature-jump check as a keyed-state function.

    The state is the key's last temperature. Rows must carry a non-null
    temperature (a null one is passed over); NaN never alerts but is stored.
    """

    def fn(row: dict, last: KeyedValue) -> Iterable[dict]:
        t = row["temperature"]
        if t is None:
            return []
        out = []
        if last.exists:
            prev = last.value()
            diff = abs(t - prev)
            if diff > threshold and diff == diff:
                out.append({**row, "previous_temperature": prev, "temperature": t})
        last.update(t)
        return out

    return fn


def keyed_state_writer(
    rows: DataFrame,
    fn: Callable[[dict, KeyedValue], Iterable[dict]],
    schema: StructType | str,
    out_dir: str,
    state_dir: str,
    keys=("sensor_id",),
    order=("seq",),
    default: Any = None,
):
    """A caller's keyed-state function on a stream, memory-bounded per key.

    Each micro-batch is hash-placed by key and sorted by (key, order) with the
    key's stored value first; one pass streams through it, so memory holds
    one key's value, not its rows. Outputs and the new values are written per
    batch id (values as a versioned table below ``state_dir``), so a replayed
    batch rewrites the same result and a restart resumes from the values.
    """
    from pyspark.sql import functions as F

    from thermline.operators.user import process_keyed_carrying
    from thermline.streaming.runtime import VersionedState, skip_empty, write_batch

    keys = list(keys)
    out_schema = _schema(rows, schema)
    state = VersionedState(state_dir, StructType([*[rows.schema[k] for k in keys], StructField("value", BinaryType())]))

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = state.before(spark, batch_id).withColumnRenamed("value", "_value")
        res = process_keyed_carrying(batch, fn, out_schema, prev, keys, order, default).persist()
        try:
            write_batch(res.where(F.col("_kind") == "out").select(*out_schema.fieldNames()), out_dir, batch_id)
            new = res.where(F.col("_kind") == "state").select(
                *[F.col(f"_key_{i}").alias(k) for i, k in enumerate(keys)], F.col("_value").alias("value")
            )
            touched = batch.select(*keys).distinct()
            kept = prev.withColumnRenamed("_value", "value").join(touched, on=keys, how="left_anti")
            state.write(kept.unionByName(new), batch_id)
        finally:
            res.unpersist()

    return rows.writeStream.foreachBatch(skip_empty(run))
