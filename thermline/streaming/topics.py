"""Reports that follow a topic: extreme records per key, and windows of append time.

Both continue after a restart. Extremes keep one small row per key in versioned state (see
:mod:`thermline.streaming.runtime`); open windows are in Spark's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermline.operators import rolling
from thermline.streaming.runtime import VersionedState, skip_empty, write_batch


def extremes_writer(
    rows: DataFrame, out_dir: str, state_dir: str, field: str, record: list[str], keys: list[str], order: list[str]
) -> DataStreamWriter:
    """Write every row with its key's highest and lowest record so far (``_highest``, ``_lowest``).

    Rows whose ``field`` is null or NaN are skipped. Micro-batches are taken to arrive in ``order``.
    """
    high, low = rolling.extreme_records(rows, field, record, order)
    state = VersionedState(state_dir, rows.select(*keys, high.alias("_h"), low.alias("_l")).schema)

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = state.before(batch.sparkSession, batch_id)
            local = rolling.rolling_extremes(batch, field, record, keys, order).join(before, keys, "left")
            best = [F.greatest("_h", "_highest").alias("_highest"), F.least("_l", "_lowest").alias("_lowest")]
            write_batch(local.select(*batch.columns, *best), out_dir, batch_id)
            new = rolling.usable(batch, field).select(*keys, high.alias("_h"), low.alias("_l"))
            state.write(before.union(new).groupBy(*keys).agg(F.max("_h").alias("_h"), F.min("_l").alias("_l")), batch_id)
        finally:
            batch.unpersist()

    return rows.writeStream.foreachBatch(skip_empty(run))


def closed_windows(rows: DataFrame, size_ms: int, time_col: str, keys: list[str], field: str) -> DataFrame:
    """Count of rows and mean of ``field`` per key and window of ``time_col``, a stream of finished windows.

    ``time_col`` carries the stream's watermark. A window appears once, in the micro-batch
    after the watermark has passed its end. Null and NaN values count as rows but not in the mean.
    """
    valid = F.when(~F.isnan(field), F.col(field))
    windows = rows.groupBy(*keys, F.window(time_col, f"{size_ms} milliseconds").alias("w"))
    found = windows.agg(F.count(F.lit(1)).alias("count"), F.avg(valid).alias(f"mean_{field}"))
    return found.select(*keys, F.unix_millis("w.start").alias("window_start_ms"), F.unix_millis("w.end").alias("window_end_ms"), "count", f"mean_{field}")
