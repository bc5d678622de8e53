"""Data layout: keyed placement, even random spreading, fixed output widths
and per-partition functions that know their partition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repartition_by_key(df: DataFrame, keys=("sensor_id",), n: int | None = None) -> DataFrame:
    """Place all rows with equal ``keys`` in one partition (hash placement)."""
    cols = [F.col(k) for k in keys]
    return df.repartition(n, *cols) if n else df.repartition(*cols)


def shuffle_random(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions, independent of their content.

    Round-robin placement from a per-task random start; Spark sorts each
    input partition first, so a retried task places its rows the same way.
    """
    return df.repartition(n)


def repartition_n(df: DataFrame, n: int) -> DataFrame:
    """Exactly ``n`` output partitions of equal size (within one row), and files, when written.

    Rows are numbered from the row counts of the input partitions, which takes a
    pass over ``df``; with fewer than ``n`` rows, some partitions stay empty.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    row = F.monotonically_increasing_id()  # the input partition, then 33 bits for the row in it
    numbered = df.withColumn("_row", row).withColumn("_part", F.shiftright("_row", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    # One row per input partition, so small enough to broadcast.
    placed = numbered.join(F.broadcast(starts), "_part")
    target = (F.col("_start") + F.col("_row") - F.shiftleft("_part", 33)) % n
    return placed.repartitionById(n, target.cast("int")).select(*df.columns)


def tag_partition(
    df: DataFrame,
    n: int = 4,
    keys=("sensor_id",),
    keep=("seq", "sensor_id"),
    open_fn: Callable[[int], object] | None = None,
    close_fn: Callable[[object], None] | None = None,
) -> DataFrame:
    """Place rows by key over ``n`` partitions and tag each with ``partition_index``.

    Runs as a per-partition function with a set-up hook (``open_fn``, called
    with the partition index before the first row) and a tear-down hook
    (``close_fn``, called after the last row, also on failure).
    """
    from thermline.operators.user import rich_map_partitions

    from pyspark.sql.types import IntegerType, StructField, StructType

    placed = repartition_by_key(df.select(*keep), keys, n)

    def tag(pdf, ctx):
        return pdf.assign(partition_index=ctx["partition_index"])

    schema = StructType([*placed.schema.fields, StructField("partition_index", IntegerType())])
    return rich_map_partitions(placed, tag, schema, open_fn=open_fn, close_fn=close_fn)
