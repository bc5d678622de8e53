"""A topic's messages in order of arrival, over all its partitions.

Each partition delivers its messages in order, but a micro-batch may hold much of one
partition and nothing yet of another. Here every partition is a stream with a watermark
of its own, and messages wait in Spark's state store until the slowest partition has
passed them. All messages of a micro-batch then come after those of earlier ones, for any
cut of the input, so a job only has to order the rows within its micro-batch.

State holds no more than the partitions lie apart. A record that comes again, as from a
restarted copier, meets its first copy there or lies behind the watermark, and is dropped.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from thermline.sources.messages import READINGS_TOPIC, RECORD_SCHEMA, archive_batch, archive_stream, kafka_stream
from thermline.sources.tables import parquet_stream
from thermline.streaming.runtime import path_exists, run_to_end

# Rows at a partition's latest time are held back, since more of the same time may follow.
SAME_TIME = "1 millisecond"


def merged(partitions: list[DataFrame]) -> DataFrame:
    """One stream from one stream of records per partition: ``topic``, ``partition``, ``offset``, ``timestamp``, ``value`` (text).

    Each partition's records have to come in order of ``timestamp``. A partition without
    records holds all others back.
    """
    clocks = [p.select("topic", "partition", "offset", "timestamp", "value").withWatermark("timestamp", SAME_TIME) for p in partitions]
    together = functools.reduce(DataFrame.union, clocks)
    # In append mode a group appears when the watermark, the least of all partitions', has passed it.
    records = together.groupBy("topic", "partition", "offset", "timestamp").agg(F.first("value").alias("value"))
    return records.withColumn("value", F.decode("value", "UTF-8"))


def live_topic(spark: SparkSession, bootstrap_servers: str, topic: str, partitions: int, **options: str) -> DataFrame:
    """A live topic of ``partitions`` partitions in order of arrival (needs the Spark Kafka connector)."""
    return merged([kafka_stream(spark, bootstrap_servers, topic, partition=i, **options) for i in range(partitions)])


class BoundedStream:
    """A stream that can be told that its input has ended, so that what waits for the watermark is released.

    ``work`` is the job's folder, with its checkpoint. A subclass or caller unions
    :meth:`end` into every stream that has a watermark on ``time_col``.
    """

    def __init__(self, spark: SparkSession, work: str, schema: StructType, time_col: str, files_per_batch: int | None = None):
        self.spark, self.work, self.schema, self.time_col = spark, work, schema, time_col
        self.files_per_batch = files_per_batch
        self.marks = f"{work}/end-of-input"
        if not path_exists(spark, self.marks):
            spark.createDataFrame([], schema).write.parquet(self.marks)

    def end(self) -> DataFrame:
        """A stream of the same columns that is empty until the input has ended."""
        return parquet_stream(self.spark, self.marks, self.schema)

    def run(self, writer: DataStreamWriter, finish: bool = True) -> None:
        """Run ``writer`` (a job over this stream) over everything available now.

        With ``finish`` the input has ended. Without it, rows and windows that the watermark has
        not passed wait for the next call, which reads the files that have arrived since.
        """
        if not self.spark.read.schema(self.schema).parquet(self.marks).isEmpty():
            raise ValueError(f"the input read in {self.work} has ended; take a new work folder to read it again")
        # In a single micro-batch no row can be late, so its end may come along with it.
        if not finish or self.files_per_batch:
            run_to_end(writer, f"{self.work}/_ckpt")
        if finish:
            # One row later than all others. The watermark stays just behind it, so it is never released itself.
            last = F.to_timestamp(F.lit("9999-01-01"))
            row = [(last if f.name == self.time_col else F.lit(None)).cast(f.dataType).alias(f.name) for f in self.schema]
            self.spark.range(1).select(row).write.mode("append").parquet(self.marks)
            run_to_end(writer, f"{self.work}/_ckpt")


class ArchivedTopic(BoundedStream):
    """An archived topic in order of arrival: ``records``, as :func:`merged` gives them.

    ``partitions`` must name all partitions that will ever have records; by default those
    found in the archive now.
    """

    def __init__(
        self, spark: SparkSession, path: str, work: str, files_per_batch: int | None = None,
        topic: str = READINGS_TOPIC, partitions: list[int] | None = None,
    ):
        super().__init__(spark, work, RECORD_SCHEMA, "timestamp", files_per_batch)
        if partitions is None:
            found = archive_batch(spark, path).where(F.col("topic") == topic).select("partition").distinct()
            partitions = sorted(r[0] for r in found.collect())
        wanted = lambda i: (F.col("topic") == topic) & (F.col("partition") == i)
        records = lambda i: archive_stream(spark, path, files_per_batch).where(wanted(i))
        self.records = merged([records(i).union(self.end()) for i in partitions or [0]])


class ArrivingTable(BoundedStream):
    """A table whose files arrive in order of ``time_col``, as a stream with a watermark on it: ``rows``."""

    def __init__(self, spark: SparkSession, path: str, work: str, time_col: str, columns: list[str], files_per_batch: int | None = None):
        schema = spark.read.parquet(path).select(*columns).schema
        super().__init__(spark, work, schema, time_col, files_per_batch)
        table = parquet_stream(spark, path, schema, files_per_batch)
        self.rows = table.union(self.end()).withWatermark(time_col, SAME_TIME)
