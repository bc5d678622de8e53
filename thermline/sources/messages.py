"""Broker records in Kafka's layout: live topics and archived copies.

A record has ``key``, ``value`` (bytes), ``topic``, ``partition``, ``offset``,
``timestamp`` (append time) and ``timestampType``. Live topics are read with
Spark's Kafka source; archived topic dumps in the same layout (Parquet files)
are read with the file source, batch or streaming, so jobs run unchanged over
either.

A restarted copier can deliver a record twice: the copies share topic,
partition and offset, on which records are deduplicated.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from thermline.operators import parsing

RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
RECORD_ID = ["topic", "partition", "offset"]
READINGS_TOPIC = "sensor-readings"


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    partition: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to live topics, or to one ``partition`` of a topic (needs the Spark Kafka connector on the classpath)."""
    r = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("startingOffsets", starting_offsets)
    )
    if partition is None:
        r = r.option("subscribe", topics)
    else:
        r = r.option("assign", json.dumps({topics: [partition]}))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in options.items():
        r = r.option(k, v)
    return r.load()


def archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived records as a stream: a folder of Parquet files, or one file."""
    from thermline.sources.tables import parquet_stream

    return parquet_stream(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def archive_batch(spark: SparkSession, path: str) -> DataFrame:
    """Archived records as a batch table."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), however late a record comes.

    On a stream the state store keeps every offset seen. Only archived copies need
    this: a live topic delivers each offset once per checkpoint.
    """
    return records.dropDuplicates(RECORD_ID)


def decoded(records: DataFrame, topic: str | None = READINGS_TOPIC, copies: bool = True) -> DataFrame:
    """Records of ``topic`` with the value decoded as UTF-8 text.

    ``copies`` says that records may come twice, as in archives; they are then dropped. Pass
    ``False`` for a live topic, where a stream would keep every offset for nothing.
    """
    r = records.where(F.col("topic") == F.lit(topic)) if topic else records
    r = dedupe_records(r) if copies else r
    return r.select("topic", "partition", "offset", "timestamp", F.decode("value", "UTF-8").alias("value"))


def parsed_messages(records: DataFrame, topic: str = READINGS_TOPIC, mode: str = "drop", copies: bool = True) -> DataFrame:
    """Readings parsed from message values: partition, offset, timestamp, sensor_id, ts, temperature.

    Null and empty values are skipped; ``mode`` is as in
    :func:`thermline.operators.parsing.parse_sensor_lines`, ``copies`` as in :func:`decoded`.
    """
    return parsed_values(decoded(records, topic, copies), mode)


def parsed_values(records: DataFrame, mode: str = "drop") -> DataFrame:
    """:func:`parsed_messages` for records of one topic whose value is text already."""
    return parsing.parse_sensor_lines(records.drop("topic"), "value", ["partition", "offset", "timestamp"], mode=mode)


def unparsable_messages(records: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Non-empty values that do not parse, with partition, offset and append time."""
    d = decoded(records, topic).drop("topic")
    return parsing.quarantine(d, "value", ["partition", "offset", "timestamp"])
