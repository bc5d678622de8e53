"""Replay jobs over the broker archive: the append-time watermark and the
event-time coldest reading per window, computed exactly per record in the
order the topic was appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermline.operators import watermarks
from thermline.sources import messages
from thermline.sources.tables import table_path

MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def message_time_watermark(spark: SparkSession, tables_dir: str, bound_ms: int = 60_000) -> DataFrame:
    """Watermark over append times (ms) of all topics, one-minute bound."""
    recs = messages.archive_batch(spark, table_path(tables_dir, "sensor_messages"))
    t_ms = F.floor(F.unix_micros("timestamp") / 1000).cast("long")
    # Copies share topic, partition, offset and append time: they fall in one
    # bucket and are removed inside the watermark scan's shuffle.
    wm = watermarks.bounded_watermark(
        recs.select("topic", "partition", "offset", "timestamp"),
        bound_ms,
        ts_ms=t_ms,
        order=["timestamp", "topic", "partition", "offset"],
        distinct_rows=True,
    )
    return wm.select("topic", "partition", "offset", "watermark_ms")


MESSAGE_TIME_WATERMARK_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM sensor_messages)
SELECT topic, "partition", "offset",
       max(epoch_us("timestamp") // 1000) OVER (ORDER BY "timestamp", topic, "partition", "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS watermark_ms
FROM m
"""


def kafka_event_window_min_by_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coldest reading per sensor and 5 s event-time window from the readings topic, 2 s bound,
    computed in one batch pass over the archive (the replay the stream job must equal)."""
    recs = messages.archive_batch(spark, table_path(tables_dir, "sensor_messages"))
    parsed = messages.parsed_messages(recs)
    return watermarks.event_time_min_by(
        parsed, 5000, 2000, ["sensor_id"], MESSAGE_ORDER, ["partition", "offset", "ts", "temperature"]
    )
