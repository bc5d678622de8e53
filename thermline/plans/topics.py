"""Reports that follow the readings topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermline.plans.streams import MESSAGE_ORDER, MESSAGES_PARSED_SQL_CTE
from thermline.session import new_work_dir
from thermline.sources import messages
from thermline.sources.arrival import ArchivedTopic
from thermline.sources.tables import table_path
from thermline.streaming import topics


def topic_sensor_extremes(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None, finish: bool = True, field: str = "temperature"
) -> DataFrame:
    """For every message, the hottest and the coldest record of its sensor so far.

    ``finish=False`` keeps messages that a slower partition may still precede for the next
    call with the same ``work`` folder.
    """
    work = work or new_work_dir(spark, "topic_sensor_extremes")
    topic = ArchivedTopic(spark, table_path(tables_dir, "sensor_messages"), work, files_per_batch)
    record = ["ts", "temperature"]
    parsed = messages.parsed_values(topic.records)
    topic.run(topics.extremes_writer(parsed, f"{work}/extremes", f"{work}/state", field, record, ["sensor_id"], MESSAGE_ORDER), finish)
    extremes = [F.col(f"{side}.record.{c}").alias(f"{name}_{c}") for side, name in (("_highest", "max"), ("_lowest", "min")) for c in record]
    return spark.read.parquet(f"{work}/extremes").select("partition", "offset", "sensor_id", "ts", *extremes)


TOPIC_SENSOR_EXTREMES_SQL = (
    "WITH "
    + MESSAGES_PARSED_SQL_CTE
    + """, u AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS i FROM ok WHERE NOT isnan(temperature)
), b AS (
  SELECT *, arg_max((ts, temperature), (temperature, -i)) OVER w AS hot, arg_min((ts, temperature), (temperature, i)) OVER w AS cold
  FROM u WINDOW w AS (PARTITION BY sensor_id ORDER BY i ROWS UNBOUNDED PRECEDING)
)
SELECT "partition", "offset", sensor_id, ts, hot[1] AS max_ts, hot[2] AS max_temperature, cold[1] AS min_ts, cold[2] AS min_temperature
FROM b
"""
)


def topic_window_report(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None, finish: bool = True, size_ms: int = 15_000
) -> DataFrame:
    """Message count and mean temperature per sensor and window of append time, each window reported once.

    ``finish=False`` leaves windows open that the slowest partition has not passed yet; the
    next call with the same ``work`` folder goes on with them.
    """
    work = work or new_work_dir(spark, "topic_window_report")
    topic = ArchivedTopic(spark, table_path(tables_dir, "sensor_messages"), work, files_per_batch)
    windows = topics.closed_windows(messages.parsed_values(topic.records), size_ms, "timestamp", ["sensor_id"], "temperature")
    topic.run(windows.writeStream.format("parquet").option("path", f"{work}/windows"), finish)
    return spark.read.schema(windows.schema).parquet(f"{work}/windows")


TOPIC_WINDOW_REPORT_SQL = (
    "WITH "
    + MESSAGES_PARSED_SQL_CTE
    + """SELECT sensor_id, epoch_ms("timestamp") // 15000 * 15000 AS window_start_ms,
       epoch_ms("timestamp") // 15000 * 15000 + 15000 AS window_end_ms, count(*) AS count,
       avg(temperature) FILTER (NOT isnan(temperature)) AS mean_temperature
FROM ok GROUP BY ALL"""
)
