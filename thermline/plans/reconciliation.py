"""Jobs that compare the sources of readings: landed files, the readings topic and the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermline.operators import parsing
from thermline.plans.landing import PARSE_SQL_CTE
from thermline.plans.streams import MESSAGES_PARSED_SQL_CTE
from thermline.session import new_work_dir
from thermline.sources import messages
from thermline.sources.tables import landing_lines, read_table, sensor_readings

READING = ["sensor_id", "ts", "temperature"]


def ingest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed gateway file, how many of its readings the readings table lacks or holds too often.

    The readings concerned are written, with their file, to a ``differences`` table.
    """
    work = new_work_dir(spark, "ingest_reconciliation")
    lines = read_table(spark, tables_dir, "gateway_lines", ["gateway_id", "path", "value"])
    # An empty line counts as one that does not parse, so that its file is listed.
    lines = lines.withColumn("value", F.when(F.col("value") == "", " ").otherwise(F.coalesce("value", F.lit(" "))))
    parsed = parsing.parse_sensor_lines(lines, keep=["gateway_id", "path"])
    sent = parsed.groupBy("gateway_id", "path", *READING).agg(F.sum(F.col("ok").cast("long")).alias("sent"))
    gateways = read_table(spark, tables_dir, "gateway_deliveries", ["seq", "gateway_id"])
    delivered = sensor_readings(spark, tables_dir, ["seq", *READING]).where("temperature is not null").join(gateways, "seq")
    stored = delivered.groupBy("gateway_id", *READING).agg(F.count(F.lit(1)).alias("stored"))
    compared = sent.join(stored, ["gateway_id", *READING], "left").withColumn("stored", F.coalesce("stored", F.lit(0)))
    compared.write.parquet(f"{work}/compared")
    compared = spark.read.schema(compared.schema).parquet(f"{work}/compared")
    gap = F.col("sent") - F.col("stored")
    compared = compared.withColumn("lost", F.greatest(gap, F.lit(0))).withColumn("doubled", F.greatest(-gap, F.lit(0)))
    compared.where("sent <> stored").select("gateway_id", "path", *READING, "lost", "doubled").write.parquet(f"{work}/differences")
    totals = [F.sum(c).alias(name) for c, name in (("sent", "parsed_lines"), ("lost", "lost"), ("doubled", "doubled"))]
    return compared.groupBy("gateway_id", "path").agg(*totals)


INGEST_RECONCILIATION_SQL = (
    "WITH "
    + PARSE_SQL_CTE.replace("path, line_no", "gateway_id, path, line_no").replace("landing_lines", "gateway_lines")
    + """, sent AS (
  SELECT gateway_id, path, f0 AS sensor_id, ts, temp AS temperature, count(*) AS sent FROM p
  WHERE n >= 3 AND ts IS NOT NULL AND temp IS NOT NULL GROUP BY ALL
), stored AS (
  SELECT gateway_id, sensor_id, ts, temperature, count(*) AS stored
  FROM sensor_readings JOIN gateway_deliveries USING (seq) GROUP BY ALL
), c AS (
  SELECT gateway_id, path, sent, coalesce(stored, 0) AS stored
  FROM sent LEFT JOIN stored USING (gateway_id, sensor_id, ts, temperature)
)
SELECT gateway_id, path, CAST(coalesce(sum(sent), 0) AS BIGINT) AS parsed_lines,
       CAST(coalesce(sum(greatest(sent - stored, 0)), 0) AS BIGINT) AS lost,
       CAST(coalesce(sum(greatest(stored - sent, 0)), 0) AS BIGINT) AS doubled
FROM (SELECT DISTINCT gateway_id, path FROM gateway_lines) LEFT JOIN c USING (gateway_id, path) GROUP BY ALL
"""
)


def sensor_history_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reading of any source and how often each source holds it.

    The history is written to a table; lines and messages that do not parse go to a
    quarantine table with their origin.
    """
    work = new_work_dir(spark, "sensor_history_merge")
    landed = landing_lines(spark, tables_dir).select(F.lit("landing_lines").alias("source"), "path", "line_no", "value")
    gateways = read_table(spark, tables_dir, "gateway_lines").select(F.lit("gateway_lines").alias("source"), "path", "line_no", "value")
    archive = messages.archive_batch(spark, f"{tables_dir}/sensor_messages.parquet")
    topic = messages.decoded(archive).select(F.lit("sensor_messages").alias("source"), "partition", "offset", "value")
    texts = landed.union(gateways).unionByName(topic, allowMissingColumns=True)
    origin = ["source", "path", "line_no", "partition", "offset"]
    parsing.quarantine(texts, keep=origin).write.parquet(f"{work}/quarantine")
    parsed = parsing.parse_sensor_lines(texts, keep=["source"], mode="drop")
    rows = parsed.unionByName(sensor_readings(spark, tables_dir, READING).withColumn("source", F.lit("sensor_readings")))
    held = lambda *names: F.count_if(F.col("source").isin(*names))
    history = rows.groupBy(*READING).agg(
        held("landing_lines", "gateway_lines").alias("file_count"),
        held("sensor_messages").alias("message_count"),
        held("sensor_readings").alias("table_count"),
    )
    history.write.parquet(f"{work}/history")
    return spark.read.schema(history.schema).parquet(f"{work}/history")


SENSOR_HISTORY_MERGE_SQL = (
    "WITH "
    + PARSE_SQL_CTE.replace("FROM landing_lines", "FROM (SELECT path, line_no, value FROM landing_lines UNION ALL SELECT path, line_no, value FROM gateway_lines)")
    + f""", r AS (
  SELECT f0 AS sensor_id, ts, temp AS temperature, 1 AS f, 0 AS m, 0 AS t FROM p
  WHERE n >= 3 AND ts IS NOT NULL AND temp IS NOT NULL
  UNION ALL SELECT sensor_id, ts, temperature, 0, 1, 0 FROM (WITH {MESSAGES_PARSED_SQL_CTE} SELECT * FROM ok)
  UNION ALL SELECT sensor_id, ts, temperature, 0, 0, 1 FROM sensor_readings
)
SELECT sensor_id, ts, temperature, CAST(sum(f) AS BIGINT) AS file_count, CAST(sum(m) AS BIGINT) AS message_count,
       CAST(sum(t) AS BIGINT) AS table_count
FROM r GROUP BY ALL
"""
)
