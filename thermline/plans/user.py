"""Jobs that run caller-style Python functions through the user-function
surfaces, here with the classic sensor-job functions: the
lenient line parser, the substring predicate, the word tokenizer, the
latest-time-highest-temperature reduce, the running mean aggregate, the
window count function, the per-partition tagger and the update-else-insert
writer."""

from __future__ import annotations

import sqlite3

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermline.functions.pyparse import java_split, parse_line_default_zero
from thermline.operators import partitioning, routing, user
from thermline.plans import landing, readings, streams, text, windows
from thermline.operators.rolling import usable
from thermline.session import local_path, new_work_dir
from thermline.sources.tables import landing_lines, sensor_readings, sensor_temp, text_lines

PARSED = "path string, line_no bigint, sensor_id string, ts bigint, temperature double, error string"


def user_map_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line through a one-row-in, one-row-out Python parser."""

    def parse(row: dict) -> dict:
        return {"path": row["path"], "line_no": row["line_no"], **parse_line_default_zero(row["value"])}

    return user.map_rows(landing_lines(spark, tables_dir), parse, PARSED)


class ContainsFilter:
    """Predicate object built with a parameter: does the raw line contain ``needle``?"""

    def __init__(self, needle: str = "Sensor_1"):
        self.needle = needle

    def __call__(self, row: dict) -> bool | None:
        value = row["value"]
        return None if value is None else self.needle in value


def user_filter_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines kept by a caller's predicate object (substring ``Sensor_1``)."""
    return user.filter_rows(landing_lines(spark, tables_dir), ContainsFilter("Sensor_1"))


def user_flat_map_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text line through a one-row-in, many-rows-out tokenizer emitting (word, 1)."""

    def tokens(row: dict):
        for pos, word in enumerate(java_split(row["value"], " ")):
            yield {"path": row["path"], "line_no": row["line_no"], "pos": pos, "word": word, "n": 1}

    schema = "path string, line_no bigint, pos int, word string, n bigint"
    return user.flat_map_rows(text_lines(spark, tables_dir), tokens, schema)


def latest_time_highest_temperature(previous: dict, arriving: dict) -> dict:
    """Latest-time-highest-temperature reduce: arriving id and time, highest temperature so far."""
    return {**arriving, "temperature": max(previous["temperature"], arriving["temperature"])}


def user_reduce_latest_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor ordered fold emitting every step."""
    r = usable(sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"]))
    out = user.reduce_by_key(r, latest_time_highest_temperature, ["sensor_id"], ["seq"])
    return out.select("seq", "sensor_id", "ts", F.col("temperature").alias("max_temperature"))


def user_window_aggregate_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's mergeable mean per sensor and 15 s window of arrival time."""
    r = sensor_readings(spark, tables_dir, ["sensor_id", "temperature", "arrival_time"])
    w = r.withColumn("window", F.window("arrival_time", "15 seconds"))
    w = usable(w)
    out = user.window_aggregate(w, user.MeanAggregate(), "temperature")
    return out.select(
        "sensor_id",
        F.unix_millis("window_start").alias("window_start_ms"),
        F.unix_millis("window_end").alias("window_end_ms"),
        F.col("result").alias("mean_temperature"),
    )


def user_window_apply_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's whole-window function per sensor and 15 s window: window end and row count."""
    r = sensor_readings(spark, tables_dir, ["sensor_id", "arrival_time"])
    w = r.withColumn("window", F.window("arrival_time", "15 seconds"))

    def count_rows(key: tuple, window: dict, rows: pd.DataFrame):
        end_ms = int(pd.Timestamp(window["end"]).value // 1_000_000)
        yield {"sensor_id": key[0], "window_end_ms": end_ms, "count": len(rows)}

    return user.window_apply(w, count_rows, "sensor_id string, window_end_ms bigint, count bigint")


def rich_map_partition_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings placed by sensor over 4 partitions, tagged with the partition index
    by a per-partition function with set-up and tear-down hooks."""
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id"])
    return partitioning.tag_partition(r, 4, ["sensor_id"], ["seq", "sensor_id"], _open_tagger, _close_tagger)


def _open_tagger(partition_index: int) -> dict:
    return {"partition_index": partition_index, "rows": 0}


def _close_tagger(resource: dict) -> None:
    resource.clear()


class SqliteLatestTemperatureWriter:
    """An update-else-insert writer of latest temperatures, over a SQLite file.

    ``open`` connects once per partition, ``write`` updates ``temp`` of the
    row with the reading's id and inserts ``(id, temp)`` when no row matched,
    ``close`` commits (or drops everything after a failure) and disconnects.

    SQLite lets one connection write at a time. Readings therefore go to a table
    that only their connection sees, by all partitions at once, and ``close`` merges
    it into the shared table. Partitions must not share ids.
    """

    def __init__(self, db_path: str, table: str = "sensor_temp"):
        self.db_path = db_path
        self.table = table

    def open(self, partition_index: int):
        con = sqlite3.connect(self.db_path, timeout=600, isolation_level=None)
        con.execute("CREATE TEMP TABLE written (id TEXT PRIMARY KEY, temp REAL)")
        con.execute("BEGIN")
        return con

    def write(self, con, row: dict) -> None:
        t = row["temperature"]
        if t is None or t != t:
            return
        cur = con.execute("UPDATE written SET temp = ? WHERE id = ?", (t, row["sensor_id"]))
        if cur.rowcount == 0:
            con.execute("INSERT INTO written (id, temp) VALUES (?, ?)", (row["sensor_id"], t))

    def close(self, con, error: BaseException | None) -> None:
        try:
            con.execute("ROLLBACK" if error else "COMMIT")
            if not error:
                con.execute("BEGIN IMMEDIATE")
                con.execute(
                    f"INSERT INTO {self.table} (id, temp) SELECT id, temp FROM written WHERE true "
                    "ON CONFLICT (id) DO UPDATE SET temp = excluded.temp"
                )
                con.execute("COMMIT")
        finally:
            con.close()


def user_sink_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings written through a per-partition writer that updates known ids and
    inserts new ones; returns the table afterwards."""
    work = local_path(new_work_dir(spark, "user_sink_upsert"))
    db = _prepare_sqlite(spark, work, sensor_temp(spark, tables_dir))
    writer = SqliteLatestTemperatureWriter(db)
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "temperature"])
    ordered = r.repartition("sensor_id").sortWithinPartitions("sensor_id", "seq")
    user.sink_partitions(ordered, writer.open, writer.write, writer.close)
    return _read_sqlite(spark, db)


def _prepare_sqlite(spark: SparkSession, work: str, initial: DataFrame) -> str:
    import os

    os.makedirs(work, exist_ok=True)
    db = f"{work}/latest.db"
    con = sqlite3.connect(db)
    con.execute("CREATE TABLE sensor_temp (id TEXT PRIMARY KEY, temp REAL)")
    con.commit()
    con.close()

    def load(rows):
        c = sqlite3.connect(db, timeout=600)
        c.executemany("INSERT INTO sensor_temp (id, temp) VALUES (?, ?)", ((r["id"], r["temp"]) for r in rows))
        c.commit()
        c.close()

    initial.foreachPartition(load)
    return db


def _read_sqlite(spark: SparkSession, db: str) -> DataFrame:
    def read(batches):
        if not any(len(b) for b in batches):
            return
        c = sqlite3.connect(db)
        yield from pd.read_sql_query("SELECT id, temp FROM sensor_temp", c, chunksize=100_000)
        c.close()

    return spark.range(0, 1, 1, 1).mapInPandas(read, "id string, temp double")


def labelled_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings as ``data> SensorReading{…}`` lines, written as text files; returns them with their ``seq``."""
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"])
    out = new_work_dir(spark, "labelled_text_sink")
    lines = routing.labelled_lines(r, "data")
    lines.select("line").write.text(out)
    return lines


def repartition_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings laid out so that each sensor's rows share one partition."""
    return partitioning.repartition_by_key(sensor_readings(spark, tables_dir), ["sensor_id"])


def repartition_to_n_files(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    """The readings table rewritten as exactly ``n`` files, read back."""
    out = new_work_dir(spark, "repartition_to_n_files")
    partitioning.repartition_n(sensor_readings(spark, tables_dir), n).write.parquet(out)
    return spark.read.parquet(out)


# The same results, stated for the jobs registered from this module.
USER_MAP_PARSE_SQL = landing.USER_MAP_PARSE_SQL
USER_FILTER_CONTAINS_SQL = landing.SENSOR_SUBSTRING_FILTER_SQL
USER_FLAT_MAP_TOKENS_SQL = text.USER_FLAT_MAP_TOKENS_SQL
USER_REDUCE_LATEST_MAX_SQL = readings.ROLLING_LATEST_TIME_MAX_SQL
USER_WINDOW_AGGREGATE_MEAN_SQL = windows.PROCESSING_TUMBLING_MEAN_SQL
USER_WINDOW_APPLY_COUNT_SQL = windows.PROCESSING_WINDOW_COUNT_SQL
USER_SINK_UPSERT_SQL = streams.JDBC_LATEST_TEMPERATURE_UPSERT_SQL
LABELLED_TEXT_SINK_SQL = readings.LABELLED_TEXT_SINK_SQL
REPARTITION_BY_SENSOR_SQL = readings.READINGS_SQL
REPARTITION_TO_N_FILES_SQL = readings.READINGS_SQL


def user_label_split_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings routed by labels for heat and sensor faults, each stream shaped and merged again."""
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "temperature"])
    t = F.col("temperature")
    high, fault = routing.is_high(t, 30.0), F.coalesce(t.isin(-127.0, 85.0), F.lit(False))
    labels = F.array(F.when(high, "High").otherwise("Low"), F.when(fault, "Fault"))
    shape = lambda temperature, status: F.struct("seq", "sensor_id", temperature.alias("temperature"), status.alias("status"))
    warning = shape(t, F.lit("Warning: High Temperature"))
    state = shape(F.lit(None).cast("double"), F.when(fault, "Fault").otherwise("Normal"))
    return routing.route_and_merge(r, labels, [(["High"], warning), (["Low", "Fault"], state)])


USER_LABEL_SPLIT_MERGE_SQL = """
SELECT seq, sensor_id, temperature, 'Warning: High Temperature' AS status FROM sensor_readings
WHERE temperature > 30.0 AND NOT isnan(temperature)
UNION ALL
SELECT seq, sensor_id, NULL, CASE WHEN temperature IN (-127.0, 85.0) THEN 'Fault' ELSE 'Normal' END FROM sensor_readings
WHERE temperature IS NULL OR isnan(temperature) OR temperature <= 30.0 OR temperature = 85.0
"""
