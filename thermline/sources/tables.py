"""Batch readers for the tables a deployment keeps as Parquet.

Each table lives as ``<folder>/<name>.parquet``. The readers select only the
columns the jobs use, so the scan's ``ReadSchema`` stays narrow and filters
on those columns are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS_COLUMNS = ["seq", "sensor_id", "ts", "temperature", "arrival_time"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def sensor_readings(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Parsed readings in arrival order: seq, sensor_id, ts, temperature, arrival_time."""
    return read_table(spark, tables_dir, "sensor_readings", columns or READINGS_COLUMNS)


def sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived broker records: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, tables_dir, "sensor_messages")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of landed gateway files: path, line_no, value."""
    return read_table(spark, tables_dir, "landing_lines", ["path", "line_no", "value"])


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of free text: path, line_no, value."""
    return read_table(spark, tables_dir, "text_lines", ["path", "line_no", "value"])


def sensor_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-temperature table contents: id, temp."""
    return read_table(spark, tables_dir, "sensor_temp", ["id", "temp"])


def events_as_readings(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    """The shared ``events`` table viewed as sensor readings.

    ``sensor_id`` is ``Sensor_<user_id>``, ``temperature`` is ``value``. The
    order columns are ``(event_id, ts, user_id, value)``. With ``distinct``
    rows identical in every event column count once; pass ``False`` when a
    later step removes the copies itself (keeping every event column).
    """
    ev = read_table(spark, tables_dir, "events")
    if distinct:
        ev = ev.dropDuplicates()
    return ev.select(
        "event_id",
        "event_type",
        "props",
        F.col("ts").alias("event_ts"),
        "user_id",
        F.col("value").alias("temperature"),
        F.concat(F.lit("Sensor_"), F.col("user_id").cast("string")).alias("sensor_id"),
    ).where(F.col("user_id").isNotNull() & F.col("temperature").isNotNull())


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def parquet_stream(
    spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet table read as a stream, each file once: a folder of part files,
    or a single file (read through its folder with a file-name filter)."""
    schema = schema or spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return r.parquet(path)
    folder, _, file_name = path.rstrip("/").rpartition("/")
    return r.option("pathGlobFilter", file_name).parquet(folder or ".")


def table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table of the tables folder read as a stream, each file once, in arrival order of files."""
    return parquet_stream(spark, table_path(tables_dir, name), None, max_files_per_trigger)


def readings_from_records(spark: SparkSession, records, schema: str = "sensor_id string, ts bigint, temperature double") -> DataFrame:
    """A small in-program collection of readings as a table; ``seq`` is the position in the list."""
    return spark.createDataFrame([(i + 1, *r) for i, r in enumerate(records)], f"seq bigint, {schema}")


def values_frame(spark: SparkSession, values, type_name: str = "int") -> DataFrame:
    """A handful of scalar values as a one-column table ``value``, in the given order (``seq``)."""
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"seq bigint, value {type_name}")
