"""Streaming jobs over the tables: each replays a table (or a broker archive)
as a stream, runs the job to the end of the available input, and returns the
job's output read back from where the job wrote it.

``work`` is the job's folder for checkpoint, state and output. Called again with
the same folder, a job takes up where it stopped and reads only new files;
without one, it starts afresh below ``spark.checkpoint.dir``. ``files_per_batch``
bounds a micro-batch. Jobs that depend on the order of arrival need files that
arrive in that order once a table is cut; uncut, any order of files is right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from thermline.operators import routing, text
from thermline.plans import landing, readings, windows
from thermline.plans import text as text_plans
from thermline.session import new_work_dir
from thermline.sources import messages
from thermline.sources.arrival import ArchivedTopic, ArrivingTable
from thermline.sources.tables import sensor_temp, table_path, table_stream
from thermline.streaming import jobs, topics
from thermline.streaming.keyed import jump_alert_fn, keyed_state_writer
from thermline.streaming.runtime import VersionedState, read_batches, run_to_end

LANDING_READING = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("sensor_id", StringType()),
        StructField("ts", LongType()),
        StructField("temperature", DoubleType()),
    ]
)
MESSAGE_READING = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("sensor_id", StringType()),
        StructField("ts", LongType()),
        StructField("temperature", DoubleType()),
    ]
)
MESSAGE_ORDER = ["timestamp", "partition", "offset"]


def _messages(spark: SparkSession, tables_dir: str, files_per_batch: int | None) -> DataFrame:
    return messages.archive_stream(spark, table_path(tables_dir, "sensor_messages"), files_per_batch)


def landing_readings_ingest(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Landed lines streamed file by file: readings to a table, bad lines to quarantine."""
    work = work or new_work_dir(spark, "landing_readings_ingest")
    lines = table_stream(spark, tables_dir, "landing_lines", files_per_batch)
    run_to_end(jobs.ingest_writer(lines, f"{work}/readings", f"{work}/quarantine", ["path", "line_no"]), f"{work}/_ckpt")
    return read_batches(spark, f"{work}/readings", LANDING_READING).select(*LANDING_READING.fieldNames())


def kafka_readings_ingest(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The readings topic parsed into a typed table, once per offset."""
    work = work or new_work_dir(spark, "kafka_readings_ingest")
    recs = messages.decoded(_messages(spark, tables_dir, files_per_batch))
    w = jobs.ingest_writer(recs, f"{work}/readings", f"{work}/quarantine", ["partition", "offset", "timestamp"])
    run_to_end(w, f"{work}/_ckpt")
    out = read_batches(spark, f"{work}/readings", MESSAGE_READING)
    return out.select("partition", "offset", "sensor_id", "ts", "temperature", "timestamp")


def kafka_stream_jump_alerts(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None, finish: bool = True
) -> DataFrame:
    """Jump alerts over the readings topic, with the last temperature per sensor as state,
    in order of arrival over all partitions (``finish``: see :class:`ArchivedTopic`)."""
    work = work or new_work_dir(spark, "kafka_stream_jump_alerts")
    topic = ArchivedTopic(spark, table_path(tables_dir, "sensor_messages"), work, files_per_batch)
    w = jobs.jump_alert_writer(
        topic.records,
        f"{work}/alerts",
        f"{work}/state",
        ["sensor_id"],
        MESSAGE_ORDER,
        ["partition", "offset", "sensor_id"],
        10.0,
        quarantine_dir=f"{work}/quarantine",
        keep=["partition", "offset", "timestamp"],
    )
    topic.run(w, finish)
    schema = StructType(
        [
            StructField("partition", IntegerType()),
            StructField("offset", LongType()),
            StructField("sensor_id", StringType()),
            StructField("previous_temperature", DoubleType()),
            StructField("temperature", DoubleType()),
        ]
    )
    return read_batches(spark, f"{work}/alerts", schema).select(*schema.fieldNames())


def kafka_latest_temperature_upsert(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The latest-temperature table kept current from the readings topic."""
    work = work or new_work_dir(spark, "kafka_latest_temperature_upsert")
    parsed = messages.parsed_messages(_messages(spark, tables_dir, files_per_batch))
    initial = sensor_temp(spark, tables_dir)
    w = jobs.latest_upsert_writer(parsed, f"{work}/table", initial, "sensor_id", "temperature", MESSAGE_ORDER)
    run_to_end(w, f"{work}/_ckpt")
    return _latest_or_initial(spark, f"{work}/table", initial)


def jdbc_latest_temperature_upsert(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The latest-temperature table after merging every reading micro-batch by id."""
    work = work or new_work_dir(spark, "jdbc_latest_temperature_upsert")
    readings = table_stream(spark, tables_dir, "sensor_readings", files_per_batch).select("seq", "sensor_id", "temperature")
    initial = sensor_temp(spark, tables_dir)
    w = jobs.latest_upsert_writer(readings, f"{work}/table", initial, "sensor_id", "temperature", ["seq"])
    run_to_end(w, f"{work}/_ckpt")
    return _latest_or_initial(spark, f"{work}/table", initial)


def _latest_or_initial(spark: SparkSession, table_dir: str, initial: DataFrame) -> DataFrame:
    from thermline.streaming.runtime import latest_committed

    state = VersionedState(table_dir, initial.schema)
    return state.latest(spark) if latest_committed(spark, table_dir) is not None else initial


def _relay(
    spark: SparkSession, tables_dir: str, job: str, high_only: bool, work: str | None, files_per_batch: int | None
) -> DataFrame:
    work = work or new_work_dir(spark, job)
    parsed = messages.parsed_messages(_messages(spark, tables_dir, files_per_batch))
    if high_only:
        parsed = parsed.where(routing.is_high(F.col("temperature"), 30.0))
    values = routing.format_reading_text(parsed, "value", keep=("partition", "offset"))
    topic = f"{work}/topic"
    run_to_end(jobs.archive_topic_writer(values, topic, "sensor-out", ["partition", "offset"]), f"{work}/_ckpt")
    out = spark.read.parquet(topic)
    return out.select("partition", "offset", F.decode("value", "UTF-8").alias("value"))


def kafka_format_relay(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Every parsed reading of the topic, rendered as record text and published keyless."""
    return _relay(spark, tables_dir, "kafka_format_relay", False, work, files_per_batch)


def high_temperature_warning_relay(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Record texts of readings above 30 degrees, published to a warnings topic."""
    return _relay(spark, tables_dir, "high_temperature_warning_relay", True, work, files_per_batch)


TOKEN_COUNT = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("pos", IntegerType()),
        StructField("word", StringType()),
        StructField("count", LongType()),
    ]
)


def _running_word_count(
    spark: SparkSession, tables_dir: str, job: str, work: str | None, files_per_batch: int | None
) -> DataFrame:
    work = work or new_work_dir(spark, job)
    lines = table_stream(spark, tables_dir, "text_lines", files_per_batch)
    tokens = text.tokenize(lines)
    w = jobs.running_count_writer(
        tokens,
        f"{work}/counts",
        f"{work}/state",
        ["word"],
        ["path", "line_no", "pos"],
        fmt="json",
        scan_after=lambda batch, earlier: text.running_word_count(batch, before=earlier),
    )
    run_to_end(w, f"{work}/_ckpt")
    out = spark.read.schema(TOKEN_COUNT).option("basePath", f"{work}/counts").json(f"{work}/counts")
    return out.select(*TOKEN_COUNT.fieldNames())


def file_running_word_count(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running count of each token's word over text files read as a stream."""
    return _running_word_count(spark, tables_dir, "file_running_word_count", work, files_per_batch)


def line_feed_running_word_count(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Running word counts over a feed of text files, one file per micro-batch."""
    return _running_word_count(spark, tables_dir, "line_feed_running_word_count", work, 1)


def landing_file_echo(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Every landed line, unchanged, written as a text (JSON lines) output."""
    work = work or new_work_dir(spark, "landing_file_echo")
    lines = table_stream(spark, tables_dir, "landing_lines", files_per_batch)
    lines = lines.select("path", "line_no", F.col("value").alias("line"))
    run_to_end(jobs.json_lines_writer(lines, f"{work}/out"), f"{work}/_ckpt")
    schema = StructType(
        [StructField("path", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
    )
    return spark.read.schema(schema).json(f"{work}/out")


ALERT = StructType(
    [
        StructField("seq", LongType()),
        StructField("sensor_id", StringType()),
        StructField("previous_temperature", DoubleType()),
        StructField("temperature", DoubleType()),
    ]
)


def user_keyed_state_jump(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The jump alert as a caller's keyed-state function on a stream of readings:
    each key's rows are delivered in seq order and its value is kept in
    checkpointed state between micro-batches."""
    work = work or new_work_dir(spark, "user_keyed_state_jump")
    r = table_stream(spark, tables_dir, "sensor_readings", files_per_batch).select("seq", "sensor_id", "temperature")
    r = r.where(F.col("temperature").isNotNull())
    w = keyed_state_writer(r, jump_alert_fn(10.0), ALERT, f"{work}/out", f"{work}/state", ["sensor_id"], ["seq"])
    run_to_end(w, f"{work}/_ckpt")
    return read_batches(spark, f"{work}/out", ALERT).select(*ALERT.fieldNames())


# Readings topic for DuckDB: one row per (partition, offset), value as text,
# parsed with the landing-line rules.
MESSAGES_PARSED_SQL_CTE = r"""
m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp", decode(value) AS value
  FROM sensor_messages WHERE topic = 'sensor-readings'
), f AS (
  SELECT "partition", "offset", "timestamp", value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS parts
  FROM m WHERE value IS NOT NULL AND value <> ''
), g AS (
  SELECT *, len(parts) AS n, parts[1] AS f0, parts[2] AS f1,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t2
  FROM f
), p AS (
  SELECT "partition", "offset", "timestamp", f0 AS sensor_id,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(t2, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
              THEN CAST(regexp_replace(regexp_replace(t2, '[fFdD]$', ''), '^\+', '') AS DOUBLE) END AS temperature,
         n
  FROM g
), ok AS (
  SELECT "partition", "offset", "timestamp", sensor_id, ts, temperature FROM p
  WHERE n >= 3 AND ts IS NOT NULL AND temperature IS NOT NULL
)
"""

KAFKA_READINGS_INGEST_SQL = (
    "WITH " + MESSAGES_PARSED_SQL_CTE + """SELECT "partition", "offset", sensor_id, ts, temperature, "timestamp" FROM ok"""
)

KAFKA_STREAM_JUMP_ALERTS_SQL = (
    "WITH "
    + MESSAGES_PARSED_SQL_CTE
    + """, l AS (
  SELECT "partition", "offset", sensor_id, temperature,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY "timestamp", "partition", "offset")
           AS previous_temperature
  FROM ok
)
SELECT "partition", "offset", sensor_id, previous_temperature, temperature FROM l
WHERE previous_temperature IS NOT NULL AND abs(temperature - previous_temperature) > 10.0
  AND NOT isnan(abs(temperature - previous_temperature))"""
)

KAFKA_LATEST_TEMPERATURE_UPSERT_SQL = (
    "WITH "
    + MESSAGES_PARSED_SQL_CTE
    + """, latest AS (
  SELECT sensor_id AS id, arg_max(temperature, ("timestamp", "partition", "offset")) AS temp
  FROM ok WHERE NOT isnan(temperature) GROUP BY sensor_id
)
SELECT id, temp FROM sensor_temp WHERE id NOT IN (SELECT id FROM latest)
UNION ALL SELECT id, temp FROM latest"""
)

JDBC_LATEST_TEMPERATURE_UPSERT_SQL = """
WITH latest AS (
  SELECT sensor_id AS id, arg_max(temperature, seq) AS temp FROM sensor_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY sensor_id
)
SELECT id, temp FROM sensor_temp WHERE id NOT IN (SELECT id FROM latest)
UNION ALL SELECT id, temp FROM latest
"""

KAFKA_FORMAT_RELAY_SQL = "WITH " + MESSAGES_PARSED_SQL_CTE + f"""SELECT "partition", "offset", {readings.RECORD_TEXT_SQL} AS value FROM ok"""

HIGH_TEMPERATURE_WARNING_RELAY_SQL = (
    "WITH "
    + MESSAGES_PARSED_SQL_CTE
    + f"""SELECT "partition", "offset", {readings.RECORD_TEXT_SQL} AS value FROM ok
WHERE temperature > 30.0 AND NOT isnan(temperature)"""
)

LANDING_FILE_ECHO_SQL = "SELECT path, line_no, value AS line FROM landing_lines"

KAFKA_EVENT_WINDOW_MIN_BY_SQL = (
    "WITH "
    + MESSAGES_PARSED_SQL_CTE
    + """, u AS (SELECT * FROM ok WHERE NOT isnan(temperature)),
w AS (
  SELECT *, (ts * 1000 // 5000) * 5000 AS ws,
         max(ts * 1000) OVER (ORDER BY "timestamp", "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM u
), k AS (SELECT * FROM w WHERE wm IS NULL OR ws + 4999 > wm)
SELECT sensor_id, ws AS window_start_ms, ws + 5000 AS window_end_ms,
       arg_min("partition", (temperature, "timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", (temperature, "timestamp", "partition", "offset")) AS "offset",
       arg_min(ts, (temperature, "timestamp", "partition", "offset")) AS ts,
       min(temperature) AS temperature
FROM k GROUP BY sensor_id, ws"""
)

def generated_walk_stream(spark: SparkSession, tables_dir: str, rounds: int = 5, seed: int = 42) -> DataFrame:
    """Random-walk readings for every sensor of the latest-temperature table,
    driven by a reproducible round clock (``rounds`` rounds, one second apart)."""
    from thermline.sources import generated

    work = new_work_dir(spark, "generated_walk_stream")
    sensors = sensor_temp(spark, tables_dir).select("id")
    clock = generated.round_clock(spark, live=False, rounds=rounds, start_ms=1_772_409_600_000)
    run_to_end(generated.walk_writer(clock, sensors, f"{work}/readings", f"{work}/state", seed), f"{work}/_ckpt")
    return read_batches(spark, f"{work}/readings", generated.READING).select(*generated.READING.fieldNames())


def live_processing_window_mean(spark: SparkSession, tables_dir: str, size_s: int = 15) -> DataFrame:
    """Mean temperature per sensor per window of the wall-clock time at which the
    stream processes each reading; every micro-batch updates its windows and the
    latest value per window is returned."""
    work = new_work_dir(spark, "live_processing_window_mean")
    r = table_stream(spark, tables_dir, "sensor_readings").select("sensor_id", "temperature")
    r = r.where(F.col("temperature").isNotNull() & ~F.isnan("temperature")).withColumn(
        "processed_at", F.current_timestamp()
    )
    agg = r.groupBy("sensor_id", F.window("processed_at", f"{size_s} seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("temperature").alias("_sum"),
    )
    out = agg.select(
        "sensor_id",
        F.unix_millis("w.start").alias("window_start_ms"),
        F.unix_millis("w.end").alias("window_end_ms"),
        "row_count",
        (F.col("_sum") / F.col("row_count")).alias("mean_temperature"),
    )

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{work}/updates")

    run_to_end(out.writeStream.outputMode("update").foreachBatch(keep), f"{work}/_ckpt")
    updates = spark.read.parquet(f"{work}/updates")
    latest = updates.groupBy("sensor_id", "window_start_ms").agg(
        F.max_by(F.struct("window_end_ms", "row_count", "mean_temperature"), "batch_id").alias("v")
    )
    return latest.select("sensor_id", "window_start_ms", "v.window_end_ms", "v.row_count", "v.mean_temperature")


def _closed_arrival_windows(spark: SparkSession, tables_dir: str, job: str, columns, work: str | None, files_per_batch: int | None, finish: bool) -> DataFrame:
    """``columns`` of 15-second windows over the readings as they arrive, each written once, when it closes."""
    work = work or new_work_dir(spark, job)
    readings = ArrivingTable(spark, table_path(tables_dir, "sensor_readings"), work, "arrival_time", ["sensor_id", "temperature", "arrival_time"], files_per_batch)
    # Readings without a temperature move the clock too, so they are left out after the windows are made.
    closed = columns(topics.closed_windows(readings.rows, 15_000, "arrival_time", ["sensor_id"], "temperature"))
    readings.run(closed.writeStream.format("parquet").option("path", f"{work}/windows"), finish)
    return spark.read.schema(closed.schema).parquet(f"{work}/windows")


def processing_tumbling_mean_stream(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None, finish: bool = True
) -> DataFrame:
    """Mean temperature per sensor and 15-second window of arrival time, written when the window closes.

    Any sensor's reading moves the clock, so a window closes even if its own sensor falls silent.
    """
    return _closed_arrival_windows(spark, tables_dir, "processing_tumbling_mean", lambda w: w.where("mean_temperature is not null").drop("count"), work, files_per_batch, finish)


def processing_window_count_stream(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None, finish: bool = True
) -> DataFrame:
    """Readings per sensor and 15-second window of arrival time, written when the window closes."""
    return _closed_arrival_windows(spark, tables_dir, "processing_window_count", lambda w: w.select("sensor_id", "window_end_ms", "count"), work, files_per_batch, finish)


EVENT_WINDOW = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("window_start_ms", LongType()),
        StructField("window_end_ms", LongType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("ts", LongType()),
        StructField("temperature", DoubleType()),
    ]
)


def kafka_event_window_min_by(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None, finish: bool = True
) -> DataFrame:
    """Coldest reading per sensor and 5 s event-time window from the readings topic
    under a 2 s watermark, emitted as windows close; open windows fire at the end.
    The watermark follows the order of arrival over all partitions (``finish``: see :class:`ArchivedTopic`)."""
    from thermline.streaming import windows as stream_windows

    work = work or new_work_dir(spark, "kafka_event_window_min_by")
    topic = ArchivedTopic(spark, table_path(tables_dir, "sensor_messages"), work, files_per_batch)
    parsed = messages.parsed_values(topic.records)
    record = ["partition", "offset", "ts", "temperature"]
    w = stream_windows.event_window_min_by_writer(
        parsed, f"{work}/windows", f"{work}/state", 5000, 2000, ["sensor_id"], MESSAGE_ORDER, record
    )
    topic.run(w, finish)
    return stream_windows.event_window_results(
        spark, f"{work}/windows", f"{work}/state", EVENT_WINDOW, ["sensor_id"], 5000, record
    )


SESSION = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("session_start_ms", LongType()),
        StructField("session_end_ms", LongType()),
        StructField("row_count", LongType()),
        StructField("mean_temperature", DoubleType()),
    ]
)


def stream_session_mean_watermark(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Per-sensor session means on a stream of readings under a 2 s watermark,
    emitted as sessions close; open sessions are emitted at the end."""
    from thermline.streaming import windows as stream_windows

    work = work or new_work_dir(spark, "stream_session_mean_watermark")
    r = table_stream(spark, tables_dir, "sensor_readings", files_per_batch).select("seq", "sensor_id", "ts", "temperature")
    w = stream_windows.session_writer(r, f"{work}/sessions", f"{work}/state", 60, 2000, ["sensor_id"], ["seq"])
    run_to_end(w, f"{work}/_ckpt")
    return stream_windows.session_results(spark, f"{work}/sessions", f"{work}/state", SESSION, ["sensor_id"], 60)


def temperature_jump_alert_stream(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Jump alerts over the readings table replayed as a stream; the last temperature
    per sensor is carried in checkpointed state, so a restart continues exactly."""
    work = work or new_work_dir(spark, "temperature_jump_alert")
    r = table_stream(spark, tables_dir, "sensor_readings", files_per_batch).select("seq", "sensor_id", "temperature")
    w = jobs.jump_alert_writer(r, f"{work}/alerts", f"{work}/state", ["sensor_id"], ["seq"], ["seq", "sensor_id"], 10.0)
    run_to_end(w, f"{work}/_ckpt")
    return read_batches(spark, f"{work}/alerts", ALERT).select(*ALERT.fieldNames())


KEYED_COUNT = StructType(
    [StructField("seq", LongType()), StructField("sensor_id", StringType()), StructField("count", LongType())]
)
GLOBAL_COUNT = StructType([StructField("seq", LongType()), StructField("count", LongType())])


def keyed_running_count_stream(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running count per sensor over the readings replayed as a stream, counts carried in state."""
    work = work or new_work_dir(spark, "keyed_running_count")
    r = table_stream(spark, tables_dir, "sensor_readings", files_per_batch).select("seq", "sensor_id")
    run_to_end(jobs.running_count_writer(r, f"{work}/out", f"{work}/state", ["sensor_id"], ["seq"]), f"{work}/_ckpt")
    return read_batches(spark, f"{work}/out", KEYED_COUNT).select(*KEYED_COUNT.fieldNames())


def global_running_count_stream(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Running count of all readings replayed as a stream, the total carried in state."""
    work = work or new_work_dir(spark, "global_running_count")
    r = table_stream(spark, tables_dir, "sensor_readings", files_per_batch).select("seq")
    run_to_end(jobs.running_count_writer(r, f"{work}/out", f"{work}/state", [], ["seq"]), f"{work}/_ckpt")
    return read_batches(spark, f"{work}/out", GLOBAL_COUNT).select(*GLOBAL_COUNT.fieldNames())


FIRING = StructType(
    [
        StructField("sensor_id", StringType()),
        StructField("window_start_ms", LongType()),
        StructField("window_end_ms", LongType()),
        StructField("firing", IntegerType()),
        StructField("row_count", LongType()),
        StructField("mean_temperature", DoubleType()),
    ]
)


def late_window_mean_side_output(
    spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Two-second event-time window means on the readings stream under a 2 s watermark,
    re-fired for readings up to one minute late; later readings go unchanged to a
    side output next to the firings."""
    from thermline.streaming import windows as stream_windows

    work = work or new_work_dir(spark, "late_window_mean_side_output")
    r = table_stream(spark, tables_dir, "sensor_readings", files_per_batch)
    w = stream_windows.refiring_window_writer(
        r, f"{work}/firings", f"{work}/too_late", f"{work}/state", 2000, 2000, 60000, ["sensor_id"], ["seq"]
    )
    run_to_end(w, f"{work}/_ckpt")
    return stream_windows.refiring_results(spark, f"{work}/firings", f"{work}/state", FIRING, ["sensor_id"], 2000)


# The same results, stated for the jobs registered from this module.
TEMPERATURE_JUMP_ALERT_SQL = readings.TEMPERATURE_JUMP_ALERT_SQL
PROCESSING_TUMBLING_MEAN_SQL = windows.PROCESSING_TUMBLING_MEAN_SQL
PROCESSING_WINDOW_COUNT_SQL = windows.PROCESSING_WINDOW_COUNT_SQL
KEYED_RUNNING_COUNT_SQL = readings.KEYED_RUNNING_COUNT_SQL
GLOBAL_RUNNING_COUNT_SQL = readings.GLOBAL_RUNNING_COUNT_SQL
LATE_WINDOW_MEAN_SIDE_OUTPUT_SQL = windows.LATE_WINDOW_MEAN_SIDE_OUTPUT_SQL
LANDING_READINGS_INGEST_SQL = landing.LANDING_READINGS_SQL
FILE_RUNNING_WORD_COUNT_SQL = text_plans.RUNNING_WORD_COUNT_SQL
LINE_FEED_RUNNING_WORD_COUNT_SQL = text_plans.RUNNING_WORD_COUNT_SQL
USER_KEYED_STATE_JUMP_SQL = readings.TEMPERATURE_JUMP_ALERT_SQL
STREAM_SESSION_MEAN_WATERMARK_SQL = windows.STREAM_SESSION_MEAN_WATERMARK_SQL
