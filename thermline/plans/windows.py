"""Window, watermark and late-data jobs over ``sensor_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermline.operators import watermarks, windows
from thermline.operators.rolling import usable
from thermline.session import new_work_dir
from thermline.sources.tables import sensor_readings

_USABLE = "temperature IS NOT NULL AND NOT isnan(temperature)"
_MEAN = "avg(temperature)"
_ARR_MS = "(epoch_us(arrival_time) // 1000)"


def processing_tumbling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["sensor_id", "temperature", "arrival_time"])
    return windows.tumbling_mean(r, 15, "arrival_time")


PROCESSING_TUMBLING_MEAN_SQL = f"""
SELECT sensor_id, ({_ARR_MS} // 15000) * 15000 AS window_start_ms,
       ({_ARR_MS} // 15000) * 15000 + 15000 AS window_end_ms, {_MEAN} AS mean_temperature
FROM sensor_readings WHERE {_USABLE} GROUP BY 1, 2, 3
"""


def processing_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["sensor_id", "arrival_time"])
    return windows.tumbling_count(r, 15, "arrival_time")


PROCESSING_WINDOW_COUNT_SQL = f"""
SELECT sensor_id, ({_ARR_MS} // 15000) * 15000 + 15000 AS window_end_ms, count(*) AS count
FROM sensor_readings GROUP BY 1, 2
"""


def sliding_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["sensor_id", "temperature", "arrival_time"])
    return windows.sliding_mean(r, 5, 2, "arrival_time")


SLIDING_WINDOW_MEAN_SQL = f"""
WITH s AS (
  SELECT sensor_id, temperature, ({_ARR_MS} // 2000 - k) * 2000 AS ws, {_ARR_MS} AS t
  FROM sensor_readings, range(0, 3) r(k) WHERE {_USABLE}
)
SELECT sensor_id, ws AS window_start_ms, ws + 5000 AS window_end_ms, {_MEAN} AS mean_temperature
FROM s WHERE t < ws + 5000 GROUP BY 1, 2, 3
"""


def session_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"])
    return windows.session_mean(r, 60)


SESSION_WINDOW_MEAN_SQL = f"""
WITH kept AS (SELECT seq, sensor_id, ts, temperature FROM sensor_readings WHERE {_USABLE}),
s AS (
  SELECT sensor_id, ts, seq, temperature,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) <= 60 THEN 0 ELSE 1 END AS st
  FROM kept
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM s
)
SELECT sensor_id, min(ts) * 1000 AS session_start_ms, (max(ts) + 60) * 1000 AS session_end_ms,
       count(*) AS row_count, {_MEAN} AS mean_temperature
FROM g GROUP BY sensor_id, sid
"""


def count_window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "temperature"])
    return windows.count_window_mean(r, 10, 2)


COUNT_WINDOW_MEAN_SQL = f"""
WITH k AS (
  SELECT sensor_id, seq, temperature,
         row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k FROM sensor_readings WHERE {_USABLE}
), w AS (
  SELECT sensor_id, seq, k,
         count(*) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS row_count,
         sum(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
              ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s
  FROM k
)
SELECT sensor_id, seq, row_count, s / row_count AS mean_temperature FROM w WHERE k % 2 = 0
"""


def count_window_tumbling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "temperature"])
    return windows.count_window_tumbling_mean(r, 10)


COUNT_WINDOW_TUMBLING_MEAN_SQL = f"""
WITH k AS (
  SELECT sensor_id, seq, temperature,
         (row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1) // 10 + 1 AS block_no
  FROM sensor_readings WHERE {_USABLE}
)
SELECT sensor_id, block_no, min(seq) AS first_seq, max(seq) AS last_seq, {_MEAN} AS mean_temperature
FROM k GROUP BY sensor_id, block_no HAVING count(*) = 10
"""


def bounded_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "ts"])
    return watermarks.bounded_watermark(r, 2000).select("seq", "watermark_ms")


BOUNDED_WATERMARK_SQL = """
SELECT seq, max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000
       AS watermark_ms
FROM sensor_readings
"""


def out_of_order_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts"])
    return watermarks.out_of_order(r).select("seq", "sensor_id", "ts", "prior_max_ts")


OUT_OF_ORDER_READINGS_SQL = """
WITH p AS (
  SELECT seq, sensor_id, ts,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM sensor_readings
)
SELECT * FROM p WHERE ts < prior_max_ts
"""


def late_reading_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every reading for 5 s windows under a 2 s bound; too-late
    readings are also written, unchanged, to a side output."""
    r = sensor_readings(spark, tables_dir)
    c = watermarks.classify_late(r, 5000, 2000, 0)
    side = new_work_dir(spark, "late_reading_status_side")
    c.where(F.col("status") == F.lit(watermarks.TOO_LATE)).select(*r.columns).write.parquet(side)
    return c.select("seq", "sensor_id", "window_start_ms", "watermark_ms", "status")


LATE_READING_STATUS_SQL = """
WITH w AS (
  SELECT seq, sensor_id, (ts * 1000 // 5000) * 5000 AS window_start_ms,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS watermark_ms
  FROM sensor_readings
)
SELECT seq, sensor_id, window_start_ms, watermark_ms,
       CASE WHEN watermark_ms IS NULL THEN 'on_time'
            WHEN window_start_ms + 4999 <= watermark_ms THEN 'too_late'
            ELSE 'on_time' END AS status
FROM w
"""


def event_time_min_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"])
    return watermarks.event_time_min_by(r, 5000, 2000)


EVENT_TIME_MIN_BY_WINDOW_SQL = f"""
WITH u AS (SELECT seq, sensor_id, ts, temperature FROM sensor_readings WHERE {_USABLE}),
w AS (
  SELECT *, (ts * 1000 // 5000) * 5000 AS ws,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM u
), k AS (SELECT * FROM w WHERE wm IS NULL OR ws + 4999 > wm)
SELECT sensor_id, ws AS window_start_ms, ws + 5000 AS window_end_ms,
       arg_min(seq, (temperature, seq)) AS seq, arg_min(ts, (temperature, seq)) AS ts, min(temperature) AS temperature
FROM k GROUP BY sensor_id, ws
"""


def _refire_sql(size_ms: int, lateness_ms: int) -> str:
    last = size_ms - 1
    return f"""
WITH u AS (SELECT seq, sensor_id, ts, temperature FROM sensor_readings WHERE {_USABLE}),
w AS (
  SELECT *, (ts * 1000 // {size_ms}) * {size_ms} AS ws,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM u
), c AS (
  SELECT *, CASE WHEN wm IS NULL THEN 'on_time' WHEN ws + {last} + {lateness_ms} <= wm THEN 'too_late'
                 WHEN ws + {last} <= wm THEN 'late_ok' ELSE 'on_time' END AS status
  FROM w
), k AS (
  SELECT *,
         max(CASE WHEN status = 'on_time' THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id, ws) AS has_on,
         sum(CASE WHEN status = 'late_ok' THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id, ws ORDER BY seq
             ROWS UNBOUNDED PRECEDING) AS late_rank,
         count(*) OVER (PARTITION BY sensor_id, ws ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run_n,
         sum(temperature) OVER (PARTITION BY sensor_id, ws ORDER BY seq
             ROWS UNBOUNDED PRECEDING) AS run_s
  FROM c WHERE status <> 'too_late'
)
SELECT sensor_id, ws AS window_start_ms, ws + {size_ms} AS window_end_ms, 1 AS firing,
       count(*) AS row_count, {_MEAN} AS mean_temperature
FROM k WHERE status = 'on_time' GROUP BY sensor_id, ws
UNION ALL
SELECT sensor_id, ws, ws + {size_ms}, CAST(has_on + late_rank AS INTEGER), run_n, run_s / run_n
FROM k WHERE status = 'late_ok'
"""


def allowed_lateness_refire(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"])
    firings, _ = watermarks.refiring_window_means(r, 5000, 2000, 60000)
    return firings


ALLOWED_LATENESS_REFIRE_SQL = _refire_sql(5000, 60000)


def late_window_mean_side_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-second window means with one minute of lateness; too-late readings
    are written unchanged to a side output next to the job's work folder."""
    r = sensor_readings(spark, tables_dir)
    firings, too_late = watermarks.refiring_window_means(r, 2000, 2000, 60000)
    too_late.write.parquet(new_work_dir(spark, "late_window_mean_side_output"))
    return firings


LATE_WINDOW_MEAN_SIDE_OUTPUT_SQL = _refire_sql(2000, 60000)


def stream_session_mean_watermark_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"])
    return watermarks.watermarked_session_mean(r, 60, 2000)


STREAM_SESSION_MEAN_WATERMARK_SQL = f"""
WITH u AS (SELECT seq, sensor_id, ts, temperature FROM sensor_readings WHERE {_USABLE}),
w AS (
  SELECT *, max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM u
), kept AS (SELECT seq, sensor_id, ts, temperature FROM w WHERE wm IS NULL OR ts * 1000 >= wm),
s AS (
  SELECT sensor_id, ts, seq, temperature,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) <= 60 THEN 0 ELSE 1 END AS st
  FROM kept
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM s
)
SELECT sensor_id, min(ts) * 1000 AS session_start_ms, (max(ts) + 60) * 1000 AS session_end_ms,
       count(*) AS row_count, {_MEAN} AS mean_temperature
FROM g GROUP BY sensor_id, sid
"""


def late_window_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published two-second window means, corrected by the readings that came too late for them.

    The whole window table is written with the corrected means; the windows that changed are returned.
    """
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"])
    c = watermarks.classify_late(usable(r), 2000, 2000, 60000)
    # The last firing of a window covers all its readings but those too late.
    late, t = F.col("status") == watermarks.TOO_LATE, F.col("temperature")
    table = c.groupBy("sensor_id", "window_start_ms", (F.col("window_start_ms") + 2000).alias("window_end_ms")).agg(
        F.count_if(late).alias("late_count"),
        F.count_if(~late).alias("published_count"),
        F.avg(F.when(~late, t)).alias("published_mean"),
        F.count(t).alias("corrected_count"),
        F.avg(t).alias("corrected_mean"),
    )
    path = new_work_dir(spark, "late_window_corrections")
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path).where("late_count > 0")


LATE_WINDOW_CORRECTIONS_SQL = f"""
WITH u AS (SELECT seq, sensor_id, ts, temperature FROM sensor_readings WHERE {_USABLE}),
w AS (
  SELECT *, (ts * 1000 // 2000) * 2000 AS window_start_ms,
         max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000 AS wm
  FROM u
), c AS (SELECT *, coalesce(window_start_ms + 61999 <= wm, false) AS late FROM w)
SELECT sensor_id, window_start_ms, window_start_ms + 2000 AS window_end_ms, count(*) FILTER (late) AS late_count,
       count(*) FILTER (NOT late) AS published_count, avg(temperature) FILTER (NOT late) AS published_mean,
       count(*) AS corrected_count, avg(temperature) AS corrected_mean
FROM c GROUP BY ALL HAVING count(*) FILTER (late) > 0
"""
