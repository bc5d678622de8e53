"""Jobs over the ``sensor_readings`` table: projections, labels, rolling
aggregates, running counts and the temperature-jump alert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermline.operators import rolling, routing
from thermline.sources.tables import events_as_readings, sensor_readings

JUMP_THRESHOLD = 10.0
HIGH_THRESHOLD = 30.0


def temperature_jump_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that differ by more than 10 degrees from their sensor's previous one."""
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "temperature"])
    return rolling.temperature_jump_alert(r, JUMP_THRESHOLD)


TEMPERATURE_JUMP_ALERT_SQL = """
WITH r AS (
  SELECT seq, sensor_id, temperature,
         lag(temperature) OVER (PARTITION BY sensor_id ORDER BY seq) AS previous_temperature
  FROM sensor_readings WHERE temperature IS NOT NULL
)
SELECT seq, sensor_id, previous_temperature, temperature FROM r
WHERE previous_temperature IS NOT NULL
  AND abs(temperature - previous_temperature) > 10.0
  AND NOT isnan(abs(temperature - previous_temperature))
"""


def events_temperature_jump_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The jump alert over the shared ``events`` table read as readings."""
    # Copies are removed inside the scan's own (sensor, bucket) shuffle.
    ev = events_as_readings(spark, tables_dir, distinct=False)
    return rolling.temperature_jump_alert(
        ev,
        JUMP_THRESHOLD,
        keys=("sensor_id",),
        order=("event_id", "event_ts", "user_id", "temperature"),
        out_cols=("event_id", "sensor_id"),
        distinct_rows=True,
    )


EVENTS_TEMPERATURE_JUMP_ALERT_SQL = """
WITH e AS (
  SELECT DISTINCT * FROM events
), r AS (
  SELECT event_id, 'Sensor_' || CAST(user_id AS VARCHAR) AS sensor_id, value AS temperature,
         lag(value) OVER (PARTITION BY user_id ORDER BY event_id, ts, user_id, value) AS previous_temperature
  FROM e WHERE user_id IS NOT NULL AND value IS NOT NULL
)
SELECT event_id, sensor_id, previous_temperature, temperature FROM r
WHERE previous_temperature IS NOT NULL
  AND abs(temperature - previous_temperature) > 10.0
  AND NOT isnan(abs(temperature - previous_temperature))
"""


def project_id_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.project_id_temperature(sensor_readings(spark, tables_dir))


PROJECT_ID_TEMPERATURE_SQL = "SELECT seq, sensor_id, temperature FROM sensor_readings"


def sensor_id_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.sensor_id_length(sensor_readings(spark, tables_dir, ["seq", "sensor_id"]))


SENSOR_ID_LENGTH_SQL = r"""
SELECT seq, sensor_id,
       CAST(length(sensor_id) + length(regexp_replace(sensor_id, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER)
         AS id_length
FROM sensor_readings
"""


def threshold_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "temperature"])
    return routing.threshold_labels(r, HIGH_THRESHOLD)


THRESHOLD_LABELS_SQL = """
SELECT seq, sensor_id, temperature,
       [CASE WHEN temperature > 30.0 AND NOT isnan(temperature) THEN 'High' ELSE 'Low' END] AS labels
FROM sensor_readings
"""


def select_high_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routing.select_high_readings(sensor_readings(spark, tables_dir), ["High"], HIGH_THRESHOLD)


SELECT_HIGH_READINGS_SQL = """
SELECT seq, sensor_id, ts, temperature, arrival_time FROM sensor_readings
WHERE temperature > 30.0 AND NOT isnan(temperature)
"""


def threshold_split_connect(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "temperature"])
    return routing.split_connect(r, HIGH_THRESHOLD)


THRESHOLD_SPLIT_CONNECT_SQL = """
SELECT seq, sensor_id,
       CASE WHEN temperature > 30.0 AND NOT isnan(temperature) THEN temperature END AS temperature,
       CASE WHEN temperature > 30.0 AND NOT isnan(temperature) THEN 'Warning: High Temperature'
            ELSE 'Normal' END AS status
FROM sensor_readings
"""


def format_reading_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"])
    return routing.format_reading_text(r)


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts"])
    return routing.assign_event_time(r, "seconds")


ASSIGN_EVENT_TIME_SQL = "SELECT seq, sensor_id, ts, to_timestamp(ts) AS event_time FROM sensor_readings"


def keyed_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id"])
    return rolling.keyed_running_count(r)


KEYED_RUNNING_COUNT_SQL = """
SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS count FROM sensor_readings
"""


def global_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq"])
    return rolling.global_running_count(r)


GLOBAL_RUNNING_COUNT_SQL = "SELECT seq, row_number() OVER (ORDER BY seq) AS count FROM sensor_readings"


def rolling_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"])
    return rolling.rolling_max(r).select("seq", "sensor_id", "first_ts", "max_temperature")


_USABLE = "temperature IS NOT NULL AND NOT isnan(temperature)"

ROLLING_MAX_TEMPERATURE_SQL = f"""
SELECT seq, sensor_id,
       first(ts ORDER BY seq) OVER (PARTITION BY sensor_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_ts,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM sensor_readings WHERE {_USABLE}
"""


def rolling_max_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"])
    return rolling.rolling_max_by(r).select("seq", "sensor_id", "max_seq", "max_ts", "max_temperature")


ROLLING_MAX_BY_TEMPERATURE_SQL = f"""
WITH b AS (
  SELECT seq, sensor_id,
         max({{'t': temperature, 'tie': -seq, 's': seq, 'ts': ts}}) OVER (PARTITION BY sensor_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM sensor_readings WHERE {_USABLE}
)
SELECT seq, sensor_id, best.s AS max_seq, best.ts AS max_ts, best.t AS max_temperature FROM b
"""


def rolling_min_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"])
    return rolling.rolling_min_by(r).select("seq", "sensor_id", "min_seq", "min_ts", "min_temperature")


ROLLING_MIN_BY_TEMPERATURE_SQL = f"""
WITH b AS (
  SELECT seq, sensor_id,
         min({{'t': temperature, 's': seq, 'ts': ts}}) OVER (PARTITION BY sensor_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM sensor_readings WHERE {_USABLE}
)
SELECT seq, sensor_id, best.s AS min_seq, best.ts AS min_ts, best.t AS min_temperature FROM b
"""


def rolling_latest_time_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = sensor_readings(spark, tables_dir, ["seq", "sensor_id", "ts", "temperature"])
    return rolling.rolling_latest_time_max(r).select("seq", "sensor_id", "ts", "max_temperature")


ROLLING_LATEST_TIME_MAX_SQL = f"""
SELECT seq, sensor_id, ts,
       max(temperature) OVER (PARTITION BY sensor_id ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_temperature
FROM sensor_readings WHERE {_USABLE}
"""


READINGS_SQL = "SELECT seq, sensor_id, ts, temperature, arrival_time FROM sensor_readings"


def redelivered_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that repeat an earlier one (same sensor, time and temperature), with the
    earliest copy's seq and the arrival delay."""
    from thermline.operators import quality

    return quality.redelivered(sensor_readings(spark, tables_dir))


REDELIVERED_READINGS_SQL = """
WITH f AS (
  SELECT seq, sensor_id, ts, temperature, arrival_time,
         min(seq) OVER (PARTITION BY sensor_id, ts, temperature) AS first_seq,
         arg_min(arrival_time, seq) OVER (PARTITION BY sensor_id, ts, temperature) AS first_arrival
  FROM sensor_readings
)
SELECT seq, sensor_id, ts, temperature, arrival_time, first_seq,
       (epoch_us(arrival_time) - epoch_us(first_arrival)) // 1000 AS delay_ms
FROM f WHERE seq <> first_seq
"""


def sensor_hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and event-time hour: reading, valid, fault and missing counts and
    min, max and exact mean of valid temperatures."""
    from thermline.operators import quality

    return quality.hourly_summary(sensor_readings(spark, tables_dir, ["sensor_id", "ts", "temperature"]))


SENSOR_HOURLY_SUMMARY_SQL = """
WITH r AS (
  SELECT sensor_id, (ts // 3600) * 3600 * 1000 AS hour_start_ms, temperature,
         temperature IS NULL OR isnan(temperature) AS missing,
         temperature IN (-127.0, 85.0) AS fault
  FROM sensor_readings
), v AS (
  SELECT *, CASE WHEN NOT missing AND NOT coalesce(fault, false) THEN temperature END AS vt FROM r
)
SELECT sensor_id, hour_start_ms, count(*) AS readings, count(vt) AS valid,
       sum(CASE WHEN coalesce(fault, false) AND NOT missing THEN 1 ELSE 0 END) AS faults,
       sum(CASE WHEN missing THEN 1 ELSE 0 END) AS missing,
       min(vt) AS min_temperature, max(vt) AS max_temperature,
       avg(vt) AS mean_temperature
FROM v GROUP BY sensor_id, hour_start_ms
"""


# The same results, stated for the jobs registered from this module.


def java_double_sql(x: str) -> str:
    """DuckDB expression printing double ``x`` as Java's ``Double.toString``."""
    r = f"CAST(abs({x}) AS VARCHAR)"
    sign = f"CASE WHEN {x} < 0 OR (CAST({x} AS VARCHAR) LIKE '-%') THEN '-' ELSE '' END"
    m = f"split_part({r}, 'e', 1)"
    e_sci = f"CAST(split_part({r}, 'e', 2) AS INTEGER)"
    ip = f"split_part({m}, '.', 1)"
    fp = f"split_part({m}, '.', 2)"
    digits = f"rtrim(ltrim({ip} || {fp}, '0'), '0')"
    e_plain = (
        f"CASE WHEN ltrim({ip}, '0') <> '' THEN length(ltrim({ip}, '0')) - 1 "
        f"ELSE -(length({fp}) - length(ltrim({fp}, '0')) + 1) END"
    )
    e = f"(CASE WHEN contains({r}, 'e') THEN {e_sci} ELSE 0 END + {e_plain})"
    d = f"(CASE WHEN {digits} = '' THEN '0' ELSE {digits} END)"
    sci = f"left({d}, 1) || '.' || CASE WHEN length({d}) > 1 THEN substr({d}, 2) ELSE '0' END || 'E' || CAST({e} AS VARCHAR)"
    plain = f"CASE WHEN contains({m}, '.') THEN {m} ELSE {m} || '.0' END"
    return (
        f"CASE WHEN {x} IS NULL THEN 'null' WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 'Infinity'::DOUBLE THEN 'Infinity' WHEN {x} = '-Infinity'::DOUBLE THEN '-Infinity' "
        f"WHEN {x} = 0 THEN {sign} || '0.0' "
        f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 AND NOT contains({r}, 'e') THEN {sign} || {plain} "
        f"ELSE {sign} || {sci} END"
    )


# A reading's record text, SensorReading{id='…', timestamp=…, temperature=…}, for DuckDB.
RECORD_TEXT_SQL = (
    "'SensorReading{id=''' || sensor_id || ''', timestamp=' || CAST(ts AS VARCHAR) || ', temperature=' || "
    + java_double_sql("temperature")
    + " || '}'"
)

FORMAT_READING_TEXT_SQL = f"SELECT seq, {RECORD_TEXT_SQL} AS value FROM sensor_readings"

LABELLED_TEXT_SINK_SQL = (
    "SELECT seq, 'data> SensorReading{id=''' || sensor_id || ''', timestamp=' || CAST(ts AS VARCHAR) || "
    + "', temperature=' || "
    + java_double_sql("temperature")
    + " || '}' AS line FROM sensor_readings"
)


def sensor_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sensor ids that differ from a canonical ``Sensor_N`` only by case or
    surrounding spaces, with their canonical form and reading counts."""
    from thermline.operators import quality

    return quality.id_variants(sensor_readings(spark, tables_dir, ["sensor_id"]))


SENSOR_ID_VARIANTS_SQL = r"""
WITH c AS (SELECT sensor_id, count(*) AS readings FROM sensor_readings GROUP BY sensor_id),
k AS (
  SELECT sensor_id, readings,
         CASE WHEN regexp_full_match(sensor_id, ' *[sS][eE][nN][sS][oO][rR]_[0-9]+ *')
              THEN 'Sensor_' || regexp_extract(sensor_id, '_([0-9]+)', 1) END AS canonical_id
  FROM c
)
SELECT sensor_id, canonical_id, readings FROM k WHERE canonical_id IS NOT NULL AND canonical_id <> sensor_id
"""


def deduplicated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with redeliveries (same sensor, time and temperature) collapsed to
    their first arrival."""
    from thermline.operators import quality

    return quality.first_arrivals(sensor_readings(spark, tables_dir))


DEDUPLICATED_READINGS_SQL = """
SELECT seq, sensor_id, ts, temperature, arrival_time FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY sensor_id, ts, temperature ORDER BY seq) = 1
"""
