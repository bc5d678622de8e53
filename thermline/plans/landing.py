"""Jobs over landed gateway lines: parsing, filtering and layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermline.operators import parsing, partitioning, routing
from thermline.sources.tables import landing_lines

NEEDLE = "Sensor_1"
REBALANCE_PARTITIONS = 4

# Java's Double.valueOf / Long.valueOf rules and split(",") for DuckDB.
PARSE_SQL_CTE = r"""
f AS (
  SELECT path, line_no, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS parts
  FROM landing_lines WHERE value IS NOT NULL AND value <> ''
), g AS (
  SELECT path, line_no, value, len(parts) AS n, parts[1] AS f0, parts[2] AS f1, parts[3] AS f2,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t2
  FROM f
), p AS (
  SELECT path, line_no, value, n, f0, f2,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS ts,
         CASE WHEN regexp_full_match(t2, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
              THEN CAST(regexp_replace(regexp_replace(t2, '[fFdD]$', ''), '^\+', '') AS DOUBLE) END AS temp
  FROM g
)
"""


def parse_sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-empty landed line, parsed or flagged bad."""
    return parsing.parse_sensor_lines(landing_lines(spark, tables_dir), mode="keep")


PARSE_SENSOR_LINES_SQL = (
    "WITH "
    + PARSE_SQL_CTE
    + """SELECT path, line_no, (n >= 3 AND ts IS NOT NULL AND temp IS NOT NULL) AS ok,
       CASE WHEN n >= 3 AND ts IS NOT NULL AND temp IS NOT NULL THEN f0 END AS sensor_id,
       CASE WHEN n >= 3 AND ts IS NOT NULL AND temp IS NOT NULL THEN ts END AS ts,
       CASE WHEN n >= 3 AND ts IS NOT NULL AND temp IS NOT NULL THEN temp END AS temperature
FROM p"""
)


def parse_lines_default_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good landed lines, a missing or empty temperature read as 0.0."""
    return parsing.parse_sensor_lines(landing_lines(spark, tables_dir), mode="drop", default_zero=True)


PARSE_LINES_DEFAULT_ZERO_SQL = (
    "WITH "
    + PARSE_SQL_CTE
    + """SELECT path, line_no, f0 AS sensor_id, ts,
       CASE WHEN n = 2 OR f2 = '' THEN 0.0 ELSE temp END AS temperature
FROM p WHERE n >= 2 AND ts IS NOT NULL AND (n = 2 OR f2 = '' OR temp IS NOT NULL)"""
)


def landing_readings_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed landed readings (good lines only)."""
    return parsing.parse_sensor_lines(landing_lines(spark, tables_dir), mode="drop")


LANDING_READINGS_SQL = (
    "WITH "
    + PARSE_SQL_CTE
    + """SELECT path, line_no, f0 AS sensor_id, ts, temp AS temperature
FROM p WHERE n >= 3 AND ts IS NOT NULL AND temp IS NOT NULL"""
)


def sensor_substring_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines whose raw text contains ``Sensor_1``."""
    return routing.filter_contains(landing_lines(spark, tables_dir), NEEDLE)


SENSOR_SUBSTRING_FILTER_SQL = "SELECT path, line_no, value FROM landing_lines WHERE contains(value, 'Sensor_1')"


def random_rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines spread evenly over four partitions, content unchanged."""
    return partitioning.shuffle_random(landing_lines(spark, tables_dir), REBALANCE_PARTITIONS)


LANDING_LINES_SQL = "SELECT path, line_no, value FROM landing_lines"


USER_MAP_PARSE_SQL = r"""
WITH f AS (
  SELECT path, line_no, value, string_split(regexp_replace(value, ',+$', ''), ',') AS parts FROM landing_lines
), g AS (
  SELECT path, line_no, value, len(parts) AS n, parts[1] AS f0, parts[2] AS f1, parts[3] AS f2,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t2
  FROM f
), p AS (
  SELECT *,
         CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS ts0,
         CASE WHEN n = 2 OR f2 = '' THEN 0.0
              WHEN regexp_full_match(t2, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)')
              THEN CAST(regexp_replace(regexp_replace(t2, '[fFdD]$', ''), '^\+', '') AS DOUBLE) END AS temp0
  FROM g
), e AS (
  SELECT *, CASE WHEN value = '' THEN 'empty line' WHEN n < 2 THEN 'missing fields'
                 WHEN ts0 IS NULL THEN 'bad timestamp' WHEN temp0 IS NULL THEN 'bad temperature' END AS error
  FROM p
)
SELECT path, line_no, CASE WHEN error IS NULL THEN f0 END AS sensor_id, CASE WHEN error IS NULL THEN ts0 END AS ts,
       CASE WHEN error IS NULL THEN temp0 END AS temperature, error
FROM e
"""


# The same results, stated for the jobs registered from this module.
RANDOM_REBALANCE_SQL = LANDING_LINES_SQL


def landing_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, empty lines, parsed and quarantined lines, and whether
    the file came in again under the re-send folder."""
    from pyspark.sql import functions as F

    from thermline.operators import quality

    lines = landing_lines(spark, tables_dir)
    # Empty lines are not parsed: they count as lines and as empty, neither parsed nor quarantined.
    ok = F.when(F.col("value") != F.lit(""), parsing.parse_columns(F.col("value"))["ok"])
    return quality.file_summary(lines.select("path", "value", ok.alias("ok")))


LANDING_FILE_SUMMARY_SQL = (
    "WITH "
    + PARSE_SQL_CTE
    + """, flags AS (
  SELECT l.path, l.value, CASE WHEN l.value = '' THEN NULL
                              ELSE (p.n >= 3 AND p.ts IS NOT NULL AND p.temp IS NOT NULL) END AS ok
  FROM landing_lines l LEFT JOIN p ON l.path = p.path AND l.line_no = p.line_no
)
SELECT path, count(*) AS lines, sum(CASE WHEN value = '' THEN 1 ELSE 0 END) AS empty,
       sum(CASE WHEN ok THEN 1 ELSE 0 END) AS parsed, sum(CASE WHEN ok = false THEN 1 ELSE 0 END) AS quarantined,
       starts_with(path, 'landing/resend/') AS resent
FROM flags GROUP BY path"""
)
