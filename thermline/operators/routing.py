"""Stateless projections, filters, labels and record text.

All of these are single projections or filters over built-in expressions, so
they work unchanged on streaming frames and fuse into one code-generated stage
with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermline.functions import java_double_string, utf16_length

HIGH = "High"
LOW = "Low"
WARNING_STATUS = "Warning: High Temperature"
NORMAL_STATUS = "Normal"


def project_id_temperature(readings: DataFrame) -> DataFrame:
    """Keep only ``seq``, ``sensor_id`` and ``temperature``."""
    return readings.select("seq", "sensor_id", "temperature")


def filter_contains(lines: DataFrame, needle: str = "Sensor_1", value_col: str = "value") -> DataFrame:
    """Rows whose raw text contains ``needle`` (case-sensitive, literal).

    ``contains`` is pushed into the Parquet scan as a string-contains filter.
    """
    return lines.where(F.col(value_col).contains(F.lit(needle)))


def is_high(temperature: Column, threshold: float = 30.0) -> Column:
    """``temperature > threshold`` with Java's comparison rules: NaN and null are not high."""
    return F.coalesce((temperature > F.lit(threshold)) & ~F.isnan(temperature), F.lit(False))


def threshold_labels(readings: DataFrame, threshold: float = 30.0, label_col: str = "labels") -> DataFrame:
    """Add a one-element label list: ``High`` above ``threshold``, ``Low`` otherwise."""
    label = F.when(is_high(F.col("temperature"), threshold), F.lit(HIGH)).otherwise(F.lit(LOW))
    return readings.withColumn(label_col, F.array(label))


def select_by_labels(
    labelled: DataFrame, wanted: list[str] | tuple[str, ...] = (HIGH,), label_col: str = "labels"
) -> DataFrame:
    """Rows whose label list shares at least one label with ``wanted``."""
    wanted_col = F.array(*[F.lit(w) for w in wanted]) if wanted else F.array().cast("array<string>")
    return labelled.where(F.coalesce(F.arrays_overlap(F.col(label_col), wanted_col), F.lit(False)))


def label_predicate(wanted, threshold: float = 30.0, col: str = "temperature") -> Column:
    """The threshold rule's labels as a predicate on the temperature itself.

    Equivalent to labelling and selecting, but a plain comparison that the
    Parquet reader can use to skip data (``temperature > threshold``).
    """
    t = F.col(col)
    high = (t > F.lit(threshold)) & ~F.isnan(t)
    low = t.isNull() | ~(t > F.lit(threshold)) | F.isnan(t)
    wanted = set(wanted)
    if wanted >= {HIGH, LOW}:
        return F.lit(True)
    if HIGH in wanted:
        return high
    if LOW in wanted:
        return low
    return F.lit(False)


def select_high_readings(readings: DataFrame, wanted=(HIGH,), threshold: float = 30.0) -> DataFrame:
    """Readings whose threshold label is any of ``wanted``; the input columns unchanged."""
    return readings.where(label_predicate(wanted, threshold))


def split_connect(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Route readings into a high and a low stream, shape each, and merge them.

    High rows keep their temperature with a warning status; low rows carry a
    null temperature and a normal status. Each input row appears once.
    """
    high = readings.where(label_predicate([HIGH], threshold)).select(
        "seq", "sensor_id", "temperature", F.lit(WARNING_STATUS).alias("status")
    )
    low = readings.where(label_predicate([LOW], threshold)).select(
        "seq", "sensor_id", F.lit(NORMAL_STATUS).alias("status")
    )
    return high.unionByName(low, allowMissingColumns=True).select(
        "seq", "sensor_id", F.col("temperature").cast("double"), "status"
    )


def sensor_id_length(readings: DataFrame) -> DataFrame:
    """``seq``, ``sensor_id`` and its length in UTF-16 code units."""
    return readings.select("seq", "sensor_id", utf16_length("sensor_id").alias("id_length"))


def reading_text(sensor_id: Column, ts: Column, temperature: Column) -> Column:
    """``SensorReading{id='…', timestamp=…, temperature=…}``, the record's text form."""
    return F.concat(
        F.lit("SensorReading{id='"),
        F.coalesce(sensor_id, F.lit("null")),
        F.lit("', timestamp="),
        F.coalesce(ts.cast("string"), F.lit("null")),
        F.lit(", temperature="),
        java_double_string(temperature),
        F.lit("}"),
    )


def format_reading_text(readings: DataFrame, out_col: str = "value", keep=("seq",)) -> DataFrame:
    """Each reading as its record text (the broker payload form)."""
    return readings.select(
        *keep, reading_text(F.col("sensor_id"), F.col("ts"), F.col("temperature")).alias(out_col)
    )


def labelled_lines(readings: DataFrame, label: str = "data", keep=("seq",)) -> DataFrame:
    """``label> record text`` for every reading, the form of a labelled print sink."""
    text = reading_text(F.col("sensor_id"), F.col("ts"), F.col("temperature"))
    return readings.select(*keep, F.concat(F.lit(label), F.lit("> "), text).alias("line"))


def assign_event_time(readings: DataFrame, unit: str = "seconds", ts_col: str = "ts") -> DataFrame:
    """Add ``event_time``: the instant ``ts`` units after the epoch (UTC)."""
    if unit in ("s", "seconds"):
        et = F.timestamp_seconds(F.col(ts_col))
    elif unit in ("ms", "milliseconds"):
        et = F.timestamp_millis(F.col(ts_col))
    else:
        raise ValueError("unit must be 'seconds' or 'milliseconds'")
    return readings.withColumn("event_time", et)


def route_and_merge(rows: DataFrame, labels: Column, routes: list[tuple[list[str], Column]]) -> DataFrame:
    """Send rows to streams by the caller's labels, shape each stream and merge the results.

    ``labels`` gives a row any number of labels. Each route takes, once each, the rows
    with any of its labels and turns them into its struct; all structs have the same
    fields. A row that several routes take comes out once for each. One scan serves all.
    """
    carries = lambda wanted: F.coalesce(F.arrays_overlap("_labels", F.array(*[F.lit(w) for w in wanted])), F.lit(False))
    shaped = F.array(*[F.when(carries(wanted), shape) for wanted, shape in routes])
    return rows.withColumn("_labels", labels).select(F.inline(F.filter(shaped, lambda s: s.isNotNull())))
