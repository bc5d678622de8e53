"""Physical-plan checks: built-in operators stay on the JVM, filters reach the
scan, and ordered scans never funnel a table or a hot key through one task."""

from __future__ import annotations

import pytest

from thermline.operators import ordering, rolling, watermarks, windows
from thermline.plans import landing, readings, text
from thermline.plans import windows as window_plans
from thermline.sources.tables import sensor_readings

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        readings.temperature_jump_alert,
        readings.rolling_max_by_temperature,
        readings.rolling_min_by_temperature,
        readings.keyed_running_count,
        readings.threshold_split_connect,
        readings.format_reading_text,
        text.tokenize_words,
        landing.parse_sensor_lines,
        window_plans.session_window_mean,
        window_plans.count_window_mean,
        window_plans.event_time_min_by_window,
        window_plans.allowed_lateness_refire,
    ],
)
def test_builtin_jobs_run_without_python(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = plan_of(readings.select_high_readings(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThan(temperature,30.0)" in plan
    plan = plan_of(landing.sensor_substring_filter(spark, f"{data_dir}/sf0.001"))
    assert "StringContains(value,Sensor_1)" in plan
    plan = plan_of(window_plans.processing_window_count(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<sensor_id:string,arrival_time:timestamp>" in plan


def test_many_buckets_shuffle_on_key_and_bucket(spark, data_dir):
    r = sensor_readings(spark, f"{data_dir}/sf0.01", ["seq", "sensor_id", "ts", "temperature"])
    for df in (
        rolling.rolling_max_by(r, rows_per_bucket=3000),
        rolling.temperature_jump_alert(r, rows_per_bucket=3000),
        windows.count_window_mean(r, rows_per_bucket=3000),
    ):
        plan = plan_of(df)
        assert "hashpartitioning(_kv0" in plan and "_bucket" in plan
        assert "SinglePartition" not in plan
    plan = plan_of(watermarks.prior_max(r, "ts", rows_per_bucket=3000))
    assert "hashpartitioning(_bucket" in plan


@pytest.mark.parametrize(
    "scan",
    [
        rolling.rolling_max,
        rolling.rolling_max_by,
        rolling.rolling_min_by,
        rolling.rolling_latest_time_max,
        rolling.temperature_jump_alert,
        windows.session_mean,
        windows.count_window_mean,
        lambda r, rows_per_bucket: watermarks.refiring_window_means(r, rows_per_bucket=rows_per_bucket)[0],
    ],
)
def test_tasks_of_ordered_scans_follow_the_rows(spark, monkeypatch, scan):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 50)
    r = spark.range(1000).selectExpr("id AS seq", "concat('s', id % 7) AS sensor_id", "id AS ts", "double(id % 40) AS temperature")
    plan = plan_of(scan(r, rows_per_bucket=100))
    assert ", 20), REPARTITION_BY_NUM" in plan
    assert "sensor_id" not in "".join(line for line in plan.splitlines() if "BroadcastExchange" in line)


def sorts_whole_input(df) -> bool:
    """True if an aggregate of ``df`` sorts rows as its source cuts them, before any shuffle."""
    lines = plan_of(df).splitlines()
    below = [next(x for x in lines[i:] if "Exchange" in x or "Range" in x) for i, line in enumerate(lines) if "SortAggregate" in line]
    return any("Range" in x for x in below)


@pytest.mark.parametrize("scan", [rolling.rolling_max_by, rolling.rolling_min_by])
def test_best_records_are_sorted_in_bounded_tasks(spark, scan):
    r = spark.range(1000).selectExpr("id AS seq", "concat('s', id % 7) AS sensor_id", "id AS ts", "double(id % 40) AS temperature")
    assert not sorts_whole_input(scan(r, rows_per_bucket=100))


@pytest.mark.parametrize("order", [["seq"], ["ts", "seq"]])
def test_last_values_are_sorted_in_bounded_tasks(spark, order):
    r = spark.range(1000).selectExpr("id AS seq", "id % 7 AS sensor_id", "id DIV 10 AS ts", "double(id) AS temperature")
    last = rolling.last_value(r, ["sensor_id"], order, 1000)
    assert not sorts_whole_input(last)
    assert {r.sensor_id: r._last for r in last.collect()} == {i % 7: float(i) for i in range(993, 1000)}
