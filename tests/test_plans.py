"""Every named job against the DuckDB SQL stating its result, over the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from thermline.plans import landing, messages, orders, readings, reconciliation, streams, text, topics, user, windows

TABLES = ["sensor_readings", "sensor_messages", "landing_lines", "text_lines", "sensor_temp", "events", "documents"]
TABLES += ["orders", "gateway_lines", "gateway_deliveries"]

PAIRS = {
    "temperature_jump_alert": (readings.temperature_jump_alert, readings.TEMPERATURE_JUMP_ALERT_SQL),
    "events_temperature_jump_alert": (readings.events_temperature_jump_alert, readings.EVENTS_TEMPERATURE_JUMP_ALERT_SQL),
    "project_id_temperature": (readings.project_id_temperature, readings.PROJECT_ID_TEMPERATURE_SQL),
    "sensor_id_length": (readings.sensor_id_length, readings.SENSOR_ID_LENGTH_SQL),
    "threshold_labels": (readings.threshold_labels, readings.THRESHOLD_LABELS_SQL),
    "select_high_readings": (readings.select_high_readings, readings.SELECT_HIGH_READINGS_SQL),
    "threshold_split_connect": (readings.threshold_split_connect, readings.THRESHOLD_SPLIT_CONNECT_SQL),
    "format_reading_text": (readings.format_reading_text, readings.FORMAT_READING_TEXT_SQL),
    "assign_event_time": (readings.assign_event_time, readings.ASSIGN_EVENT_TIME_SQL),
    "keyed_running_count": (readings.keyed_running_count, readings.KEYED_RUNNING_COUNT_SQL),
    "global_running_count": (readings.global_running_count, readings.GLOBAL_RUNNING_COUNT_SQL),
    "global_running_count_stream": (streams.global_running_count_stream, readings.GLOBAL_RUNNING_COUNT_SQL),
    "keyed_running_count_stream": (streams.keyed_running_count_stream, readings.KEYED_RUNNING_COUNT_SQL),
    "temperature_jump_alert_stream": (streams.temperature_jump_alert_stream, readings.TEMPERATURE_JUMP_ALERT_SQL),
    "rolling_max_temperature": (readings.rolling_max_temperature, readings.ROLLING_MAX_TEMPERATURE_SQL),
    "rolling_max_by_temperature": (readings.rolling_max_by_temperature, readings.ROLLING_MAX_BY_TEMPERATURE_SQL),
    "rolling_min_by_temperature": (readings.rolling_min_by_temperature, readings.ROLLING_MIN_BY_TEMPERATURE_SQL),
    "rolling_latest_time_max": (readings.rolling_latest_time_max, readings.ROLLING_LATEST_TIME_MAX_SQL),
    "tokenize_words": (text.tokenize_words, text.TOKENIZE_WORDS_SQL),
    "batch_word_count": (text.batch_word_count, text.WORD_COUNT_SQL),
    "documents_word_count": (text.documents_word_count, text.DOCUMENTS_WORD_COUNT_SQL),
    "line_nonspace_length": (text.line_nonspace_length, text.LINE_NONSPACE_LENGTH_SQL),
    "parse_sensor_lines": (landing.parse_sensor_lines, landing.PARSE_SENSOR_LINES_SQL),
    "parse_lines_default_zero": (landing.parse_lines_default_zero, landing.PARSE_LINES_DEFAULT_ZERO_SQL),
    "sensor_substring_filter": (landing.sensor_substring_filter, landing.SENSOR_SUBSTRING_FILTER_SQL),
    "random_rebalance": (landing.random_rebalance, landing.LANDING_LINES_SQL),
    "processing_tumbling_mean_stream": (streams.processing_tumbling_mean_stream, streams.PROCESSING_TUMBLING_MEAN_SQL),
    "processing_window_count_stream": (streams.processing_window_count_stream, streams.PROCESSING_WINDOW_COUNT_SQL),
    "processing_tumbling_mean": (windows.processing_tumbling_mean, windows.PROCESSING_TUMBLING_MEAN_SQL),
    "processing_window_count": (windows.processing_window_count, windows.PROCESSING_WINDOW_COUNT_SQL),
    "sliding_window_mean": (windows.sliding_window_mean, windows.SLIDING_WINDOW_MEAN_SQL),
    "session_window_mean": (windows.session_window_mean, windows.SESSION_WINDOW_MEAN_SQL),
    "count_window_mean": (windows.count_window_mean, windows.COUNT_WINDOW_MEAN_SQL),
    "count_window_tumbling_mean": (windows.count_window_tumbling_mean, windows.COUNT_WINDOW_TUMBLING_MEAN_SQL),
    "bounded_watermark": (windows.bounded_watermark, windows.BOUNDED_WATERMARK_SQL),
    "out_of_order_readings": (windows.out_of_order_readings, windows.OUT_OF_ORDER_READINGS_SQL),
    "late_reading_status": (windows.late_reading_status, windows.LATE_READING_STATUS_SQL),
    "event_time_min_by_window": (windows.event_time_min_by_window, windows.EVENT_TIME_MIN_BY_WINDOW_SQL),
    "allowed_lateness_refire": (windows.allowed_lateness_refire, windows.ALLOWED_LATENESS_REFIRE_SQL),
    "late_window_mean_side_output": (windows.late_window_mean_side_output, windows.LATE_WINDOW_MEAN_SIDE_OUTPUT_SQL),
    "late_window_mean_side_output_stream": (streams.late_window_mean_side_output, windows.LATE_WINDOW_MEAN_SIDE_OUTPUT_SQL),
    "stream_session_mean_watermark": (streams.stream_session_mean_watermark, windows.STREAM_SESSION_MEAN_WATERMARK_SQL),
    "stream_session_mean_watermark_batch": (windows.stream_session_mean_watermark_batch, windows.STREAM_SESSION_MEAN_WATERMARK_SQL),
    "landing_readings_ingest": (streams.landing_readings_ingest, landing.LANDING_READINGS_SQL),
    "kafka_readings_ingest": (streams.kafka_readings_ingest, streams.KAFKA_READINGS_INGEST_SQL),
    "kafka_stream_jump_alerts": (streams.kafka_stream_jump_alerts, streams.KAFKA_STREAM_JUMP_ALERTS_SQL),
    "kafka_latest_temperature_upsert": (streams.kafka_latest_temperature_upsert, streams.KAFKA_LATEST_TEMPERATURE_UPSERT_SQL),
    "jdbc_latest_temperature_upsert": (streams.jdbc_latest_temperature_upsert, streams.JDBC_LATEST_TEMPERATURE_UPSERT_SQL),
    "kafka_format_relay": (streams.kafka_format_relay, streams.KAFKA_FORMAT_RELAY_SQL),
    "high_temperature_warning_relay": (streams.high_temperature_warning_relay, streams.HIGH_TEMPERATURE_WARNING_RELAY_SQL),
    "file_running_word_count": (streams.file_running_word_count, text.RUNNING_WORD_COUNT_SQL),
    "line_feed_running_word_count": (streams.line_feed_running_word_count, text.RUNNING_WORD_COUNT_SQL),
    "landing_file_echo": (streams.landing_file_echo, streams.LANDING_FILE_ECHO_SQL),
    "user_keyed_state_jump": (streams.user_keyed_state_jump, readings.TEMPERATURE_JUMP_ALERT_SQL),
    "message_time_watermark": (messages.message_time_watermark, messages.MESSAGE_TIME_WATERMARK_SQL),
    "kafka_event_window_min_by": (streams.kafka_event_window_min_by, streams.KAFKA_EVENT_WINDOW_MIN_BY_SQL),
    "kafka_event_window_min_by_replay": (messages.kafka_event_window_min_by_replay, streams.KAFKA_EVENT_WINDOW_MIN_BY_SQL),
    "user_map_parse": (user.user_map_parse, landing.USER_MAP_PARSE_SQL),
    "user_filter_contains": (user.user_filter_contains, landing.SENSOR_SUBSTRING_FILTER_SQL),
    "user_flat_map_tokens": (user.user_flat_map_tokens, text.USER_FLAT_MAP_TOKENS_SQL),
    "user_reduce_latest_max": (user.user_reduce_latest_max, readings.ROLLING_LATEST_TIME_MAX_SQL),
    "user_window_aggregate_mean": (user.user_window_aggregate_mean, windows.PROCESSING_TUMBLING_MEAN_SQL),
    "user_window_apply_count": (user.user_window_apply_count, windows.PROCESSING_WINDOW_COUNT_SQL),
    "user_sink_upsert": (user.user_sink_upsert, streams.JDBC_LATEST_TEMPERATURE_UPSERT_SQL),
    "labelled_text_sink": (user.labelled_text_sink, readings.LABELLED_TEXT_SINK_SQL),
    "repartition_by_sensor": (user.repartition_by_sensor, readings.READINGS_SQL),
    "repartition_to_n_files": (user.repartition_to_n_files, readings.READINGS_SQL),
    "redelivered_readings": (readings.redelivered_readings, readings.REDELIVERED_READINGS_SQL),
    "sensor_hourly_summary": (readings.sensor_hourly_summary, readings.SENSOR_HOURLY_SUMMARY_SQL),
    "sensor_id_variants": (readings.sensor_id_variants, readings.SENSOR_ID_VARIANTS_SQL),
    "landing_file_summary": (landing.landing_file_summary, landing.LANDING_FILE_SUMMARY_SQL),
    "deduplicated_readings": (readings.deduplicated_readings, readings.DEDUPLICATED_READINGS_SQL),
    "customer_record_orders": (orders.customer_record_orders, orders.CUSTOMER_RECORD_ORDERS_SQL),
    "ingest_reconciliation": (reconciliation.ingest_reconciliation, reconciliation.INGEST_RECONCILIATION_SQL),
    "sensor_history_merge": (reconciliation.sensor_history_merge, reconciliation.SENSOR_HISTORY_MERGE_SQL),
    "late_window_corrections": (windows.late_window_corrections, windows.LATE_WINDOW_CORRECTIONS_SQL),
    "topic_sensor_extremes": (topics.topic_sensor_extremes, topics.TOPIC_SENSOR_EXTREMES_SQL),
    "topic_window_report": (topics.topic_window_report, topics.TOPIC_WINDOW_REPORT_SQL),
    "user_label_split_merge": (user.user_label_split_merge, user.USER_LABEL_SPLIT_MERGE_SQL),
}


def norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/sf0.001/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_plan_matches_its_sql(spark, data_dir, duck, name):
    fn, sql = PAIRS[name]
    got = sorted((tuple(norm(x) for x in r) for r in fn(spark, f"{data_dir}/sf0.001").collect()), key=key)
    exp = sorted((tuple(norm(x) for x in r) for r in duck.execute(sql).fetchall()), key=key)
    assert got == exp
