"""Every job with a SQL statement of its result matches DuckDB on the stored tables."""

import pytest

from tidemark.plans import calls, feeds, ingest, logins, sensors, words

from .duck import assert_same_rows

CASES = [
    (calls.project_columns, calls.PROJECT_COLUMNS_SQL),
    (calls.filter_call_type, calls.FILTER_CALL_TYPE_SQL),
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.filter_empty_tokens, words.FILTER_EMPTY_TOKENS_SQL),
    (calls.station_daily_summary, calls.STATION_DAILY_SUMMARY_SQL),
    (calls.top_stations_by_talk_time, calls.TOP_STATIONS_BY_TALK_TIME_SQL),
    (calls.station_hourly_talk_time, calls.STATION_HOURLY_TALK_TIME_SQL),
    (calls.phone_book_resolve, calls.PHONE_BOOK_RESOLVE_SQL),
    (calls.call_name_enrichment, calls.CALL_NAME_ENRICHMENT_SQL),
    (calls.directory_miss_report, calls.DIRECTORY_MISS_REPORT_SQL),
    (calls.call_summary_lines, calls.CALL_SUMMARY_LINES_SQL),
    (calls.record_export_lines, calls.RECORD_EXPORT_LINES_SQL),
    (calls.fail_call_side_output, calls.FAIL_CALL_SIDE_OUTPUT_SQL),
    (calls.duration_split_select, calls.DURATION_SPLIT_SELECT_SQL),
    (calls.table_filter_append, calls.TABLE_FILTER_APPEND_SQL),
    (calls.sql_select_all, calls.SQL_SELECT_ALL_SQL),
    (calls.station_talk_time_running, calls.STATION_TALK_TIME_RUNNING_SQL),
    (calls.station_count_final, calls.STATION_COUNT_UPSERT_SQL),
    (calls.tumbling_count, calls.TUMBLING_COUNT_SQL),
    (calls.tumbling_process_window, calls.TUMBLING_PROCESS_WINDOW_SQL),
    (calls.sliding_count, calls.SLIDING_COUNT_SQL),
    (calls.longest_call_sliding_window, calls.LONGEST_CALL_SLIDING_WINDOW_SQL),
    (calls.longest_call_sliding_window_delayed, calls.LONGEST_CALL_SLIDING_WINDOW_DELAYED_SQL),
    (calls.window_allowed_lateness, calls.WINDOW_ALLOWED_LATENESS_SQL),
    (calls.late_data_side_output, calls.LATE_DATA_SIDE_OUTPUT_SQL),
    (calls.window_lateness_pairs, calls.WINDOW_LATENESS_PAIRS_SQL),
    (calls.table_tumble_groups, calls.TABLE_TUMBLE_GROUPS_SQL),
    (calls.table_slide_groups, calls.TABLE_SLIDE_GROUPS_SQL),
    (calls.watermark_ascending_audit, calls.WATERMARK_ASCENDING_AUDIT_SQL),
    (calls.watermark_bounded_delay_audit, calls.WATERMARK_BOUNDED_DELAY_AUDIT_SQL),
    (calls.caller_call_interval, calls.CALLER_CALL_INTERVAL_SQL),
    (calls.caller_call_interval_nonzero, calls.CALLER_CALL_INTERVAL_NONZERO_SQL),
    (calls.caller_gap_stats, calls.CALLER_GAP_STATS_SQL),
    (calls.station_log_dedup_merge, calls.STATION_LOG_DEDUP_MERGE_SQL),
    (logins.login_triple_failure, logins.LOGIN_TRIPLE_FAILURE_SQL),
    (logins.login_failure_rate, logins.LOGIN_FAILURE_RATE_SQL),
    (logins.login_failure_bursts, logins.LOGIN_FAILURE_BURSTS_SQL),
    (ingest.call_log_ingest, ingest.CALL_LOG_INGEST_SQL),
    (ingest.call_csv_table_scan, ingest.CALL_CSV_TABLE_SCAN_SQL),
    (ingest.kafka_redelivery_dedup, ingest.KAFKA_REDELIVERY_DEDUP_SQL),
    (feeds.pair_feed_union, feeds.PAIR_FEED_UNION_SQL),
    (sensors.sensor_window_aggregate, sensors.SENSOR_WINDOW_AGGREGATE_SQL),
    (words.batch_word_count, words.BATCH_WORD_COUNT_SQL),
    (words.streaming_word_count_final, words.STREAMING_WORD_COUNT_SQL),
    (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    (words.udtf_word_count, words.UDTF_WORD_COUNT_SQL),
    (words.retract_changelog, words.RETRACT_CHANGELOG_SQL),
    (words.windowed_word_count, words.WINDOWED_WORD_COUNT_SQL),
    (words.kafka_count_messages_final, words.KAFKA_COUNT_PUBLISH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_dir, job, sql):
    assert_same_rows(job(spark, sf_dir), sql, sf_dir)


ODD = ["station_daily_summary", "caller_call_interval", "window_allowed_lateness", "call_name_enrichment",
       "login_triple_failure", "call_log_ingest", "running_word_count", "watermark_bounded_delay_audit"]


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0].__name__ in ODD],
                         ids=[c[0].__name__ for c in CASES if c[0].__name__ in ODD])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_blockwise_order_matches_sql_with_small_blocks(spark, sf_dir):
    # Blocks of 64 offsets force many blocks, so the cross-block paths are exercised.
    assert_same_rows(calls.station_talk_time_running(spark, sf_dir, block_rows=64),
                     calls.STATION_TALK_TIME_RUNNING_SQL, sf_dir)
    assert_same_rows(calls.caller_call_interval(spark, sf_dir, block_rows=64), calls.CALLER_CALL_INTERVAL_SQL, sf_dir)
    assert_same_rows(calls.window_allowed_lateness(spark, sf_dir, block_rows=64),
                     calls.WINDOW_ALLOWED_LATENESS_SQL, sf_dir)
    assert_same_rows(words.running_word_count(spark, sf_dir, block_rows=16), words.RUNNING_WORD_COUNT_SQL, sf_dir)
    # Few buckets: many stations compete inside each bucket before the daily ranking.
    assert_same_rows(calls.top_stations_by_talk_time(spark, sf_dir, buckets=3),
                     calls.TOP_STATIONS_BY_TALK_TIME_SQL, sf_dir)
