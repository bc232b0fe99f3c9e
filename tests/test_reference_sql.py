"""Every job with reference SQL returns exactly the SQL's rows, as a bag,
on the small tables and on the odd copy (nulls, repeated rows and keys)."""

import os

import pytest

from tarmac.plans import connections, current_flights, custom, file_copies, flights, messages, reports, text
from tarmac.streaming import alerts, corrections
from tarmac.streaming import jobs as streams
from tests.compare import assert_same_bag, duckdb_rows, spark_rows

CASES = {
    "merge_flight_records": (current_flights.merge_flight_records, current_flights.CURRENT_FLIGHTS_SQL),
    "missed_connections": (connections.missed_connections, connections.MISSED_CONNECTIONS_SQL),
    "feed_duplicate_files": (file_copies.feed_duplicate_files, file_copies.COPIED_FILES_SQL),
    "stream_delay_alerts": (alerts.stream_delay_alerts, alerts.DELAY_ALERTS_SQL),
    "stream_report_corrections": (corrections.stream_report_corrections, corrections.CORRECTED_WINDOWS_SQL),
    "report_delay": (reports.report_delay, reports.LATE_ARRIVALS_SKIP_FIRST_LINE_SQL),
    "report_air_time": (reports.report_air_time, reports.LATE_AIR_TIME_SKIP_FIRST_LINE_SQL),
    "report_delay_table": (reports.report_delay_table, reports.DELAY_TABLE_ROWS_SQL),
    "report_delay_keep_first_line": (reports.report_delay_keep_first_line, reports.LATE_ARRIVALS_ALL_LINES_SQL),
    "report_delay_from_origin": (reports.report_delay_from_origin, reports.LATE_ARRIVALS_FROM_LAX_SQL),
    "report_delay_messages": (reports.report_delay_messages, reports.LATE_ARRIVALS_FROM_MESSAGES_SQL),
    "report_delay_backfill_union": (reports.report_delay_backfill_union, reports.LATE_ARRIVALS_FROM_FILES_AND_MESSAGES_SQL),
    "sink_table_append": (reports.sink_table_append, reports.DELAY_TABLE_APPENDED_TWICE_SQL),
    "map_project": (flights.map_project, flights.ORIGIN_AND_DEST_PER_LINE_SQL),
    "project_key_value": (flights.project_key_value, flights.DEST_DELAY_PAIRS_SQL),
    "filter_equals": (flights.filter_equals, flights.LINES_FROM_LAX_SQL),
    "filter_greater_than": (flights.filter_greater_than, flights.LATE_LINES_SQL),
    "split_delimited": (flights.split_delimited, flights.FIELDS_PER_LINE_SQL),
    "typed_fields": (flights.typed_fields, flights.TYPED_FIELDS_PER_LINE_SQL),
    "sum_per_key": (flights.sum_per_key, flights.LATE_AIR_TIME_PER_DEST_SQL),
    "count_per_key": (flights.count_per_key, flights.LATE_COUNT_PER_DEST_SQL),
    "union_all": (flights.union_all, flights.FEED_LINES_SQL),
    "cogroup_by_key": (flights.cogroup_by_key, flights.ARRIVALS_DEPARTURES_LISTS_SQL),
    "unwrap_first": (flights.unwrap_first, flights.ARRIVALS_DEPARTURES_FIRST_SQL),
    "nest_record": (flights.nest_record, flights.NESTED_REPORT_SQL),
    "flatten_nested": (flights.flatten_nested, flights.FLATTENED_REPORT_SQL),
    "render_records": (flights.render_records, flights.RENDERED_REPORT_SQL),
    "load_flight_records": (flights.load_flight_records, flights.TYPED_FLIGHT_RECORDS_SQL),
    "quarantine_flight_lines": (flights.quarantine_flight_lines, flights.REJECTED_FLIGHT_LINES_SQL),
    "audit_flight_files": (flights.audit_flight_files, flights.FILE_AUDIT_SQL),
    "sink_text_sharded": (flights.sink_text_sharded, flights.FLIGHT_LINES_AS_TEXT_SQL),
    "quarantine_flight_messages": (messages.run_quarantine_flight_messages, messages.UNUSABLE_MESSAGES_SQL),
    "distinct_messages": (messages.run_distinct_messages, messages.MESSAGES_WITH_DELIVERIES_SQL),
    "decode_messages": (messages.run_decode_messages, messages.DECODED_FIELDS_SQL),
    "flat_map_tokens": (text.flat_map_tokens, text.TOKENS_SQL),
    "filter_in_list": (text.filter_in_list, text.NUMBER_WORD_TOKENS_SQL),
    "token_count": (text.token_count, text.TOKEN_COUNTS_SQL),
    "keyword_count": (text.keyword_count, text.NUMBER_WORD_COUNTS_SQL),
    "keyword_extract": (text.keyword_extract, text.DEFAULT_WORD_TOKENS_SQL),
    "udf_filter": (custom.udf_filter, text.DEFAULT_WORD_TOKENS_SQL),
    "udtf_process": (custom.udtf_process, custom.LATE_FLIGHT_AIRPORT_ROWS_SQL),
    "stream_source_topic": (streams.stream_source_topic, streams.DELIVERED_PAYLOADS_SQL),
    "stream_sink_topic": (streams.stream_sink_topic, streams.NON_NULL_PAYLOADS_SQL),
    "stream_drain_topic": (streams.stream_drain_topic, streams.DELIVERIES_SQL),
    "stream_late_flight_relay": (streams.stream_late_flight_relay, streams.LATE_MESSAGES_SQL),
    "stream_tumbling_agg": (streams.stream_tumbling_agg, streams.LATE_MINUTES_PER_5S_WINDOW_SQL),
    "stream_sliding_agg": (streams.stream_sliding_agg, streams.LATE_COUNT_PER_10S_WINDOW_EVERY_5S_SQL),
    "stream_windowed_cogroup": (streams.stream_windowed_cogroup, streams.LATE_LISTS_PER_5S_WINDOW_SQL),
    "stream_watermark_late_data": (streams.stream_watermark_late_data, streams.KEPT_LATE_PER_5S_WINDOW_SQL),
    "stream_report_tumbling_table": (streams.stream_report_tumbling_table, streams.KEPT_LATE_PER_5S_WINDOW_SQL),
    "stream_report_tumbling": (streams.stream_report_tumbling, streams.PUBLISHED_KEPT_PER_5S_WINDOW_SQL),
    "stream_report_sliding": (streams.stream_report_sliding, streams.PUBLISHED_KEPT_PER_10S_WINDOW_EVERY_5S_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, scale):
    job, sql = CASES[name]
    tables_dir = os.path.join(data_root, scale)
    assert_same_bag(spark_rows(job(spark, tables_dir)), duckdb_rows(tables_dir, sql))
