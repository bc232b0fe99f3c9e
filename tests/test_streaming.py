"""Streaming jobs over small topics made up for the tests: the per-arrival
watermark, restarts between drains, redeliveries and batching invariance."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tarmac.sources import topic
from tarmac.streaming import arrival, jobs

EPOCH = datetime.datetime(2024, 3, 15)


def _delivery(mid, publish_s, received_s, delay, dest="LAX", attempt=1, value=None):
    line = f"2024-03-15,1,{mid},JFK,{dest},1,1,1,{delay},60,100,{mid}\n"
    payload = value if value is not None else line.encode()
    return (
        mid,
        EPOCH + datetime.timedelta(seconds=publish_s),
        EPOCH + datetime.timedelta(seconds=received_s),
        attempt,
        bytearray(payload) if payload != b"<null>" else None,
    )


SCHEMA = pa.schema(
    [
        ("message_id", pa.int64()),
        ("publish_time", pa.timestamp("us", tz="UTC")),
        ("received_time", pa.timestamp("us", tz="UTC")),
        ("delivery_attempt", pa.int32()),
        ("value", pa.binary()),
    ]
)


def _land(spark, folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    utc = datetime.timezone.utc
    columns = list(zip(*rows))
    columns[1] = [t.replace(tzinfo=utc) for t in columns[1]]
    columns[2] = [t.replace(tzinfo=utc) for t in columns[2]]
    columns[4] = [bytes(v) if v is not None else None for v in columns[4]]
    table = pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _windows(df):
    return sorted(
        (int((r.window_start - EPOCH).total_seconds()), r.airport, r.delay_count, r.delay_minutes) for r in df.collect()
    )


# Three drains: event seconds {1, 4, 5, 7}, then {2, 6, 12}, then an on-time message at 100.
DRAINS = [
    [_delivery(1, 1, 1, 10), _delivery(2, 4, 2, 10), _delivery(3, 5, 3, 10), _delivery(4, 7, 4, 10)],
    [_delivery(5, 2, 5, 10), _delivery(6, 6, 6, 10), _delivery(7, 12, 7, 10)],
    [_delivery(8, 100, 8, 0)],
]
EXPECTED = [(0, "LAX", 2, 20), (5, "LAX", 3, 30), (10, "LAX", 1, 10)]


def test_late_rows_dropped_across_restarts(spark, scratch):
    src = os.path.join(scratch, "topic")
    out = os.path.join(scratch, "out")
    for i, rows in enumerate(DRAINS):
        _land(spark, src, f"part{i}", rows)
        stream = topic.read_topic_stream(spark, src, max_files_per_trigger=1)
        result = jobs.watermarked_report(spark, stream, out, arrival.TUMBLING_5S, publish=False, finish=i == len(DRAINS) - 1)
    assert _windows(result) == EXPECTED


def test_one_batch_gives_the_same_windows(spark, scratch):
    src = os.path.join(scratch, "topic")
    _land(spark, src, "all", [r for rows in DRAINS for r in rows])
    stream = topic.read_topic_stream(spark, src)
    result = jobs.watermarked_report(spark, stream, os.path.join(scratch, "out"), arrival.TUMBLING_5S, publish=True)
    assert _windows(result) == EXPECTED
    payloads = {bytes(r.payload) for r in result.collect()}
    assert b"('LAX', {'Qtd_Atrasos': [3], 'Tempo_Atrasos': [30]})" in payloads


def test_late_flight_at_1s_is_emitted_after_on_time_flight_at_100s(spark, scratch):
    src = os.path.join(scratch, "topic")
    _land(spark, src, "a", [_delivery(1, 1, 1, 5), _delivery(2, 100, 2, 0)])
    result = jobs.watermarked_report(spark, topic.read_topic_stream(spark, src), os.path.join(scratch, "out"), arrival.TUMBLING_5S, False)
    assert _windows(result) == [(0, "LAX", 1, 5)]


def test_messages_of_one_instant_do_not_affect_each_other_across_batches(spark, scratch):
    rows = [_delivery(1, 100, 7, 5), _delivery(2, 1, 7, 9), _delivery(3, 2, 8, 9)]
    results = []
    for name, batches in (("one", [rows]), ("two", [rows[:1], rows[1:]]), ("three", [[r] for r in rows])):
        src, out = os.path.join(scratch, name), os.path.join(scratch, f"{name}-out")
        for i, batch in enumerate(batches):
            _land(spark, src, f"part{i}", batch)
            stream = topic.read_topic_stream(spark, src, max_files_per_trigger=1)
            result = jobs.watermarked_report(spark, stream, out, arrival.TUMBLING_5S, publish=False, finish=i == len(batches) - 1)
        results.append(_windows(result))
    assert results == [[(0, "LAX", 1, 9), (100, "LAX", 1, 5)]] * 3


def test_input_after_the_end_is_an_error(spark, scratch):
    src, out = os.path.join(scratch, "topic"), os.path.join(scratch, "out")
    _land(spark, src, "a", [_delivery(1, 1, 1, 5)])
    for _ in range(2):  # ending twice changes nothing
        result = jobs.watermarked_report(spark, topic.read_topic_stream(spark, src), out, arrival.TUMBLING_5S, publish=False)
        assert _windows(result) == [(0, "LAX", 1, 5)]
    _land(spark, src, "b", [_delivery(2, 2, 2, 5)])
    with pytest.raises(StreamingQueryException, match="has ended"):
        jobs.watermarked_report(spark, topic.read_topic_stream(spark, src), out, arrival.TUMBLING_5S, publish=False)


def test_redelivery_in_a_later_batch_counts_once(spark, scratch):
    src = os.path.join(scratch, "topic")
    out = os.path.join(scratch, "out")
    first = [_delivery(1, 1, 1, 5), _delivery(2, 2, 2, 7, value=b"<null>")]
    again = [_delivery(1, 1, 3, 5, attempt=2), _delivery(2, 2, 4, 7, attempt=2), _delivery(2, 2, 4, 7, attempt=2)]
    _land(spark, src, "a", first)
    running = jobs.tumbling_totals(spark, topic.read_topic_stream(spark, src, max_files_per_trigger=1), out)
    assert _windows(running) == [(0, "LAX", 1, 5)]
    _land(spark, src, "b", again)
    result = jobs.tumbling_totals(spark, topic.read_topic_stream(spark, src, max_files_per_trigger=1), out)
    assert _windows(result) == [(0, "LAX", 1, 5)]


def test_sliding_totals_are_twice_the_tumbling_ones(spark, scratch):
    src = os.path.join(scratch, "topic")
    _land(spark, src, "all", [r for rows in DRAINS for r in rows])
    tumbling = jobs.tumbling_totals(spark, topic.read_topic_stream(spark, src), os.path.join(scratch, "t"))
    sliding = jobs.sliding_totals(spark, topic.read_topic_stream(spark, src), os.path.join(scratch, "s"))
    assert sum(r.delay_count for r in sliding.collect()) == 2 * sum(r.delay_count for r in tumbling.collect())


def test_relay_publishes_each_late_message_once(spark, scratch):
    src = os.path.join(scratch, "topic")
    out = os.path.join(scratch, "relay")
    _land(spark, src, "a", [_delivery(1, 1, 1, 5), _delivery(2, 2, 2, 0), _delivery(3, 3, 3, 9, value=b"\xff")])
    jobs.relay_late_flights(spark, topic.read_topic_stream(spark, src, max_files_per_trigger=1), out)
    _land(spark, src, "b", [_delivery(1, 1, 4, 5, attempt=2), _delivery(4, 4, 5, 1)])
    result = jobs.relay_late_flights(spark, topic.read_topic_stream(spark, src, max_files_per_trigger=1), out)
    assert sorted(r.message_id for r in result.collect()) == [1, 4]
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert [(r.message_id, r.reason, bytes(r.value)) for r in quarantined] == [(3, "not_utf8", b"\xff")]


def test_drain_resumes_without_loss_or_repeat(spark, scratch):
    src = os.path.join(scratch, "topic")
    out = os.path.join(scratch, "drain")
    _land(spark, src, "a", DRAINS[0])
    jobs.drain_topic(spark, topic.read_topic_stream(spark, src), out)
    _land(spark, src, "b", DRAINS[1])
    result = jobs.drain_topic(spark, topic.read_topic_stream(spark, src), out)
    assert sorted(r.message_id for r in result.collect()) == list(range(1, 8))


def test_native_state_windows_match_reference_sql(spark, data_root, scratch):
    from tarmac.streaming import windows
    from tests.compare import assert_same_bag, duckdb_rows, spark_rows

    tables_dir = os.path.join(data_root, "sf0.001")
    late = windows.late_flights(jobs.delivery_stream(spark, tables_dir))
    totals = windows.windowed_late_totals(late, "5 seconds")
    windows.start_changelog(totals, f"{scratch}/changelog", f"{scratch}/checkpoint").awaitTermination()
    got = windows.latest_rows(spark, f"{scratch}/changelog", ["window_start", "airport"], jobs.TOTALS_SCHEMA)
    sql = "SELECT window_start, window_end, airport, delay_count, delay_minutes FROM (" + jobs.windows_sql(5, 5, False) + ")"
    assert_same_bag(spark_rows(got.select("window_start", "window_end", "airport", "delay_count", "delay_minutes")), duckdb_rows(tables_dir, sql))


def test_event_on_a_boundary_opens_the_next_window(spark, scratch):
    src = os.path.join(scratch, "topic")
    _land(spark, src, "a", [_delivery(1, 5, 5, 3)])
    tumbling = jobs.tumbling_totals(spark, topic.read_topic_stream(spark, src), os.path.join(scratch, "t"))
    sliding = jobs.sliding_totals(spark, topic.read_topic_stream(spark, src), os.path.join(scratch, "s"))
    assert [(r.window_start - EPOCH).total_seconds() for r in tumbling.collect()] == [5]
    assert sorted((r.window_start - EPOCH).total_seconds() for r in sliding.collect()) == [0, 5]
    assert sorted((r.window_end - EPOCH).total_seconds() for r in sliding.collect()) == [10, 15]


def test_ingest_lands_valid_records_and_rejects(spark, scratch):
    from tarmac.streaming import ingest

    landing = os.path.join(scratch, "landing")
    os.makedirs(os.path.join(landing, "feed", "dt=2024-03-01"))
    with open(os.path.join(landing, "feed", "dt=2024-03-01", "a.csv"), "w", newline="") as f:
        f.write("flight_date,airline_id\r\n2024-03-01,1,2,JFK,LAX,1,2,3,4,5,6,7\r\n\r\n")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    ingest.start_ingest(spark, landing, table, checkpoint).awaitTermination()
    valid = [tuple(r) for r in ingest.ingested_records(spark, table).select("file_path", "dest", "row_id").collect()]
    rejects = sorted(r.reason for r in ingest.ingested_rejects(spark, table).collect())
    assert valid == [("feed/dt=2024-03-01/a.csv", "LAX", 7)]
    assert rejects == ["too_few_fields", "too_few_fields"]
    ingest.start_ingest(spark, landing, table, checkpoint).awaitTermination()
    assert ingest.ingested_records(spark, table).count() == 1


def test_alerts_survive_a_restart_and_count_first_deliveries(spark, scratch):
    from tarmac.streaming import alerts

    src, out = os.path.join(scratch, "topic"), os.path.join(scratch, "alerts")
    usual = spark.createDataFrame([("LAX", 10), ("JFK", -5)], "airport string, usual_delay bigint")
    batches = [
        [_delivery(1, 1, 1, 11), _delivery(2, 2, 2, 10), _delivery(3, 3, 3, 0, dest="JFK"), _delivery(4, 4, 4, 99, dest="NEW"), _delivery(5, 5, 5, 1, value=b"\xff")],
        [_delivery(1, 1, 6, 11, attempt=2), _delivery(2, 2, 7, 50, attempt=2), _delivery(6, 1, 8, 1, dest="JFK")],
        [_delivery(6, 1, 9, 1, dest="JFK", attempt=2)],
    ]
    for i, rows in enumerate(batches):
        _land(spark, src, f"part{i}", rows)
        result = alerts.alert_on_delays(spark, topic.read_topic_stream(spark, src, max_files_per_trigger=1), usual, out)
    got = sorted((r.message_id, int((r.publish_time - EPOCH).total_seconds()), r.airport, r.arr_delay, r.usual_delay) for r in result.collect())
    assert got == [(1, 1, "LAX", 11, 10), (6, 1, "JFK", 1, -5)]
    assert [(r.message_id, r.reason) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [(5, "not_utf8")]


def test_corrections_add_what_was_dropped_and_are_published_once(spark, scratch):
    from tarmac.streaming import corrections

    src, out = os.path.join(scratch, "topic"), os.path.join(scratch, "report")
    more = [[_delivery(9, 3, 200, 4), _delivery(10, 101, 201, 6, dest="JFK")], [_delivery(11, 4, 202, 5), _delivery(12, 1, 203, 7, dest="JFK"), _delivery(13, 400, 204, 0)]]
    for i, rows in enumerate([*DRAINS, *more]):
        _land(spark, src, f"part{i}", rows)
        stream = topic.read_topic_stream(spark, src, max_files_per_trigger=1)
        jobs.watermarked_report(spark, stream, out, arrival.TUMBLING_5S, publish=True, finish=i == 4)
        result = corrections.publish_corrections(spark, out, f"{scratch}/corrections")
    got = sorted((r.airport, r.published_count, r.published_minutes, r.complete_count, r.complete_minutes) for r in result.collect())
    assert got == [("JFK", 0, 0, 1, 7), ("LAX", 2, 20, 5, 39)]
    published = spark.read.parquet(f"{scratch}/corrections").count()
    corrections.publish_corrections(spark, out, f"{scratch}/corrections")
    assert spark.read.parquet(f"{scratch}/corrections").count() == published
