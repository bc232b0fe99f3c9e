"""Streaming jobs over the flight topic.

Each job reads a delivery log as a stream (``flight_messages`` is the
archive of the input topic: one row per delivery, in arrival order), runs a
Structured Streaming query with a checkpoint to completion of the available
input, and returns what its sink holds afterwards.  On a live topic the same
functions run with ``available_now=False`` and never finish.

Sinks are exactly-once: Spark's file sink for topics and tables, or
``foreachBatch`` writers that overwrite their batch's own folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import render
from tarmac.functions.render import sql_report_text
from tarmac.functions.records import sql_message_records
from tarmac.session import fresh_dir, job
from tarmac.sources import topic
from tarmac.sources.tables import flight_file_lines
from tarmac.streaming import arrival, once

# A pattern, so that a table of one file and one that is a folder of part files are both read.
ARCHIVE = "flight_messages.parque[t]"


def delivery_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic archive in ``tables_dir`` as a stream of deliveries."""
    return topic.read_topic_stream(
        spark, f"{tables_dir}/{ARCHIVE}", topic.DELIVERY_SCHEMA, max_files_per_trigger=max_files_per_trigger
    )


def batch_writer(path: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that overwrites the batch's own folder (idempotent)."""

    def write(rows: DataFrame, batch_id: int) -> None:
        shape(rows).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def published(rows: DataFrame) -> DataFrame:
    """``rows`` with the time at which they go to a topic."""
    return rows.select("*", F.current_timestamp().alias("publish_time"))


def _run_to_end(deliveries: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None]) -> None:
    """Run ``process`` on every micro-batch of the available input, then stop."""
    arrival.start_batches(deliveries, process, checkpoint).awaitTermination()


# Pass-through jobs: source, sink, drain, relay.


def source_topic(spark: SparkSession, deliveries: DataFrame, out: str) -> DataFrame:
    """Every delivery as ``message_id, publish_time, value``, bytes untouched."""
    rows = deliveries.select("message_id", "publish_time", "value")
    topic.drain(rows, f"{out}/rows", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/rows")


def sink_topic(spark: SparkSession, deliveries: DataFrame, out: str) -> DataFrame:
    """Publish every non-null payload unchanged on an output topic; returns the topic."""
    payloads = deliveries.where(F.col("value").isNotNull())
    topic.publish_stream(payloads, f"{out}/topic", f"{out}/checkpoint").awaitTermination()
    return topic.read_topic(spark, f"{out}/topic").select("value")


def drain_topic(spark: SparkSession, deliveries: DataFrame, out: str) -> DataFrame:
    """Append every delivery to a table, acknowledged after each commit; returns the table."""
    topic.drain(deliveries, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/table")


def relay_late_flights(spark: SparkSession, deliveries: DataFrame, out: str) -> DataFrame:
    """Relay each late-flight message once, payload unchanged; unusable ones go to quarantine."""
    publish = batch_writer(f"{out}/topic", lambda rows: published(rows.where("delay > 0").select("message_id", "value")))
    quarantine = batch_writer(f"{out}/quarantine", once.unusable)

    def relay(messages: DataFrame, batch_id: int) -> None:
        used = once.store_batch(messages.where("value IS NOT NULL OR problem IS NOT NULL"), f"{out}/used", batch_id)
        publish(used, batch_id)
        quarantine(used, batch_id)

    once.start_updates(once.first_messages(deliveries, F.col("arr_delay") > 0), relay, f"{out}/checkpoint").awaitTermination()
    return topic.read_topic(spark, f"{out}/topic").select("message_id", "value")


# Windowed aggregates without drops: every message counts whatever its arrival.

TOTALS_SCHEMA = "window_start timestamp, window_end timestamp, airport string, delay_count bigint, delay_minutes bigint"


def _windowed_totals(spark: SparkSession, deliveries: DataFrame, out: str, spec: arrival.WindowSpec) -> DataFrame:
    """Each batch adds what its new messages contribute to a table of counts; the totals are their sums."""

    def counts(messages: DataFrame) -> DataFrame:
        late = messages.where("delay > 0").withColumn("p", F.unix_micros("publish_time"))
        return arrival.with_window_bounds(arrival.window_partials(arrival.message_windows(late, spec)), spec)

    messages = once.first_messages(deliveries)
    once.start_updates(messages, batch_writer(f"{out}/table", counts), f"{out}/checkpoint").awaitTermination()
    added = spark.read.schema(TOTALS_SCHEMA).parquet(f"{out}/table")
    return added.groupBy("window_start", "window_end", "airport").agg(
        F.sum("delay_count").alias("delay_count"), F.sum("delay_minutes").alias("delay_minutes")
    )


def tumbling_totals(spark: SparkSession, deliveries: DataFrame, out: str) -> DataFrame:
    """Late flights per 5-second window and airport (count and minutes) so far."""
    return _windowed_totals(spark, deliveries, out, arrival.TUMBLING_5S)


def sliding_totals(spark: SparkSession, deliveries: DataFrame, out: str) -> DataFrame:
    """Late flights per 10-second window every 5 seconds and airport so far."""
    return _windowed_totals(spark, deliveries, out, arrival.SLIDING_10S_EVERY_5S)


def cogrouped_windows(spark: SparkSession, deliveries: DataFrame, out: str) -> DataFrame:
    """Count and sum branches co-grouped per 5-second window and airport.

    Both branches are per-window aggregates of the same late flights, so
    they come from one aggregation; each value is then wrapped in its
    one-element list, as co-grouping the two branches would.
    """
    totals = tumbling_totals(spark, deliveries, out)
    return totals.select(
        "window_start",
        "window_end",
        "airport",
        F.array("delay_count").alias("Qtd_Atrasos"),
        F.array("delay_minutes").alias("Tempo_Atrasos"),
    )


# Windowed reports with the per-arrival watermark.


def _as_messages(rows: DataFrame) -> DataFrame:
    text = render.report_text(F.col("airport"), F.col("delay_count"), F.col("delay_minutes"))
    return rows.select("*", F.encode(text, "UTF-8").alias("payload"), F.current_timestamp().alias("publish_time"))


def watermarked_report(
    spark: SparkSession,
    deliveries: DataFrame,
    out: str,
    spec: arrival.WindowSpec,
    publish: bool,
    finish: bool = True,
) -> DataFrame:
    """Run the per-arrival watermark report over the available input.

    With ``publish`` the finished windows go to an output topic as rendered
    payloads beside their window bounds; otherwise they are appended to a
    table.  Unusable messages go to a quarantine folder, and what was dropped per
    window and airport to a folder ``dropped``.  With ``finish``
    the input has ended and every open window is emitted; otherwise a later
    call with the same ``out`` resumes from the checkpoint.  Returns the sink.
    """
    sink = f"{out}/topic" if publish else f"{out}/table"
    shape = _as_messages if publish else (lambda rows: rows)
    quarantine = batch_writer(f"{out}/quarantine", lambda rows: rows)
    dropped = batch_writer(f"{out}/dropped", lambda rows: rows)
    report = arrival.ArrivalWatermarkReport(spark, f"{out}/state", spec, batch_writer(sink, shape), quarantine, dropped)
    _run_to_end(deliveries, f"{out}/checkpoint", report.process)
    if finish:
        report.flush()
    columns = ["window_start", "window_end", "airport", "delay_count", "delay_minutes"]
    if publish:
        columns.append("payload")
    return spark.read.parquet(sink).select(*columns)


# Registered jobs.


@job
def stream_source_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the topic as a stream: every delivery as message_id, publish_time and value, bytes untouched."""
    return source_topic(spark, delivery_stream(spark, tables_dir), fresh_dir(spark, "stream_source"))


@job
def stream_sink_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every non-null payload of the stream unchanged on an output topic; returns the topic."""
    return sink_topic(spark, delivery_stream(spark, tables_dir), fresh_dir(spark, "stream_sink"))


@job
def stream_drain_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the topic into a table, each delivery written once and acknowledged after the write commits."""
    return drain_topic(spark, delivery_stream(spark, tables_dir), fresh_dir(spark, "stream_drain"))


@job
def stream_late_flight_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relay every late-flight message once, payload unchanged, to an output topic."""
    return relay_late_flights(spark, delivery_stream(spark, tables_dir), fresh_dir(spark, "late_relay"))


@job
def stream_tumbling_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay minutes of late flights per 5-second window and airport; every message counts."""
    totals = tumbling_totals(spark, delivery_stream(spark, tables_dir), fresh_dir(spark, "tumbling_agg"))
    return totals.select("window_start", "window_end", "airport", "delay_minutes")


@job
def stream_sliding_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-flight count per 10-second window every 5 seconds and airport; every message counts."""
    totals = sliding_totals(spark, delivery_stream(spark, tables_dir), fresh_dir(spark, "sliding_agg"))
    return totals.select("window_start", "window_end", "airport", "delay_count")


@job
def stream_windowed_cogroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and delay-sum branches co-grouped per 5-second window and airport."""
    return cogrouped_windows(spark, delivery_stream(spark, tables_dir), fresh_dir(spark, "windowed_cogroup"))


@job
def stream_watermark_late_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late flights per 5-second window, dropping messages the per-arrival watermark has passed."""
    out = fresh_dir(spark, "watermark_late_data")
    return watermarked_report(spark, delivery_stream(spark, tables_dir), out, arrival.TUMBLING_5S, publish=False)


@job
def stream_report_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming flagship: finished 5-second windows rendered and published with their bounds."""
    out = fresh_dir(spark, "report_tumbling")
    return watermarked_report(spark, delivery_stream(spark, tables_dir), out, arrival.TUMBLING_5S, publish=True)


@job
def stream_report_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming flagship on 10-second windows every 5 seconds, rendered and published."""
    out = fresh_dir(spark, "report_sliding")
    return watermarked_report(spark, delivery_stream(spark, tables_dir), out, arrival.SLIDING_10S_EVERY_5S, publish=True)


@job
def stream_report_tumbling_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5-second streaming report appended to a table, one row per finished window and airport."""
    out = fresh_dir(spark, "report_tumbling_table")
    return watermarked_report(spark, delivery_stream(spark, tables_dir), out, arrival.TUMBLING_5S, publish=False)


@job
def publish_table_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-publish every landed flight line as one message (line plus newline, UTF-8)."""
    out = fresh_dir(spark, "flight_lines_topic")
    lines = flight_file_lines(spark, tables_dir)
    payloads = lines.select(F.encode(F.concat(F.col("line"), F.lit("\n")), "UTF-8").alias("value"))
    topic.publish(payloads, out)
    return topic.read_topic(spark, out).select("publish_time", "value")


# Reference SQL (DuckDB, over the tables as views of the same names).

DELIVERIES_SQL = "SELECT message_id, publish_time, received_time, delivery_attempt, value FROM flight_messages"

DELIVERED_PAYLOADS_SQL = "SELECT message_id, publish_time, value FROM flight_messages"

NON_NULL_PAYLOADS_SQL = "SELECT value FROM flight_messages WHERE value IS NOT NULL"

_FIRSTS = (
    "(SELECT message_id, min(epoch_us(received_time)) AS a, "
    "arg_min_null(epoch_us(publish_time), (received_time, delivery_attempt)) AS p, "
    "arg_min_null(value, (received_time, delivery_attempt)) AS value FROM flight_messages GROUP BY message_id)"
)
LATE_MESSAGES_FIELDS_SQL = f"(SELECT message_id, a, p, value, dest AS airport, arr_delay AS delay FROM ({sql_message_records(_FIRSTS)}) WHERE arr_delay > 0)"

LATE_MESSAGES_SQL = f"SELECT message_id, value FROM {LATE_MESSAGES_FIELDS_SQL}"

# Watermark at each arrival instant: the largest publish time that arrived strictly earlier.
_WATERMARKS = """
(SELECT DISTINCT r, max(p) OVER (ORDER BY r RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
 FROM (SELECT epoch_us(received_time) AS r, epoch_us(publish_time) AS p FROM flight_messages))
"""


def windows_sql(length_s: int, slide_s: int, drop_late: bool) -> str:
    per = length_s // slide_s
    slide_us, length_us = slide_s * 1_000_000, length_s * 1_000_000
    wins = f"(SELECT l.*, (l.p // {slide_us} + k) * {slide_us} AS end_us FROM {LATE_MESSAGES_FIELDS_SQL} l, range(1, {per + 1}) t(k))"
    kept = f"(SELECT x.* FROM {wins} x JOIN {_WATERMARKS} m ON m.r = x.a WHERE m.w IS NULL OR x.end_us > m.w)"
    source = kept if drop_late else wins
    return f"""
SELECT make_timestamp(end_us - {length_us}) AS window_start, make_timestamp(end_us) AS window_end, airport,
  count(*) AS delay_count, sum(delay)::BIGINT AS delay_minutes
FROM {source} GROUP BY end_us, airport
"""


LATE_MINUTES_PER_5S_WINDOW_SQL = (
    "SELECT window_start, window_end, airport, delay_minutes FROM (" + windows_sql(5, 5, False) + ")"
)
LATE_COUNT_PER_10S_WINDOW_EVERY_5S_SQL = (
    "SELECT window_start, window_end, airport, delay_count FROM (" + windows_sql(10, 5, False) + ")"
)
LATE_LISTS_PER_5S_WINDOW_SQL = (
    "SELECT window_start, window_end, airport, [delay_count] AS Qtd_Atrasos, [delay_minutes] AS Tempo_Atrasos FROM ("
    + windows_sql(5, 5, False)
    + ")"
)
KEPT_LATE_PER_5S_WINDOW_SQL = windows_sql(5, 5, True)
KEPT_LATE_PER_10S_WINDOW_EVERY_5S_SQL = windows_sql(10, 5, True)


def _published_sql(windows: str) -> str:
    payload = sql_report_text("airport", "delay_count", "delay_minutes")
    return f"SELECT *, encode({payload}) AS payload FROM ({windows})"


PUBLISHED_KEPT_PER_5S_WINDOW_SQL = _published_sql(KEPT_LATE_PER_5S_WINDOW_SQL)
PUBLISHED_KEPT_PER_10S_WINDOW_EVERY_5S_SQL = _published_sql(KEPT_LATE_PER_10S_WINDOW_EVERY_5S_SQL)
