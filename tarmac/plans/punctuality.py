"""Punctuality and topic-health reports built on the same parsing rules.

* ``late_arrival_rate``: per destination, usable arrivals, late arrivals,
  the late share and the mean delay of late flights, so airports can be
  ranked by punctuality rather than by raw late counts.
* ``delivery_latency``: per 5-second publish window, how long first
  deliveries took to arrive (approximate percentiles from a bounded sketch,
  so a window holding a large share of all messages still costs one small
  sketch per task).
* ``redelivery_rate``: per minute of publish time, messages, deliveries,
  redeliveries and exact duplicate rows, to size de-duplication state.
* ``daily_delays``: late arrivals and minutes per flight date and airport
  over valid typed records, so files that land days late still count on
  the day the flights flew.
* ``route_delays``: late arrivals and minutes per origin and destination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.records import is_late, is_usable, sql_flight_records, with_flight_fields
from tarmac.plans.flights import TYPED_FLIGHT_RECORDS_SQL, valid_flights
from tarmac.plans.messages import first_delivery
from tarmac.session import job
from tarmac.sources import tables


def late_arrival_rate(lines: DataFrame) -> DataFrame:
    """Per destination: usable and late arrivals, late share, mean minutes late."""
    records = with_flight_fields(lines).where(is_usable("arr_delay"))
    late = is_late("arr_delay")
    grouped = records.groupBy(F.col("dest").alias("airport")).agg(
        F.count(F.lit(1)).alias("usable_arrivals"),
        F.count_if(late).alias("late_arrivals"),
        F.sum(F.when(late, F.col("arr_delay"))).alias("late_minutes"),
    )
    return grouped.select(
        "airport",
        "usable_arrivals",
        "late_arrivals",
        (F.col("late_arrivals") / F.col("usable_arrivals")).alias("late_share"),
        (F.col("late_minutes") / F.col("late_arrivals")).alias("mean_late_minutes"),
    )


def delivery_latency(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per 5-second publish window: messages and arrival latency percentiles (ms)."""
    firsts = first_delivery(messages, ["publish_time"])
    latency_ms = (F.unix_micros("first_received") - F.unix_micros("publish_time")) / 1000
    grouped = firsts.groupBy(F.window("publish_time", "5 seconds").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx(latency_ms, [0.5, 0.99], accuracy).alias("q"),
        F.max(latency_ms).alias("max_latency_ms"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "messages",
        F.col("q")[0].alias("p50_latency_ms"),
        F.col("q")[1].alias("p99_latency_ms"),
        "max_latency_ms",
    )


def redelivery_rate(messages: DataFrame) -> DataFrame:
    """Per minute of publish time: messages, deliveries, redeliveries and duplicate rows."""
    per_delivery = messages.groupBy("message_id", "delivery_attempt").agg(
        F.min("publish_time").alias("publish_time"), F.count(F.lit(1)).alias("copies")
    )
    per_message = per_delivery.groupBy("message_id").agg(
        F.min("publish_time").alias("publish_time"),
        F.count(F.lit(1)).alias("attempts"),
        F.sum("copies").alias("rows"),
    )
    grouped = per_message.groupBy(F.date_trunc("minute", "publish_time").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("rows").alias("deliveries"),
        F.sum(F.col("attempts") - 1).alias("redeliveries"),
        F.sum(F.col("rows") - F.col("attempts")).alias("duplicate_rows"),
    )
    return grouped


def daily_delays(lines: DataFrame) -> DataFrame:
    """Per flight date and destination: late flights and their delay minutes (valid records only)."""
    late = valid_flights(lines, keep=()).where(is_late("arr_delay"))
    return late.groupBy("flight_date", F.col("dest").alias("airport")).agg(
        F.count(F.lit(1)).alias("delay_count"), F.sum("arr_delay").alias("delay_minutes")
    )


def route_delays(lines: DataFrame) -> DataFrame:
    """Per origin and destination: late flights and their delay minutes (usable lines)."""
    late = with_flight_fields(lines).where(is_late("arr_delay"))
    return late.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("delay_count"), F.sum("arr_delay").alias("delay_minutes")
    )


# Registered jobs.


@job
def late_arrival_rate_per_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuality per destination over every landed line."""
    return late_arrival_rate(tables.flight_file_lines(spark, tables_dir))


@job
def delivery_latency_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival latency of first deliveries per 5-second publish window."""
    return delivery_latency(tables.flight_messages(spark, tables_dir))


@job
def redelivery_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, deliveries, redeliveries and duplicate rows per publish minute."""
    return redelivery_rate(tables.flight_messages(spark, tables_dir))


@job
def daily_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals per flight date and airport over valid typed records."""
    return daily_delays(tables.flight_file_lines(spark, tables_dir))


@job
def route_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals per route over every usable line."""
    return route_delays(tables.flight_file_lines(spark, tables_dir))


# Reference SQL (DuckDB, over the tables as views of the same names).

DAILY_DELAYS_SQL = f"""
SELECT flight_date, dest AS airport, count(*) AS delay_count, sum(arr_delay)::BIGINT AS delay_minutes
FROM ({TYPED_FLIGHT_RECORDS_SQL}) WHERE arr_delay > 0 GROUP BY flight_date, dest
"""

ROUTE_DELAYS_SQL = f"""
SELECT origin, dest, count(*) AS delay_count, sum(arr_delay)::BIGINT AS delay_minutes
FROM ({sql_flight_records("flight_file_lines")}) WHERE arr_delay > 0 GROUP BY origin, dest
"""

LATE_ARRIVAL_RATE_SQL = f"""
SELECT dest AS airport, count(*) AS usable_arrivals, count(*) FILTER (WHERE arr_delay > 0) AS late_arrivals,
  count(*) FILTER (WHERE arr_delay > 0) / count(*) AS late_share,
  sum(arr_delay) FILTER (WHERE arr_delay > 0) / count(*) FILTER (WHERE arr_delay > 0) AS mean_late_minutes
FROM ({sql_flight_records("flight_file_lines")}) WHERE arr_delay IS NOT NULL GROUP BY dest
"""

REDELIVERY_RATE_SQL = """
WITH d AS (SELECT message_id, delivery_attempt, min(publish_time) AS publish_time, count(*) AS copies
           FROM flight_messages GROUP BY message_id, delivery_attempt),
m AS (SELECT message_id, min(publish_time) AS publish_time, count(*) AS attempts, sum(copies) AS rows
      FROM d GROUP BY message_id)
SELECT date_trunc('minute', publish_time)::TIMESTAMP AS minute, count(*) AS messages, sum(rows)::BIGINT AS deliveries,
  sum(attempts - 1)::BIGINT AS redeliveries, sum(rows - attempts)::BIGINT AS duplicate_rows
FROM m GROUP BY 1
"""
