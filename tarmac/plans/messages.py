"""Batch jobs over the flight topic archive (one row per delivery).

A topic delivers a message one or more times: redeliveries share the
message_id, publish_time and value and arrive later, and the same delivery
may even be recorded twice.  The jobs here decode payloads, collapse
deliveries to messages and set unusable messages aside with a reason.

Parsing always happens before any shuffle, so de-duplication moves only the
few narrow columns a job needs, and only for the rows it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.records import decode_utf8, is_late, split_fields, sql_message_records, with_flight_fields
from tarmac.session import fresh_dir, job
from tarmac.sources import tables


def message_records(messages: DataFrame) -> DataFrame:
    """Deliveries decoded from UTF-8 (``line`` null when not valid) and parsed.

    A trailing newline stays in the last field; the strict integer parse
    trims it, so it never spoils field 8.
    """
    return with_flight_fields(messages.withColumn("line", decode_utf8("value")))


def delivery_order() -> F.Column:
    """Order of a message's deliveries: earliest received, then lowest attempt."""
    return F.struct("received_time", "delivery_attempt")


def first_delivery(records: DataFrame, columns: list[str]) -> DataFrame:
    """Per message_id, ``columns`` as carried by its first delivery.

    The first delivery is the earliest received one (then the lowest
    attempt).  Adds ``first_received`` and ``deliveries``.  Only the named
    columns cross the shuffle, so parse before calling this.
    """
    return records.groupBy("message_id").agg(
        F.min_by(F.struct(*columns), delivery_order()).alias("first"),
        F.min("received_time").alias("first_received"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select("message_id", "first_received", "deliveries", *[F.col(f"first.{c}").alias(c) for c in columns])


def late_message_keys(messages: DataFrame) -> DataFrame:
    """Late messages, as their first delivery says: ``message_id, dest, arr_delay``.

    Parsing runs before the shuffle on message_id, so only narrow columns
    (never payloads) move.
    """
    firsts = first_delivery(message_records(messages), ["dest", "arr_delay"])
    return firsts.where(is_late("arr_delay")).select("message_id", "dest", "arr_delay")


def message_problem(records: DataFrame) -> F.Column:
    """Why a parsed delivery cannot be used, or null when it can."""
    return (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("line").isNull(), F.lit("not_utf8"))
        .when(F.col("arr_delay").isNull(), F.lit("unusable"))
    )


def quarantine_messages(messages: DataFrame) -> DataFrame:
    """Messages whose first delivery cannot be used, once each, with the reason.

    Reasons, first match wins: ``null_value``, ``not_utf8`` and ``unusable``
    (fewer than nine fields or a non-integer field 8).  Only the narrow
    first-delivery key of every delivery is shuffled; payloads move only for
    the (few) bad deliveries, which are matched back to their message.
    """
    parsed = message_records(messages)
    records = parsed.select(
        "message_id", "publish_time", "received_time", "delivery_attempt", "value", message_problem(parsed).alias("reason")
    )
    firsts = first_delivery(records, ["received_time", "delivery_attempt", "reason"]).drop("first_received", "deliveries")
    bad_firsts = firsts.where(F.col("reason").isNotNull()).drop("reason")
    bad = records.where(F.col("reason").isNotNull())
    matched = bad.join(bad_firsts, ["message_id", "received_time", "delivery_attempt"], "left_semi")
    return matched.select("message_id", "publish_time", "value", "reason").dropDuplicates(["message_id"])


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message_id: its first delivery's publish_time and value, first arrival and deliveries."""
    firsts = first_delivery(messages, ["publish_time", "value"])
    return firsts.select("message_id", "publish_time", "value", "first_received", "deliveries")


def decode_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded field arrays of every delivery, and the deliveries that failed.

    Returns ``(decoded, rejected)``: ``decoded`` has message_id,
    delivery_attempt and fields (the text split at every comma, a trailing
    newline left in the last field); ``rejected`` holds deliveries whose value
    is null or not valid UTF-8, with a reason.
    """
    text = messages.withColumn("line", decode_utf8("value"))
    decoded = text.where(F.col("line").isNotNull()).select(
        "message_id", "delivery_attempt", split_fields("line").alias("fields")
    )
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("not_utf8"))
    rejected = text.where(F.col("line").isNull()).select(
        "message_id", "delivery_attempt", "publish_time", "value", reason.alias("reason")
    )
    return decoded, rejected


# Registered jobs.


@job(name="quarantine_flight_messages")
def run_quarantine_flight_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine side output of the stream jobs, over the topic archive."""
    return quarantine_messages(tables.flight_messages(spark, tables_dir))


@job(name="distinct_messages")
def run_distinct_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic deliveries collapsed to one row per message."""
    return distinct_messages(tables.flight_messages(spark, tables_dir))


@job(name="decode_messages")
def run_decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads decoded and split; null and non-UTF-8 payloads go to quarantine."""
    out = fresh_dir(spark, "decode_messages")
    decoded, rejected = decode_messages(tables.flight_messages(spark, tables_dir))
    rejected.write.parquet(f"{out}/quarantine")
    return decoded


# Reference SQL (DuckDB, over the tables as views of the same names).

# First delivery of each message: earliest received, then lowest attempt.
FIRST_DELIVERIES_SQL = (
    "(SELECT message_id, arg_min_null(publish_time, (received_time, delivery_attempt)) AS publish_time, "
    "arg_min_null(value, (received_time, delivery_attempt)) AS value, min(received_time) AS first_received, "
    "count(*) AS deliveries FROM flight_messages GROUP BY message_id)"
)
_FIRSTS = FIRST_DELIVERIES_SQL

UNUSABLE_MESSAGES_SQL = f"""
SELECT message_id, publish_time, value, CASE WHEN value IS NULL THEN 'null_value'
  WHEN line IS NULL THEN 'not_utf8' ELSE 'unusable' END AS reason
FROM ({sql_message_records(_FIRSTS)}) WHERE arr_delay IS NULL
"""

MESSAGES_WITH_DELIVERIES_SQL = f"SELECT message_id, publish_time, value, first_received, deliveries FROM {FIRST_DELIVERIES_SQL}"

DECODED_FIELDS_SQL = """
SELECT message_id, delivery_attempt, string_split(TRY(decode(value)), ',') AS fields
FROM flight_messages WHERE TRY(decode(value)) IS NOT NULL
"""
