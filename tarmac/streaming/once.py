"""Streams that use each message once, however often and late it is delivered.

A message counts as its first delivery says (earliest received, then lowest
attempt); later deliveries, which may differ, change nothing.  What has been
seen lies in Spark's state store, so the cost of a batch depends on the messages
in it and not on all those before.  As a redelivery may come at any time, the
store keeps a row for every message; it never expires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.messages import delivery_order, message_problem, message_records
from tarmac.streaming.arrival import BatchFunction


def first_messages(deliveries: DataFrame, with_value: Column | None = None) -> DataFrame:
    """Every message in the batch that brings its first delivery, and in no later one.

    Columns: message_id, publish_time, airport, delay, problem (why it can't be
    used, or null) and value.  Values are kept only for messages that can't be
    used and those for which ``with_value``, a condition on the parsed columns
    of ``message_records``, holds.  To be written in update mode.
    """
    parsed = message_records(deliveries)
    problem = message_problem(parsed)
    wanted = problem.isNotNull() if with_value is None else problem.isNotNull() | with_value
    message = F.struct(
        "publish_time",
        F.col("dest").alias("airport"),
        F.col("arr_delay").alias("delay"),
        problem.alias("problem"),
        F.when(wanted, F.col("value")).alias("value"),
    )
    # The current time is the same for all rows of a batch, also when the batch is run again.
    batch = F.current_timestamp()
    seen = parsed.select("message_id", delivery_order().alias("order"), message.alias("message"), batch.alias("batch")).groupBy("message_id").agg(
        F.min_by("message", "order").alias("message"), F.min("batch").alias("first_batch"), F.max("batch").alias("last_batch")
    )
    return seen.where("first_batch = last_batch").select("message_id", "message.*")


def unusable(messages: DataFrame) -> DataFrame:
    """Quarantine rows: message_id, publish_time, value as stored and reason."""
    return messages.where("problem IS NOT NULL").select("message_id", "publish_time", "value", F.col("problem").alias("reason"))


def store_batch(messages: DataFrame, path: str, batch_id: int) -> DataFrame:
    """The messages of a batch, written once: each use of a stateful plan would run it again."""
    stored = f"{path}/batch={batch_id}"
    messages.write.mode("overwrite").parquet(stored)
    return messages.sparkSession.read.schema(messages.schema).parquet(stored)


def start_updates(messages: DataFrame, process: BatchFunction, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run ``process`` on the new messages of every batch; it must write them idempotently for its batch id."""
    writer = messages.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(process)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
