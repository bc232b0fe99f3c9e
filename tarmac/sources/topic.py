"""Message topics as Spark sources and sinks.

A topic is a Spark file format plus a folder: each row is one delivered
message, with at least ``publish_time TIMESTAMP`` and ``value BINARY``
(topics of this package also carry ``message_id``, and delivery logs the
``received_time`` and ``delivery_attempt`` of each delivery).  The same
shape is what Spark's Kafka connector yields (``timestamp``, ``value``), so
jobs written against it move to a broker by changing the format and
options only.

Streams publish through Spark's file sink, whose commit log gives
exactly-once output across restarts: a message is acknowledged (its input
offset committed in the checkpoint) only after the batch that wrote it has
committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources.text import MAX_FILE_AGE

DELIVERY_SCHEMA = (
    "message_id bigint, publish_time timestamp, received_time timestamp, delivery_attempt int, value binary"
)
MESSAGE_SCHEMA = "message_id bigint, publish_time timestamp, value binary"


def read_topic(spark: SparkSession, topic: str) -> DataFrame:
    """Everything published on a topic folder so far (a bounded DataFrame)."""
    return spark.read.parquet(topic)


def read_topic_stream(
    spark: SparkSession,
    topic: str,
    schema: str = DELIVERY_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic folder as an unbounded stream, oldest files first, however old they are."""
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(topic)


def publish(df: DataFrame, topic: str, value: str = "value", keep: tuple[str, ...] = ()) -> None:
    """Publish every row of a bounded DataFrame as one message (batch append).

    ``value`` names a binary column; ``publish_time`` is the time of the
    write.  ``keep`` columns travel beside the payload.
    """
    out = df.select(*keep, F.current_timestamp().alias("publish_time"), F.col(value).alias("value"))
    out.write.mode("append").parquet(topic)


def publish_stream(
    stream: DataFrame,
    topic: str,
    checkpoint: str,
    value: str = "value",
    keep: tuple[str, ...] = (),
    available_now: bool = True,
) -> StreamingQuery:
    """Publish every row of a stream as one message, exactly once across restarts."""
    out = stream.select(*keep, F.current_timestamp().alias("publish_time"), F.col(value).alias("value"))
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(topic)


def drain(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every delivery of a stream to a Parquet table, unchanged.

    Each micro-batch is committed to the table before its input offsets are
    committed, so a stop at any point neither loses nor repeats a delivery.
    """
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_path)
