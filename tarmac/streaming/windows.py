"""Keyed event-time window aggregates of late flights, on Spark's own
streaming state.

Messages are de-duplicated by message_id (a redelivery is not a new
flight), parsed, and aggregated per epoch-aligned window of publish time
and destination airport.  Every message counts whatever its arrival order,
so no watermark drops data: the stream runs in update mode and each
micro-batch appends the groups it changed, tagged with its batch id, to a
changelog folder.  The current result is the latest row of every group.
A batch re-run after a failure overwrites its own changelog folder, so the
result is exact across restarts.

With ``lateness`` set, the job instead declares a watermark of that delay:
state for de-duplication and windows is then bounded, and messages later
than the delay are dropped.

Parsing and the late filter run before the de-duplication state, so the
state holds only late messages' ids, never payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.records import decode_utf8, is_late, with_flight_fields


def late_flights(deliveries: DataFrame, lateness: str | None = None) -> DataFrame:
    """Late flights of a delivery stream, one per message_id.

    Columns: message_id, publish_time, airport, delay.
    """
    parsed = with_flight_fields(deliveries.withColumn("line", decode_utf8("value")))
    late = parsed.where(is_late("arr_delay")).select(
        "message_id", "publish_time", F.col("dest").alias("airport"), F.col("arr_delay").alias("delay")
    )
    if lateness is None:
        return late.dropDuplicates(["message_id"])
    return late.withWatermark("publish_time", lateness).dropDuplicatesWithinWatermark(["message_id"])


def _window(duration: str, slide: str | None) -> F.Column:
    return F.window("publish_time", duration, slide) if slide else F.window("publish_time", duration)


def windowed_late_totals(late: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    """Count and delay minutes of late flights per window and airport."""
    grouped = late.groupBy(_window(duration, slide).alias("w"), "airport").agg(
        F.count(F.lit(1)).alias("delay_count"), F.sum("delay").alias("delay_minutes")
    )
    return grouped.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "airport", "delay_count", "delay_minutes"
    )


def windowed_cogroup(late: DataFrame, duration: str, slide: str | None = None) -> DataFrame:
    """Fan late flights into a count branch and a sum branch, then co-group per window and airport.

    The branches are tagged and unioned, and one grouping builds each tag's
    list, so the stream is aggregated once rather than joined with itself.
    """
    counts = late.select("publish_time", "airport", F.lit("Qtd_Atrasos").alias("tag"), F.lit(1).cast("bigint").alias("v"))
    sums = late.select("publish_time", "airport", F.lit("Tempo_Atrasos").alias("tag"), F.col("delay").alias("v"))
    both = counts.unionByName(sums)
    grouped = both.groupBy(_window(duration, slide).alias("w"), "airport").agg(
        F.sum(F.when(F.col("tag") == "Qtd_Atrasos", F.col("v"))).alias("Qtd"),
        F.sum(F.when(F.col("tag") == "Tempo_Atrasos", F.col("v"))).alias("Tempo"),
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "airport",
        F.when(F.col("Qtd").isNull(), F.array().cast("array<bigint>")).otherwise(F.array("Qtd")).alias("Qtd_Atrasos"),
        F.when(F.col("Tempo").isNull(), F.array().cast("array<bigint>")).otherwise(F.array("Tempo")).alias("Tempo_Atrasos"),
    )


def start_changelog(
    aggregate: DataFrame,
    changelog: str,
    checkpoint: str,
    lateness: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Run an aggregate stream, appending each batch's changed groups under its batch id."""

    def append(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{changelog}/batch_id={batch_id}")

    mode = "update" if lateness is None else "append"
    writer = aggregate.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(append)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_rows(spark: SparkSession, changelog: str, keys: list[str], schema: str) -> DataFrame:
    """The latest row of every group in a changelog folder."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(changelog)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
