"""Corrected totals for windows whose late messages the streaming report dropped.

The report publishes a window once, when the watermark passes its end, and drops
what arrives for it later.  While it runs it also notes how much it dropped
per window and airport.  Added to what was published, that gives the complete
totals without reading the messages again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import render
from tarmac.session import fresh_dir, job
from tarmac.sources.keyed import read_if_stored
from tarmac.streaming import arrival
from tarmac.streaming.jobs import TOTALS_SCHEMA, delivery_stream, published, watermarked_report, windows_sql

CORRECTIONS = (
    "window_start timestamp, window_end timestamp, airport string, published_count bigint, published_minutes bigint, "
    "complete_count bigint, complete_minutes bigint"
)


def corrected_windows(spark: SparkSession, report_dir: str) -> DataFrame:
    """Published and complete totals of every window and airport with dropped messages.

    ``report_dir`` is the folder of a ``watermarked_report`` that publishes.
    A window that lost all its late flights was never published and counts 0.
    """
    place = ["window_start", "window_end", "airport"]
    sums = lambda path: read_if_stored(spark, path, TOTALS_SCHEMA).groupBy(*place).agg(F.sum("delay_count").alias("n"), F.sum("delay_minutes").alias("minutes"))
    dropped = sums(f"{report_dir}/dropped").withColumnsRenamed({"n": "dropped_count", "minutes": "dropped_minutes"})
    # An airport may be null, so the sides are matched null-safely.
    sent, lost = sums(f"{report_dir}/topic").alias("sent"), dropped.alias("lost")
    same = [F.col(f"sent.{c}").eqNullSafe(F.col(f"lost.{c}")) for c in place]
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    return lost.join(sent, same, "left").select(
        *[F.col(f"lost.{c}").alias(c) for c in place],
        known("n").alias("published_count"),
        known("minutes").alias("published_minutes"),
        (known("n") + F.col("dropped_count")).alias("complete_count"),
        (known("minutes") + F.col("dropped_minutes")).alias("complete_minutes"),
    )


def publish_corrections(spark: SparkSession, report_dir: str, topic_dir: str) -> DataFrame:
    """Publish the corrections that ``topic_dir`` doesn't have yet; returns the latest of each window and airport.

    Run it after the report or every now and then beside it.  A window that has lost
    more since the last run is corrected again.
    """
    columns = [c.split()[0] for c in CORRECTIONS.split(", ")]
    corrections = corrected_windows(spark, report_dir).select(columns)
    new = corrections.exceptAll(read_if_stored(spark, topic_dir, CORRECTIONS))
    text = render.report_text(F.col("airport"), F.col("complete_count"), F.col("complete_minutes"))
    published(new.select("*", F.encode(text, "UTF-8").alias("value"))).write.mode("append").parquet(topic_dir)
    stored = read_if_stored(spark, topic_dir, CORRECTIONS)
    # Totals only grow, so a window's latest correction is its largest.
    latest = stored.groupBy(*columns[:3]).agg(F.max(F.struct("complete_count", *columns[3:5], "complete_minutes")).alias("c"))
    return latest.select(*columns[:3], *[F.col(f"c.{c}").alias(c) for c in columns[3:]])


@job
def stream_report_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the tumbling report over the topic, then publish what its dropped messages change."""
    out = fresh_dir(spark, "report_corrections")
    watermarked_report(spark, delivery_stream(spark, tables_dir), out, arrival.TUMBLING_5S, publish=True)
    return publish_corrections(spark, out, f"{out}/corrections")


# Reference SQL (DuckDB, over the tables as views of the same names).

CORRECTED_WINDOWS_SQL = f"""
SELECT a.window_start, a.window_end, a.airport, coalesce(k.delay_count, 0) AS published_count, coalesce(k.delay_minutes, 0) AS published_minutes,
  a.delay_count AS complete_count, a.delay_minutes AS complete_minutes
FROM ({windows_sql(5, 5, False)}) a LEFT JOIN ({windows_sql(5, 5, True)}) k
  ON k.window_start = a.window_start AND k.airport IS NOT DISTINCT FROM a.airport
WHERE k.delay_count IS DISTINCT FROM a.delay_count
"""
