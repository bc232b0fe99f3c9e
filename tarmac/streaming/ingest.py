"""Incremental ingest of landed flight files into the typed flights table.

Newly landed files under a landing folder are read as a stream; the
streaming file source records in its checkpoint which files each batch
took, so every file is read exactly once across any number of runs, stops
and restarts.  Each line is classified as a valid typed record or a reject
with its reason, and both go to one Parquet table split by an ``outcome``
folder (Spark's file sink commits each batch atomically, so a restart
neither loses nor repeats rows).  A file delivered again under another
path is a new file and is ingested again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.records import FLIGHT_FIELDS
from tarmac.plans.flights import REJECTED, VALID, classify_lines
from tarmac.sources.text import read_text_lines_stream

INGESTED_COLUMNS = ["file_path", *FLIGHT_FIELDS]


def start_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume) ingesting the files under ``landing`` into ``table``."""
    lines = read_text_lines_stream(spark, landing, max_files_per_trigger).withColumnRenamed("value", "line")
    classified = classify_lines(lines, keep=("file_path",))
    outcome = F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED))
    rows = classified.select("*", outcome.alias("outcome")).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table)


def ingested_records(spark: SparkSession, table: str) -> DataFrame:
    """The valid typed records ingested so far."""
    return spark.read.parquet(table).where(F.col("outcome") == VALID).select(*INGESTED_COLUMNS)


def ingested_rejects(spark: SparkSession, table: str) -> DataFrame:
    """The rejected lines ingested so far, with their reason."""
    return spark.read.parquet(table).where(F.col("outcome") == REJECTED).select("file_path", "line", "reason")
