"""Reading the input tables of the flight-delay jobs.

Tables are Parquet datasets named ``<name>.parquet`` inside one folder, so
the same code reads a local folder, a shared filesystem or an object store.
Reads are lazy: filters and projections of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def flight_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of landed flight files: line_id, file_path, line_no, line, landed_at."""
    return read_table(spark, tables_dir, "flight_file_lines")


def flight_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries of the flight topic: message_id, publish_time, received_time, delivery_attempt, value."""
    return read_table(spark, tables_dir, "flight_messages")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of free-text files: line_id, file_path, line_no, line."""
    return read_table(spark, tables_dir, "text_lines")


def keyword_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword lists: list_name, word."""
    return read_table(spark, tables_dir, "keyword_lists")
