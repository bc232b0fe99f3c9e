"""Flight-delay reports: for each destination airport, how many flights
arrived late and by how many minutes in total.

A line is *usable* when it has field 8 and field 8 is a strict integer; it
is *late* when that value is above zero.  The airport is field 4 exactly as
written.  Unusable lines go to quarantine instead of the report.  Repeated
lines and files delivered twice count each time: the report describes what
landed.

Every report is one scan, a narrow parse-and-filter stage, a partial
aggregate per task and one shuffle of at most one row per airport per task,
so a hot destination costs nothing extra: its rows are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import render
from tarmac.functions.records import is_late, sql_flight_records, sql_message_records, with_flight_fields
from tarmac.plans.messages import FIRST_DELIVERIES_SQL, late_message_keys, quarantine_messages
from tarmac.session import fresh_dir, fresh_table_name, job, materialize
from tarmac.sources import tables
from tarmac.sources.text import read_text_lines, read_text_lines_skip_first, write_text_lines
from tarmac.sources.warehouse import append_to_table

# Column names of the delay table a warehouse load declares.
DELAY_TABLE_SCHEMA = "airport:STRING, lista_Qtd_Atrasos:INTEGER, lista_Tempo_Atrasos:INTEGER"


def skip_first_lines(lines: DataFrame, line_no: str = "line_no") -> DataFrame:
    """Drop line 1 of every file, whatever it holds (header or record)."""
    return lines.where(F.col(line_no) > 1)


def delay_report(
    records: DataFrame,
    measure: str = "arr_delay",
    measure_name: str = "delay_minutes",
    extra_filter: Column | None = None,
) -> DataFrame:
    """Late records per airport: ``airport, delay_count, <measure_name>``.

    ``records`` carries the parsed columns of ``with_flight_fields``.  A record
    counts when it is late and its ``measure`` is an integer (for the air-time
    report both fields 8 and 9 must be integers).
    """
    late = records.where(is_late("arr_delay") & F.col(measure).isNotNull())
    if extra_filter is not None:
        late = late.where(extra_filter)
    return late.groupBy(F.col("dest").alias("airport")).agg(
        F.count(F.lit(1)).alias("delay_count"),
        F.sum(measure).alias(measure_name),
    )


def unusable_lines(records: DataFrame, measure: str = "arr_delay", keep: tuple[str, ...] = ("line_id", "file_path", "line_no", "line")) -> DataFrame:
    """Lines a report cannot use, with a reason: too few fields or a bad value."""
    need = 10 if measure == "air_time" else 9
    bad = F.col("arr_delay").isNull() | F.col(measure).isNull()
    reason = F.when(F.col("n_fields") < need, F.lit("too_few_fields")).otherwise(F.lit("bad_value"))
    return records.where(bad).select(*keep, reason.alias("reason"))


def render_delay_report(report: DataFrame, minutes: str = "delay_minutes") -> DataFrame:
    """Report rows with their Python tuple text and its UTF-8 bytes."""
    text = render.report_text(F.col("airport"), F.col("delay_count"), F.col(minutes))
    return report.select("*", text.alias("text"), F.encode(text, "UTF-8").alias("payload"))


def run_delay_report_job(
    lines: DataFrame,
    output_dir: str,
    quarantine_dir: str,
    skip_first_line: bool = True,
    measure: str = "arr_delay",
    measure_name: str = "delay_minutes",
) -> DataFrame:
    """The batch report job: quarantine, report, text output.

    Writes unusable lines as Parquet to ``quarantine_dir`` and each report
    row as tuple text to ``output_dir``; returns the report.  The report is
    written once to the checkpoint folder, so the text output and the
    returned rows come from the same computation.
    """
    source = skip_first_lines(lines) if skip_first_line else lines
    records = with_flight_fields(source)
    unusable_lines(records, measure).write.parquet(quarantine_dir)
    report = materialize(delay_report(records, measure, measure_name), "delay_report")
    write_text_lines(render_delay_report(report, measure_name), output_dir, column="text")
    return report


def report_delay_files(spark: SparkSession, input_uri: str, output_uri: str, quarantine_uri: str) -> DataFrame:
    """The delay report from text files to text files; returns the written lines.

    Reads every file under ``input_uri``, the first line of each left out, and
    writes one line of tuple text per airport under ``output_uri``.
    """
    records = with_flight_fields(read_text_lines_skip_first(spark, input_uri).withColumnRenamed("value", "line"))
    unusable_lines(records, keep=("file_path", "line")).write.parquet(quarantine_uri)
    write_text_lines(render_delay_report(delay_report(records)), output_uri, column="text")
    return read_text_lines(spark, output_uri).select("value")


# Registered jobs: each reads the tables in ``tables_dir`` and writes its
# outputs under a fresh folder of the session's checkpoint directory.


@job
def report_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: late arrivals and delay minutes per airport, first line of each file skipped."""
    out = fresh_dir(spark, "report_delay")
    lines = tables.flight_file_lines(spark, tables_dir)
    return run_delay_report_job(lines, f"{out}/text", f"{out}/quarantine")


@job
def report_air_time(spark: SparkSession, tables_dir: str, output_uri: str | None = None) -> DataFrame:
    """Late arrivals and their total air time (field 9) per airport, first lines skipped."""
    out = fresh_dir(spark, "report_air_time")
    lines = tables.flight_file_lines(spark, tables_dir)
    return run_delay_report_job(
        lines, output_uri or f"{out}/text", f"{out}/quarantine", measure="air_time", measure_name="air_minutes"
    )


@job
def report_delay_keep_first_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delay report over every line, so headerless files keep their first flight."""
    out = fresh_dir(spark, "report_delay_all_lines")
    lines = tables.flight_file_lines(spark, tables_dir)
    records = with_flight_fields(lines)
    unusable_lines(records).write.parquet(f"{out}/quarantine")
    return delay_report(records)


@job
def report_delay_from_origin(spark: SparkSession, tables_dir: str, origin: str = "LAX") -> DataFrame:
    """Late arrivals per destination for flights leaving ``origin`` (exact match)."""
    records = with_flight_fields(tables.flight_file_lines(spark, tables_dir))
    return delay_report(records, extra_filter=F.col("origin") == F.lit(origin))


def delay_table_rows(report: DataFrame) -> DataFrame:
    """Report rows under the delay table's column names."""
    return report.select(
        "airport",
        F.col("delay_count").alias("lista_Qtd_Atrasos"),
        F.col("delay_minutes").alias("lista_Tempo_Atrasos"),
    )


@job
def report_delay_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delay report appended to a new warehouse table; returns the table."""
    out = fresh_dir(spark, "report_delay_table")
    table = fresh_table_name("flight_delays")
    lines = skip_first_lines(tables.flight_file_lines(spark, tables_dir))
    records = with_flight_fields(lines)
    unusable_lines(records).write.parquet(f"{out}/quarantine")
    append_to_table(spark, delay_table_rows(delay_report(records)), table, DELAY_TABLE_SCHEMA, f"{out}/table")
    return spark.table(table)


@job
def sink_table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the delay table rows twice into a new table; returns the table."""
    out = fresh_dir(spark, "sink_table_append")
    table = fresh_table_name("flight_delays")
    records = with_flight_fields(skip_first_lines(tables.flight_file_lines(spark, tables_dir)))
    rows = materialize(delay_table_rows(delay_report(records)), "delay_table_rows")
    append_to_table(spark, rows, table, DELAY_TABLE_SCHEMA, f"{out}/table")
    append_to_table(spark, rows, table, DELAY_TABLE_SCHEMA, f"{out}/table")
    return spark.table(table)


# Reports over topic messages.


@job
def report_delay_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late arrivals and delay minutes per airport over the whole topic archive."""
    out = fresh_dir(spark, "report_delay_messages")
    messages = tables.flight_messages(spark, tables_dir)
    quarantine_messages(messages).write.parquet(f"{out}/quarantine")
    return delay_report(late_message_keys(messages))


@job
def report_delay_backfill_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One delay report over landed files (every line) and topic messages together."""
    out = fresh_dir(spark, "report_delay_backfill")
    lines = with_flight_fields(tables.flight_file_lines(spark, tables_dir))
    messages = tables.flight_messages(spark, tables_dir)
    unusable_lines(lines).write.parquet(f"{out}/quarantine_lines")
    quarantine_messages(messages).write.parquet(f"{out}/quarantine_messages")
    from_files = lines.where(is_late("arr_delay")).select("dest", "arr_delay")
    from_topic = late_message_keys(messages).select("dest", "arr_delay")
    return delay_report(from_files.unionByName(from_topic))


# Reference SQL (DuckDB, over the tables as views of the same names).

_LATE_FROM_LINES = sql_flight_records("flight_file_lines")
_LATE_FROM_LINES_SKIP = sql_flight_records("(SELECT * FROM flight_file_lines WHERE line_no > 1)")
_FIRST_DELIVERIES = FIRST_DELIVERIES_SQL

LATE_ARRIVALS_SKIP_FIRST_LINE_SQL = f"""
SELECT dest AS airport, count(*) AS delay_count, sum(arr_delay) AS delay_minutes
FROM ({_LATE_FROM_LINES_SKIP}) WHERE arr_delay > 0 GROUP BY dest
"""

LATE_AIR_TIME_SKIP_FIRST_LINE_SQL = f"""
SELECT dest AS airport, count(*) AS delay_count, sum(air_time) AS air_minutes
FROM ({_LATE_FROM_LINES_SKIP}) WHERE arr_delay > 0 AND air_time IS NOT NULL GROUP BY dest
"""

LATE_ARRIVALS_ALL_LINES_SQL = f"""
SELECT dest AS airport, count(*) AS delay_count, sum(arr_delay) AS delay_minutes
FROM ({_LATE_FROM_LINES}) WHERE arr_delay > 0 GROUP BY dest
"""

LATE_ARRIVALS_FROM_LAX_SQL = f"""
SELECT dest AS airport, count(*) AS delay_count, sum(arr_delay) AS delay_minutes
FROM ({_LATE_FROM_LINES}) WHERE arr_delay > 0 AND origin = 'LAX' GROUP BY dest
"""

DELAY_TABLE_ROWS_SQL = f"""
SELECT dest AS airport, count(*) AS lista_Qtd_Atrasos, sum(arr_delay) AS lista_Tempo_Atrasos
FROM ({_LATE_FROM_LINES_SKIP}) WHERE arr_delay > 0 GROUP BY dest
"""

DELAY_TABLE_APPENDED_TWICE_SQL = f"""
SELECT * FROM ({DELAY_TABLE_ROWS_SQL}) UNION ALL SELECT * FROM ({DELAY_TABLE_ROWS_SQL})
"""

LATE_ARRIVALS_FROM_MESSAGES_SQL = f"""
SELECT dest AS airport, count(*) AS delay_count, sum(arr_delay) AS delay_minutes
FROM ({sql_message_records(_FIRST_DELIVERIES)}) WHERE arr_delay > 0 GROUP BY dest
"""

LATE_ARRIVALS_FROM_FILES_AND_MESSAGES_SQL = f"""
SELECT dest AS airport, count(*) AS delay_count, sum(arr_delay) AS delay_minutes FROM (
  SELECT dest, arr_delay FROM ({_LATE_FROM_LINES}) WHERE arr_delay > 0
  UNION ALL
  SELECT dest, arr_delay FROM ({sql_message_records(_FIRST_DELIVERIES)}) WHERE arr_delay > 0
) GROUP BY dest
"""
