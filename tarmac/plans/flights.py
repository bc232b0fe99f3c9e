"""Jobs over landed flight-file lines: projections, filters, keyed
aggregates, co-groups, the typed load with its quarantine, and the per-file
audit.

All of them parse with the shared expressions of
``tarmac.functions.records``, so "usable", "late" and "valid" mean the same
thing in every job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import nested, render
from tarmac.functions.render import sql_report_text
from tarmac.functions.records import (
    FLIGHT_FIELDS,
    WHITE_SPACE,
    is_late,
    is_usable,
    is_valid_line,
    has_at_least_fields,
    record_is_valid,
    split_fields,
    sql_flight_records,
    sql_strict_integer,
    typed_flight_record,
    with_flight_fields,
)
from tarmac.operators import core
from tarmac.plans.reports import delay_report, skip_first_lines, unusable_lines
from tarmac.session import fresh_dir, job
from tarmac.sources import tables
from tarmac.sources.text import read_text_lines, write_text_lines

FEEDS = ("feed_east", "feed_west", "feed_partner")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.flight_file_lines(spark, tables_dir)


@job
def map_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line projected to its id and its origin and destination fields."""
    records = with_flight_fields(_lines(spark, tables_dir))
    return core.map_project(records, "line_id", "origin", "dest")


@job
def project_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable lines as ``(destination, arrival delay)`` pairs; the rest is quarantined."""
    out = fresh_dir(spark, "project_key_value")
    records = with_flight_fields(_lines(spark, tables_dir))
    unusable_lines(records).write.parquet(f"{out}/quarantine")
    return core.project_key_value(records, "dest", "arr_delay").select("line_id", "key", "value")


@job
def filter_equals(spark: SparkSession, tables_dir: str, origin: str = "LAX") -> DataFrame:
    """Lines whose origin field equals ``origin`` exactly."""
    records = with_flight_fields(_lines(spark, tables_dir))
    return core.filter_equals(records, "origin", origin).select("line_id", "line")


@job
def filter_greater_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late flights only: lines whose integer arrival delay is above zero."""
    out = fresh_dir(spark, "filter_greater_than")
    records = with_flight_fields(_lines(spark, tables_dir))
    unusable_lines(records).write.parquet(f"{out}/quarantine")
    return core.filter_greater_than(records, "arr_delay", 0).select("line_id", "arr_delay")


@job
def split_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line as its array of comma-separated fields."""
    return _lines(spark, tables_dir).select("line_id", split_fields("line").alias("fields"))


@job
def typed_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destination as text, arrival delay and air time as integers (null when not)."""
    records = with_flight_fields(_lines(spark, tables_dir))
    return records.select("line_id", "dest", "arr_delay", "air_time")


@job
def sum_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total air time of late flights per destination, every line included."""
    records = with_flight_fields(_lines(spark, tables_dir))
    late = records.where(is_late("arr_delay") & F.col("air_time").isNotNull())
    return core.sum_per_key(late, "dest", "air_time", "air_minutes").withColumnRenamed("key", "airport")


@job
def count_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of late flights per destination, every line included."""
    records = with_flight_fields(_lines(spark, tables_dir))
    late = records.where(is_late("arr_delay"))
    return core.count_per_key(late, "dest", "late_count").withColumnRenamed("key", "airport")


@job
def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of the three landing feeds combined, duplicates kept."""
    lines = _lines(spark, tables_dir).select("file_path", "line_no", "line")
    feeds = [lines.where(F.col("file_path").startswith(f"inbound/{feed}/")) for feed in FEEDS]
    return core.union_all(*feeds)


def arrivals_departures(lines: DataFrame) -> DataFrame:
    """Late arrivals per destination and late departures per origin, co-grouped.

    Each side is counted first, so every list holds one pre-aggregated
    value and no key's list can grow with the data.
    """
    records = with_flight_fields(lines)
    arrivals = records.where(is_late("arr_delay")).groupBy(F.col("dest").alias("key")).agg(F.count(F.lit(1)).alias("value"))
    departures = records.where(F.col("dep_delay") > 0).groupBy(F.col("origin").alias("key")).agg(
        F.count(F.lit(1)).alias("value")
    )
    grouped = core.cogroup_by_key({"arrivals": arrivals, "departures": departures})
    return grouped.withColumnRenamed("key", "airport")


@job
def cogroup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-arrival and late-departure counts co-grouped per airport."""
    return arrivals_departures(_lines(spark, tables_dir))


@job
def unwrap_first(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The co-grouped counts with each list replaced by its first element."""
    return nested.unwrap_first(arrivals_departures(_lines(spark, tables_dir)), ["arrivals", "departures"], strict)


def cogrouped_report(lines: DataFrame) -> DataFrame:
    """The delay report as a co-group of its count and sum branches: ``airport, Qtd_Atrasos, Tempo_Atrasos``.

    Both branches come from one aggregate, then each value is wrapped in a
    one-element list, which is what co-grouping two per-key aggregates over
    the same keys yields.
    """
    records = with_flight_fields(skip_first_lines(lines))
    report = delay_report(records)
    return report.select(
        "airport",
        F.array("delay_count").alias("Qtd_Atrasos"),
        F.array("delay_minutes").alias("Tempo_Atrasos"),
    )


@job
def nest_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows as ``airport`` plus a nested record of the tagged lists."""
    grouped = cogrouped_report(_lines(spark, tables_dir))
    return nested.nest_record(grouped, "airport", "airport", "lista", ["Qtd_Atrasos", "Tempo_Atrasos"])


@job
def flatten_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested report rows flattened to ``airport, lista_Qtd_Atrasos, lista_Tempo_Atrasos``."""
    return nested.flatten_nested(nest_record(spark, tables_dir))


@job
def render_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows rendered as Python tuple text and UTF-8 bytes."""
    records = with_flight_fields(skip_first_lines(_lines(spark, tables_dir)))
    text = render.report_text(F.col("airport"), F.col("delay_count"), F.col("delay_minutes"))
    return delay_report(records).select("airport", text.alias("text"), F.encode(text, "UTF-8").alias("payload"))


# Typed load with quarantine.

RECORD_COLUMNS = ["line_id", "file_path", "line_no", *FLIGHT_FIELDS]
VALID, REJECTED = "valid", "rejected"


def classify_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_path", "line_no")) -> DataFrame:
    """Every line with its typed fields and a ``reason`` (null when valid).

    Valid: exactly twelve fields, field 0 a yyyy-mm-dd date and fields 1, 2
    and 5 to 11 strict integers.  Reasons: ``too_few_fields``,
    ``too_many_fields``, ``bad_value``.
    """
    enough = has_at_least_fields("line", 12)
    too_many = has_at_least_fields("line", 13)
    parsed = lines.select(
        *keep, "line", enough.alias("_enough"), too_many.alias("_too_many"), *typed_flight_record("line")
    )
    cols = {name: F.col(name) for name in FLIGHT_FIELDS}
    reason = (
        F.when(~F.col("_enough"), F.lit("too_few_fields"))
        .when(F.col("_too_many"), F.lit("too_many_fields"))
        .when(~record_is_valid(cols, F.lit(True)), F.lit("bad_value"))
    )
    return parsed.select("*", reason.alias("reason")).drop("_enough", "_too_many")


def valid_flights(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The typed fields of every valid record, beside the columns in ``keep``.

    Fields that a job doesn't use are never parsed.
    """
    return lines.where(is_valid_line("line")).select(*keep, *typed_flight_record("line"))


def write_classified(classified: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write valid records and rejects in one pass, split by an ``outcome`` folder.

    One scan of the input feeds both outputs; readers of either side prune
    the other folder away.  Valid rows do not repeat the raw line.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED))
    out = classified.select("*", outcome.alias("outcome")).withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )
    out.write.mode(mode).partitionBy("outcome").parquet(path)


def valid_records(spark: SparkSession, path: str) -> DataFrame:
    """The typed flights side of a classified load."""
    return spark.read.parquet(path).where(F.col("outcome") == VALID).select(*RECORD_COLUMNS)


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine side of a classified load."""
    return spark.read.parquet(path).where(F.col("outcome") == REJECTED).select(
        "line_id", "file_path", "line_no", "line", "reason"
    )


@job
def load_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flight records of every valid line; invalid lines go to quarantine."""
    out = fresh_dir(spark, "flight_records")
    write_classified(classify_lines(_lines(spark, tables_dir)), out)
    return valid_records(spark, out)


@job
def quarantine_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that is not a valid record, with the reason."""
    out = fresh_dir(spark, "flight_records")
    write_classified(classify_lines(_lines(spark, tables_dir)), out)
    return rejected_lines(spark, out)


# Per-file audit.


def audit_files(lines: DataFrame) -> DataFrame:
    """One row per file: line counts and whether its first line is a real record.

    A hot file is no problem: every measure is a sum or a boolean "any",
    so tasks combine their share before the shuffle.
    """
    records = with_flight_fields(lines)
    usable = is_usable("arr_delay")
    return records.groupBy("file_path").agg(
        F.any_value("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.btrim("line", F.lit(WHITE_SPACE)) == "").alias("blank_lines"),
        F.count_if(usable).alias("usable_lines"),
        F.count_if(is_late("arr_delay")).alias("late_lines"),
        F.bool_or((F.col("line_no") == 1) & usable).alias("first_line_usable"),
    )


@job
def audit_flight_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation summary per landed flight file."""
    return audit_files(_lines(spark, tables_dir))


# Text sinks.


@job
def sink_text_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every flight line as a text line in shard files; returns the folder read back."""
    out = fresh_dir(spark, "flight_lines_text")
    write_text_lines(_lines(spark, tables_dir), out, column="line")
    return read_text_lines(spark, out).select("value")


# Reference SQL (DuckDB, over the tables as views of the same names).

_RECORDS = sql_flight_records("flight_file_lines")

ORIGIN_AND_DEST_PER_LINE_SQL = f"SELECT line_id, origin, dest FROM ({_RECORDS})"

DEST_DELAY_PAIRS_SQL = f"SELECT line_id, dest AS key, arr_delay AS value FROM ({_RECORDS}) WHERE arr_delay IS NOT NULL"

LINES_FROM_LAX_SQL = f"SELECT line_id, line FROM ({_RECORDS}) WHERE origin = 'LAX'"

LATE_LINES_SQL = f"SELECT line_id, arr_delay FROM ({_RECORDS}) WHERE arr_delay > 0"

FIELDS_PER_LINE_SQL = "SELECT line_id, string_split(line, ',') AS fields FROM flight_file_lines"

TYPED_FIELDS_PER_LINE_SQL = f"SELECT line_id, dest, arr_delay, air_time FROM ({_RECORDS})"

LATE_AIR_TIME_PER_DEST_SQL = f"""
SELECT dest AS airport, sum(air_time) AS air_minutes FROM ({_RECORDS})
WHERE arr_delay > 0 AND air_time IS NOT NULL GROUP BY dest
"""

LATE_COUNT_PER_DEST_SQL = f"SELECT dest AS airport, count(*) AS late_count FROM ({_RECORDS}) WHERE arr_delay > 0 GROUP BY dest"

FEED_LINES_SQL = """
SELECT file_path, line_no, line FROM flight_file_lines WHERE starts_with(file_path, 'inbound/feed_east/')
UNION ALL SELECT file_path, line_no, line FROM flight_file_lines WHERE starts_with(file_path, 'inbound/feed_west/')
UNION ALL SELECT file_path, line_no, line FROM flight_file_lines WHERE starts_with(file_path, 'inbound/feed_partner/')
"""

_ARRIVALS_DEPARTURES = f"""
WITH a AS (SELECT dest AS airport, count(*) AS n FROM ({_RECORDS}) WHERE arr_delay > 0 GROUP BY dest),
d AS (SELECT origin AS airport, count(*) AS n FROM ({_RECORDS}) WHERE dep_delay > 0 GROUP BY origin)
SELECT coalesce(a.airport, d.airport) AS airport, a.n AS arrivals, d.n AS departures
FROM a FULL OUTER JOIN d ON a.airport IS NOT DISTINCT FROM d.airport
"""

ARRIVALS_DEPARTURES_LISTS_SQL = f"""
SELECT airport,
  CASE WHEN arrivals IS NULL THEN []::BIGINT[] ELSE [arrivals] END AS arrivals,
  CASE WHEN departures IS NULL THEN []::BIGINT[] ELSE [departures] END AS departures
FROM ({_ARRIVALS_DEPARTURES})
"""

ARRIVALS_DEPARTURES_FIRST_SQL = f"SELECT airport, arrivals, departures FROM ({_ARRIVALS_DEPARTURES})"

_REPORT = sql_flight_records("(SELECT * FROM flight_file_lines WHERE line_no > 1)")

NESTED_REPORT_SQL = f"""
SELECT dest AS airport, {{'Qtd_Atrasos': [count(*)], 'Tempo_Atrasos': [sum(arr_delay)::BIGINT]}} AS lista
FROM ({_REPORT}) WHERE arr_delay > 0 GROUP BY dest
"""

RENDERED_REPORT_SQL = f"""
SELECT airport, text, encode(text) AS payload FROM (
  SELECT airport, {sql_report_text("airport", "delay_count", "delay_minutes")} AS text FROM (
    SELECT dest AS airport, count(*) AS delay_count, sum(arr_delay)::BIGINT AS delay_minutes
    FROM ({_REPORT}) WHERE arr_delay > 0 GROUP BY dest))
"""

RENDERED_REPORT_LINES_SQL = f"SELECT text AS value FROM ({RENDERED_REPORT_SQL})"

FLATTENED_REPORT_SQL = f"""
SELECT dest AS airport, [count(*)] AS lista_Qtd_Atrasos, [sum(arr_delay)::BIGINT] AS lista_Tempo_Atrasos
FROM ({_REPORT}) WHERE arr_delay > 0 GROUP BY dest
"""

_DATE_OK = "(regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(f[1] AS DATE) IS NOT NULL)"
_INTS_OK = " AND ".join(f"{sql_strict_integer(f'f[{i}]')} IS NOT NULL" for i in (2, 3, 6, 7, 8, 9, 10, 11, 12))
_CLASSIFIED = f"""
SELECT *, CASE WHEN len(f) < 12 THEN 'too_few_fields' WHEN len(f) > 12 THEN 'too_many_fields'
  WHEN NOT ({_DATE_OK} AND {_INTS_OK}) THEN 'bad_value' END AS reason
FROM (SELECT *, string_split(line, ',') AS f FROM flight_file_lines)
"""

TYPED_FLIGHT_RECORDS_SQL = f"""
SELECT line_id, file_path, line_no, CAST(f[1] AS DATE) AS flight_date,
  {sql_strict_integer('f[2]')} AS airline_id, {sql_strict_integer('f[3]')} AS flight_number,
  f[4] AS origin, f[5] AS dest, {sql_strict_integer('f[6]')} AS dep_time, {sql_strict_integer('f[7]')} AS dep_delay,
  {sql_strict_integer('f[8]')} AS arr_time, {sql_strict_integer('f[9]')} AS arr_delay,
  {sql_strict_integer('f[10]')} AS air_time, {sql_strict_integer('f[11]')} AS distance, {sql_strict_integer('f[12]')} AS row_id
FROM ({_CLASSIFIED}) WHERE reason IS NULL
"""

REJECTED_FLIGHT_LINES_SQL = f"SELECT line_id, file_path, line_no, line, reason FROM ({_CLASSIFIED}) WHERE reason IS NOT NULL"

FILE_AUDIT_SQL = f"""
SELECT file_path, any_value(landed_at) AS landed_at, count(*) AS total_lines,
  count(*) FILTER (WHERE regexp_full_match(line, '[ \t\n\r\x0B\f]*')) AS blank_lines,
  count(*) FILTER (WHERE arr_delay IS NOT NULL) AS usable_lines,
  count(*) FILTER (WHERE arr_delay > 0) AS late_lines,
  bool_or(line_no = 1 AND arr_delay IS NOT NULL) AS first_line_usable
FROM ({_RECORDS}) GROUP BY file_path
"""

FLIGHT_LINES_AS_TEXT_SQL = "SELECT regexp_replace(line, '\r$', '') AS value FROM flight_file_lines"
