"""The current record of every flight, merged from landed files.

Files are landed again under other feeds, records are written twice, and later
files correct earlier ones.  A report over the lines counts all of them; over
this table it counts each flight once, as its newest record says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans.flights import REJECTED, VALID, TYPED_FLIGHT_RECORDS_SQL, classify_lines, write_classified
from tarmac.session import fresh_dir, job
from tarmac.sources import tables
from tarmac.sources.keyed import CurrentRows

FLIGHT_KEY = ("flight_date", "airline_id", "flight_number", "origin", "dest")
CURRENT_FLIGHTS = (
    "flight_date date, airline_id bigint, flight_number bigint, origin string, dest string, dep_time bigint, dep_delay bigint, "
    "arr_time bigint, arr_delay bigint, air_time bigint, distance bigint, line_id bigint, landed_at timestamp"
)


def current_flights(path: str) -> CurrentRows:
    """The table of current flight records at ``path``: the last landed line of a flight counts."""
    return CurrentRows(path, CURRENT_FLIGHTS, FLIGHT_KEY, ("landed_at", "line_id"), "flight_date")


def merge_landed_lines(lines: DataFrame, table: CurrentRows, classified_dir: str) -> None:
    """Merge newly landed lines into ``table``.

    ``classified_dir`` receives the typed lines and, under ``outcome=rejected``,
    those that are no valid records, with the reason.
    """
    classified = classify_lines(lines, keep=("line_id", "file_path", "line_no", "landed_at"))
    write_classified(classified, classified_dir)
    stored = lines.sparkSession.read.schema(classified.schema.add("outcome", "string")).parquet(classified_dir)
    table.merge(stored.where(F.col("outcome") == VALID))


def rejected_lines(spark: SparkSession, classified_dir: str) -> DataFrame:
    """The lines that a merge has rejected, with the reason."""
    stored = spark.read.parquet(classified_dir).where(F.col("outcome") == REJECTED)
    return stored.select("line_id", "file_path", "line_no", "line", "reason")


@job
def merge_flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of every flight, after merging the landed files in two runs, earlier ones first."""
    out = fresh_dir(spark, "current_flights")
    lines = tables.flight_file_lines(spark, tables_dir)
    span = lines.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last")).first()
    table = current_flights(f"{out}/flights")
    if span["first"] is not None:
        middle = F.lit(span["first"] + (span["last"] - span["first"]) / 2)
        for run, landed in enumerate((F.col("landed_at") <= middle, F.col("landed_at") > middle)):
            merge_landed_lines(lines.where(landed), table, f"{out}/classified-{run}")
    return table.read(spark)


# Reference SQL (DuckDB, over the tables as views of the same names).

CURRENT_FLIGHTS_SQL = f"""
SELECT flight_date, airline_id, flight_number, origin, dest, dep_time, dep_delay, arr_time, arr_delay, air_time, distance, line_id, landed_at
FROM ({TYPED_FLIGHT_RECORDS_SQL}) JOIN (SELECT line_id, landed_at FROM flight_file_lines) USING (line_id)
QUALIFY row_number() OVER (PARTITION BY flight_date, airline_id, flight_number, origin, dest ORDER BY landed_at DESC, line_id DESC) = 1
"""
