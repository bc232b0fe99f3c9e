"""Jobs that run caller-supplied Python functions, with the functions the
flight jobs supply: normalising destination codes, matching keywords, and
emitting the airports of each late flight.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.records import sql_flight_records
from tarmac.operators import udfs
from tarmac.plans.text import list_words, tokens
from tarmac.session import job
from tarmac.sources import tables

_STRICT_INT = re.compile(r"[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*")
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def strict_int(text: str | None) -> int | None:
    """Python twin of the strict integer rule: sign and ASCII digits, 64-bit."""
    if text is None:
        return None
    m = _STRICT_INT.fullmatch(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if _LONG_MIN <= value <= _LONG_MAX else None


def normalise_destination(line: str | None) -> str | None:
    """Field 4 of a line, trimmed and upper-cased; None when the line is shorter."""
    if line is None:
        return None
    fields = line.split(",")
    return fields[4].strip().upper() if len(fields) >= 5 else None


def late_flight_airports(line_id: int, line: str | None):
    """``(line_id, 'origin', field 3)`` and ``(line_id, 'dest', field 4)`` of a late flight."""
    if line is None:
        return None
    fields = line.split(",")
    if len(fields) < 9:
        return None
    delay = strict_int(fields[8])
    if delay is None or delay <= 0:
        return None
    return [(line_id, "origin", fields[3]), (line_id, "dest", fields[4])]


def is_listed(token: str | None, listed: str | None):
    """True for a token that is the list's word beside it, None otherwise."""
    return True if token is not None and token == listed else None


# Registered jobs.


@job
def udf_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised destination code of every flight line, by a Python function."""
    lines = tables.flight_file_lines(spark, tables_dir)
    return udfs.map_rows(lines, normalise_destination, "string", ["line"], "dest_norm", keep=["line_id"])


@job
def udf_filter(spark: SparkSession, tables_dir: str, list_name: str = "default") -> DataFrame:
    """Tokens kept by a Python predicate: membership in a keyword list."""
    words = list_words(tables.keyword_lists(spark, tables_dir), list_name).withColumnRenamed("word", "listed")
    toks = tokens(tables.text_lines(spark, tables_dir))
    beside = toks.join(words, toks["token"] == words["listed"], "left")
    return udfs.filter_rows(beside, is_listed, ["token", "listed"]).select(toks.columns)


@job
def udtf_process(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin and destination rows of every late flight, by a Python table function."""
    lines = tables.flight_file_lines(spark, tables_dir).select("line_id", "line")
    return udfs.flat_map_rows(lines, late_flight_airports, "line_id bigint, role string, airport string", ["line_id", "line"])


# Reference SQL (DuckDB, over the tables as views of the same names).

LATE_FLIGHT_AIRPORT_ROWS_SQL = f"""
SELECT line_id, 'origin' AS role, origin AS airport FROM ({sql_flight_records("flight_file_lines")}) WHERE arr_delay > 0
UNION ALL
SELECT line_id, 'dest' AS role, dest AS airport FROM ({sql_flight_records("flight_file_lines")}) WHERE arr_delay > 0
"""
