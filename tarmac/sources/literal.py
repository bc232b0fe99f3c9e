"""Collections built from rows held by the caller.

Small lookup inputs (a handful of airports, a keyword list typed in a
job's configuration) become DataFrames with an explicit schema, so they
join and union with table data like any other input.  Nothing here is
meant for data that grows: large inputs belong in tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def literal_rows(spark: SparkSession, rows: Iterable, schema: str | T.StructType) -> DataFrame:
    """A DataFrame of the given rows (tuples, or scalars for a one-column schema)."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    single = len(schema.fields) == 1
    data = [(r,) if single and not isinstance(r, (tuple, list)) else tuple(r) for r in rows]
    return spark.createDataFrame(data, schema)
