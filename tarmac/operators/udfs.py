"""Caller-supplied Python functions, run on the executors.

These are the only operators that evaluate Python per row.  Results cross
the JVM/Python boundary in Arrow batches (``useArrow=True``), and every
other operator in the package stays in generated JVM code.  All three work
on batch and streaming DataFrames.

* ``map_rows``: one result per input row;
* ``filter_rows``: keep a row when the predicate's result is truthy (false,
  None and a raised-to-null result drop it);
* ``flat_map_rows``: a function returning zero or more output rows per
  input row, run over Arrow batches of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_rows(df: DataFrame, fn: Callable, return_type: T.DataType | str, inputs: list[str], name: str, keep: Iterable[str] = ()) -> DataFrame:
    """``keep`` columns plus ``name`` = ``fn(*inputs)`` for every row."""
    mapped = F.udf(fn, return_type, useArrow=True)(*[F.col(c) for c in inputs])
    return df.select(*keep, mapped.alias(name))


def truthy(fn: Callable) -> Callable:
    """Wrap a predicate so its result is a plain bool: None and falsy become False."""

    def check(*args):
        result = fn(*args)
        return bool(result) if result is not None else False

    return check


def filter_rows(df: DataFrame, predicate: Callable, inputs: list[str]) -> DataFrame:
    """Rows for which ``predicate(*inputs)`` is truthy."""
    keep: Column = F.udf(truthy(predicate), T.BooleanType(), useArrow=True)(*[F.col(c) for c in inputs])
    return df.where(keep)


# Arrow types of the output columns a flat-map function may produce.
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "double": pa.float64(),
    "float": pa.float32(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def flat_map_rows(df: DataFrame, fn: Callable, output_schema: str, inputs: list[str]) -> DataFrame:
    """Rows returned by ``fn(*inputs)`` for every input row.

    ``fn`` returns an iterable of tuples matching ``output_schema`` (a DDL
    string of simple column types), or None for no rows.  Input and output
    cross to Python in Arrow batches (``mapInArrow``); the function still
    sees one row at a time.
    """
    schema = T.DataType.fromDDL(output_schema)
    fields = [(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in fields]
            for args in zip(*(batch.column(c).to_pylist() for c in inputs)):
                for row in fn(*args) or ():
                    for out, value in zip(columns, row):
                        out.append(value)
            arrays = [pa.array(values, type=t) for values, (_, t) in zip(columns, fields)]
            yield pa.RecordBatch.from_arrays(arrays, names=[n for n, _ in fields])

    return df.select(*inputs).mapInArrow(run, schema)
