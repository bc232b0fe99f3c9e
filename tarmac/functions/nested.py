"""Nesting, flattening and unwrapping of record columns.

These reshape the co-grouped report ``(airport, {tag: [values]})`` into
flat table rows, and work for any schema:

* ``nest_record`` names a key and gathers other columns into one struct;
* ``flatten_nested`` replaces every struct column by its leaves, joining
  names with ``_`` at any depth;
* ``unwrap_first`` replaces array columns by their first element.

All three only rewrite the projection, so they cost nothing beyond the
expressions themselves and keep the input's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nest_record(df: DataFrame, key: str, key_name: str, nested_name: str, members: list[str]) -> DataFrame:
    """Rows of ``key_name`` plus one struct ``nested_name`` of the ``members`` columns."""
    return df.select(
        F.col(key).alias(key_name),
        F.struct(*[F.col(m) for m in members]).alias(nested_name),
    )


def _leaves(prefix: str, path: Column, data_type: T.DataType, sep: str) -> list[tuple[str, Column]]:
    if isinstance(data_type, T.StructType):
        out: list[tuple[str, Column]] = []
        for f in data_type.fields:
            out.extend(_leaves(prefix + sep + f.name, path[f.name], f.dataType, sep))
        return out
    return [(prefix, path)]


def flatten_nested(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column by its leaf fields, named ``parent_child``.

    Arrays and maps stay whole; a struct without fields vanishes; when two
    leaves get the same name, the later one in column order wins and takes
    the position of the first.
    """
    chosen: dict[str, Column] = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StructType):
            for name, expr in _leaves(f.name, F.col(f.name), f.dataType, sep):
                chosen[name] = expr
        else:
            chosen[f.name] = F.col(f.name)
    return df.select(*[expr.alias(name) for name, expr in chosen.items()])


def unwrap_first(df: DataFrame, columns: list[str] | None = None, strict: bool = True) -> DataFrame:
    """Replace array columns by their first element.

    ``columns`` defaults to every array column.  An empty (or null) list
    gives null, unless ``strict``, in which case the query fails on it.
    """
    arrays = {f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)}
    targets = set(columns) if columns is not None else arrays
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in targets:
            first = F.get(c, 0)
            if strict:
                first = F.when(F.size(c) > 0, first).otherwise(
                    F.raise_error(F.concat(F.lit(f"unwrap_first: empty list in column {f.name}"), F.lit("")))
                )
            out.append(first.alias(f.name))
        else:
            out.append(c)
    return df.select(*out)
