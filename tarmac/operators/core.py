"""Composable dataflow operators on DataFrames.

Each operator is a plain function from DataFrames to a DataFrame, so jobs
chain them with ``DataFrame.transform``.  They are declared with built-in
Spark expressions only; Catalyst pushes filters and prunes columns through
them, and none of them forces a partitioning or collects to the Spark driver.
Stateless operators work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_project(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Exactly one output row per input row, holding the given expressions."""
    return df.select(*columns)


def project_key_value(df: DataFrame, key: Column | str, value: Column | str) -> DataFrame:
    """Project rows to a ``(key, value)`` pair; rows with a null value are dropped.

    ``value`` is usually a strict integer parse, so a null marks a record
    that cannot be used (it belongs in quarantine, not in the pairs).
    """
    pairs = df.select("*", _col(key).alias("key"), _col(value).alias("value"))
    return pairs.where(F.col("value").isNotNull())


def filter_equals(df: DataFrame, column: Column | str, value) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly (case-sensitive, untrimmed)."""
    return df.where(_col(column) == F.lit(value))


def filter_greater_than(df: DataFrame, column: Column | str, threshold) -> DataFrame:
    """Keep rows whose column is strictly above ``threshold``; nulls are dropped."""
    return df.where(_col(column) > F.lit(threshold))


def flat_map_tokens(
    df: DataFrame,
    text: Column | str = "line",
    separator: str = " ",
    keep: Iterable[str] = ("line_id",),
) -> DataFrame:
    """One row per token, with its 0-based ``position`` in the text.

    The text is split at every single ``separator``; nothing else separates
    tokens, so tabs, carriage returns and punctuation stay inside them, and
    two separators in a row or an empty text give an empty token.  A text
    with k separators gives k+1 tokens.
    """
    parts = F.split(_col(text), "\\Q" + separator + "\\E", -1)
    return df.select(*keep, F.posexplode(parts).alias("position", "token"))


def filter_in_list(
    tokens: DataFrame,
    words: DataFrame,
    token: str = "token",
    word: str = "word",
) -> DataFrame:
    """Keep the rows whose ``token`` equals some non-null ``word`` exactly.

    A word listed twice does not duplicate output rows: this is a semi join,
    not an inner join.  Spark broadcasts the word list if its bytes are few;
    otherwise both sides are shuffled on the token.
    """
    distinct_words = words.where(F.col(word).isNotNull()).select(F.col(word).alias("__word")).distinct()
    return tokens.join(distinct_words, F.col(token) == F.col("__word"), "left_semi")


def sum_per_key(df: DataFrame, key: Column | str, value: Column | str, name: str = "total") -> DataFrame:
    """Integer sum of ``value`` per key (partial sums are combined map-side)."""
    return df.groupBy(_col(key).alias("key")).agg(F.sum(_col(value)).alias(name))


def count_per_key(df: DataFrame, key: Column | str, name: str = "count") -> DataFrame:
    """Number of rows per key, whatever their values."""
    return df.groupBy(_col(key).alias("key")).agg(F.count(F.lit(1)).alias(name))


def union_all(*inputs: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept and nothing is shuffled."""
    if not inputs:
        raise ValueError("union_all needs at least one input")
    return reduce(lambda a, b: a.unionByName(b), inputs)


def cogroup_by_key(inputs: Mapping[str, DataFrame], key: str = "key", value: str = "value") -> DataFrame:
    """Co-group keyed collections: one row per key seen in any input.

    Each input holds ``key`` and ``value`` columns.  The output has ``key``
    and one array column per tag, holding every value of that input for the
    key (``[]`` when the key is absent there, never null).  Null keys form
    one group and null values are kept.  Unlike a join this never multiplies
    rows.  The inputs are tagged and unioned, so one shuffle serves all of
    them.  A list holds all values of one key, so pre-aggregate the inputs
    when a key may carry an unbounded number of values.
    """
    if not inputs:
        raise ValueError("cogroup_by_key needs at least one input")
    tags = list(inputs)
    tagged = [
        df.select(
            F.col(key).alias("__key"),
            F.lit(i).alias("__tag"),
            F.struct(F.col(value).alias("v")).alias("__value"),
        )
        for i, df in enumerate(inputs.values())
    ]
    unioned = union_all(*tagged)
    aggs = [
        F.collect_list(F.when(F.col("__tag") == i, F.col("__value"))).alias(tag)
        for i, tag in enumerate(tags)
    ]
    grouped = unioned.groupBy("__key").agg(*aggs)
    return grouped.select(
        F.col("__key").alias(key),
        *[F.transform(F.col(tag), lambda s: s["v"]).alias(tag) for tag in tags],
    )
