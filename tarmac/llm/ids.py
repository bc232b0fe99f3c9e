"""Ids for rows that lack one, so that joins on doc_id don't lose them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MADE_UP = 1 << 62


def fill_ids(documents: DataFrame) -> DataFrame:
    """(doc_id, text), where rows without doc_id have one that follows from the text.

    Made-up ids are larger than any that documents should have, and rows with
    equal texts share them.
    """
    made_up = F.lit(_MADE_UP) + F.shiftrightunsigned(F.xxhash64("text"), 2)
    return documents.select(F.coalesce(F.col("doc_id").cast("long"), made_up).alias("doc_id"), "text")


def given_id(name: str = "doc_id") -> Column:
    """The id as it was before ``fill_ids``: null where it is made up."""
    return F.when(F.col(name) < _MADE_UP, F.col(name)).alias(name)
