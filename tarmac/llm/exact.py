"""Exact duplicates, found batch by batch against immutable snapshots.

A snapshot is a table with one row per distinct text seen so far; beside it
lie static filters, one per range of digests.  The texts of a new batch are
first grouped among themselves.  The filters then screen the distinct ones:
what they have never seen is new without a lookup, and only the rest is joined
with the snapshot, where whole digests and lengths are compared byte by byte.

Two texts are copies when they are identical without ASCII white space.  Null
counts as empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.fuse import build_filter, may_contain
from tarmac.session import materialize

FILTER_KEYS = 400_000  # distinct texts per filter, about; a filter takes nine bits for each


def fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, row, n_points, digest): a number for each row, code points, and SHA-256 of the text without white space.

    Row numbers hold only once the result is written.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")
    row = F.monotonically_increasing_id().alias("row")
    return documents.select("doc_id", row, F.length(text).alias("n_points"), F.unhex(F.sha2(bare, 256)).alias("digest"))


def group_copies(prints: DataFrame) -> DataFrame:
    """(digest, best, group_size): one row per distinct text.

    ``best`` is the row to keep: most code points, then smallest doc_id, null last.
    """
    row = F.struct((-F.col("n_points")).alias("order"), F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    return prints.groupBy("digest").agg(F.min(row).alias("best"), F.count("*").alias("group_size"))


def _keyed(groups: DataFrame, ranges: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.select(F.pmod(F.shiftrightunsigned(key, 32), F.lit(ranges)).cast("int").alias("part"), key.alias("key"), "digest")


def filters_of(snapshot: DataFrame, ranges: int) -> DataFrame:
    """(part, filter): a binary fuse filter over each range of the snapshot's digests."""

    def build(table: pa.Table) -> pa.Table:
        stored = build_filter(table["key"].to_numpy().view(np.uint64))
        return pa.table({"part": table["part"][:1], "filter": pa.array([stored], pa.binary())})

    return _keyed(snapshot, ranges).select("part", "key").groupBy("part").applyInArrow(build, "part int, filter binary")


def screen(incoming: DataFrame, filters: DataFrame, ranges: int) -> DataFrame:
    """Digests of ``incoming`` that the filters may have seen; all others are new."""

    def test(texts: pa.Table, stored: pa.Table) -> pa.Table:
        keys = texts["key"].to_numpy().view(np.uint64)
        seen = may_contain(stored["filter"][0].as_py(), keys) if len(stored) else np.zeros(len(keys), bool)
        return texts.select(["digest"]).filter(pa.array(seen))

    return _keyed(incoming, ranges).groupBy("part").cogroup(filters.groupBy("part")).applyInArrow(test, "digest binary")


def add_batch(snapshot: DataFrame, incoming: DataFrame) -> DataFrame:
    """The next snapshot: ``snapshot`` with the grouped texts of a new batch."""
    ranges = 1 + max(snapshot.count(), incoming.count()) // FILTER_KEYS
    suspects = screen(incoming, filters_of(snapshot, ranges), ranges).withColumn("suspect", F.lit(True))
    screened = incoming.join(suspects, "digest", "left")
    known = screened.where("suspect").select("digest", F.col("best").alias("new_best"), F.col("group_size").alias("new_size"))
    merged = snapshot.join(known, "digest", "full").select(
        "digest",
        F.least("best", "new_best").alias("best"),
        (F.coalesce("group_size", F.lit(0)) + F.coalesce("new_size", F.lit(0))).alias("group_size"),
    )
    return merged.unionByName(screened.where("suspect IS NULL").drop("suspect"))


def find_copies(documents: DataFrame, batches: int = 2) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Documents are taken in ``batches`` by ascending doc_id, as they would
    arrive over time, those without one first; the result doesn't depend on
    their number.  Repeated rows of one doc_id count as rows of their own, and
    exactly one row of each group is kept.
    """
    prints = materialize(fingerprints(documents), "fingerprints")
    cuts = prints.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []
    bounds = [None, *sorted(set(cuts)), None]
    snapshot = None
    for low, high in zip(bounds, bounds[1:], strict=False):
        batch = prints
        if low is not None:
            batch = batch.where(F.col("doc_id") > low)
        if high is not None:
            in_time = F.col("doc_id") <= high
            batch = batch.where(in_time | F.isnull("doc_id") if low is None else in_time)
        groups = materialize(group_copies(batch), "batch")
        snapshot = groups if snapshot is None else materialize(add_batch(snapshot, groups), "snapshot")
    return prints.join(snapshot, "digest").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
