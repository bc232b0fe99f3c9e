"""Mixing sources to target shares, to the word.

Every source gets a target number of words: its weight's share of the whole
corpus, but no more than a few times its own size.  Documents then lie in
random order along their source, and the mix takes words from the start until
the target is met, passing over the source again where it is too small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import materialize

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
PART_ROWS = 50_000  # documents of a source whose sizes are summed up in one task, about


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add source_no and target to rows of (source, source_size).

    Sources in order of their names, null last, weigh ``weights`` in turn and
    share the sum of all sizes.  What exceeds ``max_epochs`` times a source's
    size goes to the others by weight.  With sources sorted by size over
    weight, those before some point get their limit and those after it the
    same amount per weight, so running sums find the targets.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod("source_no", F.lit(len(weights))) + 1).cast("int"))
    limit = max_epochs * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), "source_no")
    before, onwards = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    return (
        sources.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("per_weight", left / F.sum("weight").over(onwards))
        .withColumn("level", F.max(F.when(F.col("per_weight") * F.col("weight") <= limit, F.col("per_weight"))).over(everything))
        .withColumn("target", F.least(limit.cast("double"), F.col("level") * F.col("weight")))
        .drop("weight", "per_weight", "level")
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken.

    ``size`` counts the text's words (null: 0), ``taken`` the words that the
    mix takes from it: whole passes, and the first words of the one document
    at which the source's target is met.  The order depends on ``seed`` and the
    ids alone, so reruns agree.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = materialize(documents.select("doc_id", "source", words.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("key")), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")), weights, max_epochs)
    sources = sources.withColumn("source_key", F.col("source")).drop("source")

    # Ranges of the random keys, each small enough for one task.
    parts = 1 + F.floor(F.col("rows") / part_rows)
    keyed = sized.join(sources, F.col("source").eqNullSafe(F.col("source_key"))).withColumn(
        "part", F.shiftright(F.shiftrightunsigned("key", 33) * parts, 31)
    )
    ranges = keyed.groupBy("source_no", "part").agg(F.sum("size").alias("part_size"))
    along = Window.partitionBy("source_no").orderBy("part")
    ranges = ranges.select("source_no", "part", (F.sum("part_size").over(along) - F.col("part_size")).alias("part_start"))

    inside = Window.partitionBy("source_no", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("part_start") + F.sum("size").over(inside) - F.col("size")
    budget = F.round("target").cast("long")
    passes = F.floor(budget / F.greatest("source_size", F.lit(1)))
    rest = budget - passes * F.col("source_size") - start
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))
    return keyed.join(ranges, ["source_no", "part"]).select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
