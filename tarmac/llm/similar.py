"""Near-duplicate texts: an exact Jaccard join over word shingles.

Similar sets share most of their shingles, so they must also share some of the
first few in a common order, rarest first: their prefixes.  A prefix that is
longer by n shingles must have n more in common.  A document whose prefix has
frequent shingles would meet many others there, so it gets a longer prefix and
a higher level, and only documents that share that many prefix shingles are
compared in full.

Groups of near copies aren't written out pair by pair.  In each bucket of
documents with one prefix shingle, the first is compared with the rest and
leaves.  That is repeated while it joins many of them, and buckets whose
members all belong together are done.  What is left is compared in blocks of
bounded size, where a task counts the common shingles of all its documents at
once.  So every pair is either compared or already in one group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.components import connect
from tarmac.llm.ids import fill_ids, given_id
from tarmac.llm.words import hash_texts, mix, shingle_set
from tarmac.session import materialize, passing_tables

LEVELS = (1 / 16, 1 / 8, 1 / 4)  # prefix shingles to share, as parts of those that similar sets share
# Frequent shingles whose counts steer the order of prefixes; others count as rare.
FREQUENT = 200_000
_FLUSH = 2_000_000
BLOCK = 512  # documents of a bucket on each side of a block comparison


def _sets(texts, words: int):
    """The shingle set of each text; empty for texts without words."""
    for _, hashes, bounds in hash_texts(texts):
        for i in range(len(bounds) - 1):
            yield shingle_set(hashes[bounds[i] : bounds[i + 1]], words)


def frequent_shingles(documents: DataFrame, words: int, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """(sorted shingle hashes, document counts) of the most frequent shingles.

    Each task counts all its documents and passes on what is common there.
    The counts only decide which shingles prefixes start with; the join is
    exact under any order.
    """

    def count(batches):
        waiting, size = [], 0

        def flush():
            keys, counts = np.unique(np.concatenate(waiting), return_counts=True)
            common = counts > 2
            return pa.RecordBatch.from_arrays([pa.array(keys[common].view(np.int64)), pa.array(counts[common])], ["shingle", "n"])

        for batch in batches:
            for found in _sets(batch["text"].to_pylist(), words):
                waiting.append(found)
                size += len(found)
                if size > _FLUSH:
                    yield flush()
                    waiting, size = [], 0
        if waiting:
            yield flush()

    counts = documents.selectExpr("cast(text AS binary) AS text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = counts.orderBy(F.desc("n"), "shingle").limit(most).toArrow()
    keys = table["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy()[order]


def _prefix(shingles: np.ndarray, percent: int, keys: np.ndarray, counts: np.ndarray) -> tuple[int, np.ndarray]:
    """(level, prefix) of a set, by the estimated number of documents to meet."""
    at = np.searchsorted(keys, shingles)
    at[at == len(keys)] = 0
    others = np.where(keys[at] == shingles, counts[at], 0) if len(keys) else np.zeros(len(shingles), int)
    order = np.lexsort((shingles, others))
    needed = (percent * len(shingles) + 99) // 100
    levels = np.unique((needed * np.array(LEVELS)).astype(int).clip(1))
    sizes = len(shingles) - needed + levels
    cost = np.cumsum(others[order])[sizes - 1] / levels + sizes
    best = int(np.argmin(cost))
    return int(levels[best]), shingles[order[: sizes[best]]]


def _signatures(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, level, prefix) of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, words))

    def sign(batches):
        keys, counts = shared.value
        for batch in batches:
            rows = []
            for found in _sets(batch["text"].to_pylist(), words):
                if len(found):
                    set_key = int(mix(np.bitwise_xor.reduce(mix(found)) + found.sum(dtype=np.uint64)[None]).view(np.int64)[0])
                    level, prefix = _prefix(found, percent, keys, counts)
                    # Prefixes only filter, so four bytes a shingle do; where two become equal, fewer are asked for.
                    short = prefix.astype(np.uint32)
                    rows.append((len(found), set_key, level - len(short) + len(np.unique(short)), short))
                else:
                    rows.append((0, None, 0, found.astype(np.uint32)))
            sizes, set_keys, levels, prefixes = zip(*rows, strict=True) if rows else ((), (), (), ())
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(set_keys, pa.int64()), pa.array(levels, pa.int32())]
            columns.append(pa.array([p.view(np.int32) for p in prefixes], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "level", "prefix"])

    schema = "doc_id long, n_shingles long, set_key long, level int, prefix array<int>"
    return materialize(documents.selectExpr("doc_id", "cast(text AS binary) AS text").mapInArrow(sign, schema), "signatures")


def _shingles_of(documents: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles) of the documents listed in ``ids``, from their texts.

    Few documents get past their prefixes, so only theirs are built and moved.
    """

    def collect(batches):
        for batch in batches:
            found = [s.view(np.int64) for s in _sets(batch["text"].to_pylist(), words)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    texts = documents.selectExpr("doc_id", "cast(text AS binary) AS text").join(ids, "doc_id", "left_semi")
    return texts.mapInArrow(collect, "doc_id long, shingles array<long>")


def _similar(pairs: DataFrame, signatures: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""

    def side(name: str, table: DataFrame) -> DataFrame:
        return table.select(*(F.col(c).alias(name if c == "doc_id" else f"{c}_{name}") for c in table.columns))

    short = signatures.select("doc_id", "n_shingles", "level", "prefix")
    # Written first, so that their size is known and short lists of pairs are broadcast.
    likely = (
        materialize(pairs.distinct(), "pairs")
        .join(side("a", short), "a")
        .join(side("b", short), "b")
        .where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
        .where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= F.least("level_a", "level_b"))
        .select("a", "b")
    )
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - F.col("common")
    likely = materialize(likely, "likely")
    ids = materialize(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "likely-ids")
    shingles = materialize(_shingles_of(documents, ids, words), "shingles")
    full = likely.join(side("a", shingles), "a").join(side("b", shingles), "b").withColumn("common", common)
    return full.where(100 * F.col("common") >= percent * union).select("a", "b")


def _buckets(signatures: DataFrame, percent: int) -> DataFrame:
    """(bucket, doc_id, n_shingles): sets of documents that share a shingle of their shortest prefixes and may be of similar size.

    Sizes fall into bands so wide that similar sets lie in the same or in
    neighbouring ones, and each bucket covers two bands.  So a passage that
    texts of all lengths repeat doesn't bring them all together.  Copies of a
    passage share many shingles; equal sets are one bucket.
    """
    shortest = F.col("n_shingles") - F.floor((percent * F.col("n_shingles") + 99) / 100) + 1
    tokens = signatures.select(F.explode(F.slice("prefix", 1, shortest.cast("int"))).alias("token"), "doc_id", "n_shingles")
    several = lambda group: F.min("doc_id").over(group) < F.max("doc_id").over(group)
    shared = tokens.withColumn("shared", several(Window.partitionBy("token"))).where("shared")

    # A little wider than the ratio of similar sizes, so that rounding can't part them.
    band = F.floor(F.log("n_shingles") / (1.000001 * math.log(100 / percent))) if percent < 100 else F.col("n_shingles")
    same = Window.partitionBy("token", "band")
    members = shared.select("token", "doc_id", "n_shingles", F.explode(F.array(band, band + 1)).alias("band")).select(
        "doc_id",
        "n_shingles",
        several(same).alias("shared"),
        F.bit_xor(F.xxhash64("doc_id")).over(same).alias("bucket"),
        F.count("*").over(same).alias("size"),
    )
    members = members.where("shared").select(F.xxhash64("bucket", "size").alias("bucket"), "doc_id", "n_shingles")
    return materialize(members.distinct(), "buckets")


def _still_apart(buckets: DataFrame, components: DataFrame) -> tuple[DataFrame, int]:
    """(members of buckets that span several groups, pairs of members in different groups)"""
    in_order = Window.partitionBy("bucket").orderBy("doc_id")
    bucket = Window.partitionBy("bucket")
    left = (
        buckets.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .withColumn("place", F.row_number().over(in_order))
        .withColumn("several", F.min("component").over(bucket) < F.max("component").over(bucket))
    )
    left = materialize(left.where("several").drop("several"), "apart")
    groups = left.groupBy("bucket", "component").agg(F.count("*").cast("double").alias("n"))
    pairs = groups.groupBy("bucket").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
    return left, int(pairs.agg(F.sum("pairs")).first()[0] or 0)


def _first_with_others(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): each bucket's first member with those of other groups and similar size."""
    first = members.where("place = 1").select("bucket", F.col("doc_id").alias("a"), F.col("component").alias("component_a"), F.col("n_shingles").alias("n_a"))
    close = 100 * F.least("n_a", "n_shingles") >= percent * F.greatest("n_a", "n_shingles")
    met = first.join(members, "bucket").where((F.col("component_a") != F.col("component")) & close)
    return met.select("a", F.col("doc_id").alias("b"))


def _common(lists: pa.ListArray) -> np.ndarray:
    """How many values each two of some lists of distinct values have in common."""
    sizes = lists.value_lengths().to_numpy()
    _, column, seen = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sizes)), sizes)[seen[column] > 1]  # the others are common to no two
    _, column = np.unique(column[seen[column] > 1], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        rows, places = np.unique(row[part], return_inverse=True)
        present = np.zeros((len(rows), 4096), np.float32)
        present[places, column[part] - start] = 1
        common[np.ix_(rows, rows)] += present @ present.T
    return common


def _regroup(chosen: DataFrame) -> DataFrame:
    """(chosen, doc_id): groups in which all documents of each set in ``chosen`` meet, with fewer rows.

    Documents that many overlapping sets hold would be moved once for each.
    Where it takes fewer rows, all sets that hang together become one group,
    or one for each two blocks of it.
    """
    first = F.min("doc_id").over(Window.partitionBy("chosen"))
    families = connect(chosen.select(first.alias("a"), F.col("doc_id").alias("b"))).toDF("doc_id", "family")
    placed = chosen.join(families, "doc_id")
    sizes = placed.groupBy("family").agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("documents"))
    sides = F.ceil(F.col("documents") / BLOCK).cast("int")
    sizes = sizes.select("family", sides.alias("sides"), (F.col("documents") * sides <= F.col("rows")).alias("together"))
    apart = placed.join(sizes.where("NOT together"), "family", "left_semi").select("chosen", "doc_id")
    side = ((F.row_number().over(Window.partitionBy("family").orderBy("doc_id")) - 1) / BLOCK).cast("int")
    blocks = families.join(sizes.where("together"), "family").select("family", "doc_id", side.alias("side"), "sides")
    blocks = blocks.select("*", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("other"))
    pair = F.xxhash64("family", F.least("side", "other"), F.greatest("side", "other"))
    return apart.unionByName(blocks.select(pair.alias("chosen"), "doc_id"))


def _compare_blocks(members: DataFrame, signatures: DataFrame, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all similar members of each bucket, without listing all pairs."""
    block = ["bucket", "low", "high"]

    def choose(table: pa.Table) -> pa.Table:
        """Members that share enough of their prefixes with one of another group."""
        level, size, group = (table[c].to_numpy() for c in ("level", "n_shingles", "component"))
        likely = _common(table["prefix"].combine_chunks()) >= np.minimum(level[:, None], level[None, :])
        likely &= 100 * np.minimum(size[:, None], size[None, :]) >= percent * np.maximum(size[:, None], size[None, :])
        likely &= group[:, None] != group[None, :]
        return table.select([*block, "doc_id"]).filter(pa.array(likely.any(axis=1)))

    def compare(table: pa.Table) -> pa.Table:
        lists = table["shingles"].combine_chunks()
        common, sizes = _common(lists), lists.value_lengths().to_numpy()
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, True)
        smallest = np.arange(len(sizes))
        while True:
            found = np.where(linked, smallest[None, :], len(sizes)).min(axis=1)
            if (found == smallest).all():
                break
            smallest = found
        ids = table["doc_id"].to_numpy()
        return pa.table({"a": ids[smallest], "b": ids}).filter(pa.array(smallest != np.arange(len(sizes))))

    side = F.floor((F.col("place") - 1) / BLOCK).cast("int")
    sides = F.max(side).over(Window.partitionBy("bucket"))
    others = F.explode(F.sequence(F.lit(0), "sides")).alias("other")
    placed = members.select("bucket", "doc_id", "component", side.alias("side"), sides.alias("sides")).select("*", others)
    blocks = placed.select("bucket", "doc_id", "component", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    signed = blocks.join(signatures.select("doc_id", "n_shingles", "level", "prefix"), "doc_id")
    chosen = signed.groupBy(*block).applyInArrow(choose, "bucket long, low int, high int, doc_id long")
    # Documents that share many prefix shingles are chosen together in many buckets; once is enough.
    same = Window.partitionBy(*block)
    chosen = chosen.select("doc_id", F.xxhash64(F.bit_xor(F.xxhash64("doc_id")).over(same), F.count("*").over(same)).alias("chosen")).distinct()
    chosen = materialize(_regroup(materialize(chosen, "likely")), "regrouped")
    shingles = _shingles_of(documents, materialize(chosen.select("doc_id").distinct(), "likely-ids"), words)
    return chosen.join(shingles, "doc_id").groupBy("chosen").applyInArrow(compare, "a long, b long")


def group_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A document's set holds its distinct shingles of ``words`` words, or all its
    words as one shingle if it has fewer.  Documents link when
    100 * intersection >= ``percent`` * union; ``component_id`` is the
    smallest doc_id that links lead to.  Null texts and texts without words
    link with nothing.  Rows that repeat a doc_id count as one document.  Rows
    without doc_id link like all others; where only such rows hang together,
    component_id is a made-up number of 2^62 or more.
    """
    spark, documents = documents.sparkSession, fill_ids(documents)
    signatures = _signatures(documents, words, percent)
    # Equal sets are one class from here on, whatever their number.
    classes = signatures.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    components = spark.createDataFrame([], "node long, component long")
    with passing_tables(spark):
        buckets = _buckets(signatures.join(classes.select("doc_id"), "doc_id", "left_semi"), percent)
        before, (left, apart) = None, _still_apart(buckets, components)
        while apart:
            with passing_tables(spark):
                if before is None or apart < before / 2:
                    links = _similar(_first_with_others(left, percent), signatures, documents, words, percent)
                    rest = left.where("place > 1").select("bucket", "doc_id", "n_shingles")
                else:
                    links, rest = _compare_blocks(left, signatures, documents, words, percent), None
                known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
                components = materialize(connect(links.unionByName(known)), "components", keep=True)
            if rest is None:
                break
            before, (left, apart) = apart, _still_apart(rest, components)

    named = signatures.join(classes.withColumnRenamed("doc_id", "first"), "set_key", "left")
    named = named.join(components.withColumnRenamed("node", "first"), "first", "left")
    return named.select(given_id(), "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
