"""From raw documents to a training mix, in five stages.

``run`` applies the stages in order.  Each takes (spark, docs, tables_dir) and
works on all documents that the stage before it kept; the result of each is
written to the shared checkpoint folder before the next one reads it, so a lost
executor costs one stage at most.

Stages tell documents apart by doc_id: rows that repeat one stay or go together.
Rows without doc_id are told apart by their text and source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import contamination, exact, mixture, quality, similar
from tarmac.llm.queries import DECISION_SCORE, read_table
from tarmac.session import configure, materialize, passing_tables


_MIX = ["size", "source_size", "target", "taken"]


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id for every row; made-up ones are negative, and follow from the row."""
    made_up = -1 - F.shiftrightunsigned(F.xxhash64("text", "source"), 1)
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), made_up))


def _keep(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``ids``, found in ``_named(docs)``, lists."""
    named = _named(docs.withColumn("_doc_id", F.col("doc_id")))
    kept = named.join(ids.select("doc_id"), "doc_id", "left_semi")
    return kept.withColumn("doc_id", F.col("_doc_id")).select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    configure(spark)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = quality.score_quality(_named(docs), quality.train_quality(docs, labels))
    return _keep(docs, scores.where(F.col("score") >= DECISION_SCORE))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of exact copies."""
    configure(spark)
    with passing_tables(spark):
        kept = materialize(exact.find_copies(_named(docs)).where("kept").select("doc_id"), "kept", keep=True)
    return _keep(docs, kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    configure(spark)
    with passing_tables(spark):
        groups = similar.group_similar(_named(docs), words=5, percent=80)
        kept = materialize(groups.where("doc_id = component_id").select("doc_id"), "kept", keep=True)
    return _keep(docs, kept)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items in a twentieth of their words or more."""
    configure(spark)
    found = contamination.find_contamination(_named(docs), read_table(spark, tables_dir, "benchmark"))
    return _keep(docs, found.where(~contamination.is_contaminated()))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of the mix, with the number of words it takes from each.

    Adds size, source_size, target and taken, in place of columns of these names.
    """
    configure(spark)
    docs = _named(docs.drop(*_MIX))
    taken = mixture.mix_sources(docs).where("taken > 0").select("doc_id", *_MIX)
    return docs.join(taken.dropDuplicates(["doc_id"]), "doc_id")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_to_targets),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), "stage")
    return docs
