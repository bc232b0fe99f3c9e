"""The corpus operators over a folder of tables, with production settings.

Each function takes (spark, tables_dir) and covers every row of its tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import contamination, exact, html, mixture, passages, quality, secrets, similar, tokens, toxicity
from tarmac.session import configure

DECISION_SCORE = 0.3


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Documents that no model learns from, by the checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def _judged(scores: DataFrame, held: Column) -> DataFrame:
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= DECISION_SCORE).cast("int").alias("predicted"))


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted.

    A quarter of the labelled documents (held_out) is left out of training,
    to measure the scores on.
    """
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held = held_out(4, 2)
    weights = toxicity.train_toxicity(documents, labels.where(~held).select("doc_id", F.col("toxic").alias("label")))
    return _judged(toxicity.score_toxicity(documents, weights), held)


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted.

    A fifth of the labelled documents (held_out) is left out of training.
    """
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held = held_out(5, 0)
    weights = quality.train_quality(documents, labels.where(~held).select("doc_id", F.col("quality").alias("label")))
    return _judged(quality.score_quality(documents, weights), held)


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and whether that spoils it.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (digest of the
    item ids, sorted as strings and comma-joined), contaminated, spans and
    clean_text (the text without the spans, null where there are none).
    """
    documents, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return contamination.find_contamination(documents, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        contamination.is_contaminated().alias("contaminated"),
        "spans",
        "clean_text",
    )


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix takes from each document."""
    return mixture.mix_sources(read_table(spark, tables_dir, "documents"))


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row stands for each document among its exact copies."""
    return exact.find_copies(read_table(spark, tables_dir, "documents"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar.group_similar(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return tokens.count_tokens(read_table(spark, tables_dir, "documents"), tokens.load_pieces(), tokens.load_word_rule())


def find_repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages of 50 words or more that occur elsewhere too."""
    return passages.find_repeated_passages(read_table(spark, tables_dir, "documents"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in code points."""
    texts = html.extract_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known form, and where all of them are."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    known = [kind for kind in secrets.KINDS if kind != "random"]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, known),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
