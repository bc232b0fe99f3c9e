"""Free-text jobs: tokens, word counts and keyword matches.

Tokens are the pieces of a line split at every single space: tabs,
carriage returns and punctuation stay inside tokens, case and Unicode form
are kept, and two spaces in a row or an empty line give an empty token.
Matching is exact, code point for code point, so ``Um``, ``um,`` and the
decomposed form of a word do not match ``um``.

Word lists are small tables, which Spark broadcasts to the token scan; a list
too large for that is joined by a shuffle.  Counting tokens is a
partial-then-final aggregate, so a very common token is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import core
from tarmac.session import fresh_dir, job, materialize
from tarmac.sources import tables
from tarmac.sources.text import read_text_lines, write_text_lines


def tokens(lines: DataFrame, text: str = "line") -> DataFrame:
    """``line_id, position, token`` for every token of every line."""
    return core.flat_map_tokens(lines, text, " ", keep=("line_id",))


def list_words(keywords: DataFrame, list_name: str) -> DataFrame:
    """The distinct non-null words of one keyword list, as column ``word``."""
    chosen = keywords.where((F.col("list_name") == F.lit(list_name)) & F.col("word").isNotNull())
    return chosen.select("word").distinct()


def keyword_occurrences(lines: DataFrame, keywords: DataFrame, list_name: str) -> DataFrame:
    """Every token equal to a word of ``list_name``: ``line_id, position, token``."""
    return core.filter_in_list(tokens(lines), list_words(keywords, list_name), "token", "word")


def token_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token (the empty token included)."""
    return tokens(lines).groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def keyword_counts(lines: DataFrame, keywords: DataFrame, list_name: str) -> DataFrame:
    """Occurrences of each word of a list in the text; 0 for words never seen.

    Only tokens on the list are counted, so no other token is shuffled.
    """
    words = list_words(keywords, list_name)
    counts = keyword_occurrences(lines, keywords, list_name).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("occurrences"))
    joined = words.join(counts, "word", "left")
    return joined.select("word", F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"))


# Registered jobs.


@job
def flat_map_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token of the free text."""
    return tokens(tables.text_lines(spark, tables_dir))


@job
def filter_in_list(spark: SparkSession, tables_dir: str, list_name: str = "numbers") -> DataFrame:
    """Tokens that exactly match a word of the keyword list ``list_name``."""
    return keyword_occurrences(
        tables.text_lines(spark, tables_dir), tables.keyword_lists(spark, tables_dir), list_name
    )


@job
def token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count over all free-text lines."""
    return token_counts(tables.text_lines(spark, tables_dir))


@job
def keyword_count(spark: SparkSession, tables_dir: str, list_name: str = "numbers") -> DataFrame:
    """Occurrences of each word of a keyword list, zero included."""
    return keyword_counts(tables.text_lines(spark, tables_dir), tables.keyword_lists(spark, tables_dir), list_name)


@job
def keyword_extract(spark: SparkSession, tables_dir: str, list_name: str = "default", output_dir: str | None = None) -> DataFrame:
    """Every occurrence of the listed words; each is also written as a text line."""
    found = materialize(
        keyword_occurrences(tables.text_lines(spark, tables_dir), tables.keyword_lists(spark, tables_dir), list_name),
        "keyword_occurrences",
    )
    write_text_lines(found, output_dir or fresh_dir(spark, "keyword_extract"), column="token")
    return found


def tokenize_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Split every line of the text files under ``input_dir`` into tokens and
    write one token per line under ``output_dir``; returns the output read back."""
    lines = read_text_lines(spark, input_dir)
    pieces = lines.select(F.explode(F.split("value", " ", -1)).alias("value"))
    write_text_lines(pieces, output_dir)
    return read_text_lines(spark, output_dir).select("value")


def extract_keywords_from_files(spark: SparkSession, input_dir: str, output_dir: str, words: tuple[str, ...] = ("quatro", "um")) -> DataFrame:
    """Write every token that equals one of ``words`` as a line under ``output_dir``.

    Reads all text files under ``input_dir``; returns the output read back.
    """
    pieces = read_text_lines(spark, input_dir).select(F.explode(F.split("value", " ", -1)).alias("value"))
    write_text_lines(pieces.where(F.col("value").isin(*words)), output_dir)
    return read_text_lines(spark, output_dir).select("value")


# Reference SQL (DuckDB, over the tables as views of the same names).

TOKENS_SQL = """
SELECT line_id, CAST(i - 1 AS INTEGER) AS position, token FROM (
  SELECT line_id, unnest(string_split(line, ' ')) AS token, generate_subscripts(string_split(line, ' '), 1) AS i
  FROM text_lines)
"""

NUMBER_WORD_TOKENS_SQL = f"""
SELECT t.* FROM ({TOKENS_SQL}) t
WHERE t.token IN (SELECT word FROM keyword_lists WHERE list_name = 'numbers' AND word IS NOT NULL)
"""

DEFAULT_WORD_TOKENS_SQL = f"""
SELECT t.* FROM ({TOKENS_SQL}) t
WHERE t.token IN (SELECT word FROM keyword_lists WHERE list_name = 'default' AND word IS NOT NULL)
"""

TOKEN_COUNTS_SQL = f"SELECT token, count(*) AS occurrences FROM ({TOKENS_SQL}) GROUP BY token"

NUMBER_WORD_COUNTS_SQL = f"""
SELECT w.word, coalesce(c.occurrences, 0)::BIGINT AS occurrences
FROM (SELECT DISTINCT word FROM keyword_lists WHERE list_name = 'numbers' AND word IS NOT NULL) w
LEFT JOIN ({TOKEN_COUNTS_SQL}) c ON c.token = w.word
"""

KEYWORD_LINES_SQL = """
SELECT value FROM (SELECT unnest(string_split(regexp_replace(line, '\\r$', ''), ' ')) AS value FROM text_lines) WHERE value IN ('quatro', 'um')
"""

TOKEN_LINES_SQL = """
SELECT unnest(string_split(regexp_replace(line, '\\r$', ''), ' ')) AS value FROM text_lines
"""
