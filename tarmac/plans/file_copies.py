"""Files that were landed again under another feed.

Each file is summed up by hashes of its numbered lines, which tasks add up
before the shuffle, so neither a long file nor many copies meet in one task.
Files with equal names and sums are then compared line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.session import job, materialize
from tarmac.sources import tables

_CONTENT = ["name", "line_count", "sum_1", "sum_2", "sum_3", "sum_4"]


def file_sums(lines: DataFrame) -> DataFrame:
    """One row per file: file_path, feed, name, landed_at, line_count and four sums of its lines' hashes."""
    hashes = [F.xxhash64("line_no", "line"), F.xxhash64("line", "line_no")]
    # Halves of a hash have 32 bits, so the sums stay within 64 bits for files of up to two billion lines.
    halves = [half for h in hashes for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    sums = lines.groupBy("file_path").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("line_count"),
        *[F.sum(half).alias(f"sum_{i}") for i, half in enumerate(halves, 1)],
    )
    feed = F.substring_index(F.substring_index("file_path", "/", 2), "/", -1)
    return sums.select("*", feed.alias("feed"), F.substring_index("file_path", "/", -1).alias("name"))


def copied_files(lines: DataFrame) -> DataFrame:
    """Every file that repeats an earlier landed one of the same name, if they lie in more than one feed.

    Columns: file_path, feed, landed_at, original_path and line_count.  The
    original is the one landed first, then the first by path.
    """
    same = Window.partitionBy(_CONTENT)
    files = file_sums(lines).select(
        "*",
        F.min(F.struct("landed_at", "file_path")).over(same)["file_path"].alias("original_path"),
        (F.min("feed").over(same) != F.max("feed").over(same)).alias("several_feeds"),
    )
    likely = materialize(files.where("several_feeds AND file_path <> original_path"), "likely_copies")
    copies = lines.join(likely.select("file_path", "original_path"), "file_path").select("file_path", "original_path", "line_no", "line")
    originals = lines.join(likely.select(F.col("original_path").alias("file_path")).distinct(), "file_path", "left_semi")
    originals = originals.select(F.col("file_path").alias("original_path"), "line_no", "line")
    different = copies.join(originals, ["original_path", "line_no", "line"], "left_anti").select("file_path").distinct()
    return likely.join(different, "file_path", "left_anti").select("file_path", "feed", "landed_at", "original_path", "line_count")


@job
def feed_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that a report can leave out, as another feed had them before."""
    return copied_files(tables.flight_file_lines(spark, tables_dir))


# Reference SQL (DuckDB, over the tables as views of the same names): whole files as text.

COPIED_FILES_SQL = """
WITH files AS (
  SELECT file_path, string_split(file_path, '/')[2] AS feed, string_split(file_path, '/')[-1] AS name, min(landed_at) AS landed_at,
    count(*) AS line_count, list((line_no, line) ORDER BY line_no, line) AS content
  FROM flight_file_lines GROUP BY file_path),
same AS (SELECT name, content, arg_min(file_path, (landed_at, file_path)) AS original_path FROM files GROUP BY name, content HAVING count(DISTINCT feed) > 1)
SELECT file_path, feed, landed_at, original_path, line_count FROM files JOIN same USING (name, content) WHERE file_path <> original_path
"""
