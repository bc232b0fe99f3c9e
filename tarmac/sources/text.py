"""Text files as lines: sources and sharded sinks.

Any Hadoop filesystem URI works (``file:``, a shared filesystem or an object
store), because reading and writing go through Spark's file sources only.

Lines end at a newline; a carriage return right before it belongs to the
terminator and is removed.  Nothing else is changed: no trimming, no
splitting, Unicode kept as stored, empty lines kept as empty values.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Streams read a file however long ago it was last changed.  Spark keeps the
# names of the files it has seen for as long.
MAX_FILE_AGE = "36500d"


def _path_part(uri: str) -> str:
    """The path of a URI or a plain path, without scheme and authority."""
    parsed = urlparse(uri)
    if parsed.scheme and len(parsed.scheme) > 1:
        return parsed.path
    return uri


def _relative_file_path(metadata_path: Column, root: str) -> Column:
    """The file's path below ``root``, decoded from the URI Spark reports."""
    decoded = F.url_decode(F.replace(metadata_path, F.lit("+"), F.lit("%2B")))
    path_only = F.regexp_replace(decoded, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    prefix = _path_part(root).rstrip("/") + "/"
    prefix = "/" + prefix.lstrip("/")
    return F.when(path_only.startswith(prefix), F.substring(path_only, len(prefix) + 1, 1 << 30)).otherwise(path_only)


def _strip_terminator(value: Column) -> Column:
    return F.regexp_replace(value, "\r\\z", "")


def read_text_lines(spark: SparkSession, root: str, with_block: bool = False) -> DataFrame:
    """One row per line of every file under ``root``: ``file_path``, ``value``.

    ``file_path`` is relative to ``root``.  Sub-folders are read recursively
    and folder names such as ``dt=2024-03-01`` are not taken as partition
    columns.  Large files are split across tasks like any Spark text scan.
    """
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    return _lines_of(raw, root, with_block)


def read_text_lines_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``read_text_lines`` as a stream: files newly landed under ``root`` are read once.

    Progress is tracked by the streaming query's checkpoint, so a restarted
    query neither re-reads nor skips a file.  Files count as new whatever
    their modification time, so copies that keep their old times are read.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines_of(reader.text(root), root, False)


def _lines_of(raw: DataFrame, root: str, with_block: bool) -> DataFrame:
    cols = [
        _relative_file_path(F.col("_metadata.file_path"), root).alias("file_path"),
        _strip_terminator(F.col("value")).alias("value"),
    ]
    if with_block:
        cols.append(F.col("_metadata.file_block_start").alias("block_start"))
    return raw.select(*cols)


def _drop_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Rows of a file split arrive in file order.  Only the split starting at
    # byte 0 holds a file's first line, and it is that split's first row, so
    # only the first row of each run of equal paths needs a look.
    seen: set[str] = set()
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            yield batch.select(["file_path", "value"])
            continue
        paths = batch.column("file_path")
        run_starts = [0]
        if n > 1:
            changed = pc.not_equal(paths.slice(1), paths.slice(0, n - 1)).to_numpy(zero_copy_only=False)
            run_starts += [int(i) + 1 for i in np.flatnonzero(changed)]
        at_start = batch.column("block_start").to_numpy(zero_copy_only=False) == 0
        keep = np.ones(n, dtype=bool)
        for i in run_starts:
            path = paths[i].as_py()
            if at_start[i] and path not in seen:
                seen.add(path)
                keep[i] = False
        yield batch.filter(pa.array(keep)).select(["file_path", "value"])


def read_text_lines_skip_first(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every file under ``root`` except the first line of each file.

    The first line is dropped whatever it holds (a header or a real record);
    later lines equal to it and blank lines are kept.  Spark's text source
    has no line index, so each scan task drops the first row of every file
    split that starts at byte 0.  This keeps the scan's parallelism and needs
    no shuffle.
    """
    lines = read_text_lines(spark, root, with_block=True)
    return lines.mapInArrow(_drop_first_lines, "file_path string, value string")


def write_text_lines(df: DataFrame, output_dir: str, column: str = "value", mode: str = "errorifexists") -> str:
    """Write one line per row (the string ``column`` plus a newline) in shard files.

    Shards are Spark's own part files, one or more per write task.  Nothing
    is quoted, escaped or trimmed.  Returns ``output_dir``.
    """
    df.select(F.col(column).alias("value")).write.mode(mode).option("lineSep", "\n").text(output_dir)
    return output_dir


def copy_text_lines(spark: SparkSession, source_uri: str, target_uri: str) -> DataFrame:
    """Copy every line under ``source_uri`` to text files under ``target_uri``.

    Lines are neither lost, added nor altered; returns the target read back.
    """
    lines = read_text_lines(spark, source_uri)
    write_text_lines(lines, target_uri)
    return read_text_lines(spark, target_uri).select("value")
