"""Session settings and scratch locations.

Every job in this package assumes ANSI SQL semantics (casts and overflow
fail instead of silently producing nulls) and a UTC session clock, because
event-time windows and table timestamps must not depend on the host's zone.

Scratch data (checkpoints, staged outputs of the registered jobs) always
lives under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when that setting is missing, as in a local test session, is a private
folder created and registered as the checkpoint directory.
"""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on; returns the same session."""
    spark.conf.set("spark.sql.ansi.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # Streaming state (de-duplication ids, open windows) lives in RocksDB on
    # local disk instead of the JVM heap, so it can grow past executor memory.
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )
    return spark


# Jobs by name, filled as the job modules are imported (see ``tarmac.__main__``).
JOBS: dict[str, Callable] = {}


def job(fn: Callable | None = None, *, name: str | None = None):
    """Mark ``fn(spark, tables_dir, ...)`` as a job: configure the session first.

    The job is also recorded in ``JOBS`` under ``name`` (default: the
    function's name), so the command line can run it.
    """

    def wrap(f: Callable) -> Callable:
        @functools.wraps(f)
        def run(spark: SparkSession, *args, **kwargs):
            configure(spark)
            return f(spark, *args, **kwargs)

        JOBS[name or f.__name__] = run
        return run

    return wrap(fn) if fn is not None else wrap


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, set up once if missing."""
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect sessions have no SparkContext; the setting still names the folder.
        context = None
    root = context.getCheckpointDir() if context is not None else None
    if not root:
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not root:
            if not spark.conf.get("spark.master", "local").split("[")[0] == "local":
                raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all machines of the cluster share")
            root = tempfile.mkdtemp(prefix="tarmac-")
        if context is not None:
            context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the scratch root for one run."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(name: str) -> str:
    """A table name no earlier run has used."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


# Folders that ``materialize`` has written inside the innermost ``passing_tables``.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextlib.contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside this block, once it ends well.

    What is needed afterwards has to be written with ``keep``; it must not read
    the others any more.
    """
    written: list[str] = []
    outer = _passing.set(written)
    try:
        yield
    finally:
        _passing.reset(outer)
    context = spark.sparkContext
    for path in written:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df, name: str, keep: bool = False):
    """Write ``df`` once as Parquet under the scratch root and return it read back.

    This cuts the lineage at a written table in the shared checkpoint
    folder, so every later use reads the stored rows instead of recomputing
    them (``DataFrame.checkpoint`` on an uncached plan computes it twice).
    Inside ``passing_tables``, the table lasts until that ends, or longer with ``keep``.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    if not keep and (passing := _passing.get()) is not None:
        passing.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
