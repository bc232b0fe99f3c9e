"""Tables that hold one current row per key, updated by merging new rows.

A table is a folder of Parquet files partitioned by one column of its key.  A
merge reads only the partitions that the new rows touch, keeps the newest row
of each key, and replaces these partitions.  Rows are ordered by the columns in
``newest``, which must tell any two different rows of a key apart; then the
table depends neither on the order of merges nor on how often rows are merged.

Replacing partitions isn't one step for the file system.  So the merged rows are
first written elsewhere and noted in ``<table>.merges``.  If a run ends before
all partitions are in place, the next merge puts the noted ones in first.  One
merge may run at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import fresh_dir


def read_if_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows under ``path``; none if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class CurrentRows:
    """The newest row per key of everything merged into the table at ``path``."""

    path: str
    schema: str
    key: tuple[str, ...]
    newest: tuple[str, ...]
    partition: str

    def read(self, spark: SparkSession) -> DataFrame:
        rows = read_if_stored(spark, self.path, self.schema)
        return rows.select(spark.createDataFrame([], self.schema).columns)

    def latest(self, rows: DataFrame) -> DataFrame:
        """``rows`` reduced to the newest one of each key."""
        others = [c for c in rows.columns if c not in self.key]
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*others), F.struct(*self.newest)).alias("row"))
        return newest.select(*self.key, "row.*").select(rows.columns)

    def merge(self, rows: DataFrame) -> None:
        """Bring ``rows`` into the table: new keys are added, older rows replaced."""
        spark = rows.sparkSession
        self._finish(spark)
        current = self.read(spark)
        rows = self.latest(rows.select(current.columns))
        touched = current.join(rows.select(self.partition).distinct(), self.partition, "left_semi").select(current.columns)
        merged = fresh_dir(spark, "merged")
        # Rows of a partition come together in few files, a large one in several.
        self.latest(touched.unionByName(rows)).hint("rebalance", self.partition).write.partitionBy(self.partition).parquet(merged)
        self._note(spark, merged, False)
        self._put_in_place(spark, merged)

    def _note(self, spark: SparkSession, merged: str, done: bool) -> None:
        note = spark.range(1).select(F.lit(merged).alias("merged"), F.lit(done).alias("done"))
        note.write.mode("append").parquet(f"{self.path}.merges")

    def _finish(self, spark: SparkSession) -> None:
        """Put in place what an interrupted merge has left."""
        notes = read_if_stored(spark, f"{self.path}.merges", "merged string, done boolean")
        for note in notes.groupBy("merged").agg(F.bool_or("done").alias("done")).where("NOT done").collect():
            self._put_in_place(spark, note["merged"])

    def _put_in_place(self, spark: SparkSession, merged: str) -> None:
        rows = spark.read.schema(self.schema).parquet(merged)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partition).parquet(self.path)
        self._note(spark, merged, True)
