"""Windowed late-flight reports with a per-arrival watermark.

The watermark a message sees is the largest publish time among all
messages that arrived strictly before it.  A message is dropped from every
window that ends at or before its watermark; every other window containing
its publish time counts it.  A window is final, and emitted exactly once,
when the watermark passes its end; whatever is still open when the input
ends is emitted by ``flush``.

Spark's built-in watermark advances only between micro-batches, which would
keep some messages this rule drops.  So the stream runs through
``foreachBatch`` and applies the rule exactly inside every micro-batch:

* Arrival order inside a batch is the received time of each message's first
  delivery.  For a window ending at ``e``, let ``A(e)`` be the earliest
  arrival of any delivery published at or after ``e``.  A message arriving
  at ``a`` is dropped from that window exactly when ``A(e) < a``.  ``A`` is a
  suffix minimum over slide-aligned buckets of publish time, computed in
  blocks (a per-block window plus a small cross-block pass), so no step
  sorts or collects the whole batch in one task.
* A message counts as its first delivery says (earliest received, then
  lowest attempt); later deliveries never count again.
* Across batches the job carries three things under its state folder: the
  watermark so far, the open windows' partial counts, and the ids of
  messages whose windows may still be open (so a redelivery in a later
  batch is not counted twice).  That id set is pruned as the watermark
  passes, so state stays proportional to the open windows.
* The next batch may start with messages received at the same instant as the
  last ones of this batch, which these must not affect.  So the watermark
  before that instant is carried too, and only windows it has passed are final.

Every batch writes its state and output under its batch id with overwrite,
then appends one row to the state log.  A batch re-run after a failure
rewrites the same files, so restarts neither lose nor repeat output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple, dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.messages import message_problem, message_records

BatchFunction = Callable[[DataFrame, int], None]

MICROS = 1_000_000
# Buckets per block of the suffix-minimum pass.
BLOCK = 4096
NO_WATERMARK = -(2**63)
WINDOW_STATE = "end_bucket bigint, airport string, delay_count bigint, delay_minutes bigint"
END_OF_INPUT = 2**63 - 1
LOG_ENTRY = "batch_id bigint, watermark bigint, received bigint, settled bigint"


@dataclass(frozen=True)
class Progress:
    """How far the batches up to ``batch_id`` (None: none yet) have come, in µs.

    ``watermark`` is the largest publish time, ``received`` the last received
    time, and ``settled`` the watermark of all that was received before it.
    """

    batch_id: int | None = None
    watermark: int = NO_WATERMARK
    received: int = NO_WATERMARK
    settled: int = NO_WATERMARK

    def after(self, deliveries: DataFrame, batch_id: int) -> Progress:
        """Progress once ``deliveries`` have come in as batch ``batch_id``."""
        newest = deliveries.agg(F.max(_micros("publish_time")).alias("p"), F.max(_micros("received_time")).alias("r")).first()
        if newest["r"] is None:
            return replace(self, batch_id=batch_id)
        received = max(self.received, newest["r"])
        before = deliveries.where(_micros("received_time") < received).agg(F.max(_micros("publish_time")).alias("p")).first()["p"]
        known = [self.watermark if received > self.received else self.settled, before]
        watermark = max(self.watermark, newest["p"] if newest["p"] is not None else NO_WATERMARK)
        return Progress(batch_id, watermark, received, max(t for t in known if t is not None))


@dataclass(frozen=True)
class WindowSpec:
    """Event-time windows of ``length_s`` seconds starting every ``slide_s`` seconds."""

    length_s: int
    slide_s: int

    def __post_init__(self):
        if self.length_s % self.slide_s:
            raise ValueError("window length must be a multiple of the slide")

    @property
    def per_message(self) -> int:
        return self.length_s // self.slide_s

    @property
    def slide_us(self) -> int:
        return self.slide_s * MICROS

    @property
    def length_us(self) -> int:
        return self.length_s * MICROS


TUMBLING_5S = WindowSpec(5, 5)
SLIDING_10S_EVERY_5S = WindowSpec(10, 5)


def _micros(ts: str) -> F.Column:
    return F.unix_micros(F.col(ts))


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Every message of a batch at its first delivery, parsed.

    Columns: message_id, a (first arrival, µs), delivery_attempt, p
    (publish, µs), airport, delay (null unless field 8 is an integer) and
    problem (why the message is unusable, or null).  Parsing runs before the
    shuffle on message_id, so only narrow columns move, never payloads.
    """
    parsed = message_records(deliveries)
    narrow = parsed.select(
        "message_id",
        "delivery_attempt",
        _micros("publish_time").alias("p"),
        _micros("received_time").alias("r"),
        F.col("dest").alias("airport"),
        F.col("arr_delay").alias("delay"),
        message_problem(parsed).alias("problem"),
    )
    firsts = narrow.groupBy("message_id").agg(
        F.min_by(
            F.struct("r", "delivery_attempt", "p", "airport", "delay", "problem"), F.struct("r", "delivery_attempt")
        ).alias("f"),
    )
    return firsts.select("message_id", F.col("f.r").alias("a"), "f.delivery_attempt", "f.p", "f.airport", "f.delay", "f.problem")


def unusable_first_deliveries(deliveries: DataFrame, firsts: DataFrame) -> DataFrame:
    """Quarantine rows (message_id, publish_time, value as stored, reason) of unusable messages."""
    bad = firsts.where(F.col("problem").isNotNull()).select(
        "message_id", F.timestamp_micros("a").alias("received_time"), "delivery_attempt", F.col("problem").alias("reason")
    )
    matched = deliveries.join(bad, ["message_id", "received_time", "delivery_attempt"], "inner")
    return matched.select("message_id", "publish_time", "value", "reason").dropDuplicates(["message_id"])


def message_windows(late: DataFrame, spec: WindowSpec) -> DataFrame:
    """One row per (late message, window containing it), keyed by the window's end bucket."""
    own = F.floor(F.col("p") / F.lit(spec.slide_us))
    offsets = F.sequence(F.lit(1), F.lit(spec.per_message))
    return late.select("*", F.explode(offsets).alias("k")).select(
        "*", (own + F.col("k")).cast("bigint").alias("end_bucket")
    ).drop("k")


def earliest_arrival_from(deliveries: DataFrame, end_buckets: DataFrame, spec: WindowSpec) -> DataFrame:
    """``A``: for each needed window-end bucket, the earliest arrival published at or after it.

    Columns: end_bucket, first_after (µs, null when nothing in the batch was
    published that late).
    """
    published = deliveries.select(
        F.floor(_micros("publish_time") / F.lit(spec.slide_us)).cast("bigint").alias("bucket"),
        _micros("received_time").alias("r"),
    )
    per_bucket = published.groupBy("bucket").agg(F.min("r").alias("r"))
    wanted = end_buckets.select(F.col("end_bucket").alias("bucket"), F.lit(None).cast("bigint").alias("r"))
    points = per_bucket.unionByName(wanted).withColumn("block", F.floor(F.col("bucket") / F.lit(BLOCK)))
    in_block = Window.partitionBy("block").orderBy(F.col("bucket").desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = points.select("bucket", "block", F.min("r").over(in_block).alias("within"))
    blocks = points.groupBy("block").agg(F.min("r").alias("r"))
    later_blocks = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    after = blocks.select("block", F.min("r").over(later_blocks).alias("later"))
    suffix = within.join(after, "block").select(
        F.col("bucket").alias("end_bucket"), F.least("within", "later").alias("first_after")
    )
    return suffix.dropDuplicates(["end_bucket"])


def new_first_deliveries(deliveries: DataFrame, seen: DataFrame | None) -> DataFrame:
    """First deliveries of the messages no earlier batch has seen."""
    firsts = first_deliveries(deliveries)
    return firsts if seen is None else firsts.join(seen.select("message_id"), "message_id", "left_anti")


def window_partials(windows: DataFrame) -> DataFrame:
    """Late flights and minutes per end_bucket and airport of some ``message_windows``."""
    return windows.groupBy("end_bucket", "airport").agg(
        F.count(F.lit(1)).alias("delay_count"), F.sum("delay").alias("delay_minutes")
    )


def is_in_time(progress: Progress, spec: WindowSpec) -> F.Column:
    """Whether a (late message, window) row is kept by the per-arrival drop rule.

    A condition on ``message_windows`` joined with the batch's
    ``earliest_arrival_from``; ``progress`` is that of earlier batches.
    """
    end_us = F.col("end_bucket") * F.lit(spec.slide_us)
    watermark = F.when(F.col("a") > F.lit(progress.received), F.lit(progress.watermark)).otherwise(F.lit(progress.settled))
    return (end_us > watermark) & (F.col("first_after").isNull() | (F.col("a") <= F.col("first_after")))


def with_window_bounds(windows: DataFrame, spec: WindowSpec) -> DataFrame:
    """Replace ``end_bucket`` by timestamp columns window_start and window_end."""
    end_us = F.col("end_bucket") * F.lit(spec.slide_us)
    return windows.select(
        F.timestamp_micros(end_us - F.lit(spec.length_us)).alias("window_start"),
        F.timestamp_micros(end_us).alias("window_end"),
        "airport",
        "delay_count",
        "delay_minutes",
    )


class BatchStateLog:
    """Versioned state of a ``foreachBatch`` job under one folder.

    Each batch writes its state under ``<kind>/batch=<id>`` with overwrite,
    then appends its ``Progress`` to ``log``; the newest log entry
    before a batch names the state it starts from.  A batch re-run after a
    failure starts from the same state and rewrites the same files.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")

    # State folders.
    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.state_dir}/{kind}/batch={batch_id}"

    def _stored(self, path: str, schema: str) -> DataFrame | None:
        """The rows under ``path``, or None if nothing was ever written there."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.state_dir}/{path}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _previous(self, batch_id: int) -> Progress:
        """Progress of the last committed batch before ``batch_id``."""
        log = self._stored("log", LOG_ENTRY)
        if log is None:
            return Progress()
        entry = F.max_by(F.struct(*log.columns), "batch_id").alias("last")
        last = log.where(F.col("batch_id") < batch_id).agg(entry).first()["last"]
        return Progress() if last is None else Progress(**last.asDict())

    def _state(self, kind: str, batch_id: int | None, schema: str) -> DataFrame | None:
        if batch_id is None:
            return None
        return self.spark.read.schema(schema).parquet(self._path(kind, batch_id))

    def _log_entry(self, progress: Progress) -> None:
        entry = self.spark.createDataFrame([astuple(progress)], LOG_ENTRY)
        entry.coalesce(1).write.mode("append").parquet(f"{self.state_dir}/log")


class ArrivalWatermarkReport(BatchStateLog):
    """State and output handling of the per-arrival watermark report.

    ``emit(rows, batch_id)`` receives the finished windows of a batch
    (window_start, window_end, airport, delay_count, delay_minutes) and must
    write them idempotently for that batch id.

    ``dropped`` gets, in the same way, the counts of what each batch has dropped
    per window and airport.

    ``flush`` ends the input for good: messages that come later raise an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        spec: WindowSpec,
        emit: BatchFunction,
        quarantine: BatchFunction | None = None,
        dropped: BatchFunction | None = None,
    ):
        super().__init__(spark, state_dir)
        self.spec = spec
        self.emit = emit
        self.quarantine = quarantine
        self.dropped = dropped

    def process(self, deliveries: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of deliveries (``foreachBatch`` callback)."""
        deliveries = deliveries.select("message_id", "publish_time", "received_time", "delivery_attempt", "value").persist()
        try:
            if self._ended() and not deliveries.isEmpty():
                raise ValueError(f"the input of the report in {self.state_dir} has ended, but more messages arrived")
            earlier = self._previous(batch_id)
            seen = self._state("seen", earlier.batch_id, "message_id bigint, p bigint")
            open_prev = self._open_windows(earlier.batch_id)
            firsts = new_first_deliveries(deliveries, seen).persist()
            if self.quarantine is not None:
                self.quarantine(unusable_first_deliveries(deliveries, firsts), batch_id)
            windows = message_windows(firsts.where(F.col("delay") > 0), self.spec)
            bounds = earliest_arrival_from(deliveries, windows.select("end_bucket").distinct(), self.spec).persist()
            judged = windows.join(bounds, "end_bucket", "left")
            in_time = is_in_time(earlier, self.spec)
            if self.dropped is not None:
                self.dropped(with_window_bounds(window_partials(judged.where(~in_time)), self.spec), batch_id)
            partials = window_partials(judged.where(in_time))
            progress = earlier.after(deliveries, batch_id)
            merged = partials if open_prev is None else open_prev.unionByName(partials)
            totals = merged.groupBy("end_bucket", "airport").agg(
                F.sum("delay_count").alias("delay_count"), F.sum("delay_minutes").alias("delay_minutes")
            )
            self._emit_windows(totals, progress.settled, batch_id)
            ids = firsts.select("message_id", "p")
            ids = ids if seen is None else seen.unionByName(ids)
            ids = ids.where(F.col("p") + F.lit(self.spec.length_us) > F.lit(progress.settled))
            ids.write.mode("overwrite").parquet(self._path("seen", batch_id))
            self._log_entry(progress)
            firsts.unpersist()
            bounds.unpersist()
        finally:
            deliveries.unpersist()

    def _emit_windows(self, windows: DataFrame, watermark: int, batch_id: int) -> None:
        """Store the batch's windows and emit those that are finished, once."""
        closes = F.col("end_bucket") * F.lit(self.spec.slide_us) <= F.lit(watermark)
        if watermark == END_OF_INPUT:
            closes = F.lit(True)
        path = self._path("windows", batch_id)
        windows.select("*", closes.alias("closed")).write.mode("overwrite").parquet(path)
        stored = self.spark.read.schema(f"{WINDOW_STATE}, closed boolean").parquet(path)
        self.emit(with_window_bounds(stored.where("closed").drop("closed"), self.spec), batch_id)

    def _open_windows(self, batch_id: int | None) -> DataFrame | None:
        stored = self._state("windows", batch_id, f"{WINDOW_STATE}, closed boolean")
        return None if stored is None else stored.where(~F.col("closed")).drop("closed")

    def _ended(self) -> bool:
        ended = self._stored("ended", "batch_id bigint")
        return ended is not None and not ended.isEmpty()

    def flush(self) -> None:
        """Emit every window still open: the input has ended."""
        last = self._previous(END_OF_INPUT).batch_id
        if last is None or self._ended():
            return
        self._emit_windows(self._open_windows(last), END_OF_INPUT, last + 1)
        self.spark.createDataFrame([(last,)], "batch_id bigint").write.mode("overwrite").parquet(f"{self.state_dir}/ended")


def start_batches(
    stream: DataFrame,
    process: BatchFunction,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Run ``process`` on every micro-batch of ``stream``; returns the started query.

    With ``available_now`` the query processes what is available and stops;
    otherwise it keeps running on a live source.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

