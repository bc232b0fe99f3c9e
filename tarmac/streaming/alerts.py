"""Alerts on live flights that are later than is usual for their destination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.records import sql_flight_records
from tarmac.plans.lateness import usual_delays
from tarmac.session import fresh_dir, job, materialize
from tarmac.sources import topic
from tarmac.sources.tables import flight_file_lines
from tarmac.streaming import once
from tarmac.streaming.jobs import LATE_MESSAGES_FIELDS_SQL, batch_writer, delivery_stream, published

ALERT_COLUMNS = ["message_id", "publish_time", "airport", "arr_delay", "usual_delay"]


def alert_on_delays(spark: SparkSession, deliveries: DataFrame, usual: DataFrame, out: str) -> DataFrame:
    """Publish one alert for each message about a flight later than ``usual`` (airport, usual_delay) says.

    Alerts go to the topic ``<out>/topic`` with their columns beside a JSON
    payload, messages that can't be used to ``<out>/quarantine``.  Both are
    written per batch, and a batch that is run again replaces its own output, so
    a restart with the same ``out`` neither loses nor repeats an alert.
    Airports without history give none.  Returns all alerts so far.
    """

    def alerts(messages: DataFrame) -> DataFrame:
        late = messages.where("delay > 0").select("message_id", F.col("publish_time").alias("sent"), "airport", F.col("delay").alias("arr_delay"))
        unusual = late.join(usual, "airport").where("arr_delay > usual_delay")
        payload = F.to_json(F.struct("message_id", "airport", "arr_delay", "usual_delay"))
        return published(unusual.select("*", F.encode(payload, "UTF-8").alias("value")))

    publish = batch_writer(f"{out}/topic", alerts)
    quarantine = batch_writer(f"{out}/quarantine", once.unusable)

    def process(messages: DataFrame, batch_id: int) -> None:
        used = once.store_batch(messages.where("delay > 0 OR problem IS NOT NULL"), f"{out}/used", batch_id)
        publish(used, batch_id)
        quarantine(used, batch_id)

    once.start_updates(once.first_messages(deliveries), process, f"{out}/checkpoint").awaitTermination()
    return topic.read_topic(spark, f"{out}/topic").withColumn("publish_time", F.col("sent")).select(*ALERT_COLUMNS)


@job
def stream_delay_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages about flights later than 95% of the landed arrivals at the same airport."""
    usual = materialize(usual_delays(flight_file_lines(spark, tables_dir)), "usual_delays")
    return alert_on_delays(spark, delivery_stream(spark, tables_dir), usual, fresh_dir(spark, "delay_alerts"))


# Reference SQL (DuckDB, over the tables as views of the same names).

DELAY_ALERTS_SQL = f"""
WITH history AS (SELECT dest AS airport, arr_delay FROM ({sql_flight_records("flight_file_lines")}) WHERE arr_delay IS NOT NULL),
usual AS (SELECT airport, quantile_disc(arr_delay, 0.95) AS usual_delay FROM history GROUP BY airport)
SELECT message_id, make_timestamp(p) AS publish_time, airport, delay AS arr_delay, usual_delay
FROM {LATE_MESSAGES_FIELDS_SQL} JOIN usual USING (airport) WHERE delay > usual_delay
"""
