"""How late flights usually are and are likely to be, from the landed files.

``usual_delays`` gives each airport the delay that all but a few of its
arrivals stay within.  It is exact: arrivals are counted per airport and delay
first, so the running sums go over distinct delays, not over flights.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.records import is_usable, with_flight_fields
from tarmac.plans.flights import valid_flights
from tarmac.session import fresh_dir, job, materialize
from tarmac.sources.tables import flight_file_lines


def usual_delays(lines: DataFrame, percent: int = 95) -> DataFrame:
    """(airport, usual_delay): the smallest delay that at least ``percent`` % of the usable arrivals don't exceed."""
    usable = with_flight_fields(lines).where(is_usable())
    counts = usable.groupBy(F.col("dest").alias("airport"), F.col("arr_delay").alias("delay")).agg(F.count(F.lit(1)).alias("flights"))
    so_far = F.sum("flights").over(Window.partitionBy("airport").orderBy("delay"))
    total = F.sum("flights").over(Window.partitionBy("airport"))
    enough = counts.select("airport", "delay", (so_far * 100 >= total * percent).alias("enough")).where("enough")
    return enough.groupBy("airport").agg(F.min("delay").alias("usual_delay"))


# How likely a flight is to arrive late, from what is known when it leaves.

MODEL = "level int, left_late int, dest string, airline_id bigint, late_probability double"
MODEL_COLUMNS = ["left_late", "dest", "airline_id"]  # from coarse to fine
# How many flights a finer group needs to outweigh the coarser one.
PRIOR_FLIGHTS = {"left_late": 4, "dest": 200, "airline_id": 200}


def left_late() -> Column:
    """How late a flight left, in steps of five minutes from half an hour early to two hours late."""
    return F.floor(F.greatest(F.least("dep_delay", F.lit(120)), F.lit(-30)) / 5).cast("int")


def learn_late_arrivals(flights: DataFrame) -> DataFrame:
    """A table of late shares by departure delay, then also by destination, then also by airline.

    ``flights`` has dep_delay, dest, airline_id and arr_delay.  Groups with few
    flights lean on the group they are part of, so a new route starts from what
    its departure delay says.  The table is the model (see ``MODEL``); without
    any flights it gives every flight an even chance.
    """
    finest = flights.select(left_late().alias("left_late"), "dest", "airline_id", (F.col("arr_delay") > 0).cast("int").alias("late"))
    finest = materialize(finest.groupBy(*MODEL_COLUMNS).agg(F.count(F.lit(1)).alias("flights"), F.sum("late").alias("late")), "late_counts")
    counts = lambda keys: finest.groupBy(*keys).agg(F.sum("flights").alias("flights"), F.sum("late").alias("late"))
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    levels = [counts([]).select(((known("late") + 1) / (known("flights") + 2)).alias("late_probability"))]
    overall = levels[0].first()["late_probability"]
    for level, column in enumerate(MODEL_COLUMNS, 1):
        groups = counts(MODEL_COLUMNS[:level])
        if level == 1:
            groups = groups.withColumn("coarser", F.lit(overall))
        else:
            groups = groups.join(levels[-1].withColumnRenamed("late_probability", "coarser"), MODEL_COLUMNS[: level - 1])
        prior = PRIOR_FLIGHTS[column]
        leaning = (F.col("late") + prior * F.col("coarser")) / (F.col("flights") + prior)
        levels.append(groups.select(*MODEL_COLUMNS[:level], leaning.alias("late_probability")))
    tables = [table.withColumn("level", F.lit(level)) for level, table in enumerate(levels)]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).select([c.split()[0] for c in MODEL.split(", ")])


def score_late_arrivals(flights: DataFrame, model_path: str) -> DataFrame:
    """Add ``late_probability`` to ``flights``, from a model saved at ``model_path``.

    The finest group that the model knows decides.
    """
    model = flights.sparkSession.read.schema(MODEL).parquet(model_path)
    columns = flights.columns
    scored, known = flights.withColumn("left_late", left_late()), []
    for level in range(len(MODEL_COLUMNS), 0, -1):
        keys = MODEL_COLUMNS[:level]
        table = model.where(F.col("level") == level).select(*keys, F.col("late_probability").alias(f"late_{level}"))
        scored = scored.join(table, keys, "left")
        known.append(f"late_{level}")
    overall = model.where("level = 0").first()["late_probability"]
    return scored.select(*columns, F.coalesce(*known, F.lit(overall)).alias("late_probability"))


@job
def predict_late_arrivals(spark: SparkSession, tables_dir: str, first_scored_date: str = "2024-03-25") -> DataFrame:
    """Chance of a late arrival for every valid line from ``first_scored_date`` on, learnt from the lines before."""
    out = fresh_dir(spark, "late_arrivals")
    flights = valid_flights(flight_file_lines(spark, tables_dir))
    first = F.lit(first_scored_date).cast("date")
    learn_late_arrivals(flights.where(F.col("flight_date") < first)).write.parquet(f"{out}/model")
    scored = score_late_arrivals(flights.where(F.col("flight_date") >= first), f"{out}/model")
    return scored.select("line_id", "flight_date", (F.col("arr_delay") > 0).alias("late"), "late_probability")
