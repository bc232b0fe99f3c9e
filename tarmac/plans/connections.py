"""Where delays break journeys: onward flights that arriving passengers miss.

An arriving flight connects to the flights of the same airline that are planned
to leave its destination 30 to 180 minutes after it.  It breaks a journey if one
of them really leaves less than 30 minutes after it has really arrived.  Whether
any does depends only on the earliest actual departure among them, so no pairs
of flights are built: departures and arrivals share one timeline per airline and
airport, and a window over planned minutes finds the earliest.

Flights of the same planned minute are combined before the shuffle, and each
timeline is cut into days, so that a large hub is many small groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.records import is_valid_line, line_field, sql_strict_integer, strict_date, strict_long
from tarmac.session import job
from tarmac.sources import tables

MIN_CONNECTION, MAX_CONNECTION = 30, 180  # minutes
DAY = 24 * 60
# Places of the numbers that a line must have: clock times of departure and arrival, and minutes late.
NUMBERS = {"airline": 1, "left": 5, "left_late": 6, "came": 7, "came_late": 8}


def clock_minutes(time: Column) -> Column:
    """A clock time written hhmm (0 to 2400) as minutes since midnight, else null."""
    return F.when((time >= 0) & (time <= 2400) & (time % 100 < 60), F.floor(time / 100) * 60 + time % 100)


def flight_times(lines: DataFrame) -> DataFrame:
    """Planned and actual times of every line that has them, in minutes since 1970.

    Columns: airline, origin, dest, planned_departure, departure,
    planned_arrival and arrival.  The planned departure lies on the flight date;
    the planned arrival is the first moment after it with the planned clock time.
    """
    number = {name: strict_long(line_field("line", i)) for name, i in NUMBERS.items()}
    flights = lines.where(is_valid_line("line", tuple(NUMBERS.values()), fields=9, more=True)).select(
        strict_date(line_field("line", 0)).alias("day"),
        line_field("line", 3).alias("origin"),
        line_field("line", 4).alias("dest"),
        *[value.alias(name) for name, value in number.items()],
    )
    left, came = clock_minutes(F.col("left")), clock_minutes(F.col("came"))
    flights = flights.where(left.isNotNull() & came.isNotNull())
    # A delay is taken modulo a day first: any 64-bit number may stand there.
    planned_clock = lambda clock, late: F.pmod(clock - F.pmod(late, F.lit(DAY)), F.lit(DAY))
    departure = F.unix_date("day").cast("long") * DAY + planned_clock(left, F.col("left_late"))
    timed = flights.select("*", departure.alias("planned_departure"), planned_clock(came, F.col("came_late")).alias("clock"))
    until = F.pmod(F.col("clock") - F.pmod("planned_departure", F.lit(DAY)), F.lit(DAY))
    timed = timed.withColumn("planned_arrival", F.col("planned_departure") + F.when(until == 0, DAY).otherwise(until))
    actual = lambda planned, late: F.col(planned).cast("decimal(20,0)") + F.col(late)
    return timed.select(
        "airline",
        "origin",
        "dest",
        "planned_departure",
        actual("planned_departure", "left_late").cast("decimal(20,0)").alias("departure"),
        "planned_arrival",
        actual("planned_arrival", "came_late").cast("decimal(20,0)").alias("arrival"),
    )


def broken_connections(lines: DataFrame) -> DataFrame:
    """Per airport: arrivals with planned onward flights, and how many of them missed one."""
    flights = flight_times(lines)
    place = ["airline", "airport", "day", "minute"]
    # A departure counts for arrivals up to three hours before it, some of them on the day before.
    days = F.sequence(F.floor((F.col("planned_departure") - MAX_CONNECTION) / DAY), F.floor((F.col("planned_departure") - MIN_CONNECTION) / DAY))
    departures = flights.select("airline", F.col("origin").alias("airport"), F.explode(days).alias("day"), F.col("planned_departure").alias("minute"), "departure")
    departures = departures.groupBy(*place).agg(F.min("departure").alias("departure"))
    arrivals = flights.select(
        "airline", F.col("dest").alias("airport"), F.floor(F.col("planned_arrival") / DAY).alias("day"), F.col("planned_arrival").alias("minute"), "arrival"
    )
    arrivals = arrivals.groupBy(*place, "arrival").agg(F.count(F.lit(1)).alias("flights"))
    onward = Window.partitionBy("airline", "airport", "day").orderBy("minute").rangeBetween(MIN_CONNECTION, MAX_CONNECTION)
    timeline = arrivals.unionByName(departures, allowMissingColumns=True).withColumn("first_onward", F.min("departure").over(onward))
    connecting = timeline.where(F.col("flights").isNotNull() & F.col("first_onward").isNotNull())
    missed = F.col("first_onward") < F.col("arrival") + MIN_CONNECTION
    return connecting.groupBy("airport").agg(
        F.sum("flights").alias("connecting_arrivals"), F.sum(F.when(missed, F.col("flights")).otherwise(0)).alias("broken_arrivals")
    )


@job
def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per airport that have planned onward flights of the same airline, and those that missed one."""
    return broken_connections(tables.flight_file_lines(spark, tables_dir))


# Reference SQL (DuckDB, over the tables as views of the same names): every pair of flights.

_FIELD = {name: sql_strict_integer(f"f[{i}]") for name, i in (("airline", 2), ("t5", 6), ("d6", 7), ("t7", 8), ("d8", 9))}
_CLOCK = "({0} BETWEEN 0 AND 2400 AND {0} % 100 < 60)"
_TIMES = f"""
SELECT *, dep + CASE WHEN (clock - dep % 1440 + 1440) % 1440 = 0 THEN 1440 ELSE (clock - dep % 1440 + 1440) % 1440 END AS arr FROM (
  SELECT *, (day - DATE '1970-01-01')::HUGEINT * 1440 + ((t5 // 100 * 60 + t5 % 100 - d6 % 1440) % 1440 + 1440) % 1440 AS dep,
    ((t7 // 100 * 60 + t7 % 100 - d8 % 1440) % 1440 + 1440) % 1440 AS clock
  FROM (SELECT line_id, f[4] AS origin, f[5] AS dest, {", ".join(f"{sql}::HUGEINT AS {name}" for name, sql in _FIELD.items())},
      CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(f[1] AS DATE) END AS day
    FROM (SELECT line_id, string_split(line, ',') AS f FROM flight_file_lines) WHERE len(f) >= 9)
  WHERE day IS NOT NULL AND airline IS NOT NULL AND d6 IS NOT NULL AND d8 IS NOT NULL AND {_CLOCK.format("t5")} AND {_CLOCK.format("t7")})
"""

MISSED_CONNECTIONS_SQL = f"""
WITH flights AS ({_TIMES})
SELECT dest AS airport, count(*) AS connecting_arrivals, count(*) FILTER (WHERE broken) AS broken_arrivals FROM (
  SELECT a.line_id, a.dest, bool_or(b.dep + b.d6 < a.arr + a.d8 + 30) AS broken
  FROM flights a JOIN flights b ON b.airline = a.airline AND b.origin = a.dest AND b.dep BETWEEN a.arr + 30 AND a.arr + 180
  GROUP BY a.line_id, a.dest)
GROUP BY dest
"""
