"""Earliest arrivals over the legs flown, changing aircraft where one leg lands before the next leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.intervals import DAY_SECONDS, as_timestamp, day_of, moment
from skyledger.operators.lookups import Lookups
from skyledger.sources.workspace import shared_dir


def earliest_connections(legs: DataFrame, lookups: Lookups, airport_site: DataFrame) -> DataFrame:
    """Per base and day, the earliest arrival at every other airport, and the fewest legs it takes.

    A trip takes off from one of the base's airports on that day and ends before the next day does.
    Round n extends the trips that round n - 1 improved by one leg, so a leg meets at most the two
    days and the bases it can serve, and the first round to reach an arrival gives its number of
    legs. The search ends with the first round that improves nothing.
    """
    shared_dir(legs.sparkSession)  # makes sure the session has a checkpoint folder
    timed = legs.where(F.col("date").isNotNull() & (F.col("take_off_utc") < F.col("land_utc")))
    timed = timed.select("from", "to", moment("take_off_utc").alias("off"), moment("land_utc").alias("on"))
    timed = lookups.lookup_airport(lookups.lookup_airport(timed, "from", "origin"), "to", "airport_id")
    flown = (
        timed.where(F.col("origin").isNotNull() & F.col("airport_id").isNotNull())
        .groupBy("origin", "airport_id", "off")
        .agg(F.min("on").alias("on"))
        # A leg can serve trips begun on its own day or the day before.
        .withColumn("day", F.explode(F.array(day_of("off"), day_of("off") - 1)))
        .where(F.col("on") < (F.col("day") + 2) * DAY_SECONDS)
        .checkpoint()
    )
    place = ["base", "day", "airport_id"]
    own = airport_site.where(F.col("base").isNotNull()).select("base", F.col("id").alias("origin")).distinct()

    def arrivals(trips: DataFrame, n: int) -> DataFrame:
        return trips.groupBy(*place).agg(F.min("on").alias("on")).withColumn("legs", F.lit(n))

    n = 1
    best = arrivals(flown.where(day_of("off") == F.col("day")).join(own, "origin"), n).checkpoint()
    while not best.where(F.col("legs") == n).isEmpty():
        improved = best.where(F.col("legs") == n).select("base", "day", F.col("airport_id").alias("origin"), F.col("on").alias("_ready"))
        n += 1
        longer = arrivals(flown.join(improved, ["day", "origin"]).where(F.col("off") >= F.col("_ready")), n)
        first = F.min(F.struct("on", "legs")).alias("_first")
        best = best.unionByName(longer).groupBy(*place).agg(first).select(*place, "_first.*").checkpoint()
    others = best.join(own.withColumnRenamed("origin", "airport_id"), ["base", "airport_id"], "left_anti")
    return others.select(
        "base", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "airport_id", as_timestamp("on").alias("arrival"), "legs"
    )
