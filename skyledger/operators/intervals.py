"""Reports on legs as stretches of time: legs that overlap in the air, and duty periods.

A name's history is cut at midnight. Each day is ordered on its own and then takes what earlier
days leave behind from a table with a few rows a day, so one name may hold a large share of all
legs without landing whole in one task, and legs are never compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.legs import distinct_legs
from skyledger.operators.lookups import Lookups

DAY_SECONDS = 86_400
FULL_REST_HOURS = 10


def moment(seconds: str, date: str = "date") -> Column:
    """Seconds since 1970 of a time given in seconds after midnight of a date (it may pass midnight)."""
    return F.unix_date(date).cast("long") * DAY_SECONDS + F.col(seconds)


def as_timestamp(seconds: str) -> Column:
    """Seconds since 1970 as a timestamp without a zone."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col(seconds).cast("decimal(18,6)"))


def day_of(seconds: str) -> Column:
    return F.floor(F.col(seconds) / DAY_SECONDS)


def airborne_overlaps(legs: DataFrame) -> DataFrame:
    """Take-offs of an aircraft or pilot whom the log has in the air on ``others`` other legs.

    Every take-off adds one to the number airborne and every landing takes one off; the running
    total at a take-off, less the leg itself, is the answer. Changes at one moment count together,
    so a leg that lands just then is out and two simultaneous take-offs see each other. Exact
    repeats count once; legs without a date or with no time in the air are left out.
    """
    legs = distinct_legs(legs).where(F.col("date").isNotNull() & (F.col("take_off_utc") < F.col("land_utc")))
    people = F.transform(F.array_distinct(F.array("pic", "sic")), lambda n: F.struct(F.lit("pilot").alias("kind"), n.alias("name")))
    aircraft = F.array(F.struct(F.lit("aircraft").alias("kind"), F.col("ac").alias("name")))
    changes = F.array(
        F.struct(moment("take_off_utc").alias("at"), F.lit(1).alias("change")),
        F.struct(moment("land_utc").alias("at"), F.lit(-1).alias("change")),
    )
    events = (
        legs.select("fl_serial", "date", "take_off_utc", changes.alias("_c"), F.inline(F.concat(aircraft, people)))
        .where(F.col("name").isNotNull())
        .select("kind", "name", "fl_serial", "date", "take_off_utc", F.inline("_c"))
        .withColumn("_day", day_of("at"))
    )
    who = ["kind", "name"]
    before = Window.partitionBy(*who).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = events.groupBy(*who, "_day").agg(F.sum("change").alias("_n"))
    daily = daily.select(*who, "_day", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    today = Window.partitionBy(*who, "_day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    take_offs = events.withColumn("_today", F.sum("change").over(today)).where(F.col("change") == 1)
    return (
        take_offs.join(daily, [*who, "_day"])
        .select(*who, "fl_serial", "date", "take_off_utc", (F.col("_before") + F.col("_today") - 1).alias("others"))
        .where(F.col("others") > 0)
    )


def crew_duty_periods(legs: DataFrame, lookups: Lookups, rest_hours: int = FULL_REST_HOURS) -> DataFrame:
    """Each pilot's legs grouped into duties with less than ``rest_hours`` off between them.

    A leg opens a duty when it leaves the blocks a full rest after the latest arrival of all
    earlier legs, not only of the one before. Legs are grouped within a day first; a day has few
    such groups, and only they are then ordered over a pilot's career. Repeated legs count once; legs
    without a date or block times, or on blocks before they were off, are left out.
    """
    times = F.col("date").isNotNull() & (F.col("block_on_utc") >= F.col("block_off_utc"))
    crew = lookups.lookup(distinct_legs(legs).where(times), "pilot", "pic", "_pic")
    crew = lookups.lookup(crew, "pilot", "sic", "_sic")
    crew = crew.select(
        F.explode(F.array_distinct(F.array("_pic", "_sic"))).alias("pilot_id"),
        moment("block_off_utc").alias("off"),
        moment("block_on_utc").alias("on"),
        F.lit(1).alias("legs"),
    ).where(F.col("pilot_id").isNotNull())

    def joined(rows: DataFrame, within: list[str]) -> DataFrame:
        """Rows merged where less than a full rest lies between them, in order of ``off``."""
        order = Window.partitionBy(*within).orderBy("off", "on")
        latest = F.max("on").over(order.rowsBetween(Window.unboundedPreceding, -1))
        opens = latest.isNull() | (F.col("off") >= latest + rest_hours * 3600)
        numbered = rows.withColumn("_opens", opens.cast("int")).withColumn("_duty", F.sum("_opens").over(order))
        return numbered.groupBy(*within, "_duty").agg(
            F.min("off").alias("off"), F.max("on").alias("on"), F.sum("legs").alias("legs")
        )

    duties = joined(joined(crew.withColumn("_day", day_of("off")), ["pilot_id", "_day"]), ["pilot_id"])
    previous = F.lag("on").over(Window.partitionBy("pilot_id").orderBy("off"))
    return duties.select(
        "pilot_id",
        as_timestamp("off").alias("duty_start"),
        as_timestamp("on").alias("duty_end"),
        "legs",
        ((F.col("on") - F.col("off")) / 3600).alias("duty_hours"),
        ((F.col("off") - previous) / 3600).alias("rest_hours"),
    )


def aircraft_parking_stays(legs: DataFrame, lookups: Lookups) -> DataFrame:
    """Where each aircraft stood overnight, as unbroken stays from its first landing to its last.

    A night is the midnight (UTC) that ends its day. The aircraft then stands where it landed last;
    of landings at one moment the later take-off counts, then the larger airport id. A night that
    one of its legs spends in the air is in no stay and ends the one before. Arrivals that resolve
    to no airport count as one unknown place. Legs are reduced to a few rows an aircraft and day
    before these are put in order, so one aircraft may hold a large share of all legs.
    """
    flown = legs.where("ac is not null and date is not null and take_off_utc < land_utc")
    flown = lookups.lookup_airport(flown, "to", "airport_id").select(
        "ac", "airport_id", moment("take_off_utc").alias("up"), moment("land_utc").alias("down")
    )
    landed = F.ceil(F.col("down") / DAY_SECONDS) - 1
    arrivals = flown.groupBy("ac", landed.alias("night")).agg(F.max(F.struct("down", "up", "airport_id")).alias("at"))
    # Nights in the air, each followed by one on which the aircraft is on the ground unless another leg flies then.
    aloft = flown.where(day_of("up") < landed).select("ac", F.explode(F.sequence(day_of("up"), landed - 1)).alias("night"))
    aloft = aloft.distinct().withColumn("flying", F.lit(True))
    aloft = aloft.union(aloft.select("ac", F.col("night") + 1, F.lit(False)))
    changes = arrivals.unionByName(aloft, allowMissingColumns=True).groupBy("ac", "night").agg(
        F.max("at").alias("at"), F.coalesce(F.max("flying"), F.lit(False)).alias("flying")
    )
    order = Window.partitionBy("ac").orderBy("night")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spans = changes.select(
        "ac",
        "night",
        "flying",
        F.last("at", ignorenulls=True).over(order).alias("at"),
        F.least(F.lead("night").over(order) - 1, F.floor(F.max("at.down").over(every) / DAY_SECONDS) - 1).alias("end"),
    ).where("at is not null and night <= end")
    same = F.col("at.airport_id").eqNullSafe(F.lag("at.airport_id").over(order)) & ~F.lag("flying").over(order)
    stays = spans.withColumn("_new", F.when(same, 0).otherwise(1)).withColumn("_stay", F.sum("_new").over(order))
    first, last = F.min("night").cast("int"), F.max("end").cast("int")
    return stays.where(~F.col("flying")).groupBy("ac", "at.airport_id", "_stay").agg(
        F.date_from_unix_date(first).alias("first_night"),
        F.date_from_unix_date(last).alias("last_night"),
        (last - first + 1).alias("nights"),
    ).drop("_stay")
