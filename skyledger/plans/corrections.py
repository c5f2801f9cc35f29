"""Corrections for legs that arrive after their sheet was stored.

An insert-only load stores a sheet once, from the legs visible that day, and never looks at its
key again. Legs keyed in later would be lost. Here each later day on which legs of a key become
visible gives one correction: the sheet's totals restated over all legs visible by then, and what
the late legs add. Corrections are only ever appended; the stored sheet stays as it was.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.incremental import restrict_to_keys
from skyledger.operators.legs import visible_day
from skyledger.plans.entries import enrich_legs, number_entries, to_entry_columns
from skyledger.plans.refresh import lookups_for
from skyledger.plans.repairs import roster_parts
from skyledger.plans.schedule import finish_schedule, link_schedules, lock_entries, project_schedule, verify_rows
from skyledger.plans.sheets import KEY, with_sheet_key
from skyledger.sources.store import LogbookStore, Version
from skyledger.sources.tables import LogbookSources
from skyledger.sources.workspace import new_run_dir

DAY = "correction_day"


def visible_legs(legs: DataFrame, lag_days: int = schemas.SETTLE_DAYS) -> DataFrame:
    """Legs with a date and a sheet key, and the day of the first daily load that sees them."""
    keyed = with_sheet_key(legs).where(F.col(KEY).isNotNull() & F.col("date").isNotNull())
    return keyed.withColumn(DAY, visible_day(lag_days))


def legs_by_arrival(legs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The legs that daily loads store, and those that come too late for them.

    A leg is in time when it is visible on the first day that any of its sheet is. The legs move
    once and are stored in ``folder``, the late ones apart.
    """
    visible = visible_legs(legs)
    first = visible.groupBy(KEY).agg(F.min(DAY).alias("_first"))
    found = visible.join(first, KEY).select(*schemas.RAW_LEG_COLUMNS, (F.col(DAY) > F.col("_first")).alias("is_late"))
    found.write.partitionBy("is_late").parquet(folder)
    stored = legs.sparkSession.read.schema(found.schema).parquet(folder)
    in_time, late = stored.where(~F.col("is_late")), stored.where(F.col("is_late"))
    return in_time.select(schemas.RAW_LEG_COLUMNS), late.select(schemas.RAW_LEG_COLUMNS)


def legs_in_time(legs: DataFrame) -> DataFrame:
    """The legs that daily loads store: those visible on the first day that any of their sheet is."""
    return legs_by_arrival(legs, new_run_dir(legs.sparkSession, "legs_by_arrival"))[0]


def sheet_corrections(visible: DataFrame) -> DataFrame:
    """Every correction that ``visible_legs`` call for, numbered per sheet in order of day.

    Legs are summed per sheet and day first. What each sheet's window then orders has at most one
    row a day, however many legs a sheet key holds.
    """
    hours = F.coalesce(F.sum(F.col("hours").cast("decimal(18,6)")), F.lit(0).cast("decimal(18,6)"))
    daily = visible.groupBy(KEY, DAY).agg(
        F.count(F.lit(1)).alias("late_legs"),
        F.min("date").alias("_date"),
        F.min("start").alias("_start"),
        F.max("end").alias("_end"),
        hours.alias("_hours"),
        F.coalesce(F.sum("landings"), F.lit(0)).alias("legs_added"),
    )
    so_far = Window.partitionBy(KEY).orderBy(DAY)
    return daily.select(
        KEY,
        DAY,
        (F.row_number().over(so_far) - 1).cast("int").alias("correction_no"),
        "late_legs",
        F.min("_date").over(so_far).alias("flight_date"),
        F.min("_start").over(so_far).alias("hobbs_start"),
        F.max("_end").over(so_far).alias("hobbs_end"),
        F.sum("_hours").over(so_far).cast("double").alias("total_flight_hours_decimal"),
        F.sum("legs_added").over(so_far).alias("total_legs"),
        F.col("_hours").cast("double").alias("hours_added"),
        "legs_added",
    ).where(F.col("correction_no") > 0)


def correct_sheets(
    spark: SparkSession, sources: LogbookSources, store: LogbookStore, through: dt.date, run_ts: dt.datetime,
    late_legs: DataFrame | None = None,
) -> Version:
    """Append the corrections due by ``through`` that are not stored yet, and load their late legs.

    Late legs with a known customer become entries of their sheet, with schedules, links and
    duties. Stored sheets and entries stay as they are; a rerun adds nothing. ``store`` must hold
    what daily loads store, see :func:`legs_in_time`. Where the late legs are known already, see
    :func:`legs_by_arrival`, ``late_legs`` spares looking for them among all.
    """
    head = store.head()
    old = {name: head.tables.get(name, []) for name in ("sheet_correction", "schedule", "entry", "entry_schedule")}
    visible = visible_legs(sources.legs).where(F.col(DAY) <= F.lit(through))
    known = store.read_parts("sheet_correction", old["sheet_correction"]).select(KEY, DAY)
    attempt = store.new_attempt(head.number + 1)

    def write(df: DataFrame, name: str) -> str:
        return store.write_part(df, attempt, "corrections", name)

    correction = write(sheet_corrections(visible).join(known, [KEY, DAY], "left_anti"), "sheet_correction")
    new = store.read_parts("sheet_correction", [correction]).select(KEY, DAY)
    if new.isEmpty():
        return head

    late = (visible if late_legs is None else visible_legs(late_legs)).join(new, [KEY, DAY], "left_semi")
    sheets = restrict_to_keys(store.table("sheet", head), new.select(KEY).distinct(), KEY)
    found = enrich_legs(late, lookups_for(sources), sheets).where(F.col("flight_type_id").isNotNull())
    accepted = to_entry_columns(found, schemas.DEFAULT_CREATED_BY_USER_ID)
    accepted = store.stage_frame(accepted, attempt, "corrections", "_unnumbered")
    entry = write(verify_rows(lock_entries(number_entries(accepted, store.max_id("entry", head), run_ts))), "entry")
    entries = store.read_parts("entry", [entry])
    schedule = write(finish_schedule(project_schedule(entries), sources.airport_site), "schedule")
    schedules = store.read_parts("schedule", [schedule])
    tables = {
        **head.tables,
        "sheet_correction": [*old["sheet_correction"], correction],
        "entry": [*old["entry"], entry],
        "schedule": [*old["schedule"], schedule],
        "entry_schedule": [*old["entry_schedule"], write(link_schedules(schedules), "entry_schedule")],
    }
    if "entry_key" in head.tables:
        tables["entry_key"] = [*head.tables["entry_key"], write(entries.select(KEY).distinct(), "entry_key")]
    tables |= roster_parts(store, attempt, head.tables.get("duty_first"), old["schedule"], [schedule], run_ts)
    last = entries.agg(F.max("id")).first()[0] or store.max_id("entry", head)
    version = replace(head, number=head.number + 1, tables=tables, max_ids={**head.max_ids, "entry": last})
    return store.publish(version, "sheet corrections")
