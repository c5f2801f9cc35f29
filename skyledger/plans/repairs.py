"""Repairing stored entries whose references failed to resolve when they were loaded.

A load never revisits an entry. Once the lookup tables know a missing registration, name or
airport code, the repair looks the entry's leg up again, fills in the ids it lacks, and carries
them through to its schedule and the duty roster.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import unresolved_notes
from skyledger.operators.incremental import restrict_to_keys
from skyledger.operators.lookups import Lookups, fits_broadcast
from skyledger.plans.entries import to_entry_columns
from skyledger.plans.roster import duty_candidates, first_departures, roster_from_first_departures
from skyledger.plans.schedule import finish_schedule
from skyledger.plans.sheets import KEY, with_sheet_key
from skyledger.sources.store import LogbookStore

IDS = ["aircraft_id", "pilot_id", "copilot_id", "departure_id", "arrival_id"]
REPAIRED = [*IDS, "notes"]
# Raw references that a note is made from.
REFERENCES = ("from", "dep", "to", "arr", "pic", "sic")
# Entry columns that come from the leg itself, not from a lookup or the load.
LEG_COLUMNS = [
    c
    for c in schemas.ENTRY_ALLOWED_COLUMNS
    if c not in (*REPAIRED, "flight_type_id", "logsheet_id", "created_by_user_id")
]


def roster_parts(store: LogbookStore, attempt: str, first: list[str] | None, old, new, run_ts) -> dict[str, list[str]]:
    """Write the roster after schedule parts ``new`` join the ``old`` ones; its parts by table.

    Stored first departures (``first``) spare reading the old schedules.
    """
    if first is None:
        candidates = duty_candidates(store.read_parts("schedule", [*old, *new]))
    else:
        candidates = duty_candidates(store.read_parts("schedule", new)).unionByName(store.read_parts("duty_first", first))
    merged = store.write_part(first_departures(candidates), attempt, "roster", "duty_first")
    roster = roster_from_first_departures(store.read_parts("duty_first", [merged]), run_ts)
    return {"duty_first": [merged], "pilot_duty": [store.write_part(roster, attempt, "roster", "pilot_duty")]}


def find_repairs(entries: DataFrame, legs: DataFrame, lookups: Lookups) -> DataFrame:
    """Entries that gain an id from ``lookups``: ``id``, key, date, take-off, ids and notes after it.

    No column names an entry's leg, so legs are matched by every value that an entry takes from
    them, and by the note that they would have had. Ids already set stay.
    """
    due = entries.where(F.col("aircraft_id").isNull() | F.col("notes").isNotNull())
    keyed = restrict_to_keys(with_sheet_key(legs), due.select(KEY).distinct(), KEY)
    found = to_entry_columns(lookups.resolve_all(keyed), schemas.DEFAULT_CREATED_BY_USER_ID, REFERENCES)
    leg = found.select(
        *[F.col(c).alias(f"_{c}") for c in LEG_COLUMNS], *[F.col(c).alias(f"_new_{c}") for c in IDS], *REFERENCES
    ).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LEG_COLUMNS]
    pairs = due.join(leg, same).where(unresolved_notes().eqNullSafe(F.col("notes")))
    gains = F.greatest(*[F.col(c).isNull() & F.col(f"_new_{c}").isNotNull() for c in IDS])
    repaired = pairs.where(gains).withColumns({c: F.coalesce(c, f"_new_{c}") for c in IDS})
    repaired = repaired.withColumn("notes", unresolved_notes())
    # A NULL name and the name "None" have the same note; the larger ids then win.
    best = F.max(F.struct(*REPAIRED)).alias("r")
    return repaired.groupBy("id", KEY, "flight_date", "take_off_utc").agg(best).select(
        "id", KEY, "flight_date", "take_off_utc", "r.*"
    )


def parts_holding(store: LogbookStore, name: str, parts: list[str], rows: DataFrame, on: str = "id") -> list[str]:
    """Those ``parts`` of a table that hold a row whose ``on`` is among ``rows``."""
    if not parts:
        return []
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "")
    stored = store.read_parts(name, parts).select(on, folder.alias("folder"))
    touched = [r["folder"] for r in stored.join(rows, on, "left_semi").select("folder").distinct().collect()]
    return [p for p in parts if any(f.endswith("/".join(p.split("/")[-3:])) for f in touched)]


def _rewrite(store: LogbookStore, attempt: str, name: str, parts: list[str], repairs: DataFrame, finish=None) -> list[str]:
    """The parts of a table after the repairs; only parts that hold a repaired row are written anew."""
    new = repairs.select("id", F.struct(*REPAIRED).alias("_new"))
    # Few rows are repaired as a rule; the whole table then stays where it is.
    new = F.broadcast(new) if fits_broadcast(new) else new
    changed = parts_holding(store, name, parts, new)
    if not changed:
        return parts
    table = store.read_parts(name, changed).join(new, "id", "left")
    hit = F.col("_new").isNotNull()
    table = table.withColumns({c: F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in REPAIRED}).drop("_new")
    path = store.write_part(finish(table) if finish else table, attempt, "repair", name)
    return [p for p in parts if p not in changed] + [path]


def reresolve_entries(
    store: LogbookStore, legs: DataFrame, lookups: Lookups, airport_site: DataFrame, run_ts: dt.datetime
) -> DataFrame:
    """Repair the stored entries with today's ``lookups`` and publish the result.

    Returns the repaired entries as :func:`find_repairs` does. Their schedules take the new ids,
    local times, base and area, and the roster is rebuilt. A second repair changes nothing.
    """
    head = store.head()
    attempt = store.new_attempt(head.number + 1)
    repairs = store.stage_frame(find_repairs(store.table("entry", head), legs, lookups), attempt, "repair", "_repairs")
    if repairs.isEmpty():
        return repairs
    entry = _rewrite(store, attempt, "entry", head.tables["entry"], repairs)
    schedule = _rewrite(
        store, attempt, "schedule", head.tables.get("schedule", []), repairs, lambda s: finish_schedule(s, airport_site)
    )
    tables = {**head.tables, "entry": entry, "schedule": schedule}
    tables |= roster_parts(store, attempt, None, [], schedule, run_ts)
    store.publish(replace(head, number=head.number + 1, tables=tables), "entries resolved again")
    return repairs
