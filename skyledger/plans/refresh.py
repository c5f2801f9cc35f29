"""The whole load as one application: sources and stored state in, next state out.

Stages run in order and each records that it finished, so a run stopped part-way restarts
from its stored work instead of loading anything twice:

1. ``sheets``   new sheets (ids after the stored maximum);
2. ``entries``  new entries of sheets without entries (ids after the stored maximum), already
   locked and verified, and the distinct keys they load;
3. ``schedule`` schedules with local times, base, area and status, and their links, for
   entries of the latest load day not yet scheduled;
4. ``finish``   sheets verified, schedules rewritten when the airport sites changed, and the
   roster rebuilt: the stored first departure of each pilot-day merged with the new
   schedules (from every schedule when the sites changed or no such state exists).

Nothing is published until every stage is done. When no leg is new, the run stops after the
entries stage and publishes only the new sheets (left unverified, as no entry load ran).

Work is proportional to the increment wherever that gives the same tables: legs are summed
and counted per sheet key where they are read, only legs of new keys become entries, and these
move once, to the others of their sheet, and are written once; the whole-table flag and status updates
are identities on rows published earlier (they already hold the final values), and local
times, base and area of earlier schedules only change when the airport sites change, which
a fingerprint of the site table detects.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators.audits import require_registrations_resolve, unresolved_registrations
from skyledger.operators.incremental import anti_join_keys
from skyledger.operators.lookups import Lookups
from skyledger.plans.entries import entries_of_keys, place_entries, settled_keyed, sum_legs
from skyledger.plans.roster import duty_candidates, first_departures, roster_from_first_departures
from skyledger.plans.schedule import (
    finish_schedule,
    link_schedules,
    lock_entries,
    project_schedule,
    verify_rows,
)
from skyledger.plans.sheets import KEY, new_sheets, number_sheets
from skyledger.sources.store import LogbookStore, Version
from skyledger.sources.tables import LogbookSources

STAGES = ("sheets", "entries", "schedule", "finish")


class RefreshStopped(RuntimeError):
    """Raised when a run is asked to stop after a stage; its work so far is kept."""


@dataclass(frozen=True)
class RefreshResult:
    version: Version
    new_legs: bool
    stages_reused: tuple[str, ...]


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def _as_ts(value) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def sites_fingerprint(airport_site: DataFrame) -> int:
    """An order-independent checksum of the site columns the updates read."""
    h = F.pmod(F.xxhash64("id", "tz_offset", "base", "area"), F.lit(2_147_483_647))
    row = airport_site.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("s")).first()
    return int((row["n"] or 0) * 2_147_483_647 + (row["s"] or 0)) % (1 << 62)


def lookups_for(sources: LogbookSources) -> Lookups:
    return Lookups.build(sources.aircraft, sources.flight_customer, sources.pilot, sources.airport)


def stage_sums(store, attempt, keyed, lookups) -> DataFrame:
    """The sums of a load's legs per sheet key, stored for the sheet and entry stages."""
    return store.stage_frame(sum_legs(keyed, lookups), attempt, "sheets", "_sums")


def stage_new_sheets(store, attempt, rolled, stored_sheets, lookups, start_after: int) -> str:
    """Write the new sheets of a load (``is_verified`` 0) and return the part's path."""
    new = new_sheets(rolled, lookups, stored_sheets)
    return store.write_part(number_sheets(new, start_after), attempt, "sheets", "sheet")


def stage_new_entries(
    store, attempt, sources, sums, lookups, all_sheets, loaded_keys, as_of, created,
    created_by_user_id, lag_days, locked: bool, start_after: int,
) -> tuple[str, str, bool]:
    """Write the new entries and their distinct keys; returns (entry part, key part, any new
    legs). ``locked`` applies the lock and verify updates to the new rows as they are written."""
    keyed = settled_keyed(sources.legs, as_of, lag_days)
    new = anti_join_keys(sums, loaded_keys, KEY)
    keys = store.stage_frame(place_entries(new, all_sheets), attempt, "entries", "_keys")
    has_new = not keys.isEmpty()
    entries = entries_of_keys(keyed, keys, lookups, start_after, created, created_by_user_id)
    if locked:
        entries = verify_rows(lock_entries(entries))
    entry_part = store.write_part(entries, attempt, "entries", "entry")
    key_part = store.write_part(keys.where(F.col("_rows") > 0).select(KEY), attempt, "entries", "entry_key")
    return entry_part, key_part, has_new


def _max_ids(store, head: Version, new_sheet: DataFrame, new_entry: DataFrame | None) -> dict[str, int]:
    """Largest sheet and entry ids after a load: the new parts' maxima, else the old ones."""
    out = {}
    for name, new in (("sheet", new_sheet), ("entry", new_entry)):
        top = new.agg(F.max("id")).first()[0] if new is not None else None
        out[name] = int(top) if top is not None else store.max_id(name, head)
    return out


def refresh(
    spark: SparkSession,
    sources: LogbookSources,
    store: LogbookStore,
    as_of,
    run_ts,
    stop_after: str | None = None,
    lag_days: int = schemas.SETTLE_DAYS,
    created_by_user_id: int = schemas.DEFAULT_CREATED_BY_USER_ID,
    strict: bool = False,
) -> RefreshResult:
    """Run one load of all five target tables and publish the result.

    ``as_of`` sets the settling cutoff; ``run_ts`` stamps entries and roster rows. A rerun
    with the same arguments on the published state finds nothing new and changes nothing.
    ``stop_after`` names a stage after which the run stops with :class:`RefreshStopped`.
    A ``strict`` run writes no target while a registration on settled legs is in no aircraft row:
    it stores all of those beside the targets and fails with ``UnresolvedRegistrations``.
    """
    as_of, run_ts = _as_date(as_of), _as_ts(run_ts)
    head = store.head()
    number = head.number + 1
    lookups = lookups_for(sources)
    if strict:
        report = unresolved_registrations(sources.legs, lookups, as_of, lag_days)
        require_registrations_resolve(report, f"{store.root}/_unresolved_registrations/{store.new_attempt(number)}")
    attempt, done = store.finished_stages(number, as_of, run_ts)
    reused = tuple(s for s in STAGES if s in done)
    if attempt is None:
        attempt = store.new_attempt(number)
    old = store.tables(head)
    keyed = settled_keyed(sources.legs, as_of, lag_days)

    def part(stage: str, table: str) -> str:
        return store.part_path(attempt, stage, table)

    def finish_stage(stage: str) -> None:
        # Only the costly stages are logged; the sheet stage is redone when a run restarts
        # before its entries are stored (it rewrites the same rows), and the last stage is
        # followed at once by the commit.
        if stage in ("entries", "schedule") and stage not in done:
            store.mark_stage(number, attempt, as_of, run_ts, stage)
        done.add(stage)
        if stop_after == stage:
            raise RefreshStopped(f"stopped after stage {stage}")

    if "entries" in done:
        done.add("sheets")

    # 1. sheets
    if "sheets" not in done:
        sums = stage_sums(store, attempt, keyed, lookups)
        stage_new_sheets(store, attempt, sums, old["sheet"], lookups, store.max_id("sheet", head))
    new_sheet = store.read_parts("sheet", [part("sheets", "sheet")])
    sheet_parts = head.tables.get("sheet", []) + [part("sheets", "sheet")]
    all_sheets = store.read_parts("sheet", sheet_parts)
    finish_stage("sheets")

    # 2. entries
    if "entries" not in done:
        _, _, has_new = stage_new_entries(
            store, attempt, sources, sums, lookups, all_sheets, store.loaded_keys(head),
            as_of, run_ts, created_by_user_id, lag_days, locked=True,
            start_after=store.max_id("entry", head),
        )
        if not has_new:
            store.mark_stage(number, attempt, as_of, run_ts, "no_new_legs")
            done.add("no_new_legs")
    finish_stage("entries")

    base = Version(number, dict(head.tables), as_of, run_ts, head.sites_fingerprint,
                   head.sheets_verified, head.latest_load_day)
    if "no_new_legs" in done:
        base.tables["sheet"] = sheet_parts
        base.max_ids = _max_ids(store, head, new_sheet, None)
        base.sheets_verified = head.sheets_verified and new_sheet.isEmpty()
        return RefreshResult(store.publish(base, "no new legs"), False, reused)

    new_entry = store.read_parts("entry", [part("entries", "entry")])
    entry_parts = head.tables.get("entry", []) + [part("entries", "entry")]
    latest = head.latest_load_day
    if not new_entry.isEmpty():
        latest = max(d for d in (latest, run_ts.date()) if d is not None)

    # 3. schedules and links for the latest load day's entries not yet scheduled
    if "schedule" not in done:
        if latest is None:
            unscheduled = new_entry.limit(0)
        else:
            day_start = dt.datetime.combine(latest, dt.time())
            # Range predicates on created and id reach the Parquet scans and skip row groups.
            candidates = store.read_parts("entry", entry_parts).where(
                (F.col("created") >= F.lit(day_start))
                & (F.col("created") < F.lit(day_start + dt.timedelta(days=1)))
            )
            bounds = candidates.agg(F.min("id"), F.max("id")).first()
            scheduled = old["schedule"].select("id")
            if bounds[0] is not None:
                scheduled = scheduled.where(F.col("id").between(bounds[0], bounds[1]))
            # Usually no entry of the day is scheduled yet; then none has to move for a join.
            unscheduled = candidates if scheduled.isEmpty() else candidates.join(scheduled, "id", "left_anti")
        finished = finish_schedule(project_schedule(unscheduled), sources.airport_site)
        sched_part = store.write_part(finished, attempt, "schedule", "schedule")
        store.write_part(
            link_schedules(store.read_parts("schedule", [sched_part])), attempt, "schedule", "entry_schedule"
        )
    finish_stage("schedule")

    # 4. sheets verified, schedules refreshed when sites changed, roster rebuilt
    fingerprint = sites_fingerprint(sources.airport_site)
    # Schedules of a first load have just been written with the current sites.
    first_load = not head.tables.get("schedule") and "schedule" not in reused
    same_sites = first_load or fingerprint == head.sites_fingerprint
    schedule_parts = head.tables.get("schedule", []) + [part("schedule", "schedule")]
    if not same_sites:
        schedule_parts = [part("finish", "schedule")]
    if "finish" not in done:
        sheets_to_verify = new_sheet if head.sheets_verified else all_sheets
        store.write_part(verify_rows(sheets_to_verify), attempt, "finish", "sheet")
        if not same_sites:
            every = store.read_parts(
                "schedule", head.tables.get("schedule", []) + [part("schedule", "schedule")]
            )
            store.write_part(finish_schedule(every, sources.airport_site), attempt, "finish", "schedule")
        if same_sites and "duty_first" in head.tables:
            # Merge the new schedules into the stored first departures.
            old_first = store.read_parts("duty_first", head.tables["duty_first"])
            new_sched = store.read_parts("schedule", [part("schedule", "schedule")])
            first = first_departures(old_first.unionByName(duty_candidates(new_sched)))
        else:
            first = first_departures(duty_candidates(store.read_parts("schedule", schedule_parts)))
        first_path = store.write_part(first, attempt, "finish", "duty_first")
        first = store.read_parts("duty_first", [first_path])
        store.write_part(roster_from_first_departures(first, run_ts), attempt, "finish", "pilot_duty")
    base.tables.update(
        {
            "sheet": (head.tables.get("sheet", []) if head.sheets_verified else []) + [part("finish", "sheet")],
            "entry": entry_parts,
            "entry_key": head.tables.get("entry_key", []) + [part("entries", "entry_key")],
            "schedule": schedule_parts,
            "entry_schedule": head.tables.get("entry_schedule", []) + [part("schedule", "entry_schedule")],
            "pilot_duty": [part("finish", "pilot_duty")],
            "duty_first": [part("finish", "duty_first")],
        }
    )
    if "entry_key" not in head.tables and head.tables.get("entry"):
        # A state without the key table: derive it once from the stored entries.
        derived = store.write_part(store.loaded_keys(head), attempt, "finish", "entry_key_old")
        base.tables["entry_key"] = [derived] + base.tables["entry_key"]
    finish_stage("finish")
    base.max_ids = _max_ids(store, head, new_sheet, new_entry)
    base.sites_fingerprint = fingerprint
    base.sheets_verified = True
    base.latest_load_day = latest
    return RefreshResult(store.publish(base, "refresh"), True, reused)


def reset_entry_targets(store: LogbookStore) -> Version:
    """Empty the entry, schedule and link tables (entry ids restart at 1); keep sheets."""
    head = store.head()
    tables = dict(head.tables)
    for t in ("entry", "schedule", "entry_schedule", "entry_key"):
        tables[t] = []
    # The next load rebuilds the roster from the schedules it then holds.
    tables.pop("duty_first", None)
    version = Version(
        head.number + 1, tables, head.as_of, head.run_ts, head.sites_fingerprint,
        head.sheets_verified, None, {**head.max_ids, "entry": 0},
    )
    return store.publish(version, "reset entries")


def load_sheets_and_entries(
    spark: SparkSession,
    sources: LogbookSources,
    store: LogbookStore,
    as_of,
    created,
    lag_days: int = schemas.SETTLE_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """The sheet and entry stages alone, published; returns the new sheets and entries.

    Used where a report needs the rows as loaded, before the whole-table updates.
    """
    as_of, created = _as_date(as_of), _as_ts(created)
    head = store.head()
    lookups = lookups_for(sources)
    old = store.tables(head)
    attempt = store.new_attempt(head.number + 1)
    keyed = settled_keyed(sources.legs, as_of, lag_days)
    sums = stage_sums(store, attempt, keyed, lookups)
    sheet_path = stage_new_sheets(store, attempt, sums, old["sheet"], lookups, store.max_id("sheet", head))
    sheet_parts = head.tables.get("sheet", []) + [sheet_path]
    all_sheets = store.read_parts("sheet", sheet_parts)
    entry_path, key_path, _ = stage_new_entries(
        store, attempt, sources, sums, lookups, all_sheets, store.loaded_keys(head),
        as_of, created, schemas.DEFAULT_CREATED_BY_USER_ID, lag_days, locked=False,
        start_after=store.max_id("entry", head),
    )
    tables = dict(head.tables)
    tables["sheet"] = sheet_parts
    tables["entry"] = head.tables.get("entry", []) + [entry_path]
    tables["entry_key"] = head.tables.get("entry_key", []) + [key_path]
    new_sheet, new_entry = store.read_parts("sheet", [sheet_path]), store.read_parts("entry", [entry_path])
    version = Version(head.number + 1, tables, as_of, created, head.sites_fingerprint, False, created.date())
    version.max_ids = _max_ids(store, head, new_sheet, new_entry)
    store.publish(version, "sheets and entries")
    return new_sheet, new_entry
