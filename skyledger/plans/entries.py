"""Turning settled legs of sheets without entries into logbook entries."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions import default_fuel, flag_refueled, round3, unresolved_notes
from skyledger.operators.incremental import (
    BROADCAST_MAX_KEYS,
    assign_dense_ids,
    assign_ids_by_key,
    filter_settled,
    max_id,
    new_keys,
    restrict_to_keys,
    rows_of_smaller_keys,
    spread_rows,
)
from skyledger.operators.lookups import Lookups, fits_broadcast
from skyledger.plans.sheets import KEY, sheet_totals, with_sheet_key

REJECT_COLUMNS = [KEY, "year", "ac", "fl_serial", "date", "customer", "pic", "from", "to"]

# Entries are numbered by sheet key, take-off and landing (NULLs first); the remaining
# columns only order legs that tie on those three.
ENTRY_ORDER = [KEY, "take_off_utc", "land_utc"] + [
    c
    for c in schemas.ENTRY_ALLOWED_COLUMNS
    if c not in (KEY, "take_off_utc", "land_utc")
]


@dataclass(frozen=True)
class EntryBatch:
    """The result of enriching one load's new legs."""

    new_legs: DataFrame  # settled, keyed legs of sheets without entries
    enriched: DataFrame  # new_legs with ids, notes and entry column names, before the drop
    accepted: DataFrame  # enriched legs whose flight type resolved
    rejects: DataFrame  # NULL-key legs and unknown-customer legs


def settled_keyed(legs: DataFrame, as_of, lag_days: int = schemas.SETTLE_DAYS) -> DataFrame:
    return with_sheet_key(filter_settled(legs, as_of, lag_days))


def new_entry_keys(keyed: DataFrame, loaded_keys: DataFrame) -> DataFrame:
    """Sheet keys of settled legs that have no entry yet (a loaded sheet never takes more
    legs); ``loaded_keys`` is the stored entries or their distinct keys."""
    return new_keys(keyed, loaded_keys, KEY)


def enrich_legs(legs: DataFrame, lookups: Lookups, sheets: DataFrame) -> DataFrame:
    """Resolve every reference of keyed legs and note what failed, keeping raw columns."""
    resolved = lookups.resolve_all(legs)
    sheet_ids = sheets.select(F.col(KEY).alias("_sheet_key"), F.col("id").alias("logsheet_id"))
    # Both sides grow with the data: a keyed shuffle join (or a runtime broadcast).
    resolved = resolved.join(sheet_ids, F.col(KEY) == F.col("_sheet_key"), "left").drop(
        "_sheet_key"
    )
    return resolved.withColumn("notes", unresolved_notes())


def to_entry_columns(enriched: DataFrame, created_by_user_id: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename raw columns, set the refuel flag before defaulting fuel, round measures; of the
    other columns only those in ``keep`` stay."""
    out = enriched.withColumn("is_refueled", flag_refueled("refuelling"))
    out = out.withColumn("refuelling", default_fuel("refuelling"))
    out = out.withColumnsRenamed(schemas.ENTRY_RENAMES)
    out = out.withColumns(
        {
            "flight_hours_decimal": round3("flight_hours_decimal"),
            "hobbs_before": round3("hobbs_before"),
            "hobbs_after": round3("hobbs_after"),
            "created_by_user_id": F.lit(created_by_user_id).cast("bigint"),
        }
    )
    present = set(out.columns)
    return out.select([F.col(f"`{c}`") for c in (*schemas.ENTRY_ALLOWED_COLUMNS, *keep) if c in present])


def plan_entries(
    legs: DataFrame,
    lookups: Lookups,
    sheets: DataFrame,
    stored_entries: DataFrame,
    as_of,
    created_by_user_id: int = schemas.DEFAULT_CREATED_BY_USER_ID,
    lag_days: int = schemas.SETTLE_DAYS,
    keys: DataFrame | None = None,
) -> EntryBatch:
    """Lazy frames of one entry load: new legs, enriched legs, accepted legs and rejects.

    ``keys`` are the new entry keys when already computed (see :func:`new_entry_keys`).
    Only legs and sheets of those keys are touched after the key step.
    """
    keyed = settled_keyed(legs, as_of, lag_days)
    keys = new_entry_keys(keyed, stored_entries) if keys is None else keys
    new = restrict_to_keys(keyed, keys, KEY)
    fresh = spread_rows(new)
    enriched = enrich_legs(fresh, lookups, restrict_to_keys(sheets, keys, KEY))
    accepted = to_entry_columns(
        enriched.where(F.col("flight_type_id").isNotNull()), created_by_user_id
    )
    null_key = keyed.where(F.col(KEY).isNull()).select(
        *REJECT_COLUMNS, F.lit("null_key").alias("reject_reason")
    )
    customers = lookups.lookup(new.select(*REJECT_COLUMNS), "customer", "customer", "flight_type_id")
    unknown = customers.where(F.col("flight_type_id").isNull()).select(
        *REJECT_COLUMNS, F.lit("unknown_customer").alias("reject_reason")
    )
    return EntryBatch(fresh, enriched, accepted, null_key.unionByName(unknown))


def unnumbered_entries(
    legs: DataFrame, lookups: Lookups, as_of, created_by_user_id: int = schemas.DEFAULT_CREATED_BY_USER_ID
) -> DataFrame:
    """The entries of a load into empty targets, without entry and sheet ids.

    Every settled leg with a sheet key is new then, so reports that need no ids get their rows
    in one pass over the legs, with nothing stored or sorted.
    """
    keyed = settled_keyed(legs, as_of).where(F.col(KEY).isNotNull())
    return to_entry_columns(lookups.resolve_all(keyed).where(F.col("flight_type_id").isNotNull()), created_by_user_id)


def sum_legs(keyed: DataFrame, lookups: Lookups) -> DataFrame:
    """All that a load needs to know of each sheet key, in one pass over the legs.

    These are the totals of :func:`rollup_sheets`, the number of entries (``_rows``) that the key's
    legs make, also where it is 0, and the first and last day flown among those. Legs are summed
    within each scan task first, so only a short row per key moves.
    """
    known = lookups.lookup(keyed.where(F.col(KEY).isNotNull()), "customer", "customer", "flight_type_id")
    day = F.when(F.col("flight_type_id").isNotNull(), F.col("date"))
    return known.groupBy(KEY).agg(
        *sheet_totals(),
        F.count("flight_type_id").alias("_rows"),
        F.min(day).alias("_first_day"),
        F.max(day).alias("_last_day"),
    )


def place_entries(sums: DataFrame, sheets: DataFrame) -> DataFrame:
    """The entry counts and days of ``sums``, with the sheet's id and the number of entries of all smaller keys."""
    counts = sums.select(KEY, "_rows", "_first_day", "_last_day")
    sheet_ids = sheets.select(KEY, F.col("id").alias("logsheet_id"))
    return rows_of_smaller_keys(counts.join(sheet_ids, KEY, "left"), KEY, "_rows")


def entries_of_keys(
    keyed: DataFrame, keys: DataFrame, lookups: Lookups, start_after: int, created: dt.datetime | str,
    created_by_user_id: int = schemas.DEFAULT_CREATED_BY_USER_ID,
) -> DataFrame:
    """The numbered entries of all ``keyed`` (settled) legs whose sheet key is in ``keys``.

    ``keys`` is what :func:`place_entries` returns for these legs, stored. References are looked up
    before the legs move, so that only the columns of an entry do. Legs flown before or after all
    those of ``keys`` are left out where they are read, so that an increment does not move history.
    """
    first, last = keys.agg(F.min("_first_day"), F.max("_last_day")).first()
    keyed = keyed.where(F.col("date").between(F.lit(first), F.lit(last)))
    keys = keys.drop("_first_day", "_last_day")
    few = fits_broadcast(keys, BROADCAST_MAX_KEYS)
    legs = keyed.join(F.broadcast(keys.select(KEY)), KEY, "left_semi") if few else keyed.where(F.col(KEY).isNotNull())
    found = lookups.resolve_all(legs).where(F.col("flight_type_id").isNotNull())
    accepted = to_entry_columns(found.withColumn("notes", unresolved_notes()), created_by_user_id)
    order = [c for c in ENTRY_ORDER if c != KEY and c in accepted.columns]
    return stamp_entries(assign_ids_by_key(accepted, keys, KEY, order, start_after), created)


def number_entries(accepted: DataFrame, start_after, created: dt.datetime | str) -> DataFrame:
    """Give accepted legs ids after ``start_after`` (the largest stored id, or the stored
    entries to read it from), the run's ``created`` and flags 0."""
    if isinstance(start_after, DataFrame):
        start_after = max_id(start_after)
    order = [c for c in ENTRY_ORDER if c in accepted.columns]
    return stamp_entries(assign_dense_ids(accepted, order, start_after), created)


def stamp_entries(numbered: DataFrame, created: dt.datetime | str) -> DataFrame:
    """Numbered entries in their stored columns, with the run's ``created`` and flags 0."""
    created_ts = created if isinstance(created, dt.datetime) else dt.datetime.fromisoformat(created)
    out = numbered.withColumns(
        {
            "created": F.lit(str(created_ts)).cast("timestamp_ntz"),
            "is_locked": F.lit(0).cast("int"),
            "is_verified": F.lit(0).cast("int"),
        }
    )
    present = set(out.columns)
    return out.select(
        [
            (F.col(f"`{f.name}`") if f.name in present else F.lit(None))
            .cast(f.dataType)
            .alias(f.name)
            for f in schemas.ENTRY.fields
        ]
    )


def build_entries(
    legs: DataFrame,
    lookups: Lookups,
    sheets: DataFrame,
    stored_entries: DataFrame,
    as_of,
    created,
    created_by_user_id: int = schemas.DEFAULT_CREATED_BY_USER_ID,
) -> DataFrame:
    """New entries of one load, numbered and stamped."""
    batch = plan_entries(legs, lookups, sheets, stored_entries, as_of, created_by_user_id)
    return number_entries(batch.accepted, stored_entries, created)


def keep_entries_with_crew(entries: DataFrame) -> DataFrame:
    """Entries where the pilot or the copilot resolved to an id."""
    return entries.where(F.col("pilot_id").isNotNull() | F.col("copilot_id").isNotNull())


def _sql_order() -> str:
    return ", ".join(f'"{c}" ASC NULLS FIRST' for c in ENTRY_ORDER)


def entry_ctes(cutoff: str, created: str) -> str:
    """DuckDB CTEs through ``enriched`` (settled keyed legs with ids and notes, before the
    customer filter), ``rejects`` and ``entries`` (one load into empty targets)."""
    from skyledger.plans.sheets import sheet_ctes

    renamed = ", ".join(f'"{raw}" AS "{new}"' for raw, new in ENTRY_RENAMES_SQL)
    return f"""{sheet_ctes(cutoff).strip()},
enriched AS (
  SELECT l.*, a.dev_id AS aircraft_id, c.dev_id AS flight_type_id, p.dev_id AS pilot_id,
         s.dev_id AS copilot_id, coalesce(di.dev_id, da.dev_id) AS departure_id,
         coalesce(ai.dev_id, aa.dev_id) AS arrival_id, sh.id AS logsheet_id
  FROM settled l
  LEFT JOIN ac_map a ON a.code = l.ac
  LEFT JOIN cust_map c ON c.code = l.customer
  LEFT JOIN pilot_map p ON p.code = l.pic
  LEFT JOIN pilot_map s ON s.code = l.sic
  LEFT JOIN icao_map di ON di.code = l."from"
  LEFT JOIN iata_map da ON da.code = l."from"
  LEFT JOIN icao_map ai ON ai.code = l."to"
  LEFT JOIN iata_map aa ON aa.code = l."to"
  LEFT JOIN sheets sh ON sh.formatted_serial_number = l.formatted_serial_number
  WHERE l.formatted_serial_number IS NOT NULL),
noted AS (
  SELECT *, nullif(concat_ws(';',
    CASE WHEN departure_id IS NULL THEN 'dep_code=' || coalesce("from", 'None') || ';dep_name=' || coalesce(dep, 'None') END,
    CASE WHEN arrival_id IS NULL THEN 'arr_code=' || coalesce("to", 'None') || ';arr_name=' || coalesce(arr, 'None') END,
    CASE WHEN pilot_id IS NULL THEN 'pilot=' || coalesce(pic, 'None') END,
    CASE WHEN copilot_id IS NULL AND sic IS NOT NULL THEN 'copilot=' || sic END), '') AS notes
  FROM enriched),
rejects AS (
  SELECT formatted_serial_number, "year", ac, fl_serial, "date", customer, pic, "from", "to", 'null_key' AS reject_reason
  FROM settled WHERE formatted_serial_number IS NULL
  UNION ALL
  SELECT formatted_serial_number, "year", ac, fl_serial, "date", customer, pic, "from", "to", 'unknown_customer'
  FROM enriched WHERE flight_type_id IS NULL),
shaped AS (
  SELECT {renamed}, formatted_serial_number, total_weight_kg, take_off_utc, land_utc, block_on_utc, block_off_utc,
         taxi_time, eng1_cycle, eng2_cycle, tach_time, fuel_depart,
         CASE WHEN refuelling IS NOT NULL THEN 1 ELSE 0 END AS is_refueled,
         refuel_before_departure, refuel_after_arrival, logsheet_id, pilot_id, aircraft_id, departure_id,
         arrival_id, flight_type_id, verified_by_id, copilot_id, CAST(41 AS BIGINT) AS created_by_user_id, notes
  FROM noted WHERE flight_type_id IS NOT NULL),
rounded AS (
  SELECT * REPLACE (round_even(flight_hours_decimal * 1000, 0) / 1000 AS flight_hours_decimal,
                    round_even(hobbs_before * 1000, 0) / 1000 AS hobbs_before,
                    round_even(hobbs_after * 1000, 0) / 1000 AS hobbs_after,
                    coalesce(fuel_uplift, 0.0) AS fuel_uplift)
  FROM shaped),
entries AS (
  SELECT CAST(row_number() OVER (ORDER BY {_sql_order()}) AS BIGINT) AS id, *,
         TIMESTAMP '{created}' AS created, 0 AS is_locked, 0 AS is_verified
  FROM rounded)"""


ENTRY_RENAMES_SQL = list(schemas.ENTRY_RENAMES.items())

BUILD_ENTRIES_SQL = (
    f"WITH {entry_ctes('2025-06-23', '2025-07-01 06:00:00')} SELECT "
    + ", ".join(f'"{c}"' for c in schemas.ENTRY.fieldNames())
    + " FROM entries"
)

ENTRY_REJECTS_SQL = f"WITH {entry_ctes('2025-06-23', '2025-07-01 06:00:00')} SELECT * FROM rejects"
