"""Declared schemas of the leg table, the lookup tables and the five target tables.

Every stored time of day is a count of seconds (bigint); it is only turned into
``HH:MM:SS`` text when a report is shown (see :mod:`skyledger.functions.durations`).
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def struct(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ], True))
    return T.StructType(fields)


# The raw leg table as crews key it in: 36 columns, every one nullable.
RAW_LEG = struct(
    "year int, ac string, fl_serial string, date date, adult int, child int, infant int, "
    "crew int, start double, end double, hours double, landings int, fuel_return double, "
    "refuelling double, kg double, customer string, pic string, sic string, from string, "
    "to string, dep string, arr string, take_off_utc bigint, land_utc bigint, "
    "block_off_utc bigint, block_on_utc bigint, total_weight_kg double, fuel_depart double, "
    "taxi_time double, tach_time double, eng1_cycle int, eng2_cycle int, "
    "refuel_before_departure int, refuel_after_arrival int, verified_by_id bigint, "
    "recorded_at timestamp_ntz"
)
RAW_LEG_COLUMNS = RAW_LEG.fieldNames()
# The columns that make up a leg's content; two rows equal in all of these are the same leg
# keyed in twice.
LEG_CONTENT_COLUMNS = [c for c in RAW_LEG_COLUMNS if c != "recorded_at"]

AIRCRAFT = struct("aircraft_registration string, dev_id bigint")
PILOT = struct("id bigint, name string, dev_id bigint")
AIRPORT = struct("dev_id bigint, iata_code string, icao_code string")
FLIGHT_CUSTOMER = struct("customer string, dev_id bigint")
AIRPORT_SITE = struct(
    "id bigint, name string, icao_code string, tz_offset double, base bigint, area bigint"
)

# Target tables.
SHEET = struct(
    "id bigint, formatted_serial_number string, flight_date date, hobbs_start double, "
    "hobbs_end double, total_flight_hours_decimal double, total_legs bigint, "
    "raw_serial_number string, aircraft_id bigint, is_verified int"
)

ENTRY = struct(
    "id bigint, raw_serial_number string, formatted_serial_number string, flight_date date, "
    "pax_adult int, pax_child int, pax_infant int, pax_crew int, cargo_kg double, "
    "total_weight_kg double, take_off_utc bigint, land_utc bigint, block_on_utc bigint, "
    "block_off_utc bigint, hobbs_before double, hobbs_after double, "
    "flight_hours_decimal double, taxi_time double, legs int, eng1_cycle int, "
    "eng2_cycle int, tach_time double, fuel_depart double, fuel_arrive double, "
    "fuel_uplift double, is_refueled int, refuel_before_departure int, "
    "refuel_after_arrival int, logsheet_id bigint, pilot_id bigint, aircraft_id bigint, "
    "departure_id bigint, arrival_id bigint, flight_type_id bigint, verified_by_id bigint, "
    "copilot_id bigint, created_by_user_id bigint, notes string, created timestamp_ntz, "
    "is_locked int, is_verified int"
)

# Columns an entry may carry from the enriched leg; the rest (id, created and the two
# flags) are assigned when the entry is stored.
ENTRY_ALLOWED_COLUMNS = [
    c for c in ENTRY.fieldNames() if c not in ("id", "created", "is_locked", "is_verified")
]

# Raw leg column -> entry column.
ENTRY_RENAMES = {
    "fl_serial": "raw_serial_number",
    "date": "flight_date",
    "adult": "pax_adult",
    "child": "pax_child",
    "infant": "pax_infant",
    "crew": "pax_crew",
    "start": "hobbs_before",
    "end": "hobbs_after",
    "hours": "flight_hours_decimal",
    "landings": "legs",
    "fuel_return": "fuel_arrive",
    "refuelling": "fuel_uplift",
    "kg": "cargo_kg",
}

# Stored schedule: the four times are seconds. etd_utc/eta_utc hold take-off and landing with
# a missing time stored as 0; etd_lt/eta_lt hold signed local seconds (NULL when unknown).
SCHEDULE = struct(
    "id bigint, flight_date_lt date, etd_utc bigint, eta_utc bigint, "
    "flight_time_decimal double, flight_type_id bigint, departure_id bigint, "
    "arrival_id bigint, aircraft_id bigint, pilot_id bigint, copilot_id bigint, "
    "notes string, etd_lt bigint, eta_lt bigint, base_id bigint, area_id bigint, "
    "flight_status_id int"
)

ENTRY_SCHEDULE = struct("log_entry_id bigint, schedule_id bigint")

PILOT_DUTY = struct(
    "pilot bigint, duty_date date, base bigint, status int, notes string, created timestamp_ntz"
)

# One row for each later day on which legs of a stored sheet became visible.
SHEET_CORRECTION = struct(
    "formatted_serial_number string, correction_day date, correction_no int, late_legs bigint, "
    "flight_date date, hobbs_start double, hobbs_end double, total_flight_hours_decimal double, "
    "total_legs bigint, hours_added double, legs_added bigint"
)

TARGET_SCHEMAS = {
    "sheet": SHEET,
    "entry": ENTRY,
    "schedule": SCHEDULE,
    "entry_schedule": ENTRY_SCHEDULE,
    "pilot_duty": PILOT_DUTY,
}
TARGET_TABLES = list(TARGET_SCHEMAS)

SOURCE_SCHEMAS = {
    "raw_flight_log": RAW_LEG,
    "aircraft": AIRCRAFT,
    "pilot": PILOT,
    "airport": AIRPORT,
    "flight_customer": FLIGHT_CUSTOMER,
    "airport_site": AIRPORT_SITE,
}

# Default user id stamped on entries created by the load.
DEFAULT_CREATED_BY_USER_ID = 41
# Legs are loaded once they are older than this many days.
SETTLE_DAYS = 8
