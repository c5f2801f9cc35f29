"""DuckDB reference SQL for the single-step queries of :mod:`skyledger.plans.steps`."""

from __future__ import annotations

from skyledger import schemas
from skyledger.plans.report_sql import CUTOFF, ENTRIES, KEY_EXPR, LOOKUPS, SCHEDULES
from skyledger.plans.schedule import _sql_hms

SCAN_RAW_LEGS_SQL = f'SELECT * FROM raw_flight_log WHERE "date" < DATE \'{CUTOFF}\''

SCAN_DIMENSIONS_SQL = """
SELECT 'aircraft' AS table_name, aircraft_registration AS code, dev_id FROM aircraft
UNION ALL SELECT 'flight_customer', customer, dev_id FROM flight_customer
UNION ALL SELECT 'pilot', name, dev_id FROM pilot
UNION ALL SELECT 'airport_icao', icao_code, dev_id FROM airport
UNION ALL SELECT 'airport_iata', iata_code, dev_id FROM airport"""

FILTER_YEAR_SQL = 'SELECT * FROM raw_flight_log WHERE "year" = 2024'

SORT_LEGS_NEWEST_SQL = FILTER_YEAR_SQL

ROLLUP_SHEETS_SQL = f"""
SELECT {KEY_EXPR} AS formatted_serial_number, min("date") AS flight_date, min("start") AS hobbs_start,
       max("end") AS hobbs_end, coalesce(CAST(sum(CAST(hours AS DECIMAL(18,6))) AS DOUBLE), 0.0) AS total_flight_hours_decimal,
       CAST(coalesce(sum(landings), 0) AS BIGINT) AS total_legs
FROM raw_flight_log WHERE "date" < DATE '{CUTOFF}' AND {KEY_EXPR} IS NOT NULL GROUP BY 1"""

SPLIT_SHEET_KEY_SQL = f"""
SELECT k AS formatted_serial_number, split_part(k, '_', 2) AS aircraft_registration, split_part(k, '_', 3) AS raw_serial_number
FROM (SELECT DISTINCT {KEY_EXPR} AS k FROM raw_flight_log) WHERE k IS NOT NULL"""

ROUND_MEASURES_SQL = f"""
SELECT {KEY_EXPR} AS formatted_serial_number, "date", round_even("start" * 1000, 0) / 1000 AS hobbs_before,
       round_even("end" * 1000, 0) / 1000 AS hobbs_after, round_even(hours * 1000, 0) / 1000 AS flight_hours_decimal
FROM raw_flight_log"""

FLAG_REFUELED_SQL = f"""
SELECT {KEY_EXPR} AS formatted_serial_number, "date", refuelling,
       CASE WHEN refuelling IS NOT NULL THEN 1 ELSE 0 END AS is_refueled, coalesce(refuelling, 0.0) AS fuel_uplift
FROM raw_flight_log"""

LOOKUP_AIRCRAFT_SQL = f"""WITH {LOOKUPS}
SELECT {KEY_EXPR} AS formatted_serial_number, "date", ac, m.dev_id AS aircraft_id
FROM raw_flight_log LEFT JOIN ac_map m ON m.code = ac"""

LOOKUP_FLIGHT_TYPE_SQL = f"""WITH {LOOKUPS}
SELECT {KEY_EXPR} AS formatted_serial_number, "date", customer, m.dev_id AS flight_type_id
FROM raw_flight_log LEFT JOIN cust_map m ON m.code = customer"""

LOOKUP_CREW_SQL = f"""WITH {LOOKUPS}
SELECT {KEY_EXPR} AS formatted_serial_number, "date", pic, sic, p.dev_id AS pilot_id, s.dev_id AS copilot_id
FROM raw_flight_log LEFT JOIN pilot_map p ON p.code = pic LEFT JOIN pilot_map s ON s.code = sic"""

LOOKUP_AIRPORT_SQL = f"""WITH {LOOKUPS}
SELECT {KEY_EXPR} AS formatted_serial_number, "date", "from", "to",
       coalesce(di.dev_id, da.dev_id) AS departure_id, coalesce(ai.dev_id, aa.dev_id) AS arrival_id
FROM raw_flight_log l
LEFT JOIN icao_map di ON di.code = l."from" LEFT JOIN iata_map da ON da.code = l."from"
LEFT JOIN icao_map ai ON ai.code = l."to" LEFT JOIN iata_map aa ON aa.code = l."to" """

DEDUPE_PILOTS_SQL = """
SELECT name, min(id) AS p_id, first(dev_id ORDER BY id) AS dev_id FROM pilot WHERE name IS NOT NULL GROUP BY 1"""

DISTINCT_AIRPORTS_SQL = "SELECT DISTINCT dev_id, iata_code, icao_code FROM airport"

UNRESOLVED_NOTES_SQL = f"""WITH {ENTRIES}
SELECT formatted_serial_number, "date", "from", "to", pic, sic, notes FROM noted WHERE notes IS NOT NULL"""

FILTER_KNOWN_FLIGHT_TYPE_SQL = f"""WITH {ENTRIES}
SELECT {", ".join(f'"{c}"' for c in schemas.ENTRY_ALLOWED_COLUMNS)} FROM rounded"""

DISTINCT_LOADED_KEYS_SQL = f"WITH {ENTRIES} SELECT DISTINCT formatted_serial_number FROM entries"

PROJECT_SCHEDULE_SQL = f"""WITH {ENTRIES}
SELECT id, flight_date AS flight_date_lt, {_sql_hms('coalesce(take_off_utc, 0)')} AS etd_utc,
       {_sql_hms('coalesce(land_utc, 0)')} AS eta_utc, flight_hours_decimal AS flight_time_decimal,
       flight_type_id, departure_id, arrival_id, aircraft_id, pilot_id, copilot_id, notes,
       CAST(NULL AS VARCHAR) AS etd_lt, CAST(NULL AS VARCHAR) AS eta_lt, CAST(NULL AS BIGINT) AS base_id,
       CAST(NULL AS BIGINT) AS area_id, CAST(NULL AS INTEGER) AS flight_status_id
FROM entries"""

UNION_CREW_ROLES_SQL = f"""WITH {SCHEDULES}
SELECT pilot, flight_date_lt, etd_lt_s AS etd_lt, id, base_id FROM crew
WHERE flight_date_lt IS NOT NULL AND etd_lt_s IS NOT NULL"""


def step_sql() -> dict[str, str]:
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }
