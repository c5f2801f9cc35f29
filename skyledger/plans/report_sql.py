"""DuckDB reference SQL for the runnable reports, one constant per report.

Each statement reads the source tables as views named after them and states the report's
result independently of the Spark code, for tests to compare against. Reports built on one
load reuse the load's CTE chain (``settled``, the code maps, ``sheets``, ``noted``,
``entries``, ``sched``, ``roster``).
"""

from __future__ import annotations

from skyledger import schemas
from skyledger.plans.entries import entry_ctes
from skyledger.plans.schedule import _sql_hms, schedule_ctes
from skyledger.plans.sheets import lookup_ctes

CUTOFF = "2025-06-23"  # as_of 2025-07-01 minus the 8-day settling delay
FIRST_CUTOFF = "2023-12-24"  # as_of 2024-01-01 minus 8 days
CREATED = "2025-07-01 06:00:00"

ENTRIES = entry_ctes(CUTOFF, CREATED)
SCHEDULES = schedule_ctes(CUTOFF, CREATED)
LOOKUPS = lookup_ctes().strip()
ALL_COLUMNS = ", ".join(f'"{c}"' for c in schemas.RAW_LEG_COLUMNS)
CONTENT_COLUMNS = ", ".join(f'"{c}"' for c in schemas.LEG_CONTENT_COLUMNS)
KEY_EXPR = "CAST(\"year\" AS VARCHAR) || '_' || ac || '_' || fl_serial"
DISTINCT_LEGS = f"SELECT DISTINCT {ALL_COLUMNS} FROM raw_flight_log"


def _dsum(c: str) -> str:
    return f"coalesce(CAST(sum(CAST({c} AS DECIMAL(18,6))) AS DOUBLE), 0.0)"


RESOLVE_DIMENSIONS_SQL = f"""WITH {LOOKUPS}
SELECT 'aircraft' AS kind, code, dev_id FROM ac_map
UNION ALL SELECT 'customer', code, dev_id FROM cust_map
UNION ALL SELECT 'pilot', code, dev_id FROM pilot_map
UNION ALL SELECT 'icao', code, dev_id FROM icao_map
UNION ALL SELECT 'iata', code, dev_id FROM iata_map"""

VALIDATE_AIRCRAFT_REGISTRATIONS_SQL = f"""WITH {LOOKUPS}
SELECT l.ac, count(*) AS leg_count, min(l."date") AS first_date, max(l."date") AS last_date
FROM raw_flight_log l LEFT JOIN ac_map m ON m.code = l.ac
WHERE l."date" < DATE '{CUTOFF}' AND l.ac IS NOT NULL AND m.dev_id IS NULL
GROUP BY l.ac"""

DRY_RUN_REFRESH_SQL = f"""WITH {ENTRIES}
SELECT 'settled_legs' AS metric, CAST(count(*) AS BIGINT) AS value FROM settled
UNION ALL SELECT 'null_key_legs', count(*) FROM settled WHERE formatted_serial_number IS NULL
UNION ALL SELECT 'new_sheets', count(DISTINCT formatted_serial_number) FROM settled
UNION ALL SELECT 'unknown_customer_legs', count(*) FROM enriched WHERE flight_type_id IS NULL
UNION ALL SELECT 'new_entries', count(*) FROM entries
UNION ALL SELECT 'entries_with_notes', count(*) FROM entries WHERE notes IS NOT NULL"""

ENTRIES_WITH_CREW_SQL = f"""WITH {ENTRIES}
SELECT formatted_serial_number, flight_date, take_off_utc, pilot_id, copilot_id, notes
FROM entries WHERE pilot_id IS NOT NULL OR copilot_id IS NOT NULL"""

LOADED_SHEET_KEYS_SQL = f"""WITH {entry_ctes(FIRST_CUTOFF, '2024-01-01 06:00:00')}
SELECT s.formatted_serial_number, count(*) AS entry_count
FROM sheets s JOIN entries e ON e.logsheet_id = s.id GROUP BY 1"""

DELETE_SHEETS_OF_YEAR_SQL = f"""WITH {ENTRIES}
SELECT id, formatted_serial_number, flight_date, hobbs_start, hobbs_end, total_flight_hours_decimal,
       total_legs, raw_serial_number, aircraft_id, is_verified
FROM sheets WHERE NOT starts_with(formatted_serial_number, '2022_')"""

LOAD_COUNTS_SQL = f"""WITH {LOOKUPS},
first AS (SELECT {KEY_EXPR} AS k, customer FROM raw_flight_log WHERE "date" < DATE '{FIRST_CUTOFF}'),
sheet_keys AS (SELECT DISTINCT k FROM first WHERE k IS NOT NULL),
entry_keys AS (SELECT DISTINCT f.k FROM first f JOIN cust_map c ON c.code = f.customer
               WHERE f.k IS NOT NULL AND c.dev_id IS NOT NULL),
incoming AS (SELECT {KEY_EXPR} AS k FROM raw_flight_log WHERE "date" < DATE '{CUTOFF}')
SELECT 'incoming_legs' AS metric, CAST(count(*) AS BIGINT) AS value FROM incoming
UNION ALL SELECT 'incoming_sheets', count(DISTINCT k) FROM incoming
UNION ALL SELECT 'existing_sheets', count(DISTINCT k) FROM incoming WHERE k IN (SELECT k FROM sheet_keys)
UNION ALL SELECT 'new_sheets', count(DISTINCT k) FROM incoming WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM sheet_keys)
UNION ALL SELECT 'skipped_legs', count(*) FROM incoming WHERE k IN (SELECT k FROM entry_keys)
UNION ALL SELECT 'new_legs', count(*) FROM incoming WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM entry_keys)"""

PREVIEW_NEWEST_LEGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "date" DESC NULLS LAST, recorded_at DESC NULLS LAST,
         ac ASC NULLS LAST, fl_serial ASC NULLS LAST, take_off_utc ASC NULLS LAST) AS INTEGER) AS rank,
       "year", ac, fl_serial, "date", recorded_at, take_off_utc, pic, "from", "to", hours
FROM raw_flight_log WHERE "year" = 2024
ORDER BY rank LIMIT 5"""

DURATION_TEXT_ROUNDTRIP_SQL = f"""
WITH v AS (SELECT DISTINCT s FROM (SELECT take_off_utc AS s FROM raw_flight_log
                                   UNION ALL SELECT land_utc FROM raw_flight_log UNION ALL SELECT NULL))
SELECT s, {_sql_hms('coalesce(s, 0)')} AS hhmmss,
       {_sql_hms('coalesce(((s % 86400) + 86400) % 86400, 0)')} AS wrapped,
       CASE WHEN s IS NOT NULL THEN CAST(CAST(floor(s / 86400.0) AS BIGINT) AS VARCHAR) || ' days '
            || {_sql_hms('((s % 86400) + 86400) % 86400')} END AS days_text,
       s AS parsed
FROM v"""

INGEST_RAW_LEGS_SQL = f"SELECT *, {KEY_EXPR} AS formatted_serial_number FROM raw_flight_log"

DUPLICATE_LEGS_SQL = f"""
SELECT "year", ac, fl_serial, "date", take_off_utc, recorded_at, count(*) AS copies
FROM raw_flight_log GROUP BY {ALL_COLUMNS} HAVING count(*) > 1"""

DEDUPE_LEGS_SQL = f"""
SELECT {CONTENT_COLUMNS}, min(recorded_at) AS recorded_at, count(*) AS copies
FROM raw_flight_log GROUP BY {CONTENT_COLUMNS}"""

HOURS_HOBBS_MISMATCH_SQL = """
SELECT ac, fl_serial, "date", take_off_utc, hours, "end" - "start" AS meter, hours - ("end" - "start") AS diff
FROM raw_flight_log
WHERE hours IS NOT NULL AND "start" IS NOT NULL AND "end" IS NOT NULL AND abs(hours - ("end" - "start")) > 0.05"""

MULTI_DAY_SHEETS_SQL = f"""
SELECT {KEY_EXPR} AS formatted_serial_number, min("date") AS first_date, max("date") AS last_date,
       count(DISTINCT "date") AS dates, count(*) AS legs
FROM raw_flight_log WHERE {KEY_EXPR} IS NOT NULL AND "date" IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT "date") >= 2"""

ROTATION_BREAKS_SQL = f"""
WITH d AS (SELECT *, {KEY_EXPR} AS k FROM ({DISTINCT_LEGS})),
s AS (SELECT k, "date", take_off_utc, "from",
             lag("to") OVER (PARTITION BY k ORDER BY "date" NULLS FIRST, take_off_utc NULLS FIRST,
                                                     land_utc NULLS FIRST, recorded_at NULLS FIRST,
                                                     "from" NULLS FIRST, "to" NULLS FIRST) AS prev_to
      FROM d WHERE k IS NOT NULL AND "date" IS NOT NULL AND take_off_utc IS NOT NULL)
SELECT k AS formatted_serial_number, "date", take_off_utc, prev_to, "from"
FROM s WHERE "from" IS NOT NULL AND prev_to IS NOT NULL AND "from" <> prev_to"""

LATE_LEGS_MISSED_SQL = f"""
WITH k AS (SELECT {KEY_EXPR} AS formatted_serial_number, "date", recorded_at,
                  greatest("date" + 9, CAST(recorded_at AS DATE) + 1) AS visible_day
           FROM raw_flight_log WHERE "date" IS NOT NULL AND {KEY_EXPR} IS NOT NULL),
l AS (SELECT formatted_serial_number, min(visible_day) AS load_day FROM k GROUP BY 1)
SELECT k.formatted_serial_number, "date", recorded_at, load_day, visible_day,
       CAST(visible_day - load_day AS INTEGER) AS days_late
FROM k JOIN l USING (formatted_serial_number) WHERE visible_day > load_day"""

ENTRY_LAG_PROFILE_SQL = """
WITH d AS (SELECT date_trunc('month', "date") AS month, CAST(CAST(recorded_at AS DATE) - "date" AS INTEGER) AS lag
           FROM raw_flight_log WHERE "date" IS NOT NULL)
SELECT CAST(month AS DATE) AS month, count(*) AS legs, count(*) FILTER (WHERE lag <= 8) AS within_8,
       (count(*) FILTER (WHERE lag <= 8)) / count(*) AS share_within_8,
       CAST(max(lag) AS INTEGER) AS max_lag, CAST(quantile_disc(lag, 0.5) AS INTEGER) AS median_lag
FROM d GROUP BY 1"""

HOURLY_DEPARTURE_PROFILE_SQL = f"""
WITH d AS ({DISTINCT_LEGS}),
c AS (SELECT "from", CAST(((take_off_utc // 3600) % 24 + 24) % 24 AS INTEGER) AS hour, count(*) AS legs
      FROM d WHERE "from" IS NOT NULL AND take_off_utc IS NOT NULL GROUP BY 1, 2)
SELECT "from", hour, legs, legs / sum(legs) OVER (PARTITION BY "from") AS share FROM c"""

SHEET_KEY_SEPARATOR_CONFLICTS_SQL = f"""
SELECT {KEY_EXPR} AS formatted_serial_number, min(struct_pack(a := ac, b := fl_serial)).a AS ac,
       min(struct_pack(a := ac, b := fl_serial)).b AS fl_serial,
       split_part({KEY_EXPR}, '_', 2) AS token2, split_part({KEY_EXPR}, '_', 3) AS token3, count(*) AS legs
FROM raw_flight_log
WHERE "year" IS NOT NULL AND ac IS NOT NULL AND fl_serial IS NOT NULL
  AND (contains(ac, '_') OR contains(fl_serial, '_'))
GROUP BY {KEY_EXPR}"""

AIRCRAFT_CYCLE_TOTALS_SQL = f"""WITH {LOOKUPS}, d AS ({DISTINCT_LEGS})
SELECT m.dev_id AS aircraft_id, count(*) AS legs, CAST(coalesce(sum(landings), 0) AS BIGINT) AS landings,
       CAST(coalesce(sum(eng1_cycle), 0) AS BIGINT) AS eng1_cycles,
       CAST(coalesce(sum(eng2_cycle), 0) AS BIGINT) AS eng2_cycles,
       {_dsum('hours')} AS hours, max("end") AS max_meter, max("date") AS last_date
FROM d JOIN ac_map m ON m.code = d.ac WHERE m.dev_id IS NOT NULL GROUP BY 1"""

AIRCRAFT_MONTHLY_UTILIZATION_SQL = f"""WITH d AS ({DISTINCT_LEGS})
SELECT ac, CAST(date_trunc('month', "date") AS DATE) AS month, count(*) AS legs,
       count(DISTINCT "date") AS days_flown, {_dsum('hours')} AS hours,
       CAST(coalesce(sum(landings), 0) AS BIGINT) AS landings,
       CAST(sum(coalesce(adult, 0) + coalesce(child, 0) + coalesce(infant, 0)) AS BIGINT) AS passengers,
       {_dsum('kg')} AS cargo_kg
FROM d WHERE ac IS NOT NULL AND "date" IS NOT NULL GROUP BY 1, 2"""

AIRCRAFT_IDLE_GAPS_SQL = """
WITH days AS (SELECT DISTINCT ac, "date" FROM raw_flight_log WHERE ac IS NOT NULL AND "date" IS NOT NULL),
g AS (SELECT ac, lag("date") OVER (PARTITION BY ac ORDER BY "date") AS prev, "date" FROM days),
b AS (SELECT ac, CAST("date" - prev - 1 AS INTEGER) AS gap, prev, "date",
             row_number() OVER (PARTITION BY ac ORDER BY "date" - prev DESC, prev) AS rn
      FROM g WHERE prev IS NOT NULL)
SELECT b.ac, gap AS longest_gap, prev AS gap_start, "date" AS gap_end,
       (SELECT count(*) FROM days WHERE days.ac = b.ac) AS flying_days
FROM b WHERE rn = 1"""

AIRCRAFT_LAST_POSITION_SQL = f"""WITH {LOOKUPS},
r AS (SELECT *, row_number() OVER (PARTITION BY ac ORDER BY "date" DESC NULLS LAST, take_off_utc DESC NULLS LAST,
                                     land_utc DESC NULLS LAST, recorded_at DESC NULLS LAST, "to" DESC NULLS LAST,
                                     "end" DESC NULLS LAST) AS rn
      FROM raw_flight_log WHERE ac IS NOT NULL AND "date" IS NOT NULL)
SELECT r.ac, m.dev_id AS aircraft_id, r."date" AS last_date, r.take_off_utc AS last_take_off_utc,
       r."to" AS last_to, r."end" AS last_meter
FROM r LEFT JOIN ac_map m ON m.code = r.ac WHERE rn = 1"""

YEAR_OVER_YEAR_HOURS_SQL = f"""WITH d AS ({DISTINCT_LEGS}),
y AS (SELECT ac, CAST(year("date") AS INTEGER) AS cal_year, {_dsum('hours')} AS hours
      FROM d WHERE ac IS NOT NULL AND "date" IS NOT NULL GROUP BY 1, 2)
SELECT y.ac, y.cal_year, y.hours, p.hours AS prev_hours, y.hours - p.hours AS change
FROM y LEFT JOIN y p ON p.ac = y.ac AND p.cal_year = y.cal_year - 1"""

CUSTOMER_SHARE_BY_MONTH_SQL = f"""WITH d AS ({DISTINCT_LEGS}),
m AS (SELECT CAST(date_trunc('month', "date") AS DATE) AS month, customer, {_dsum('hours')} AS hours
      FROM d WHERE "date" IS NOT NULL GROUP BY 1, 2)
SELECT month, customer, hours,
       CASE WHEN sum(hours) OVER (PARTITION BY month) <> 0 THEN hours / sum(hours) OVER (PARTITION BY month) END AS share,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY hours DESC) AS INTEGER) AS rank
FROM m"""

_ROLES = f"""{LOOKUPS},
d AS (SELECT DISTINCT {ALL_COLUMNS} FROM raw_flight_log WHERE "date" IS NOT NULL),
r AS (SELECT d.*, p.dev_id AS pic_id, s.dev_id AS sic_id FROM d
      LEFT JOIN pilot_map p ON p.code = d.pic LEFT JOIN pilot_map s ON s.code = d.sic),
roles AS (SELECT "date", hours, pic_id AS pilot_id, 1 AS as_pic,
                 CASE WHEN sic_id = pic_id THEN 1 ELSE 0 END AS as_sic
          FROM r WHERE pic_id IS NOT NULL
          UNION ALL
          SELECT "date", hours, sic_id, 0, 1 FROM r
          WHERE sic_id IS NOT NULL AND (pic_id IS NULL OR sic_id <> pic_id))"""

PILOT_MONTHLY_HOURS_SQL = f"""WITH {_ROLES}
SELECT pilot_id, CAST(date_trunc('month', "date") AS DATE) AS month,
       {_dsum('CASE WHEN as_pic = 1 THEN hours END')} AS pic_hours,
       {_dsum('CASE WHEN as_sic = 1 THEN hours END')} AS sic_hours, count(*) AS legs
FROM roles GROUP BY 1, 2"""

PILOT_FIRST_LAST_FLIGHT_SQL = f"""WITH {_ROLES}
SELECT pilot_id, min("date") AS first_date, max("date") AS last_date, count(*) AS legs,
       {_dsum('hours')} AS hours, CAST(sum(as_pic) AS BIGINT) AS pic_legs
FROM roles GROUP BY 1"""

PILOT_ROLLING_HOURS_SQL = f"""WITH {_ROLES},
daily AS (SELECT pilot_id, "date" AS day, {_dsum('hours')} AS day_hours FROM roles GROUP BY 1, 2)
SELECT pilot_id, day, day_hours,
  sum(day_hours) OVER (PARTITION BY pilot_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS hours_7d,
  sum(day_hours) OVER (PARTITION BY pilot_id ORDER BY day RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW) AS hours_28d,
  sum(day_hours) OVER (PARTITION BY pilot_id ORDER BY day RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW) AS hours_365d
FROM daily"""

PILOT_LIMIT_BREACHES_SQL = f"""WITH rolling AS ({PILOT_ROLLING_HOURS_SQL}),
b AS (SELECT pilot_id, day, '7d' AS "window", hours_7d AS hours, 30.0 AS "limit" FROM rolling
      UNION ALL SELECT pilot_id, day, '28d', hours_28d, 100.0 FROM rolling
      UNION ALL SELECT pilot_id, day, '365d', hours_365d, 900.0 FROM rolling)
SELECT pilot_id, day, "window", hours, "limit", hours - "limit" AS excess FROM b WHERE hours > "limit" """

PILOT_HOURS_RANK_SQL = f"""WITH {_ROLES},
y AS (SELECT CAST(year("date") AS INTEGER) AS cal_year, pilot_id, {_dsum('hours')} AS hours FROM roles GROUP BY 1, 2)
SELECT cal_year, pilot_id, hours, CAST(rank() OVER (PARTITION BY cal_year ORDER BY hours DESC) AS INTEGER) AS rank,
       (rank() OVER (PARTITION BY cal_year ORDER BY hours ASC) - 1) / count(*) OVER (PARTITION BY cal_year) AS pct
FROM y"""

CREW_PAIRINGS_SQL = f"""WITH {ENTRIES}
SELECT pilot_id, copilot_id, count(*) AS legs, {_dsum('flight_hours_decimal')} AS hours,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM entries WHERE pilot_id IS NOT NULL AND copilot_id IS NOT NULL AND pilot_id <> copilot_id GROUP BY 1, 2"""

ROUTE_FREQUENCY_SQL = f"""WITH {ENTRIES}
SELECT departure_id, arrival_id, count(*) AS legs, {_dsum('flight_hours_decimal')} AS hours,
       CAST(sum(coalesce(pax_adult, 0) + coalesce(pax_child, 0) + coalesce(pax_infant, 0)) AS BIGINT) AS passengers,
       {_dsum('cargo_kg')} AS cargo_kg
FROM entries WHERE departure_id IS NOT NULL AND arrival_id IS NOT NULL GROUP BY 1, 2"""

AIRPORT_DAILY_MOVEMENTS_SQL = f"""WITH {ENTRIES},
m AS (SELECT departure_id AS airport_id, flight_date, 1 AS dep, 0 AS arr FROM entries WHERE departure_id IS NOT NULL
      UNION ALL SELECT arrival_id, flight_date, 0, 1 FROM entries WHERE arrival_id IS NOT NULL)
SELECT airport_id, flight_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(dep) + sum(arr) AS BIGINT) AS movements
FROM m GROUP BY 1, 2"""

CUSTOMER_MONTHLY_BILLING_SQL = f"""WITH {ENTRIES}
SELECT flight_type_id, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS legs,
       {_dsum('flight_hours_decimal')} AS hours,
       CAST(sum(coalesce(pax_adult, 0) + coalesce(pax_child, 0) + coalesce(pax_infant, 0)) AS BIGINT) AS passengers,
       {_dsum('cargo_kg')} AS cargo_kg, {_dsum('fuel_uplift')} AS fuel_uplift
FROM entries GROUP BY 1, 2"""

FUEL_UPLIFT_BY_AIRPORT_SQL = f"""WITH {ENTRIES}
SELECT arrival_id, CAST(date_trunc('month', flight_date) AS DATE) AS month, count(*) AS refuel_events,
       count(*) FILTER (WHERE fuel_uplift = 0) AS zero_events, {_dsum('fuel_uplift')} AS fuel_uplift
FROM entries WHERE is_refueled = 1 GROUP BY 1, 2"""

CUSTOMER_MONTH_PIVOT_SQL = f"""WITH {ENTRIES},
y AS (SELECT flight_type_id, month(flight_date) AS m, CAST(coalesce(flight_hours_decimal, 0) AS DECIMAL(18,6)) AS h
      FROM entries WHERE year(flight_date) = 2024)
SELECT flight_type_id,
{",".join(f"  CAST(coalesce(sum(h) FILTER (WHERE m = {m}), 0) AS DOUBLE) AS m{m:02d}" for m in range(1, 13))},
  CAST(sum(h) AS DOUBLE) AS total
FROM y GROUP BY 1"""

SHEET_ENTRY_RECONCILIATION_SQL = f"""WITH {ENTRIES},
legs AS (SELECT formatted_serial_number, count(*) AS sheet_legs FROM settled
         WHERE formatted_serial_number IS NOT NULL GROUP BY 1),
per AS (SELECT logsheet_id, count(*) AS n, sum(CAST(flight_hours_decimal AS DECIMAL(18,6))) AS h
        FROM entries WHERE logsheet_id IS NOT NULL GROUP BY 1),
j AS (SELECT s.formatted_serial_number, coalesce(l.sheet_legs, 0) AS sheet_legs, coalesce(p.n, 0) AS entries,
             s.total_flight_hours_decimal AS sheet_hours,
             round_even(coalesce(CAST(p.h AS DOUBLE), 0.0) * 1000, 0) / 1000 AS entry_hours
      FROM sheets s LEFT JOIN legs l USING (formatted_serial_number) LEFT JOIN per p ON p.logsheet_id = s.id)
SELECT * FROM j WHERE entries <> sheet_legs OR abs(sheet_hours - entry_hours) > 0.0015"""

AUDIT_ORPHAN_ARRIVALS_SQL = f"""WITH {ENTRIES}
SELECT arrival_id, count(*) AS entry_count, min(flight_date) AS first_date, max(flight_date) AS last_date
FROM entries WHERE arrival_id IS NOT NULL AND arrival_id NOT IN (SELECT id FROM airport_site) GROUP BY 1"""

AUDIT_UNRESOLVED_AIRPORTS_SQL = f"""WITH {ENTRIES}
SELECT notes, count(*) AS leg_count FROM noted
WHERE "year" = 2024 AND (departure_id IS NULL OR arrival_id IS NULL) GROUP BY 1"""

_KNOWN = f"""{LOOKUPS},
known AS (SELECT 'aircraft' AS kind, code AS value, dev_id AS resolved_id FROM ac_map WHERE dev_id IS NOT NULL
          UNION ALL SELECT 'customer', code, dev_id FROM cust_map WHERE dev_id IS NOT NULL
          UNION ALL SELECT 'pilot', code, dev_id FROM pilot_map WHERE dev_id IS NOT NULL
          UNION ALL SELECT 'airport', coalesce(i.code, a.code), coalesce(i.dev_id, a.dev_id)
                    FROM (SELECT * FROM icao_map WHERE dev_id IS NOT NULL) i
                    FULL JOIN (SELECT * FROM iata_map WHERE dev_id IS NOT NULL) a ON a.code = i.code),
v AS (SELECT DISTINCT rid, kind, value, "date" FROM (
        SELECT rid, 'aircraft' AS kind, ac AS value, "date" FROM l
        UNION ALL SELECT rid, 'customer', customer, "date" FROM l
        UNION ALL SELECT rid, 'pilot', pic, "date" FROM l
        UNION ALL SELECT rid, 'pilot', sic, "date" FROM l
        UNION ALL SELECT rid, 'airport', "from", "date" FROM l
        UNION ALL SELECT rid, 'airport', "to", "date" FROM l) WHERE value IS NOT NULL),
unknown AS (SELECT kind, value, count(*) AS legs, min("date") AS first_date, max("date") AS last_date
            FROM v WHERE (kind, value) NOT IN (SELECT (kind, value) FROM known) GROUP BY 1, 2)"""

_LEGS_WITH_ROW_ID = "l AS (SELECT row_number() OVER () AS rid, * FROM raw_flight_log)"

UNKNOWN_REFERENCE_VALUES_SQL = f"WITH {_LEGS_WITH_ROW_ID}, {_KNOWN} SELECT * FROM unknown"

SUGGEST_REFERENCE_FIXES_SQL = f"""WITH {_LEGS_WITH_ROW_ID}, {_KNOWN},
norm_known AS (SELECT kind, CASE WHEN kind = 'aircraft' THEN replace(upper(trim(value, ' ')), '_', '-')
                                 ELSE upper(trim(value, ' ')) END AS n,
                      min(value) AS suggestion, arg_min(resolved_id, value) AS suggested_id
               FROM known GROUP BY 1, 2)
SELECT u.kind, u.value, k.suggestion, k.suggested_id, u.legs
FROM unknown u JOIN norm_known k ON k.kind = u.kind
 AND k.n = CASE WHEN u.kind = 'aircraft' THEN replace(upper(trim(u.value, ' ')), '_', '-') ELSE upper(trim(u.value, ' ')) END"""

PILOT_NAME_COLLISIONS_SQL = """
WITH g AS (SELECT name, count(*) AS "rows", list_sort(list(id)) AS ids, min(id) AS chosen_id,
                  first(dev_id ORDER BY id) AS chosen_dev_id
           FROM pilot WHERE name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
l AS (SELECT row_number() OVER () AS rid, pic, sic FROM raw_flight_log),
n AS (SELECT DISTINCT rid, name FROM (SELECT rid, pic AS name FROM l UNION ALL SELECT rid, sic FROM l)
      WHERE name IS NOT NULL)
SELECT g.name, g."rows", g.ids, g.chosen_id, g.chosen_dev_id,
       CAST((SELECT count(*) FROM n WHERE n.name = g.name) AS BIGINT) AS legs
FROM g"""

AIRPORT_CODE_AMBIGUITY_SQL = """
WITH a AS (SELECT DISTINCT dev_id, icao_code, iata_code FROM airport),
u AS (SELECT icao_code AS code, 'icao' AS col, dev_id FROM a WHERE icao_code IS NOT NULL
      UNION ALL SELECT iata_code, 'iata', dev_id FROM a WHERE iata_code IS NOT NULL),
p AS (SELECT code,
             coalesce(list_sort(list(DISTINCT dev_id) FILTER (WHERE col = 'icao' AND dev_id IS NOT NULL)), []) AS icao_ids,
             coalesce(list_sort(list(DISTINCT dev_id) FILTER (WHERE col = 'iata' AND dev_id IS NOT NULL)), []) AS iata_ids,
             count(DISTINCT dev_id) AS n_ids, count(DISTINCT col) AS n_cols
      FROM u GROUP BY 1)
SELECT code, icao_ids, iata_ids, coalesce(list_min(icao_ids), list_min(iata_ids)) AS resolved_id
FROM p WHERE n_ids > 1 OR n_cols > 1"""


def _rules_sql() -> str:
    trimmed = " OR ".join(f"({c} IS NOT NULL AND {c} <> trim({c}, ' '))" for c in ['ac', '"from"', '"to"', 'customer', 'pic', 'sic'])
    rules = [
        ("null_key", '"year" IS NULL OR ac IS NULL OR fl_serial IS NULL'),
        ("null_date", '"date" IS NULL'),
        ("year_mismatch", 'coalesce("year" <> year("date"), false)'),
        ("meter_reversed", 'coalesce("end" < "start", false)'),
        ("negative_hours", "coalesce(hours < 0, false)"),
        ("hours_off_meter", 'coalesce(abs(hours - ("end" - "start")) > 0.05, false)'),
        ("landing_before_takeoff", "coalesce(land_utc < take_off_utc, false)"),
        ("negative_people", "coalesce(adult < 0, false) OR coalesce(child < 0, false) OR coalesce(infant < 0, false) OR coalesce(crew < 0, false)"),
        ("code_not_trimmed", trimmed),
    ]
    parts = " UNION ALL ".join(
        f"SELECT '{name}' AS rule, count(*) AS violations, count(DISTINCT {KEY_EXPR}) AS sheets FROM raw_flight_log WHERE {cond}"
        for name, cond in rules
    )
    return parts


LEG_VALIDATION_REPORT_SQL = _rules_sql()

TOP_ROUTES_PER_BASE_SQL = f"""WITH {SCHEDULES},
r AS (SELECT base_id, departure_id, arrival_id, count(*) AS legs FROM sched
      WHERE base_id IS NOT NULL AND departure_id IS NOT NULL AND arrival_id IS NOT NULL GROUP BY 1, 2, 3),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY base_id ORDER BY legs DESC, departure_id, arrival_id) AS INTEGER) AS rank FROM r)
SELECT base_id, rank, departure_id, arrival_id, legs FROM k WHERE rank <= 3"""

FLIGHT_TYPE_MIX_BY_BASE_SQL = f"""WITH {SCHEDULES},
p AS (SELECT base_id, CAST(date_trunc('month', flight_date_lt) AS DATE) AS month, flight_type_id, count(*) AS legs
      FROM sched GROUP BY 1, 2, 3)
SELECT *, legs / sum(legs) OVER (PARTITION BY base_id, month) AS share FROM p"""

LOCAL_TIME_WRAPS_SQL = f"""WITH {SCHEDULES},
t AS (SELECT s.departure_id, o.tz_offset, s.etd_s + o.tz_offset * 3600 AS t
      FROM sched s JOIN offsets o ON o.id = s.departure_id)
SELECT departure_id, max(tz_offset) AS tz_offset, count(*) AS schedules,
       count(*) FILTER (WHERE t < 0) AS before_midnight, count(*) FILTER (WHERE t >= 86400) AS after_midnight
FROM t GROUP BY 1"""

DUTY_STREAKS_SQL = f"""WITH {SCHEDULES},
a AS (SELECT pilot, duty_date, duty_date - CAST(row_number() OVER (PARTITION BY pilot ORDER BY duty_date) AS INTEGER) AS anchor
      FROM roster)
SELECT pilot, min(duty_date) AS start_date, max(duty_date) AS end_date,
       CAST(max(duty_date) - min(duty_date) + 1 AS INTEGER) AS days
FROM a GROUP BY pilot, anchor"""

ROSTER_BASE_CHANGES_SQL = f"""WITH {SCHEDULES},
l AS (SELECT pilot, duty_date, lag(duty_date) OVER w AS prev_date, lag(base) OVER w AS prev_base, base
      FROM roster WINDOW w AS (PARTITION BY pilot ORDER BY duty_date))
SELECT * FROM l WHERE base IS NOT NULL AND prev_base IS NOT NULL AND base <> prev_base"""

ROSTER_MONTHLY_SUMMARY_SQL = f"""WITH {SCHEDULES},
r AS (SELECT pilot, CAST(date_trunc('month', duty_date) AS DATE) AS month, base FROM roster),
pb AS (SELECT pilot, month, base, count(*) AS n FROM r WHERE base IS NOT NULL GROUP BY 1, 2, 3),
mb AS (SELECT pilot, month, count(*) AS bases, arg_max(base, n * 1000000000 - base) AS main_base FROM pb GROUP BY 1, 2)
SELECT d.pilot, d.month, d.duty_days, CAST(coalesce(mb.bases, 0) AS BIGINT) AS bases, mb.main_base
FROM (SELECT pilot, month, count(*) AS duty_days FROM r GROUP BY 1, 2) d LEFT JOIN mb USING (pilot, month)"""

AIRPORTS_REACHABLE_FROM_BASE_SQL = f"""WITH RECURSIVE {SCHEDULES.replace('WITH RECURSIVE ', '')},
routes AS (SELECT DISTINCT departure_id AS a, arrival_id AS b FROM sched
           WHERE departure_id IS NOT NULL AND arrival_id IS NOT NULL),
walk(base, airport_id, steps) AS (
  SELECT DISTINCT base, id, 0 FROM airport_site WHERE base IS NOT NULL
  UNION
  SELECT w.base, r.b, w.steps + 1 FROM walk w JOIN routes r ON r.a = w.airport_id WHERE w.steps < 3)
SELECT base, airport_id, CAST(min(steps) AS INTEGER) AS min_legs FROM walk GROUP BY 1, 2"""


def _components_sql(edges: str, nodes: str, node_name: str) -> str:
    return f"""WITH RECURSIVE {ENTRIES},
e AS ({edges}),
und AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
n AS ({nodes}),
reach(node, other) AS (
  SELECT node, node FROM n
  UNION
  SELECT r.node, u.b FROM reach r JOIN und u ON u.a = r.other),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY 1)
SELECT node AS {node_name}, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""


ROUTE_NETWORK_COMPONENTS_SQL = _components_sql(
    "SELECT departure_id AS a, arrival_id AS b FROM entries WHERE departure_id IS NOT NULL AND arrival_id IS NOT NULL",
    "SELECT departure_id AS node FROM entries WHERE departure_id IS NOT NULL AND arrival_id IS NOT NULL "
    "UNION SELECT arrival_id FROM entries WHERE departure_id IS NOT NULL AND arrival_id IS NOT NULL",
    "airport_id",
)

CREW_NETWORK_COMPONENTS_SQL = _components_sql(
    "SELECT pilot_id AS a, copilot_id AS b FROM entries WHERE pilot_id IS NOT NULL AND copilot_id IS NOT NULL",
    "SELECT pilot_id AS node FROM entries WHERE pilot_id IS NOT NULL UNION SELECT copilot_id FROM entries WHERE copilot_id IS NOT NULL",
    "pilot",
)

STREAM_SHEET_TOTALS_SQL = f"""
SELECT {KEY_EXPR} AS formatted_serial_number, count(*) AS legs, min("date") AS first_date,
       min("start") AS hobbs_start, max("end") AS hobbs_end, {_dsum('hours')} AS hours,
       CAST(coalesce(sum(landings), 0) AS BIGINT) AS landings, max(recorded_at) AS last_recorded_at
FROM raw_flight_log WHERE {KEY_EXPR} IS NOT NULL GROUP BY 1"""

STREAM_DAILY_DEPARTURES_SQL = f"""
SELECT "from", "date", count(*) AS legs, {_dsum('hours')} AS hours
FROM raw_flight_log WHERE "from" IS NOT NULL AND "date" IS NOT NULL GROUP BY 1, 2"""

STREAM_PILOT_DAILY_HOURS_SQL = f"""
WITH n AS (SELECT pic AS name, "date", hours FROM raw_flight_log
           UNION ALL SELECT sic, "date", hours FROM raw_flight_log WHERE sic IS DISTINCT FROM pic)
SELECT name, "date", count(*) AS legs, {_dsum('hours')} AS hours
FROM n WHERE name IS NOT NULL AND "date" IS NOT NULL GROUP BY 1, 2"""

STREAM_DEDUP_LEGS_SQL = DISTINCT_LEGS

STREAM_LATE_LEG_ALERTS_SQL = """
SELECT "year", ac, fl_serial, "date", recorded_at, CAST(CAST(recorded_at AS DATE) - "date" AS INTEGER) AS days_late
FROM raw_flight_log WHERE "date" IS NOT NULL AND recorded_at >= CAST("date" + 9 AS TIMESTAMP)"""


def _two_load_sizes_sql() -> str:
    return f"""WITH {LOOKUPS},
l AS (SELECT *, {KEY_EXPR} AS k FROM raw_flight_log),
e1 AS (SELECT l.* FROM l JOIN cust_map c ON c.code = l.customer
       WHERE l."date" < DATE '{FIRST_CUTOFF}' AND l.k IS NOT NULL AND c.dev_id IS NOT NULL),
e2 AS (SELECT l.* FROM l JOIN cust_map c ON c.code = l.customer
       WHERE l."date" < DATE '{CUTOFF}' AND l.k IS NOT NULL AND c.dev_id IS NOT NULL
         AND l.k NOT IN (SELECT k FROM e1)),
ent AS (SELECT * FROM e1 UNION ALL SELECT * FROM e2),
crew AS (SELECT p.dev_id AS pid, s.dev_id AS sid, ent."date", coalesce(di.dev_id, da.dev_id) AS dep
         FROM ent LEFT JOIN pilot_map p ON p.code = ent.pic LEFT JOIN pilot_map s ON s.code = ent.sic
         LEFT JOIN icao_map di ON di.code = ent."from" LEFT JOIN iata_map da ON da.code = ent."from"),
duty AS (SELECT DISTINCT pilot, "date" FROM (SELECT pid AS pilot, "date", dep FROM crew
                                              UNION ALL SELECT sid, "date", dep FROM crew)
         WHERE pilot IS NOT NULL AND dep IN (SELECT id FROM airport_site WHERE tz_offset IS NOT NULL))
SELECT 'sheet' AS table_name, CAST(count(DISTINCT k) AS BIGINT) AS row_count FROM l
  WHERE "date" < DATE '{CUTOFF}' AND k IS NOT NULL
UNION ALL SELECT 'entry', count(*) FROM ent
UNION ALL SELECT 'schedule', count(*) FROM ent
UNION ALL SELECT 'entry_schedule', count(*) FROM ent
UNION ALL SELECT 'pilot_duty', count(*) FROM duty"""


INCREMENTAL_REFRESH_SQL = _two_load_sizes_sql()
RESUME_AFTER_STOP_SQL = INCREMENTAL_REFRESH_SQL

RESET_ENTRY_TARGETS_SQL = f"""WITH {ENTRIES}
SELECT 'sheet' AS table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id FROM sheets
UNION ALL SELECT 'entry', count(*), min(id), max(id) FROM entries
UNION ALL SELECT 'schedule', 0, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
UNION ALL SELECT 'entry_schedule', 0, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)"""


HOBBS_CONTINUITY_BREAKS_SQL = f"""
WITH d AS ({DISTINCT_LEGS}),
s AS (SELECT ac, fl_serial, "date", "start",
             lag("end") OVER (PARTITION BY ac ORDER BY "start" NULLS FIRST, "end" NULLS FIRST, "date" NULLS FIRST,
                                                    take_off_utc NULLS FIRST, fl_serial NULLS FIRST) AS prev_end
      FROM d WHERE ac IS NOT NULL AND "start" IS NOT NULL AND "end" IS NOT NULL)
SELECT ac, fl_serial, "date", "start", prev_end, "start" - prev_end AS gap
FROM s WHERE prev_end IS NOT NULL AND abs("start" - prev_end) > 0.001"""


SHEET_CORRECTIONS_SQL = f"""
WITH v AS (SELECT {KEY_EXPR} AS k, *, greatest("date" + 9, CAST(recorded_at AS DATE) + 1) AS d FROM raw_flight_log
           WHERE "date" IS NOT NULL),
days AS (SELECT k, d, count(*) AS late_legs, {_dsum('hours')} AS hours_added,
                CAST(coalesce(sum(landings), 0) AS BIGINT) AS legs_added,
                row_number() OVER (PARTITION BY k ORDER BY d) - 1 AS n FROM v WHERE k IS NOT NULL GROUP BY k, d)
SELECT days.k AS formatted_serial_number, days.d AS correction_day, CAST(n AS INTEGER) AS correction_no, late_legs,
       min(v."date") AS flight_date, min(v."start") AS hobbs_start, max(v."end") AS hobbs_end,
       {_dsum('v.hours')} AS total_flight_hours_decimal, CAST(coalesce(sum(v.landings), 0) AS BIGINT) AS total_legs,
       hours_added, legs_added
FROM days JOIN v ON v.k = days.k AND v.d <= days.d WHERE n > 0
GROUP BY days.k, days.d, n, late_legs, hours_added, legs_added"""


AIRBORNE_OVERLAPS_SQL = f"""
WITH d AS ({DISTINCT_LEGS}),
n AS (SELECT *, row_number() OVER () AS leg, epoch("date") + take_off_utc AS up, epoch("date") + land_utc AS down
      FROM d WHERE "date" IS NOT NULL AND take_off_utc < land_utc),
w AS (SELECT 'aircraft' AS kind, ac AS name, * FROM n UNION ALL SELECT 'pilot', pic, * FROM n
      UNION ALL SELECT 'pilot', sic, * FROM n WHERE sic IS DISTINCT FROM pic)
SELECT a.kind, a.name, a.fl_serial, a."date", a.take_off_utc, count(*) AS others
FROM w a JOIN w b ON b.kind = a.kind AND b.name = a.name AND b.leg <> a.leg AND b.up <= a.up AND a.up < b.down
GROUP BY a.kind, a.name, a.fl_serial, a."date", a.take_off_utc, a.leg"""

# Registered legs without their ids, which may come in any order within a run.
REGISTERED_LEGS = f"""
WITH g AS (SELECT {ALL_COLUMNS}, count(*) AS copies FROM raw_flight_log GROUP BY {ALL_COLUMNS})
SELECT {KEY_EXPR} AS formatted_serial_number, "date", take_off_utc, recorded_at, copies,
       CASE WHEN recorded_at < TIMESTAMP '2024-01-01' THEN 1 ELSE 2 END AS first_run FROM g"""

CREW_DUTY_PERIODS_SQL = f"""WITH {LOOKUPS}, d AS ({DISTINCT_LEGS}),
t AS (SELECT p.dev_id AS p, s.dev_id AS s, CAST("date" AS TIMESTAMP) + to_seconds(block_off_utc) AS o,
             CAST("date" AS TIMESTAMP) + to_seconds(block_on_utc) AS i
      FROM d LEFT JOIN pilot_map p ON p.code = pic LEFT JOIN pilot_map s ON s.code = sic
      WHERE "date" IS NOT NULL AND block_on_utc >= block_off_utc),
c AS (SELECT p AS pilot_id, o, i FROM t WHERE p IS NOT NULL
      UNION ALL SELECT s, o, i FROM t WHERE s IS NOT NULL AND s IS DISTINCT FROM p),
m AS (SELECT *, max(i) OVER (PARTITION BY pilot_id ORDER BY o, i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM c),
k AS (SELECT *, sum(CASE WHEN latest IS NULL OR o >= latest + INTERVAL 10 HOUR THEN 1 ELSE 0 END)
             OVER (PARTITION BY pilot_id ORDER BY o, i ROWS UNBOUNDED PRECEDING) AS duty FROM m),
q AS (SELECT pilot_id, min(o) AS duty_start, max(i) AS duty_end, count(*) AS legs FROM k GROUP BY pilot_id, duty)
SELECT *, epoch(duty_end - duty_start) / 3600 AS duty_hours,
       epoch(duty_start - lag(duty_end) OVER (PARTITION BY pilot_id ORDER BY duty_start)) / 3600 AS rest_hours FROM q"""

EARLIEST_CONNECTIONS_SQL = f"""WITH RECURSIVE {LOOKUPS},
f AS (SELECT DISTINCT coalesce(di.dev_id, da.dev_id) AS a, coalesce(ai.dev_id, aa.dev_id) AS b,
             CAST(epoch("date") AS BIGINT) + take_off_utc AS up, CAST(epoch("date") AS BIGINT) + land_utc AS down
      FROM raw_flight_log LEFT JOIN icao_map di ON di.code = "from" LEFT JOIN iata_map da ON da.code = "from"
      LEFT JOIN icao_map ai ON ai.code = "to" LEFT JOIN iata_map aa ON aa.code = "to"
      WHERE "date" IS NOT NULL AND take_off_utc < land_utc),
own AS (SELECT DISTINCT base, id FROM airport_site WHERE base IS NOT NULL),
trips AS (SELECT base, up // 86400 AS d, b, down, 1 AS legs FROM f JOIN own ON own.id = a
          WHERE b IS NOT NULL AND down < (up // 86400 + 2) * 86400
          UNION SELECT t.base, t.d, f.b, f.down, t.legs + 1 FROM trips t JOIN f ON f.a = t.b
          AND f.up >= t.down AND f.down < (t.d + 2) * 86400 WHERE f.b IS NOT NULL),
best AS (SELECT base, d, b, min((down, legs)) AS m FROM trips GROUP BY ALL)
SELECT base, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, b AS airport_id,
       TIMESTAMP '1970-01-01' + to_seconds(m[1]) AS arrival, m[2] AS legs
FROM best WHERE NOT EXISTS (SELECT 1 FROM own WHERE own.base = best.base AND own.id = best.b)"""


AIRCRAFT_PARKING_STAYS_SQL = f"""WITH {LOOKUPS},
f AS (SELECT DISTINCT ac, CAST(epoch("date") AS BIGINT) + take_off_utc AS up, CAST(epoch("date") AS BIGINT) + land_utc AS down,
             coalesce(i.dev_id, a.dev_id) AS airport_id
      FROM raw_flight_log LEFT JOIN icao_map i ON i.code = "to" LEFT JOIN iata_map a ON a.code = "to"
      WHERE ac IS NOT NULL AND "date" IS NOT NULL AND take_off_utc < land_utc),
n AS (SELECT ac, unnest(range((min(down) + 86399) // 86400, max(down) // 86400 + 1)) * 86400 AS midnight FROM f GROUP BY ac),
p AS (SELECT ac, midnight, max((down, up, coalesce(airport_id, -1)))[3] AS place
      FROM n JOIN f USING (ac) WHERE down <= midnight
      AND NOT EXISTS (SELECT 1 FROM f g WHERE g.ac = n.ac AND g.up < midnight AND g.down > midnight) GROUP BY ALL),
s AS (SELECT *, midnight // 86400 - row_number() OVER (PARTITION BY ac, place ORDER BY midnight) AS stay FROM p)
SELECT ac, nullif(place, -1) AS airport_id, DATE '1970-01-01' + CAST(min(midnight) // 86400 - 1 AS INTEGER) AS first_night,
       DATE '1970-01-01' + CAST(max(midnight) // 86400 - 1 AS INTEGER) AS last_night, CAST(count(*) AS INTEGER) AS nights
FROM s GROUP BY ac, place, stay"""


def reference_sql() -> dict[str, str]:
    """Reference SQL of every report that has one, keyed by report name."""
    from skyledger.plans.entries import BUILD_ENTRIES_SQL, ENTRY_REJECTS_SQL
    from skyledger.plans.roster import BUILD_ROSTER_SQL
    from skyledger.plans.schedule import BUILD_SCHEDULE_SQL
    from skyledger.plans.sheets import BUILD_SHEETS_SQL

    out = {
        "build_sheets": BUILD_SHEETS_SQL,
        "build_entries": BUILD_ENTRIES_SQL,
        "entry_rejects": ENTRY_REJECTS_SQL,
        "build_schedule": BUILD_SCHEDULE_SQL,
        "build_roster": BUILD_ROSTER_SQL,
    }
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[: -len("_SQL")].lower()] = value
    from skyledger.plans.step_sql import step_sql

    out.update(step_sql())
    return out
