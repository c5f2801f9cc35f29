"""Rolling settled legs up into logbook sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import round3, sheet_key, split_sheet_key
from skyledger.operators.incremental import anti_join_keys, assign_dense_ids, filter_settled, max_id
from skyledger.operators.lookups import Lookups
from skyledger.schemas import SETTLE_DAYS

KEY = "formatted_serial_number"


def with_sheet_key(legs: DataFrame) -> DataFrame:
    """Legs with their sheet key ``year_ac_fl_serial`` (NULL when a part is NULL)."""
    return legs.withColumn(KEY, sheet_key())


def exact_sum(c: str):
    """Sum of a measure in exact decimal arithmetic, back as double, 0 when all are NULL.

    Summing doubles in whatever order the partitions arrive can flip a rounding tie; the
    decimal sum is the same under any partitioning.
    """
    return F.coalesce(F.sum(F.col(f"`{c}`").cast("decimal(18,6)")).cast("double"), F.lit(0.0))


def sheet_totals() -> list[Column]:
    """The sums over a sheet's legs that its row is made of."""
    return [
        F.min("date").alias("flight_date"),
        F.min("start").alias("hobbs_start"),
        F.max("end").alias("hobbs_end"),
        exact_sum("hours").alias("total_flight_hours_decimal"),
        F.coalesce(F.sum("landings"), F.lit(0)).cast("bigint").alias("total_legs"),
    ]


def rollup_sheets(keyed_legs: DataFrame) -> DataFrame:
    """One row per non-NULL sheet key with its date, hour-meter range and totals.

    ``total_legs`` sums landings; it is not a row count. Repeated legs count each time.
    Partial aggregation runs before the shuffle on the key.
    """
    return keyed_legs.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*sheet_totals())


def shape_sheets(rolled: DataFrame, lookups: Lookups) -> DataFrame:
    """Round measures, read registration and serial back from the key, look up the aircraft."""
    registration, serial = split_sheet_key(KEY)
    out = rolled.select(
        KEY,
        "flight_date",
        round3("hobbs_start").alias("hobbs_start"),
        round3("hobbs_end").alias("hobbs_end"),
        round3("total_flight_hours_decimal").alias("total_flight_hours_decimal"),
        "total_legs",
        serial.alias("raw_serial_number"),
        registration.alias("_registration"),
    )
    return lookups.lookup(out, "aircraft", "_registration", "aircraft_id").drop("_registration")


def build_sheets(
    legs: DataFrame,
    lookups: Lookups,
    stored_sheets: DataFrame,
    as_of,
    lag_days: int = SETTLE_DAYS,
) -> DataFrame:
    """New sheets: settled legs rolled up per key, for keys not already stored.

    Ids continue after the largest stored id, in ascending key order; ``is_verified`` is 0.
    """
    keyed = with_sheet_key(filter_settled(legs, as_of, lag_days))
    return number_sheets(new_sheets(rollup_sheets(keyed), lookups, stored_sheets), max_id(stored_sheets))


def new_sheets(rolled: DataFrame, lookups: Lookups, stored_sheets: DataFrame) -> DataFrame:
    """The sheets of those ``rolled`` keys that are not stored yet, without ids."""
    return shape_sheets(anti_join_keys(rolled, stored_sheets, KEY), lookups)


def number_sheets(new: DataFrame, start_after: int) -> DataFrame:
    """Ids after ``start_after`` in ascending key order, ``is_verified`` 0."""
    numbered = assign_dense_ids(new, [KEY], start_after=start_after)
    return numbered.select(
        "id",
        KEY,
        "flight_date",
        "hobbs_start",
        "hobbs_end",
        "total_flight_hours_decimal",
        "total_legs",
        "raw_serial_number",
        "aircraft_id",
        F.lit(0).cast("int").alias("is_verified"),
    )


def delete_sheets_by_key(sheet: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sheets minus those whose (flight_date, key) equals a pair; NULLs match nothing."""
    p = pairs.select("flight_date", KEY).where(
        F.col("flight_date").isNotNull() & F.col(KEY).isNotNull()
    )
    return sheet.join(p.distinct(), ["flight_date", KEY], "left_anti").select(sheet.columns)


def lookup_ctes() -> str:
    """DuckDB CTEs of the clean code maps, as :func:`resolve_dimensions` builds them."""
    return """
ac_map AS (SELECT aircraft_registration AS code, min(dev_id) AS dev_id FROM aircraft
           WHERE aircraft_registration IS NOT NULL GROUP BY 1),
cust_map AS (SELECT customer AS code, min(dev_id) AS dev_id FROM flight_customer
             WHERE customer IS NOT NULL GROUP BY 1),
pilot_map AS (SELECT name AS code, first(dev_id ORDER BY id) AS dev_id FROM pilot
              WHERE name IS NOT NULL GROUP BY 1),
icao_map AS (SELECT icao_code AS code, min(dev_id) AS dev_id FROM airport
             WHERE icao_code IS NOT NULL GROUP BY 1),
iata_map AS (SELECT iata_code AS code, min(dev_id) AS dev_id FROM airport
             WHERE iata_code IS NOT NULL GROUP BY 1)"""


def sheet_ctes(cutoff: str) -> str:
    """DuckDB CTEs ``settled`` (keyed legs before ``cutoff``) and ``sheets`` (one load into an
    empty sheet table), plus the code maps."""
    return f"""
settled AS (SELECT *, CAST("year" AS VARCHAR) || '_' || ac || '_' || fl_serial AS formatted_serial_number
            FROM raw_flight_log WHERE "date" < DATE '{cutoff}'),
{lookup_ctes().strip()},
rolled AS (SELECT formatted_serial_number, min("date") AS flight_date, min("start") AS hobbs_start,
                  max("end") AS hobbs_end,
                  coalesce(CAST(sum(CAST(hours AS DECIMAL(18,6))) AS DOUBLE), 0.0) AS th,
                  CAST(coalesce(sum(landings), 0) AS BIGINT) AS total_legs
           FROM settled WHERE formatted_serial_number IS NOT NULL GROUP BY 1),
sheets AS (SELECT CAST(row_number() OVER (ORDER BY r.formatted_serial_number) AS BIGINT) AS id,
                  r.formatted_serial_number, r.flight_date,
                  round_even(r.hobbs_start * 1000, 0) / 1000 AS hobbs_start,
                  round_even(r.hobbs_end * 1000, 0) / 1000 AS hobbs_end,
                  round_even(r.th * 1000, 0) / 1000 AS total_flight_hours_decimal,
                  r.total_legs,
                  split_part(r.formatted_serial_number, '_', 3) AS raw_serial_number,
                  a.dev_id AS aircraft_id, 0 AS is_verified
           FROM rolled r LEFT JOIN ac_map a ON a.code = split_part(r.formatted_serial_number, '_', 2))"""


BUILD_SHEETS_SQL = f"WITH {sheet_ctes('2025-06-23').strip()} SELECT * FROM sheets"
