"""Resolving raw codes and names to target ids.

The four lookup tables hold repeated and conflicting rows. They are cleaned into a single
code -> id map with one id per code, so a lookup is a left equi-join that never changes the
number of legs:

* aircraft and customer: the lowest non-NULL ``dev_id`` of the code's rows;
* pilot: the ``dev_id`` of the row with the lowest ``id`` for the name, even when NULL;
* airport: one map per code column (ICAO and IATA), each the lowest non-NULL ``dev_id``; a
  leg's code is tried as ICAO first, then as IATA.

Codes match exactly: no trimming or case folding.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most lookup rows whose code maps are shipped whole to every executor. Past this, lookups become shuffle
# joins (adaptive execution may still pick a broadcast from runtime sizes).
BROADCAST_MAX_ROWS = 1_000_000


def _lowest_id(df: DataFrame, code: str) -> DataFrame:
    return df.where(F.col(code).isNotNull()).groupBy(F.col(code).alias("code")).agg(F.min("dev_id").alias("dev_id"))


def dedupe_pilots(pilot: DataFrame) -> DataFrame:
    """One row per pilot name: the row with the lowest ``id`` (``p_id``) and its ``dev_id``."""
    chosen = F.min(F.struct("id", "dev_id"))
    return (
        pilot.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(chosen.alias("c"))
        .select("name", F.col("c.id").alias("p_id"), F.col("c.dev_id").alias("dev_id"))
    )


def distinct_airports(airport: DataFrame) -> DataFrame:
    """Distinct ``(dev_id, iata_code, icao_code)`` rows."""
    return airport.select("dev_id", "iata_code", "icao_code").distinct()


def code_maps(
    aircraft: DataFrame, flight_customer: DataFrame, pilot: DataFrame, airport: DataFrame
) -> dict[str, DataFrame]:
    """For each kind of code, one row per code with the id every lookup uses."""
    return {
        "aircraft": _lowest_id(aircraft, "aircraft_registration"),
        "customer": _lowest_id(flight_customer, "customer"),
        "pilot": dedupe_pilots(pilot).select(F.col("name").alias("code"), "dev_id"),
        "icao": _lowest_id(airport, "icao_code"),
        "iata": _lowest_id(airport, "iata_code"),
    }


def _joined(maps: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [m.select(F.lit(kind).alias("kind"), "code", "dev_id") for kind, m in maps.items()])


def resolve_dimensions(
    aircraft: DataFrame, flight_customer: DataFrame, pilot: DataFrame, airport: DataFrame
) -> DataFrame:
    """The clean code map: one row per (kind, code) with the id every lookup uses."""
    return _joined(code_maps(aircraft, flight_customer, pilot, airport))


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a frame has at most ``max_rows`` rows; reads no more than that many."""
    return df.limit(max_rows + 1).count() <= max_rows


@dataclass(frozen=True)
class Lookups:
    """The resolved code map of each kind and whether they are small enough to broadcast."""

    maps: dict[str, DataFrame]
    broadcast: bool

    @classmethod
    def build(
        cls,
        aircraft: DataFrame,
        flight_customer: DataFrame,
        pilot: DataFrame,
        airport: DataFrame,
        max_rows: int = BROADCAST_MAX_ROWS,
    ) -> "Lookups":
        rows = [t.select(F.lit(1)) for t in (aircraft, flight_customer, pilot, airport)]
        small = fits_broadcast(reduce(DataFrame.union, rows), max_rows)
        return cls(code_maps(aircraft, flight_customer, pilot, airport), small)

    @property
    def codes(self) -> DataFrame:
        """All codes as (kind, code, dev_id)."""
        return _joined(self.maps)

    def with_fixes(self, fixes: DataFrame) -> "Lookups":
        """These codes, and an id for each (kind, value, dev_id) of ``fixes``, whose values must
        have none so far. An airport's value is taken as an ICAO code."""
        kind = F.when(F.col("kind") == "airport", "icao").otherwise(F.col("kind"))
        added = fixes.select(kind.alias("kind"), F.col("value").alias("code"), "dev_id")
        maps = {
            k: m.where(F.col("dev_id").isNotNull()).unionByName(added.where(F.col("kind") == k).drop("kind"))
            for k, m in self.maps.items()
        }
        return Lookups(maps, self.broadcast and fits_broadcast(_joined(maps)))

    def map(self, kind: str, code_name: str, id_name: str) -> DataFrame:
        m = self.maps[kind].select(F.col("code").alias(code_name), F.col("dev_id").alias(id_name))
        return F.broadcast(m) if self.broadcast else m

    def lookup(self, df: DataFrame, kind: str, source_col: str, id_name: str) -> DataFrame:
        """Left-join ``source_col`` against one kind of code, adding ``id_name``."""
        tmp = f"_code_{id_name}"
        m = self.map(kind, tmp, id_name)
        return df.join(m, F.col(f"`{source_col}`") == F.col(tmp), "left").drop(tmp)

    def lookup_airport(self, df: DataFrame, source_col: str, id_name: str) -> DataFrame:
        """ICAO match first, then IATA: two keyed left joins, never one ``OR`` join."""
        icao, iata = f"_icao_{id_name}", f"_iata_{id_name}"
        out = self.lookup(df, "icao", source_col, icao)
        out = self.lookup(out, "iata", source_col, iata)
        return out.withColumn(id_name, F.coalesce(F.col(icao), F.col(iata))).drop(icao, iata)

    def resolve_all(self, legs: DataFrame) -> DataFrame:
        """Add aircraft, flight type, crew and airport ids to raw legs."""
        out = self.lookup(legs, "aircraft", "ac", "aircraft_id")
        out = self.lookup(out, "customer", "customer", "flight_type_id")
        out = self.lookup(out, "pilot", "pic", "pilot_id")
        out = self.lookup(out, "pilot", "sic", "copilot_id")
        out = self.lookup_airport(out, "from", "departure_id")
        return self.lookup_airport(out, "to", "arrival_id")


def lookup_strict(df: DataFrame, lookups: Lookups, kind: str, source_col: str, id_name: str):
    """Like :meth:`Lookups.lookup`, but a non-NULL value that resolves to no id fails the query."""
    out = lookups.lookup(df, kind, source_col, id_name)
    missing = F.col(f"`{source_col}`").isNotNull() & F.col(id_name).isNull()
    return out.withColumn(
        id_name,
        F.when(
            missing,
            F.raise_error(F.concat(F.lit(f"unresolved {kind}: "), F.col(f"`{source_col}`"))),
        ).otherwise(F.col(id_name)),
    )
