"""Known values that unresolved references most likely misspell.

Comparing every unknown value with every known one would not scale. When at most d characters
differ, at least one of d + 1 pieces of the known value stands unchanged in the unknown one, at most
d places away. So each known value is found by its pieces, each unknown value by the few places
where one could stand, and only pairs that share a piece are measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.audits import known_values, normal_form, unknown_reference_values
from skyledger.operators.lookups import Lookups

# Characters to insert, delete or replace, at most.
DISTANCE = {"aircraft": 1, "airport": 1, "customer": 2, "pilot": 2}


def _piece_start(length: Column, i: Column, d: int) -> Column:
    """Characters before piece ``i`` of a value of this length cut into d + 1 nearly equal pieces."""
    return F.floor(length * i / (d + 1)).cast("int")


def _pieces(norm: Column, d: int) -> Column:
    """(length of the known value, piece number, text) of each piece of a known value."""
    n = F.length(norm)

    def piece(i: Column) -> Column:
        start = _piece_start(n, i, d)
        return F.struct(n.alias("n"), i.alias("i"), F.substring(norm, start + 1, _piece_start(n, i + 1, d) - start).alias("piece"))

    return F.transform(F.sequence(F.lit(0), F.lit(d)), piece)


def _places(norm: Column, d: int) -> Column:
    """What could be a known value's piece in an unknown value, for all lengths and shifts within d."""

    def at_length(n: Column) -> Column:
        def piece(i: Column) -> Column:
            start, end = _piece_start(n, i, d), _piece_start(n, i + 1, d)
            starts = F.filter(F.transform(F.sequence(F.lit(-d), F.lit(d)), lambda s: start + s), lambda p: p >= 0)
            return F.transform(starts, lambda p: F.struct(n.alias("n"), i.alias("i"), F.substring(norm, p + 1, end - start).alias("piece")))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(d)), piece))

    lengths = F.sequence(F.greatest(F.length(norm) - d, F.lit(0)), F.length(norm) + d)
    return F.array_distinct(F.flatten(F.transform(lengths, at_length)))


def _by_kind(make) -> Column:
    """``make(normal form, distance)`` with the distance that each kind allows."""
    choice = F.when(F.lit(False), make(F.col("_norm"), 1))
    for d in sorted(set(DISTANCE.values())):
        choice = choice.when(F.col("kind").isin([k for k, v in DISTANCE.items() if v == d]), make(F.col("_norm"), d))
    return choice


def misspelled_references(legs: DataFrame, lookups: Lookups) -> DataFrame:
    """Each unresolved value with the nearest known values within its kind's distance.

    Normal forms are compared (no outer spaces, upper case). Values whose normal form is known are
    left out: they are no misspellings. Equally near known values get a row each.
    """
    unknown = unknown_reference_values(legs, lookups).select("kind", "value", "legs", normal_form().alias("_norm"))
    known = known_values(lookups).select(
        "kind", F.col("value").alias("suggestion"), F.col("resolved_id").alias("suggested_id"), normal_form().alias("_norm")
    )
    unknown = unknown.join(known.select("kind", "_norm").distinct(), ["kind", "_norm"], "left_anti")
    forms = known.select("kind", F.col("_norm").alias("_known"), F.inline(_by_kind(_pieces))).distinct()
    near = (
        unknown.select("kind", "_norm").distinct()
        .select("kind", "_norm", F.inline(_by_kind(_places)))
        .join(forms, ["kind", "n", "i", "piece"])
        .select("kind", "_norm", "_known")
        .distinct()
        .withColumn("distance", F.levenshtein("_norm", "_known"))
        .where(F.col("distance") <= _by_kind(lambda _, d: F.lit(d)))
    )
    nearest = F.min("distance").over(Window.partitionBy("kind", "_norm"))
    near = near.withColumn("_nearest", nearest).where(F.col("distance") == F.col("_nearest")).drop("_nearest")
    known = known.withColumnRenamed("_norm", "_known")
    return near.join(known, ["kind", "_known"]).join(unknown, ["kind", "_norm"]).select(
        "kind", "value", "suggestion", "suggested_id", "distance", "legs"
    )
