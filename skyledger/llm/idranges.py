"""Deal rows into ranges of their id of about equal size, in id order, with plain expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cut points found by approximate percentile; larger tables split the ranges between them evenly.
CUTS = 500


def id_range(docs: DataFrame, rows: int, column: str = "doc_id") -> Column:
    """An expression for the number of the id range a row is in, for ranges of about ``rows`` rows.

    Ranges are in id order. A null id is in the first one.
    """
    found = docs.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(column).alias("most"),
        F.percentile_approx(column, [i / CUTS for i in range(CUTS)], 20 * CUTS).alias("cuts"),
    ).first()
    n, cuts = found["n"], sorted(set(found["cuts"] or [0]))
    keep = max(1, len(cuts) * rows // max(n, 1))
    cuts = [cuts[0], *cuts[keep::keep]] if keep > 1 else cuts
    parts = max(1, -(-n // (rows * len(cuts))))
    bounds = F.lit([*cuts[1:], (found["most"] or 0) + 1])
    starts = F.lit(cuts)
    span = F.least(F.size(F.filter(starts, lambda x: x <= F.col(column))), F.lit(len(cuts)))
    span = F.greatest(span, F.lit(1))
    low, high = F.element_at(starts, span), F.element_at(bounds, span)
    inside = F.floor((F.col(column) - low).cast("double") * parts / (high - low)) if parts > 1 else F.lit(0)
    inside = F.greatest(F.least(F.coalesce(inside, F.lit(0)), F.lit(parts - 1)), F.lit(0))
    return ((span - 1) * parts + inside).cast("long")
