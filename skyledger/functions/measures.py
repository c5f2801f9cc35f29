"""Measures, flags and small date helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round3(c) -> Column:
    """Round a measure to 3 decimals, half to even on the scaled binary double.

    ``rint(x * 1000) / 1000`` gives 1.0625 -> 1.062, 0.5015 -> 0.501 and 8.0005 -> 8.001,
    which is how NumPy rounds; ``round`` (half up) and ``bround`` (decimal half even) differ.
    """
    return F.rint(_c(c).cast("double") * F.lit(1000.0)) / F.lit(1000.0)


def flag_refueled(fuel="refuelling") -> Column:
    """1 when fuel added was recorded at all, even as 0; 0 when it is NULL."""
    return _c(fuel).isNotNull().cast("int")


def default_fuel(fuel="refuelling") -> Column:
    """Fuel added, with NULL read as 0."""
    return F.coalesce(_c(fuel).cast("double"), F.lit(0.0))


def raise_flag(c) -> Column:
    """Set a 0/1 flag to 1 wherever it is not already 1; NULL stays NULL."""
    col = _c(c)
    return F.when(col != F.lit(1), F.lit(1)).otherwise(col).cast("int")


def month_start(c="date") -> Column:
    """First day of the date's month."""
    return F.trunc(_c(c), "month")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Read NaN in floating columns as NULL, so aggregates skip it the way SQL skips NULL."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.nanvl(F.col(f"`{f.name}`"), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            exprs.append(F.col(f"`{f.name}`"))
    return df.select(exprs)
