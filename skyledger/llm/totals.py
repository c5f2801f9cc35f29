"""Running totals over a whole table without putting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group on average; a group is what one window has to order.
GROUP_ROWS = 20_000


def group_count(rows: int) -> int:
    """How many groups a table of so many rows is dealt into."""
    return max(1, -(-rows // GROUP_ROWS))


def running_totals(
    df: DataFrame, values: dict[str, Column], within: list[str], group: str, order: list[str]
) -> DataFrame:
    """``df`` with, for each name in ``values``, the total of that value over earlier rows.

    Rows are in the order of ``group``, then ``order``; totals start anew for each value of
    the ``within`` columns. ``group`` must not be null, nor may the ``within`` columns. Each
    row's total is its group's starting point, from a small table of group totals, plus the
    total inside the group. ``df`` must give the same rows each time it is read.
    """
    valued = df.select("*", *[v.alias(f"_v_{k}") for k, v in values.items()])
    before = Window.partitionBy(*within).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = valued.groupBy(*within, group).agg(*[F.sum(f"_v_{k}").alias(f"_s_{k}") for k in values])
    starts = starts.select(
        *within, group, *[F.coalesce(F.sum(f"_s_{k}").over(before), F.lit(0)).alias(f"_s_{k}") for k in values]
    )
    inside = Window.partitionBy(*within, group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = valued.select("*", *[F.coalesce(F.sum(f"_v_{k}").over(inside), F.lit(0)).alias(f"_i_{k}") for k in values])
    return inner.join(starts, [*within, group]).select(
        *df.columns, *[(F.col(f"_s_{k}") + F.col(f"_i_{k}")).cast("long").alias(k) for k in values]
    )
