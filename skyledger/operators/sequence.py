"""The previous row in a per-group order, without sorting a whole group in one task.

A window ``lag`` partitioned by a group sends every row of the group to one task; one
aircraft can fly a large share of all legs. Here each group is cut into segments by a column
that rises with the order (a date, or a bucket of an hour-meter reading): rows are ordered
inside (group, segment), and the first row of a segment takes the last row of the nearest
earlier segment of its group, found from a per-segment aggregate that is tiny next to the
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(c) -> Column:
    return c if isinstance(c, Column) else F.col(f"`{c}`").asc_nulls_first()


def with_previous(
    df: DataFrame,
    group_cols: list[str],
    segment: Column,
    order_cols: list[str],
    value_cols: list[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` for each value column: its value on the previous row of the group.

    ``order_cols`` are sorted ascending with NULLs first and must put rows of a lower
    ``segment`` before rows of a higher one. The first row of a group gets NULLs.
    """
    seg = "_segment"
    keyed = df.withColumn(seg, segment)
    w = Window.partitionBy(*group_cols, seg).orderBy(*[_order(c) for c in order_cols])
    vals = F.struct(*[F.col(f"`{v}`").alias(v) for v in value_cols])
    inner = keyed.withColumns(
        {"_prev_in": F.lag(vals).over(w), "_first_in": F.row_number().over(w) == 1}
    )
    # Last row of each segment: the greatest (order columns..., values...) struct, which
    # orders NULLs lowest exactly as the ascending NULLS FIRST window does.
    last = F.max(
        F.struct(
            *[F.col(f"`{c}`").alias(f"_o{i}") for i, c in enumerate(order_cols)],
            *[F.col(f"`{v}`").alias(v) for v in value_cols],
        )
    )
    seg_last = keyed.groupBy(*group_cols, seg).agg(last.alias("_last"))
    ws = Window.partitionBy(*group_cols).orderBy(seg)
    seg_prev = seg_last.select(
        *group_cols, seg, F.lag(F.col("_last")).over(ws).alias("_prev_seg")
    )
    joined = inner.join(seg_prev, [*group_cols, seg], "left")
    out = joined.withColumns(
        {
            f"{prefix}{v}": F.when(F.col("_first_in"), F.col(f"_prev_seg.{v}")).otherwise(
                F.col(f"_prev_in.{v}")
            )
            for v in value_cols
        }
    )
    return out.drop(seg, "_prev_in", "_first_in", "_prev_seg")


def date_hour_segment(date_col: str = "date", seconds_col: str = "take_off_utc"):
    """A segment number that rises with (date, time of day) in ascending NULLS FIRST order:
    day number x 100 + hour + 1, with 0 for a NULL time. Times may pass 24 hours; those past 98 share the day's last segment."""
    hour = F.when(
        F.col(seconds_col).isNotNull(), F.greatest(F.least(F.floor(F.col(seconds_col) / 3600), F.lit(98)), F.lit(0)) + 1
    ).otherwise(0)
    return F.datediff(F.col(date_col), F.lit("1970-01-01")).cast("bigint") * F.lit(100) + hour
