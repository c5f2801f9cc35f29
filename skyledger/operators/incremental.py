"""Incremental loading: which legs are settled, which keys are new, and dense new ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.schemas import SETTLE_DAYS
from skyledger.sources.workspace import new_run_dir

# Most sheet keys that are shipped whole to every executor.
BROADCAST_MAX_KEYS = 100_000


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def settle_cutoff(as_of, lag_days: int = SETTLE_DAYS) -> dt.date:
    """First flight date that is not yet loaded on ``as_of``."""
    return _date(as_of) - dt.timedelta(days=lag_days)


def filter_settled(legs: DataFrame, as_of, lag_days: int = SETTLE_DAYS) -> DataFrame:
    """Legs flown strictly before ``as_of - lag_days``; a NULL date is never settled.

    The cutoff is a literal, so the predicate reaches the Parquet or JDBC scan.
    """
    return legs.where(F.col("date") < F.lit(settle_cutoff(as_of, lag_days)))


def distinct_keys(table: DataFrame, key: str = "formatted_serial_number") -> DataFrame:
    """Distinct non-NULL sheet keys of a stored table."""
    return table.select(key).where(F.col(key).isNotNull()).distinct()


def anti_join_keys(df: DataFrame, stored: DataFrame, key: str = "formatted_serial_number"):
    """Rows of ``df`` whose key is not among ``stored``'s keys.

    A NULL stored key hides no row. Spark moves an anti join below the aggregate that made ``df``,
    where it shuffles every row summed; a left join stays above and moves one row per key.
    """
    marked = distinct_keys(stored, key).withColumn("_stored", F.lit(True))
    return df.join(marked, key, "left").where(F.col("_stored").isNull()).drop("_stored")


def max_id(table: DataFrame, id_col: str = "id") -> int:
    """Largest stored id, 0 for an empty table."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def latest_load_day(entry: DataFrame):
    """Most recent calendar date of ``created`` in the entry table (None when empty)."""
    return entry.agg(F.max(F.to_date("created"))).first()[0]


def filter_latest_load_day(entry: DataFrame) -> DataFrame:
    """Entries created on the most recent load date."""
    day = latest_load_day(entry)
    if day is None:
        return entry.limit(0)
    return entry.where(F.to_date("created") == F.lit(day))


def _sort_order(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(f"`{c}`").asc_nulls_first()


# The place of a row: the number of its range, then its position there in the low bits.
POSITION_BITS = 33


def _stored_in_order(df: DataFrame, order_cols: list, partitions: int | None = None) -> DataFrame:
    """The rows dealt into ranges of the whole order and sorted there, stored once with their
    ``_place`` in the shared folder. A busy leading value is split over ranges."""
    spark = df.sparkSession
    order = [_sort_order(c) for c in order_cols]
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "ordered")
    ranged = df.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    placed = ranged.withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(path)
    return spark.read.schema(placed.schema).parquet(path)


def _with_range_start(placed: DataFrame, rows: Column) -> DataFrame:
    """``placed`` with its ``_range`` and the total of ``rows`` in earlier ranges (``_before``)."""
    placed = placed.withColumn("_range", F.shiftright("_place", POSITION_BITS))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_range").agg(F.sum(rows).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    return placed.join(F.broadcast(starts), "_range")


def assign_dense_ids(
    df: DataFrame, order_cols: list, start_after: int = 0, id_col: str = "id", partitions: int | None = None
) -> DataFrame:
    """Number rows ``start_after + 1 .. start_after + n`` in the order of ``order_cols``.

    The rows move and are stored once. A row's id is the number of rows in earlier ranges, from a
    table with one row per range, plus its position inside its own.
    """
    placed = _with_range_start(_stored_in_order(df, order_cols, partitions), F.lit(1))
    nth = F.col("_place").bitwiseAND(F.lit((1 << POSITION_BITS) - 1)) + 1
    return placed.withColumn(id_col, (F.lit(start_after) + F.col("_before") + nth).cast("bigint")).drop(
        "_range", "_before", "_place"
    )


def rows_of_smaller_keys(counts: DataFrame, key: str, rows: str) -> DataFrame:
    """``counts``, one row per key, with the total of ``rows`` over all smaller keys (``_start``)."""
    placed = _with_range_start(_stored_in_order(counts, [key]), F.col(rows))
    inside = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.sum(rows).over(inside), F.lit(0))
    return placed.withColumn("_start", start).drop("_range", "_before", "_place")


def assign_ids_by_key(
    df: DataFrame, keys: DataFrame, key: str, order_cols: list, start_after: int = 0, max_rows: int = 1_000_000
) -> DataFrame:
    """The ids that :func:`assign_dense_ids` gives in the order of ``key`` and ``order_cols``, for wide rows.

    ``keys`` is a stored table with one row per key: its number of rows in ``df`` (``_rows``), those
    of all smaller keys (``_start``), and columns to add to the key's rows. Rows of other keys are
    left out. Rows move once, to the others of their key, and are not stored. Keys with more than
    ``max_rows`` rows are dealt over many tasks instead.
    """
    from skyledger.operators.lookups import fits_broadcast

    order = [_sort_order(c) for c in order_cols]
    some = keys.where(F.col("_rows").between(1, max_rows))
    busy = keys.where(F.col("_rows") > max_rows)
    has_busy = not busy.isEmpty()
    rest = df.join(F.broadcast(busy.select(key)), key, "left_anti") if has_busy else df
    # Hashing the few columns of the keys spares sorting the wide rows twice.
    some = F.broadcast(some) if fits_broadcast(some, BROADCAST_MAX_KEYS) else some.hint("shuffle_hash")
    nth = F.row_number().over(Window.partitionBy(key, "_start").orderBy(*order))
    out = rest.join(some, key).withColumn("_nth", nth)
    if has_busy:
        earlier = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
        busy = busy.withColumn("_start", F.col("_start") - F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        out = out.unionByName(assign_dense_ids(df.join(F.broadcast(busy), key), [key, *order_cols], id_col="_nth"))
    return out.withColumn("id", (F.lit(start_after) + F.col("_start") + F.col("_nth")).cast("bigint")).drop(
        "_start", "_nth", "_rows"
    )


def new_keys(keyed: DataFrame, stored_keys: DataFrame, key: str = "formatted_serial_number") -> DataFrame:
    """Distinct non-NULL keys of ``keyed`` that are not among ``stored_keys``.

    Only keys travel: a map-side distinct, then a keyed join, so history is never
    shuffled row by row.
    """
    return anti_join_keys(distinct_keys(keyed, key), stored_keys, key)


def restrict_to_keys(
    df: DataFrame, keys: DataFrame, key: str = "formatted_serial_number", max_rows: int = 2_000_000
) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (a small increment of keys, usually).

    When the key set passes a bounded size check it is broadcast and the filter runs
    map-side over the scan; past the bound it is a shuffle semi join.
    """
    from skyledger.operators.lookups import fits_broadcast

    k = keys.select(key)
    k = F.broadcast(k) if fits_broadcast(k, max_rows) else k
    return df.join(k, key, "left_semi")


def spread_rows(legs: DataFrame) -> DataFrame:
    """Deal legs evenly over the session's shuffle partitions by a hash of columns that vary.

    Used on the increment right after it is cut from the history: the per-row work that
    follows (broadcast lookups) then runs in parallel even when the source is a single file
    or one sheet key holds many legs. Columns that nobody reads later are not moved.
    """
    n = int(legs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return legs.repartition(n, "ac", "fl_serial", "take_off_utc", "recorded_at")
