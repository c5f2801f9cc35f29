"""A versioned store for the five target tables on plain Parquet.

Parquet cannot update rows in place, and Spark will not overwrite a table it is reading. So
the store keeps every table as a list of Parquet parts and publishes versions through an
append-only commit log:

``<root>/_commits``
    One row per published version: its number, the run's ``as_of`` and ``run_ts``, and for
    each table the list of part folders that make it up. Readers use the highest number.
``<root>/_stages``
    One row per finished stage of a run attempt, so a stopped run can pick up its work.
``<root>/v<number>-<attempt>/<stage>``
    The parts a run writes. A table that only gains rows gets one new part; earlier parts
    are shared with earlier versions and never rewritten.

Publishing is the single append of a commit row, after every part is written, so a reader
sees the old version or the new one and never a half-written run. Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from skyledger import schemas
from skyledger.operators.incremental import max_id
from skyledger.sources.tables import conform

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("as_of", T.DateType(), True),
        T.StructField("run_ts", T.TimestampNTZType(), True),
        T.StructField("tables", T.MapType(T.StringType(), T.ArrayType(T.StringType())), False),
        T.StructField("sites_fingerprint", T.LongType(), True),
        T.StructField("sheets_verified", T.BooleanType(), True),
        T.StructField("note", T.StringType(), True),
        T.StructField("latest_load_day", T.DateType(), True),
        T.StructField("max_ids", T.MapType(T.StringType(), T.LongType()), True),
    ]
)

# Tables a version holds: the five targets, plus the distinct sheet keys that have entries,
# which each load anti-joins against instead of scanning the entry table, and the first
# departure of each rostered pilot-day, into which each load merges its new schedules.
STORE_SCHEMAS = {
    **schemas.TARGET_SCHEMAS,
    "entry_key": schemas.struct("formatted_serial_number string"),
    # Each rostered pilot-day's first departure, from which the roster is rebuilt.
    "duty_first": schemas.struct("pilot bigint, duty_date date, etd_lt bigint, id bigint, base bigint"),
    # Restated sheet totals for legs that arrived after their sheet was stored.
    "sheet_correction": schemas.SHEET_CORRECTION,
}

STAGE_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("attempt", T.StringType(), False),
        T.StructField("as_of", T.DateType(), True),
        T.StructField("run_ts", T.TimestampNTZType(), True),
        T.StructField("stage", T.StringType(), False),
        T.StructField("finished_at", T.TimestampNTZType(), True),
    ]
)


@dataclass
class Version:
    """One published state of the target tables."""

    number: int
    tables: dict[str, list[str]] = field(default_factory=dict)
    as_of: dt.date | None = None
    run_ts: dt.datetime | None = None
    sites_fingerprint: int | None = None
    sheets_verified: bool = True
    latest_load_day: dt.date | None = None
    max_ids: dict[str, int] = field(default_factory=dict)


class StoreMoved(RuntimeError):
    """Another load published a version first; nothing of this one was published."""


class LogbookStore:
    """The five target tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- reading ---------------------------------------------------------------------------
    def _read_log(self, name: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def head(self) -> Version:
        """The latest published version (version 0, all tables empty, before any run)."""
        return self.version()

    def version(self, number: int | None = None) -> Version:
        """The latest version published up to ``number``; its parts are never rewritten."""
        log = self._read_log("_commits", COMMIT_SCHEMA)
        if log is not None and number is not None:
            log = log.where(F.col("version") <= number)
        row = None if log is None else log.orderBy(F.col("version").desc()).limit(1).first()
        if row is None:
            return Version(0, {t: [] for t in schemas.TARGET_TABLES})
        return Version(
            row["version"],
            {k: list(v) for k, v in row["tables"].items()},
            row["as_of"],
            row["run_ts"],
            row["sites_fingerprint"],
            bool(row["sheets_verified"]) if row["sheets_verified"] is not None else True,
            row["latest_load_day"],
            dict(row["max_ids"] or {}),
        )

    def read_parts(self, name: str, parts: list[str]) -> DataFrame:
        schema = STORE_SCHEMAS[name]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)

    def loaded_keys(self, version: Version) -> DataFrame:
        """Distinct sheet keys that have entries in ``version``."""
        if "entry_key" in version.tables:
            return self.read_parts("entry_key", version.tables["entry_key"])
        return self.table("entry", version).select("formatted_serial_number").distinct()

    def table(self, name: str, version: Version | None = None) -> DataFrame:
        """A target table as of a version (the latest by default)."""
        v = version or self.head()
        return self.read_parts(name, v.tables.get(name, []))

    def tables(self, version: Version | None = None) -> dict[str, DataFrame]:
        v = version or self.head()
        return {t: self.table(t, v) for t in schemas.TARGET_TABLES}

    # -- writing ---------------------------------------------------------------------------
    def new_attempt(self, version: int) -> str:
        return f"v{version:06d}-{uuid.uuid4().hex[:10]}"

    def part_path(self, attempt: str, stage: str, table: str) -> str:
        return f"{self.root}/{attempt}/{stage}/{table}"

    def write_part(self, df: DataFrame, attempt: str, stage: str, table: str) -> str:
        """Write one part of a table (conformed to its schema) and return its path."""
        path = self.part_path(attempt, stage, table)
        if table in schemas.TARGET_SCHEMAS:
            df = conform(df, table)
        df.write.mode("overwrite").parquet(path)
        return path

    def stage_frame(self, df: DataFrame, attempt: str, stage: str, name: str) -> DataFrame:
        """Write an intermediate result of a stage and read it back.

        Later steps then read the written rows instead of recomputing the plan behind them,
        and the lineage of everything after it starts here.
        """
        path = self.part_path(attempt, stage, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def finished_stages(self, version: int, as_of, run_ts) -> tuple[str | None, set[str]]:
        """The attempt at ``version`` for these arguments with the most finished stages."""
        log = self._read_log("_stages", STAGE_SCHEMA)
        if log is None:
            return None, set()
        rows = (
            log.where(
                (F.col("version") == version)
                & (F.col("as_of") == F.lit(as_of))
                & (F.col("run_ts") == F.lit(str(run_ts)).cast("timestamp_ntz"))
            )
            .groupBy("attempt")
            .agg(F.collect_set("stage").alias("stages"))
            .collect()
        )
        if not rows:
            return None, set()
        best = max(rows, key=lambda r: (len(r["stages"]), r["attempt"]))
        return best["attempt"], set(best["stages"])

    def mark_stage(self, version: int, attempt: str, as_of, run_ts, stage: str) -> None:
        row = [(version, attempt, as_of, run_ts, stage, dt.datetime.now())]
        self.spark.createDataFrame(row, STAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_stages"
        )

    def publish(self, version: Version, note: str = "") -> Version:
        """Append the commit row that makes ``version`` the latest.

        Fails when another load has published since this one read the store.
        """
        latest = self.head().number
        if latest >= version.number:
            raise StoreMoved(f"version {latest} was published meanwhile; run this load again")
        row = [
            (
                version.number,
                version.as_of,
                version.run_ts,
                {k: list(v) for k, v in version.tables.items()},
                version.sites_fingerprint,
                version.sheets_verified,
                note,
                version.latest_load_day,
                {k: int(v) for k, v in version.max_ids.items()},
            )
        ]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_commits"
        )
        return version

    def replace(self, tables: dict[str, DataFrame], note: str = "replace") -> Version:
        """Publish a version in which the given tables are replaced by the given frames.

        Ids of removed rows are not given out again.
        """
        head = self.head()
        attempt = self.new_attempt(head.number + 1)
        new_tables = dict(head.tables)
        for name, df in tables.items():
            new_tables[name] = [self.write_part(df, attempt, "replace", name)]
        if "entry" in tables:
            new_tables.pop("entry_key", None)  # derived anew from the entries by the next load
        largest = dict(head.max_ids)
        for name in largest.keys() & tables.keys():
            largest[name] = max(largest[name], max_id(self.read_parts(name, new_tables[name])))
        v = Version(
            head.number + 1,
            new_tables,
            head.as_of,
            head.run_ts,
            head.sites_fingerprint,
            head.sheets_verified,
            head.latest_load_day,
            largest,
        )
        return self.publish(v, note)

    def max_id(self, name: str, version: Version) -> int:
        """Largest id of a table in ``version``: recorded in the commit when the store wrote
        the table, otherwise read from the table."""
        if name in version.max_ids:
            return version.max_ids[name]
        return max_id(self.table(name, version))

    def counts(self, version: Version | None = None) -> DataFrame:
        """One row per target table with its row count."""
        v = version or self.head()
        rows = [(t, self.table(t, v).count()) for t in schemas.TARGET_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")
