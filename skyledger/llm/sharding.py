"""Deal documents into equal shards while keeping linked documents together.

Balanced label propagation: every document starts in a shard by its rank, so counts differ by
one at most. In each round linked documents vote for the shard that most of their group is
in, and those elsewhere ask to move there. A document goes only if another one, asking to move
too or free of links, takes its place. Counts therefore never change. Rounds go on while fewer
and fewer documents are away from their group; links stay cut only where a group is larger than
a shard or no room can be made.

Documents of a group are linked through the group's key, not pair by pair, so a group may
hold any share of all documents.
"""

from __future__ import annotations

from collections import defaultdict, deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.totals import group_count, running_totals
from skyledger.sources.workspace import shared_dir

SHARDS = 24


def _way_back(start: int, end: int, wanted: dict[tuple[int, int], int], free: dict[int, int]) -> tuple[list, int | None]:
    """The fewest wanted moves that lead from ``start`` to ``end``, and the shard whose free document does the last step.

    That shard is None where linked documents go all the way. Without any way the moves are empty too.
    """
    ways, queue = {start: []}, deque([start])
    while queue:
        at = queue.popleft()
        if at == end:
            return ways[at], None
        if free.get(at, 0) > 0:
            return ways[at], at
        for (a, b), n in sorted(wanted.items()):
            if a == at and n > 0 and b not in ways:
                ways[b] = [*ways[at], (a, b)]
                queue.append(b)
    return [], None


def _swaps(wanted: dict[tuple[int, int], int], free: dict[int, int]) -> tuple[dict, dict]:
    """How many linked documents move for each (from, to), and how many free ones.

    Moves go round in circles, so that every shard gets as many documents as it gives: two shards
    swap, or more pass documents on, and a free document closes a circle that would stay open.
    """
    moves: dict[tuple[int, int], int] = defaultdict(int)
    filled: dict[tuple[int, int], int] = defaultdict(int)
    left, free = dict(wanted), dict(free)
    for a, b in sorted(wanted):
        n = min(left[a, b], left.get((b, a), 0))
        for step in ((a, b), (b, a)) if n else ():
            moves[step] += n
            left[step] -= n
    for first in sorted(wanted, key=lambda step: (-wanted[step], step)):
        while left[first]:
            a, b = first
            way, last = _way_back(b, a, left, free)
            if not way and last is None:
                break
            n = min([left[first], *(left[step] for step in way), *([free[last]] if last is not None else [])])
            for step in (first, *way):
                moves[step] += n
                left[step] -= n
            if last is not None:
                filled[last, a] += n
                free[last] -= n
    return moves, filled


def balanced_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1, counts at most one apart) and ``slot`` in it.

    ``rows`` has ``doc_id`` and ``link``: rows with the same ``link`` belong together, a null
    ``link`` with none. Slots count from 0 without gaps. Repeated rows are placed each on
    their own.
    """
    spark = rows.sparkSession
    shared_dir(spark)
    linked = rows.groupBy("link").agg(F.count(F.lit(1)).alias("_members")).where("link is not null and _members > 1")
    state = (
        rows.withColumn("_row", F.monotonically_increasing_id())
        .checkpoint()
        .join(linked, "link", "left")
        .withColumn("_all", F.lit(0))
        .checkpoint()
    )
    total = state.count()
    groups = group_count(total)
    by_row = F.pmod(F.xxhash64("_row"), F.lit(groups))
    keep = [*rows.columns, "_row", "_members", "_all"]
    state = running_totals(state.withColumn("_group", by_row), {"_rank": F.lit(1)}, ["_all"], "_group", ["_row"])
    state = state.select(*keep, (F.col("_rank") % shards).cast("int").alias("shard")).checkpoint()
    quota, away = max(1, total // shards), total + 1
    while True:
        group = state.where("_members is not null")
        votes = group.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("_votes"))
        liked = Window.partitionBy("link").orderBy(F.desc("_votes"), F.xxhash64("link", "shard"))
        votes = votes.select("link", F.col("shard").alias("_to"), (F.row_number().over(liked) - 1).alias("_choice"))
        # A group larger than a shard fills its favourite first, then the next.
        large = running_totals(
            group.where(F.col("_members") > quota).withColumn("_group", by_row), {"_nth": F.lit(1)}, ["link"], "_group", ["_row"]
        ).select(*keep, "shard", F.floor(F.col("_nth") / quota).cast("int").alias("_choice"))
        asking = (
            group.where(F.col("_members") <= quota)
            .withColumn("_choice", F.lit(0))
            .unionByName(large)
            .join(votes, ["link", "_choice"])
            .where("shard != _to")
            .select("_row", "link", "shard", "_to")
            .checkpoint()
        )
        wanted = {(r["shard"], r["_to"]): r["count"] for r in asking.groupBy("shard", "_to").count().collect()}
        if not 0 < sum(wanted.values()) < away:
            break
        away = sum(wanted.values())
        single = state.where("_members is null").select("_row", "shard")
        free = {r["shard"]: r["count"] for r in single.groupBy("shard").count().collect()}
        moves, back = _swaps(wanted, free)
        if not any(moves.values()):
            break
        table = spark.createDataFrame([(a, b, n) for (a, b), n in moves.items()], "shard int, _to int, _n long")
        going = running_totals(
            asking.withColumn("_group", F.floor((F.xxhash64("link") / F.lit(2.0**64) + 0.5) * groups)),
            {"_nth": F.lit(1)},
            ["shard", "_to"],
            "_group",
            ["link", "_row"],
        )
        going = going.join(F.broadcast(table), ["shard", "_to"]).where("_nth < _n").select("_row", "_to")
        spans, at = [], defaultdict(int)
        for (a, b), n in sorted(back.items()):
            if n:
                spans.append((a, b, at[a], at[a] + n))
                at[a] += n
        if spans:
            table = spark.createDataFrame(spans, "shard int, _to int, _from long, _end long")
            returning = running_totals(single.withColumn("_group", by_row), {"_nth": F.lit(1)}, ["shard"], "_group", ["_row"])
            returning = returning.join(F.broadcast(table), "shard").where("_nth >= _from and _nth < _end")
            going = going.unionByName(returning.select("_row", "_to"))
        state = state.join(going, "_row", "left").select(*keep, F.coalesce("_to", "shard").alias("shard")).checkpoint()
    return running_totals(state.withColumn("_group", by_row), {"slot": F.lit(1)}, ["shard"], "_group", ["_row"]).select(
        *rows.columns, "shard", "slot"
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of each document; equal texts are linked. Null texts count as empty and unlinked."""
    text = F.col("text").cast("string")
    bytes_ = F.coalesce(text, F.lit("")).cast("binary")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(bytes_) + 8).cast("long").alias("size"),
        F.crc32(bytes_).alias("text_crc32"),
        F.md5(text.cast("binary")).alias("link"),
    )
    return balanced_shards(rows, shards).drop("link")


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Stores ``docs`` in one folder for each shard, at the places of :func:`shard_documents`."""
    docs.join(placed.select("doc_id", "shard", "slot"), "doc_id").write.partitionBy("shard").parquet(path)


def run_shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all ``documents`` in 24 shards of equal counts."""
    placed = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
