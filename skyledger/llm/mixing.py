"""Mix documents of (possibly overlapping) sources so that each source meets its target size.

Documents are summed up by membership pattern, the set of sources they belong to, so the
planning problem has one row per pattern and not per document. A minimum-cost flow routes
each pattern's words to the quotas of its sources. A first use of a text is free, a second
costs more and a third more still, so texts repeat only where a quota needs it and then as
evenly as possible. Whole rounds of a pattern take all its documents; of the last, partial
round the documents with the lowest seeded hash are taken.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.totals import group_count, running_totals
from skyledger.sources.workspace import shared_dir

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 41

_PLAN = "_pattern string, _rounds int, _below long, _extra array<long>"


def word_count(text: str = "text") -> Column:
    """Words (runs of anything but ASCII white space) in a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS
) -> dict[str | None, float]:
    """Each source's share of all words by weight, none above ``most`` times its size.

    Weights repeat over the sources in code point order, null last. What a source can't take
    is shared out again among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, cycle(weights)))
    targets: dict[str | None, float] = {}
    open_, left = set(order), float(sum(sizes.values()))
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else left * weight[s] / total
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def route(
    patterns: dict[str, tuple[list, int]], quotas: dict[str | None, int], most: int = MOST_REPEATS
) -> dict[str, int]:
    """Words to take from each pattern (its sources, its words) by minimum-cost flow.

    Successive cheapest paths: each round sends as much as fits along the cheapest route
    from unused words to an open quota, rerouting earlier choices where that is cheaper.
    """
    to, room, cost, at = [], [], [], {}

    def arc(a, b, capacity: int, price: int) -> None:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            at.setdefault(x, []).append(len(to))
            to.append(y)
            room.append(c)
            cost.append(p)

    own: dict[str, list[int]] = {}
    for name, (members, words) in patterns.items():
        own[name] = []
        for turn in range(most):
            own[name].append(len(to))
            arc("start", ("pattern", name), words, turn * (turn + 1) // 2)
        for source in members:
            arc(("pattern", name), ("source", source), most * words, 0)
    for source, quota in quotas.items():
        arc(("source", source), "end", quota, 0)
    while True:
        best, came, waiting, queued = {"start": 0}, {}, deque(["start"]), {"start"}
        while waiting:
            x = waiting.popleft()
            queued.discard(x)
            for e in at.get(x, []):
                if room[e] and best[x] + cost[e] < best.get(to[e], float("inf")):
                    best[to[e]], came[to[e]] = best[x] + cost[e], e
                    if to[e] not in queued:
                        waiting.append(to[e])
                        queued.add(to[e])
        if "end" not in came:
            return {name: sum(room[e ^ 1] for e in arcs) for name, arcs in own.items()}
        path, x = [], "end"
        while x != "start":
            path.append(came[x])
            x = to[came[x] ^ 1]
        sent = min(room[e] for e in path)
        for e in path:
            room[e] -= sent
            room[e ^ 1] += sent


def _pattern(sources: str, kind: str) -> Column:
    members = F.col(sources) if kind.startswith("array") else F.array(F.col(sources).cast("string"))
    return F.to_json(F.array_sort(F.array_distinct(F.coalesce(members, F.array(F.lit(None).cast("string"))))))


def mix_sources(
    docs: DataFrame, sources: str = "source", weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS
) -> tuple[DataFrame, dict[str | None, tuple[int, float]]]:
    """``docs`` with ``size`` (words) and ``copies`` (0 to ``most``), and (size, target) by source.

    ``docs`` needs ``doc_id``, ``text`` and the ``sources`` column: one source or an array of
    them. Null counts as a source of its own. Empty texts have size 0 and add nothing to the
    mix. Rows that share a ``doc_id`` are taken or left together. There must be few enough
    patterns for one machine to plan with, as sources with set quotas are; documents are not
    limited. Existing columns ``size`` and ``copies`` are replaced.
    """
    shared_dir(docs.sparkSession)
    kind = dict(docs.dtypes)[sources]
    draw = F.xxhash64(F.lit(SEED), F.col("doc_id"))
    sized = docs.select(
        _pattern(sources, kind).alias("_pattern"), word_count().alias("_size"), draw.alias("_draw")
    ).checkpoint()
    rows = sized.groupBy("_pattern").agg(
        F.sum("_size").alias("words"),
        F.count(F.lit(1)).alias("n"),
        F.first(F.from_json("_pattern", "array<string>")).alias("members"),
    ).collect()
    patterns = {r["_pattern"]: (r["members"], r["words"]) for r in rows}
    sizes: dict[str | None, int] = {}
    for members, words in patterns.values():
        for s in members:
            sizes[s] = sizes.get(s, 0) + words
    targets = source_targets(sizes, weights, most)
    taken = route(patterns, {s: round(t) for s, t in targets.items()}, most)

    plan = {p: [taken[p] // words if words else 0, taken[p] % words if words else 0] for p, (_, words) in patterns.items()}
    spark = docs.sparkSession
    partial = F.broadcast(
        spark.createDataFrame([(p, e) for p, (_, e) in plan.items() if e], "_pattern string, _need long")
    )
    groups = group_count(sum(r["n"] for r in rows))
    # Groups are ranges of the hash, so that their order is the order of the draw.
    spot = F.floor((F.col("_draw") / F.lit(2.0**64) + 0.5) * groups)
    ordered = running_totals(
        sized.join(partial, "_pattern").withColumn("_group", spot),
        {"_before": F.col("_size")},
        ["_pattern"],
        "_group",
        ["_draw"],
    ).checkpoint()
    fits = F.col("_before") + F.col("_size") <= F.col("_need")
    last = ordered.where(fits).groupBy("_pattern").agg(F.max("_draw").alias("_below"), F.sum("_size").alias("_sum"))
    below = {r["_pattern"]: (r["_below"], r["_sum"]) for r in last.collect()}
    # What is still missing is less than one document; the best-fitting ones fill it.
    gap = {p: e - below.get(p, (None, 0))[1] for p, (_, e) in plan.items() if e}
    extra: dict[str, list[int]] = {p: [] for p in gap}
    while any(g > 0 for g in gap.values()):
        open_ = spark.createDataFrame(
            [(p, g, extra[p]) for p, g in gap.items() if g > 0], "_pattern string, _gap long, _had array<long>"
        )
        off = F.abs(F.col("_size") - F.col("_gap"))
        found = (
            ordered.where(~fits)
            .join(F.broadcast(open_), "_pattern")
            .where(~F.array_contains("_had", F.col("_draw")) & (off < F.col("_gap")))
            .groupBy("_pattern")
            .agg(F.min(F.struct(off.alias("off"), "_draw", "_size")).alias("best"))
            .collect()
        )
        best = {r["_pattern"]: r["best"] for r in found}
        for p in gap:
            gap[p] = gap[p] - best[p]["_size"] if p in best and gap[p] > 0 else 0
            extra[p] += [best[p]["_draw"]] if p in best else []
    table = [(p, rounds, below.get(p, (None, 0))[0], extra.get(p, [])) for p, (rounds, _) in plan.items()]
    more = F.coalesce(F.col("_draw") <= F.col("_below"), F.lit(False)) | F.array_contains("_extra", F.col("_draw"))
    kept = [c for c in docs.columns if c not in ("size", "copies")]
    mixed = (
        docs.select(*[F.col(f"`{c}`") for c in kept], _pattern(sources, kind).alias("_pattern"), draw.alias("_draw"), word_count().alias("size"))
        .join(F.broadcast(spark.createDataFrame(table, _PLAN)), "_pattern")
        .select(*[F.col(f"`{c}`") for c in kept], "size", (F.col("_rounds") + more.cast("int")).alias("copies"))
    )
    return mixed, {s: (sizes[s], targets[s]) for s in sizes}


def run_mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken from each row of ``documents`` for the weighted mix of its sources."""
    mixed, sources = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    table = spark.createDataFrame([(s, *v) for s, v in sources.items()], "_source string, source_size long, target double")
    return mixed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
