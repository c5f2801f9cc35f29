"""Graph jobs over flown links: connected components and bounded reachability.

Components are found by alternating star contraction, as joins and aggregates: each round
hangs every node's neighbours on the smallest node it knows, so whole regions merge at once
and the number of rounds grows with the logarithm of the longest chain. Each round's links
are checkpointed to the session's shared checkpoint folder, so the plan does not grow; the
loop ends only when the links no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected_edges(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct (src, dst) pairs in both directions, self-loops dropped."""
    e = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.col(a).alias("src"), F.col(b).alias("dst")
    )
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _contract(links: DataFrame) -> DataFrame:
    """One round: links (node, low) with node > low, rehung on the smallest known nodes."""
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    smallest = both.groupBy("node").agg(F.min("low").alias("best"))
    smallest = smallest.select("node", F.least("node", "best").alias("best"))
    above = (
        both.join(smallest, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.col("best").alias("low"))
        .distinct()
    )
    smallest = above.groupBy("node").agg(F.min("low").alias("best"))
    below = above.join(smallest, "node").select(F.col("low").alias("node"), F.col("best").alias("low"))
    own = smallest.select("node", F.col("best").alias("low"))
    return below.unionByName(own).where(F.col("node") != F.col("low")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, size) with component = the smallest node id in the component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src``/``dst``, in one direction or both.
    """
    from skyledger.sources.workspace import shared_dir

    shared_dir(nodes.sparkSession)  # makes sure the session has a checkpoint folder
    links = (
        edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low"))
        .where(F.col("node") != F.col("low"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before, links = state, _contract(links).checkpoint()
    labels = (
        nodes.select("node")
        .distinct()
        .join(links, "node", "left")
        .select("node", F.coalesce("low", "node").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def route_network_components(entries: DataFrame) -> DataFrame:
    """Airports grouped into networks linked by any loaded flight, either direction."""
    flown = entries.where(F.col("departure_id").isNotNull() & F.col("arrival_id").isNotNull())
    nodes = flown.select(F.col("departure_id").alias("node")).unionByName(
        flown.select(F.col("arrival_id").alias("node"))
    )
    comps = connected_components(nodes, undirected_edges(flown, "departure_id", "arrival_id"))
    return comps.select(F.col("node").alias("airport_id"), "component", "size")


def crew_network_components(entries: DataFrame) -> DataFrame:
    """Pilots grouped into networks of people who have flown together, directly or not."""
    nodes = entries.select(F.col("pilot_id").alias("node")).unionByName(
        entries.select(F.col("copilot_id").alias("node"))
    ).where(F.col("node").isNotNull())
    comps = connected_components(nodes, undirected_edges(entries, "pilot_id", "copilot_id"))
    return comps.select(F.col("node").alias("pilot"), "component", "size")


def airports_reachable_from_base(
    schedule: DataFrame, airport_site: DataFrame, max_legs: int = 3
) -> DataFrame:
    """Per base, airports reachable from its airports within ``max_legs`` flown routes.

    Breadth-first expansion as joins of the (base, airport) frontier with the distinct
    directed routes; ``min_legs`` is the fewest steps.
    """
    routes = (
        schedule.where(F.col("departure_id").isNotNull() & F.col("arrival_id").isNotNull())
        .select(F.col("departure_id").alias("airport_id"), F.col("arrival_id").alias("next_id"))
        .distinct()
    )
    start = airport_site.where(F.col("base").isNotNull()).select(
        "base", F.col("id").alias("airport_id"), F.lit(0).alias("min_legs")
    ).distinct()
    reached = start
    frontier = start.select("base", "airport_id")
    for step in range(1, max_legs + 1):
        nxt = (
            frontier.join(routes, "airport_id")
            .select("base", F.col("next_id").alias("airport_id"))
            .distinct()
            .join(reached.select("base", "airport_id"), ["base", "airport_id"], "left_anti")
        )
        reached = reached.unionByName(nxt.withColumn("min_legs", F.lit(step))).checkpoint()
        frontier = nxt
    return reached.groupBy("base", "airport_id").agg(F.min("min_legs").cast("int").alias("min_legs"))
