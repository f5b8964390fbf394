"""Iterative graph computations over edge DataFrames.

Each iteration is a join and an aggregation. Lineage is cut with ``checkpoint()`` into
the session's checkpoint folder, so a lost executor recomputes at most the iterations
since the last checkpoint, and the plan does not grow with the iteration count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import shared_dir


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and drop its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _keep(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in executor storage (memory, spilling to disk). Later plans
    read it as a leaf, so chained steps do not re-plan or recompute it; lost blocks are
    recomputed from a lineage that the callers keep short."""
    df = df.persist()
    df.count()
    return df


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: the least node (byte order) of each node's undirected
    connected component, by min-label propagation until no label changes."""
    both = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")) \
        .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v"))).distinct()
    both = _cut(both)
    labels = _keep(both.select(F.col("u").alias("node")).distinct().withColumn("component", F.col("node")))
    rounds = 0
    while True:
        rounds += 1
        offered = both.join(labels.withColumnRenamed("node", "u"), "u").select(F.col("v").alias("node"), "component")
        new = labels.unionByName(offered).groupBy("node").agg(F.min("component").alias("component"))
        new = _cut(new) if rounds % 4 == 0 else _keep(new)
        changed = new.join(labels.withColumnRenamed("component", "old"), "node") \
            .where(F.col("component") != F.col("old")).count()
        labels.unpersist()
        labels = new
        if changed == 0:
            return labels


def hop_distances(edges: DataFrame, start: str, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, legs``: the least number of directed edges from ``start`` to each
    reachable node (0 for ``start`` itself when it is a node), by breadth-first
    frontier expansion."""
    e = _cut(edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).distinct())
    nodes = e.select(F.col("u").alias("node")).unionByName(e.select(F.col("v").alias("node"))).distinct()
    frontier = nodes.where(F.col("node") == start)
    visited = _keep(frontier.withColumn("legs", F.lit(0)))
    frontier = visited.select("node")
    level = 0
    while frontier.limit(1).count() > 0:
        level += 1
        nxt = frontier.join(e.withColumnRenamed("u", "node"), "node").select(F.col("v").alias("node")).distinct() \
            .join(visited, "node", "left_anti")
        nxt = _keep(nxt)
        grown = visited.unionByName(nxt.withColumn("legs", F.lit(level)))
        visited = _cut(grown) if level % 4 == 0 else _keep(grown)
        frontier = nxt
    return visited.select("node", F.col("legs").cast("int"))


def earliest_arrivals(legs: DataFrame, start: str) -> DataFrame:
    """``day, node, arr``: the earliest time at which each node other than ``start`` is reached on each
    day by legs (``day, src, dst, dep, arr``) that each leave after the one before arrived.

    Each round follows the legs out of nodes whose time has improved, so there are as many rounds as
    the longest useful chain has legs."""
    legs = _cut(legs.where(F.col("dst") != start).groupBy("day", "src", "dst", "dep").agg(F.min("arr").alias("arr")))
    onward = legs.select("day", F.col("src").alias("node"), "dst", "dep", F.col("arr").alias("then"))
    best = _keep(legs.where(F.col("src") == start).groupBy("day", F.col("dst").alias("node"))
                 .agg(F.min("arr").alias("arr"), F.lit(True).alias("improved")))
    rounds = 0
    while best.where("improved").limit(1).count() > 0:
        rounds += 1
        offers = best.where("improved").join(onward, ["day", "node"]).where("dep > arr") \
            .select("day", F.col("dst").alias("node"), F.col("then").alias("arr"))
        known = best.select("day", "node", "arr", F.col("arr").alias("old"))
        new = known.unionByName(offers, allowMissingColumns=True).groupBy("day", "node") \
            .agg(F.min("arr").alias("arr"), F.min("old").alias("old")) \
            .select("day", "node", "arr", (F.col("old").isNull() | (F.col("arr") < F.col("old"))).alias("improved"))
        new = _cut(new) if rounds % 4 == 0 else _keep(new)
        best.unpersist()
        best = new
    return best.drop("improved")


def weighted_pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
                      damping: float = 0.85, tol: float = 1e-7, max_rounds: int = 200) -> DataFrame:
    """``node, rank``: the PageRank vector (sums to 1) with out-edges weighted by
    ``weight`` and the rank of nodes without out-edges spread evenly over all nodes.

    Because that spread equals the uniform teleport, the ranks are the normalised solution of
    ``x = b + d * P^T x`` with ``b = (1 - d) / N``. Each round passes ranks along the edges once;
    rounds stop when the L1 change of the normalised vector is below ``tol``, which leaves an error
    of at most ``tol * d / (1 - d)``. Raises an error if ``max_rounds`` do not suffice."""
    e = edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).cast("double").alias("w"))
    out_w = e.groupBy("u").agg(F.sum("w").alias("out_weight"))
    shares = _cut(e.join(out_w, "u").select(F.col("u").alias("node"), "v",
                                            (F.lit(damping) * F.col("w") / F.col("out_weight")).alias("p")))
    nodes = _cut(shares.select("node").unionByName(shares.select(F.col("v").alias("node"))).distinct())
    base = (1.0 - damping) / max(nodes.count(), 1)
    ranks = nodes.withColumn("x", F.lit(1.0) * base / (1.0 - damping))
    for i in range(1, max_rounds + 1):
        flow = ranks.join(shares, "node").groupBy(F.col("v").alias("node")).agg(F.sum(F.col("x") * F.col("p")).alias("inflow"))
        new = ranks.join(flow, "node", "left").select(
            "node", F.col("x").alias("old"), (F.lit(base) + F.coalesce("inflow", F.lit(0.0))).alias("x"))
        new = _cut(new) if i % 4 == 0 else _keep(new)
        total, change = new.agg(F.sum("x"), F.sum(F.abs(F.col("x") - F.col("old")))).first()
        ranks = new.select("node", "x")
        if total is None or change / total < tol:
            return ranks.select("node", (F.col("x") / F.lit(total)).alias("rank"))
    raise RuntimeError(f"ranks still changed by {change / total:.1e} after {max_rounds} rounds")


def core_numbers(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, core``: the largest k for which a node belongs to a set whose members each have links to at least k
    others of the set. Direction, repeated edges and edges from a node to itself do not matter.

    Every node starts with its number of links and then takes the largest k for which k of its neighbours hold k or more,
    until no number changes. Neighbours are counted by the number they hold, so a node with very
    many links is reduced before it is looked at."""
    both = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")) \
        .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v"))).distinct()
    both = _cut(both)
    links = both.where("u <> v")
    degrees = links.groupBy(F.col("u").alias("node")).agg(F.count(F.lit(1)).cast("int").alias("core"))
    cores = _cut(both.select(F.col("u").alias("node")).distinct().join(degrees, "node", "left").fillna(0, ["core"]))
    higher = Window.partitionBy("node").orderBy(F.desc("held")).rowsBetween(Window.unboundedPreceding, 0)
    while True:
        held = links.join(cores.select(F.col("node").alias("v"), F.col("core").alias("held")), "v") \
            .groupBy(F.col("u").alias("node"), "held").agg(F.count(F.lit(1)).alias("n"))
        supported = held.withColumn("k", F.least("held", F.sum("n").over(higher))).groupBy("node").agg(F.max("k").cast("int").alias("k"))
        moved = _cut(cores.join(supported, "node", "left").select(
            "node", F.col("core").alias("old"), F.least("core", "k").alias("core")))
        cores = moved.select("node", "core")
        if moved.where("core <> old").isEmpty():
            return cores
