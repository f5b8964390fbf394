"""The route network flown in the data: airports as nodes, non-cancelled flights as
directed edges (codes upper-cased, header records excluded by requiring an integer Year)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.typed import as_int, filled, flag_raised
from tarmac.operators import graph
from tarmac.plans import duck as D
from tarmac.sources import tables


def route_edges(flights: DataFrame) -> DataFrame:
    """``src, dst, weight``: flown routes with their flight counts (repeats included)."""
    rows = flights.where(filled("Origin") & filled("Dest") & as_int("Year").isNotNull() & ~flag_raised("Cancelled"))
    return rows.groupBy(F.upper("Origin").alias("src"), F.upper("Dest").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("weight"))


def route_components(spark: SparkSession, root: str) -> DataFrame:
    """Each airport with the least airport code of its connected component."""
    comps = graph.connected_components(route_edges(tables.flight_records(spark, root)))
    return comps.select(F.col("node").alias("airport"), "component")


def fewest_legs_from_origin(spark: SparkSession, root: str, start: str = "ORD") -> DataFrame:
    """Least number of flights from ``start`` to each reachable airport."""
    dist = graph.hop_distances(route_edges(tables.flight_records(spark, root)), start.upper())
    return dist.select(F.col("node").alias("airport"), "legs")


def airport_rank(spark: SparkSession, root: str, damping: float = 0.85) -> DataFrame:
    """PageRank of airports with routes weighted by their number of flights."""
    ranks = graph.weighted_pagerank(route_edges(tables.flight_records(spark, root)), damping=damping)
    return ranks.select(F.col("node").alias("airport"), "rank")


def network_core_airports(spark: SparkSession, root: str) -> DataFrame:
    """How deep each airport sits in the route network: the largest k for which it stays when airports with
    fewer than k links are taken out again and again."""
    return graph.core_numbers(route_edges(tables.flight_records(spark, root))).select(F.col("node").alias("airport"), "core")


_EDGES = f"""e AS (
  SELECT DISTINCT upper(Origin) AS u, upper(Dest) AS v FROM flight_records
  WHERE {D.filled('Origin')} AND {D.filled('Dest')} AND {D.as_int('Year')} IS NOT NULL AND NOT {D.raised('Cancelled')})"""

ROUTE_COMPONENTS_SQL = f"""WITH RECURSIVE {_EDGES},
ue AS (SELECT u, v FROM e UNION SELECT v, u FROM e),
reach(a, b) AS (SELECT DISTINCT u, u FROM ue UNION SELECT r.a, ue.v FROM reach r JOIN ue ON r.b = ue.u)
SELECT a AS airport, min(b) AS component FROM reach GROUP BY a"""

FEWEST_LEGS_FROM_ORIGIN_SQL = f"""WITH RECURSIVE {_EDGES},
n AS (SELECT u AS node FROM e UNION SELECT v FROM e),
bfs(node, legs) AS (
  SELECT node, 0 FROM n WHERE node = 'ORD'
  UNION SELECT e.v, b.legs + 1 FROM bfs b JOIN e ON b.node = e.u WHERE b.legs < (SELECT count(*) FROM n))
SELECT node AS airport, min(legs)::INTEGER AS legs FROM bfs GROUP BY node"""
