"""Connected components of a large graph of integer nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the least node of each node's component, for links ``a, b``.

    Each round gives a node the least label among its neighbours and then the label which that
    label's own node holds, so that labels travel twice as far in every round. Labels are reduced
    before each shuffle, which keeps a node with very many links cheap. Every round is written to
    the shared folder. Rounds go on until no label changes; no links give no rows."""
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                    "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        better = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        heads = labels.select(F.col("node").alias("head"), F.col("component").alias("further"))
        moved = stored(better.join(heads, F.col("next") == F.col("head"), "left").select(
            "node", "old", F.least("next", "further").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
