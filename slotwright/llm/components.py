"""Connected components of an edge table, by repeated minimum labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in `edges` (a, b); component is its smallest node.

    Each round gives a node the smallest label among its neighbours and then
    follows that label once more, so long chains halve in length per round.
    Labels are checkpointed every round; only the count of changed labels
    reaches the driver.  No edges give no rows.
    """
    both = materialize(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                         .select("node", F.least("node", "low").alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("low")))
        hop = (labels.join(near, labels.node == near.a)
               .select("node", F.col("component").alias("old"), F.least("component", "low").alias("new")))
        after = labels.select(F.col("node").alias("new"), F.col("component").alias("further"))
        step = materialize(hop.join(after, "new").select("node", "old", F.least("new", "further").alias("component")))
        changed = step.where("old <> component").limit(1).count()
        labels = step.select("node", "component")
        if not changed:
            return labels
