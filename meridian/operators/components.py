"""Connected components of an edge list by label spreading with pointer jumping.

Every node starts with the smallest node it touches.  In each round a node takes the
smallest label among its neighbours, then the label of the node its label names, so
labels travel twice as far each round.  Each round reads and writes two rows per edge
and one per node, and is checkpointed; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.session import checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node with an edge; a component is named by its smallest node."""
    checkpoint_dir(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    ways = F.explode(F.array(F.struct(a.alias("node"), b.alias("other")), F.struct(b.alias("node"), a.alias("other"))))
    arcs = edges.where(a.isNotNull() & b.isNotNull() & (a != b)).select(ways.alias("arc")).select("arc.*").distinct()
    arcs = arcs.checkpoint()
    labels = arcs.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        offered = (arcs.join(labels.withColumnRenamed("node", "other"), "other")
                   .groupBy("node").agg(F.min("component").alias("low")))
        spread = labels.join(offered, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "low").alias("near"))
        named = spread.select(F.col("node").alias("near"), F.col("near").alias("far"))
        after = spread.join(named, "near").select(
            "node", F.least("near", "far").alias("component"), (F.least("near", "far") != F.col("was")).alias("moved"))
        after = after.checkpoint()
        if after.where("moved").isEmpty():
            return after.drop("moved")
        labels = after.drop("moved")
