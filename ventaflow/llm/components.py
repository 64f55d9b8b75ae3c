"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventaflow.session import materialize


def _stars(links: DataFrame) -> DataFrame:
    """Fewer links that connect the same nodes: a node's smaller neighbours, and the node, are linked to the smallest of them.

    Where many nodes share a few neighbours, most links become the same one.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    ordered = materialize(ordered.distinct(), "links")
    least = ordered.groupBy("high").agg(F.min("low").alias("least"))
    both = F.explode(F.array("high", "low")).alias("a")
    return ordered.join(least, "high").select(both, F.col("least").alias("b")).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected to.

    Every node takes the smallest label among its neighbours, then the label of
    its label, until nothing changes; the second step makes long chains short.
    Each step writes its state to the shared folder. Columns: ``node``, ``label``.
    """
    stars = materialize(_stars(links), "stars")
    both = materialize(stars.union(stars.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        moved = labels.join(near, labels["node"] == near["a"]).select("node", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("next"))
        new = materialize(
            moved.join(jump, F.col("label") == F.col("at"), "left").select("node", F.least("label", F.coalesce("next", "label")).alias("label"), "old"), "labels"
        )
        labels = new.select("node", "label")
        if new.where("label <> old").isEmpty():
            return labels
