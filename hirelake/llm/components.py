"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``); the smallest node names its component.

    Each round, a node takes the smallest label among its neighbours and itself, then the label of
    the node so named, until nothing changes. Labels are written after each round.
    """
    both = written(links.where("a <> b").select("a", "b").union(links.select("b", "a")).distinct())
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("at"))
                    .agg(F.min("component").alias("near")))
        lower = labels.join(near, labels["node"] == near["at"]).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        named = labels.select(F.col("node").alias("name"), F.col("component").alias("further"))
        new = written(lower.join(named, F.col("via") == F.col("name"), "left").select(
            "node", F.least("via", "further").alias("component"), "old"))
        if new.where("component <> old").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
