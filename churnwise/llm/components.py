"""Connected components of a graph of links, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of a link ``a, b``: the smallest node that it reaches.

    Each step takes the smallest label among a node's neighbours and then the
    label of that label, which halves the way that is left. Labels are stored
    between steps, so lineage stays short and no link passes through the driver.
    """
    both = stored(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                  .unionByName(links.select(F.col("b").alias("node"), F.col("a").alias("other"))).distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "component"), "other").groupBy("node").agg(
            F.min("component").alias("near"))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("low"))
        onward = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        moved = stored(lower.join(onward, "low", "left").select(
            "node", F.least("low", F.coalesce("next", "low")).alias("component"), "old"), "labels")
        labels = moved.select("node", "component")
        if moved.where("component != old").isEmpty():
            return labels
