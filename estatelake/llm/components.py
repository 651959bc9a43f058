"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach: columns node, label.

    Each round a node takes the smallest label around it, then the label of its label, so distances shrink by more
    than half per round. Only minima per node are shuffled, which partial aggregation keeps small for hubs.
    """
    both = scratch.keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = scratch.keep(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                          .withColumn("label", F.least("node", "label")))
    state = None
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        least = near.union(labels).groupBy("node").agg(F.min("label").alias("label"))
        of_label = least.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = scratch.keep(least.join(of_label, "label").select("node", F.col("next").alias("label")))
        seen = labels.agg(F.sum(F.xxhash64("node", "label").cast("decimal(38,0)"))).first()[0]
        if seen == state:
            return labels
        state = seen
