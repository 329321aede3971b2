"""Connected components of a link table, by label passing with shortcuts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as (node, component).

    ``links`` has the columns a and b, both of one orderable type. Rows with a null are
    ignored, repeated links and self-links do no harm, and an empty table gives an empty one.

    Each step gives a node the smallest label among its neighbours and then that label's own
    label, which halves long chains. Labels are written to the shared folder after each step,
    so neither links nor labels ever pass through the driver. Minima are combined before the
    shuffle, and joins on a node with very many links are split by adaptive execution.
    """
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL AND a != b")
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        heard = (both.join(labels.withColumnRenamed("node", "b"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard")))
        nearer = labels.join(heard, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "heard").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        step = stored(nearer.join(jump, "via", "left").select(
            "node", "old", F.least("via", "next").alias("component")), "labels")
        labels = step.select("node", "component")
        if step.where("old != component").isEmpty():
            return labels
