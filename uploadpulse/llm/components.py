"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uploadpulse.llm.common import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) for every node in ``a`` or ``b``.

    Each round gives a node the smallest label among its neighbours and then
    that label's own label, so labels travel exponentially farther with each
    round. Nothing but the number of changed labels reaches the driver.
    """
    both = cut_lineage(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                         .select("node", F.least("node", "least").alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("next"))
        beyond = labels.select(F.col("node").alias("label"), F.col("component").alias("beyond"))
        moved = cut_lineage(nearer.join(beyond, F.col("next") == F.col("label"))
                            .select("node", F.col("component").alias("before"), F.least("next", "beyond").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("before <> component").isEmpty():
            return labels
