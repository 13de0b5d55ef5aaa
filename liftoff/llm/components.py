"""Connected components of a link table, computed by Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.llm.common import landed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in ``links`` (a, b).

    In each round every node takes the smallest label among its neighbours and
    then the label of its label, so long chains shorten by half or more.  Each
    round is written out, so no round repeats those before it.
    """
    both = landed(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "edges")
    labels = landed(both.groupBy(F.col("a").alias("node")).agg(
        F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("component").alias("nearest"))
        taken = labels.join(near, "node").select("node", F.least("component", "nearest").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        after = landed(taken.join(jump, "label").select(
            "node", F.least("label", "further").alias("component")), "labels")
        changed = after.join(labels.withColumnRenamed("component", "before"), "node").where("component <> before")
        labels = after
        if changed.isEmpty():
            return labels
