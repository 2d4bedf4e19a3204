"""Connected components of a graph of links, wherever the links come from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlane.session import materialize


def components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the least node it can reach: ``node``, ``label``.

    Each round gives a node the least label around it and then that label's own
    label, so the number of rounds grows with the logarithm of a component's
    width.  Rounds end when no label changes.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("label"))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("old"), F.least("label", "near").alias("step"))
        jump = labels.select(F.col("node").alias("step"), F.col("label").alias("jump"))
        new = materialize(lower.join(jump, "step", "left").select("node", "old", F.least("step", "jump").alias("label")), "labels")
        labels = new.select("node", "label")
        if new.where("label != old").isEmpty():
            return labels
