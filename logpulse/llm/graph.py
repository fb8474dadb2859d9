"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every end of ``links`` (``a, b``): the smallest node it is connected with.

    Nodes take the smallest label around them, then the label of that label, until
    nothing changes; the steps grow with the logarithm of a chain's length.
    """
    ends = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("label")), "labels")
    while True:
        around = (ends.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        near = labels.join(around, "node").select("node", "label", F.least("label", "near").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        moved = saved(near.join(jump, "near").select("node", F.col("label").alias("old"), F.least("near", "far").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label < old").isEmpty():
            return labels
