"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """links: columns a and b, each row a link between two keys. Returns key and component, the smallest
    key that links reach, for every key that has a link.

    Labels spread along the links; after each step a key also takes the label of its label, so the
    number of steps grows with the logarithm of a group's width. The steps run on checkpoints."""
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a != b").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("m")).select("key", F.least("key", "m").alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("key", "b"), "b").groupBy(F.col("a").alias("key")).agg(F.min("component").alias("near"))
        spread = labels.join(near, "key").select("key", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        above = spread.select(F.col("key").alias("component"), F.col("component").alias("top"))
        after = cut_lineage(spread.join(above, "component").select("key", "old", F.col("top").alias("component")))
        labels = after.drop("old")
        if after.where("old != component").isEmpty():
            return labels
