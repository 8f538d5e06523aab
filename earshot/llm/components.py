"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: ``id, component``.

    ``links`` has the integer columns ``a`` and ``b``; nulls are ignored, and
    links may repeat. Every round joins each id to its smallest neighbour and
    keeps only links between ids that are still apart, so that long chains
    shrink fast. Both tables are checkpointed in each round. No link and no
    label passes through the driver.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))
    edges = both.distinct().checkpoint()
    labels = edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    while not edges.isEmpty():
        parents = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("parent"))
        parents = parents.checkpoint()
        of_a, of_b = parents.toDF("a", "to_a"), parents.toDF("b", "to_b")
        labels = (
            labels.join(parents.toDF("component", "parent"), "component", "left")
            .select("id", F.coalesce("parent", "component").alias("component"))
            .checkpoint()
        )
        edges = (
            edges.join(of_a, "a").join(of_b, "b").where("to_a <> to_b").select("to_a", "to_b").distinct().toDF("a", "b")
        ).checkpoint()
    return labels
