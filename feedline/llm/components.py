"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedline.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b); the smallest node names each.

    Every node takes the smallest name among its neighbours, then the name of that name, until
    nothing changes: a number of steps that grows with the logarithm of the longest path.
    Names and links stay in tables; each step is written, so a lost executor costs one step.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "names")
    while True:
        near = both.join(names, both["b"] == names["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = names.join(near, names["node"] == near["a"]).select(
            "node", F.least("component", "near").alias("low"), F.col("component").alias("old")
        )
        over = names.select(F.col("node").alias("low"), F.col("component").alias("lowest"))
        new = written(lower.join(over, "low").select("node", F.col("lowest").alias("component"), "old"), "names")
        names = new.select("node", "component")
        if new.filter("component <> old").isEmpty():
            return names
