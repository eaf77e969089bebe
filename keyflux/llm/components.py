"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.llm.common import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the component's least node.

    Each step points every node and its neighbours to the least of them, and
    follows pointers twice as far as the step before, so chains take few steps.
    Nodes with many links are no burden: minima are taken before the shuffle.
    """
    links = cut_lineage(links.where("a != b").select("a", "b").distinct())
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("root")))
    while True:
        ends = links.join(roots.select(F.col("node").alias("a"), F.col("root").alias("left")), "a").join(
            roots.select(F.col("node").alias("b"), F.col("root").alias("right")), "b")
        ends = ends.where(F.col("left") != F.col("right"))
        least = F.least("left", "right")
        lower = ends.select(F.explode(F.array("a", "b", "left", "right")).alias("node"), least.alias("low"))
        lower = lower.groupBy("node").agg(F.min("low").alias("low"))
        nearer = roots.join(lower, "node", "left").select("node", F.least("root", "low").alias("root"))
        further = nearer.select(F.col("node").alias("root"), F.col("root").alias("next"))
        stepped = cut_lineage(nearer.join(further, "root").select("node", F.col("next").alias("root"), (
            F.col("root") != F.col("next")).alias("moved")))
        open_links = lower.limit(1).count()
        roots = stepped.select("node", "root")
        if not open_links and not stepped.where("moved").limit(1).count():
            return roots
