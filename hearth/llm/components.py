"""Connected components of a link table, by alternating star contractions.

Every round hangs each node's neighbours on the smallest of them, first the larger
neighbours, then the smaller ones, so chains halve instead of shrinking by one link.
Links are dealt by node, over as many tasks as their number needs: a round is a few short
stages, and with the session's own partitions a small table would be all task starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.storage import checkpointed, tasks_for


def _stars(edges: DataFrame, tasks: int) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).repartition(tasks, "a")
    centre = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = (both.where("b > a").join(centre, "a")
             .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
             .repartition(tasks, "a").distinct())
    # Now every edge points from its larger node a to a smaller node b.
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    return (small.select(F.greatest("b", "m").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))
            .where("a <> b").repartition(tasks, "a").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (two bigint columns a and b); the
    component is its smallest node. Self-links and repeated links change nothing."""
    edges = checkpointed(links.where("a <> b")
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    mark = None
    while True:
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
        edges = checkpointed(_stars(edges, tasks_for(seen[0], links.sparkSession)))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
