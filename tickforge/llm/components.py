"""Connected components of a table of links, by joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.texts import cut_lineage

# Links are few beside the documents they come from: each pass runs in a few tasks, and one more for so many links.
TASKS = 8
LINKS_A_TASK = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` (long); nulls and self-links are
    ignored. Returns ``node``, ``component``; an empty table gives an empty
    one. Each pass hangs a node's larger neighbours on its smallest one, then
    its smaller neighbours, until the links form stars. The number of passes
    grows with the logarithm of a component's size, and a node with very many
    neighbours is only ever reduced by a minimum, never held in one task.
    """
    edges = links.where("a is not null and b is not null and a != b")
    edges = cut_lineage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    tasks = TASKS + edges.count() // LINKS_A_TASK
    edges = edges.coalesce(tasks)
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.coalesce(tasks).distinct().coalesce(tasks)
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = cut_lineage(small.where("a != b").coalesce(tasks).distinct().coalesce(tasks))
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
