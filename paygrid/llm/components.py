"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paygrid.llm.text import stored


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) between long ids: every id that has a link, with the smallest id it can reach.

    Each pass moves links towards smaller neighbours: first every node hands
    its larger neighbours to its smallest one, then its smaller neighbours.
    Every component ends as a star around its smallest id. Passes are written to
    the shared folder, so that lineage stays short and lost executors cost
    little; the number of passes grows with the logarithm of the graph.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct(), "links")
    before = None
    while (now := tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        linked = larger.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("x")).select("x.*")
        edges = stored(linked.filter("a != b").distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
