"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.storing import stored

# Tasks over which the neighbours of one node are spread.
SPREAD = 64


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node reaches: node, root, for every node other than its own root.

    ``edges`` has the columns a and b. Each round ties the neighbours of a node
    to the smallest of them, once for the larger neighbours and once for the
    smaller ones, until every node hangs on its root. The edges are saved in
    the checkpoint folder each round; only their count and digest reach the
    driver.
    """

    def least(pairs: DataFrame) -> DataFrame:
        """Each pair with the smallest neighbour of its node. A node's pairs are dealt out, and their minima joined back."""
        dealt = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(SPREAD)))
        parts = dealt.groupBy("a", "part").agg(F.min("b").alias("m"))
        parts = parts.withColumn("m", F.min("m").over(Window.partitionBy("a")))
        return dealt.join(parts, ["a", "part"]).select("a", "b", F.least("a", "m").alias("m"))

    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links), None
    while True:
        both = links.union(links.select("b", "a"))
        larger = least(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = least(larger)
        links = stored(down.select("a", F.col("m").alias("b")).union(down.select("b", "m")).where("a <> b").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
