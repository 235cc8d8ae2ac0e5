"""Connected components of a large graph, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest ``root`` that each ``node`` of the links (a, b) reaches.

    Two steps alternate until nothing changes.  The first links the larger
    neighbours of every node to the smallest one, the second does the same with
    the smaller neighbours.  The graph never grows, and chains shorten by
    half or more each time.  Every state is written to the shared folder, so a
    lost executor doesn't set the search back.  Nulls and loops are ignored.
    """
    down = stage(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a > b and a is not null and b is not null")
        .distinct(),
        "component-links",
    )
    before = None
    while True:
        state = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours: those of node a in the links (b, a) that lead down to it.
        up = down.select(F.col("b").alias("a"), F.col("a").alias("larger")).join(least, "a")
        large = up.select(F.col("larger").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        down = stage(small.filter("a > b").distinct(), "component-links")
