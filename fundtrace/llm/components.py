"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundtrace.session import discard, scratch_table


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round points every node, and all its neighbours, at the smallest node
    among them, so chains shorten by a constant factor and stars settle at once.
    Rounds are written to the shared folder. A hot node is only ever a key of
    a grouped minimum, or of a join with these minima. Links
    with a null end are ignored; a node linked only with itself is its own component.
    """
    spark = links.sparkSession
    old = None
    edges = links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, path = scratch_table(edges.distinct(), "components")
    state = None
    while True:
        # Neighbours above a node move to the smallest node that it knows.
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = edges.where("a = b")
        edges, path, old = *scratch_table(up.union(own).distinct(), "components"), path
        discard(spark, old)
        # The node itself and its smaller neighbours move to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        down = (edges.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                .select("e.a", "e.b"))
        edges, path, old = *scratch_table(down.distinct(), "components"), path
        discard(spark, old)
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        state = now
