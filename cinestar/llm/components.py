"""Connected components of a large graph by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm.numbering import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its smallest node.

    Every round points the larger neighbours of each node, then the node and its smaller neighbours, at the
    smallest of them.  Rounds grow with the logarithm of the longest chain; each is stored, so a lost
    executor costs one round at most.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", "least")))
        edges = stored(small.distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
        state = now
