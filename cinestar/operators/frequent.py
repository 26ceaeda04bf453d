"""The most frequent values of a column with exact counts, without counting every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.context import new_scratch_dir

# Groups that values are hashed to; one count of each is all that the first pass shuffles per task.
GROUPS = 1 << 18


def frequent_values(df: DataFrame, column: str, k: int = 10, groups: int = GROUPS) -> DataFrame:
    """``value, n``: the ``k`` most frequent non-NULL values of ``column``, ties in order of value.

    Values are first counted by hash group.  The fullest groups are then counted value by value, which gives a count
    that every value of the answer must reach.  No value is more frequent than its group, so only groups of that size
    are counted in the end.  The flatter the distribution, the more groups that are; the answer is always exact.
    """
    spark = df.sparkSession
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    values = values.withColumn("group", F.pmod(F.xxhash64("value"), F.lit(groups)))
    path = new_scratch_dir(spark, "value-groups")
    values.groupBy("group").agg(F.count(F.lit(1)).alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)

    def most_frequent(chosen: DataFrame) -> DataFrame:
        # At most GROUPS short rows are broadcast.
        counted = values.join(F.broadcast(chosen.select("group")), "group", "left_semi").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        return counted.orderBy(F.desc("n"), "value").limit(k)

    fullest = most_frequent(sizes.orderBy(F.desc("size"), "group").limit(k))
    known, least = fullest.agg(F.count(F.lit(1)), F.min("n")).first()
    return most_frequent(sizes.filter(F.col("size") >= (least if known == k else 0)))
