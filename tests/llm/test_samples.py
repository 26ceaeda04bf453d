"""Samples per class: bounded, the same on every run, whole for small classes."""

from pyspark.sql import functions as F

from cinestar.llm.samples import per_class


def test_per_class_takes_the_lowest_hashes_of_each_class(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 == 0, "rare").when(
        F.col("id") % 50 == 1, None).otherwise("common").alias("label"))
    got = {tuple(r) for r in per_class(rows, "label", 120, 7).collect()}
    hashed = rows.filter("label = 'common'").orderBy(F.xxhash64("doc_id", F.lit(7))).limit(120).collect()
    assert got == {(i, "rare") for i in range(0, 5000, 50)} | {tuple(r) for r in hashed}
