"""Bounded, reproducible samples of labelled documents for fitting a classifier."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestar.operators.lookup import broadcast_if_small


def fold_of(name: str, folds: int) -> Column:
    """The fold of an id: crc32 of its decimal text modulo ``folds``; a NULL id is in fold 0."""
    return F.coalesce(F.crc32(F.col(name).cast("string")) % folds, F.lit(0))


def per_class(labelled: DataFrame, label: str, most: int, seed: int) -> DataFrame:
    """At most ``most`` rows of each value of ``label``, chosen by a seeded hash of ``doc_id``.

    ``labelled`` should be narrow; it is read twice.  Rows without a label are left out.  A class much larger than
    ``most`` is first cut to the lowest hashes, some four times as many as needed, so that no task ranks a whole class.
    """
    sizes = broadcast_if_small(labelled.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("__size")))
    hashed = labelled.withColumn("__hash", F.xxhash64("doc_id", F.lit(seed))).join(sizes, label)
    low = hashed.filter((F.col("__hash") / 2.0 ** 64 + 0.5) * F.col("__size") <= 4 * most)
    order = Window.partitionBy(label).orderBy("__hash", "doc_id")
    return low.withColumn("__n", F.row_number().over(order)).filter(F.col("__n") <= most).select(*labelled.columns)
