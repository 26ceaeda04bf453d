"""Surrogate keys and survivor selection.

``dense_keys`` numbers rows 1..N in a global order without a single-partition
window: rows are range-partitioned on the order, sorted within each bucket,
staged to the shared folder together with their bucket and position, and the
key is the bucket's offset (a prefix sum over one row per bucket) plus the
row's place in its bucket.  Staging fixes the bucketing, so the count pass and
the numbering pass see the same buckets even if tasks are retried, and the
upstream plan (joins, explodes) runs once, not once more for range sampling.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestar.context import scratch_path

KEY_TYPE = "decimal(10,0)"
_BUCKET = "__bucket"
_POS = "__pos"
_SEQ = "__seq"


def _sort_cols(df: DataFrame, order_by: list[Column | str]) -> tuple[list[Column], list[str]]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    named = {c for c in order_by if isinstance(c, str)}
    rest = [c for c in df.columns if c not in named]
    return cols, rest


def dense_keys(df: DataFrame, order_by: list[Column | str], key: str, *,
               buckets: int | None = None, stage_dir: str | None = None,
               key_type: str = KEY_TYPE) -> DataFrame:
    """Add ``key``: a gapless 1..N number following ``order_by`` (ascending, NULLs first).

    Remaining columns break ties, so identical sort keys are numbered in a
    reproducible order.  The key becomes the first column.

    The input is first written once with a position column, which makes
    identical rows distinguishable: a group of copies holding a large share
    of all rows is then split over several buckets instead of one.  The
    staged rows are range-partitioned on the full order, sorted within each
    bucket and written with their bucket and position; the per-bucket offsets
    (one row per bucket) are stored next to them.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols, rest = _sort_cols(df, order_by)
    path = stage_dir or scratch_path(spark, "keys", f"{key}-{uuid.uuid4().hex[:12]}")
    df.withColumn(_SEQ, F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{path}/_input", compression="zstd")
    rows = spark.read.parquet(f"{path}/_input")
    order = [*cols, *[F.col(c) for c in rest], F.col(_SEQ)]
    (rows.repartitionByRange(max(1, n), *order)
         .sortWithinPartitions(*order)
         .withColumn(_BUCKET, F.spark_partition_id())
         .withColumn(_POS, F.monotonically_increasing_id())
         .drop(_SEQ)
         .write.mode("overwrite").parquet(f"{path}/_keyed", compression="zstd"))
    staged = spark.read.parquet(f"{path}/_keyed")
    # One row per bucket: a table whose size is bounded by the bucket count,
    # stored once so later reads of the keyed table do not recount.
    (staged.groupBy(_BUCKET)
     .agg(F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first"))
     .withColumn("__offset", F.coalesce(F.sum("__n").over(
         Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
     .select(_BUCKET, "__first", "__offset")
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/_offsets"))
    offsets = spark.read.parquet(f"{path}/_offsets")
    keyed = staged.join(F.broadcast(offsets), _BUCKET)
    key_col = (F.col("__offset") + F.col(_POS) - F.col("__first") + F.lit(1)).cast(key_type)
    return keyed.select(key_col.alias(key), *[F.col(c) for c in df.columns])


def survivors(df: DataFrame, key: str | list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the first row in ascending order of ``order_by`` (NULLs first).

    Written as ``min(struct(...))`` per key, so rows are pre-aggregated before
    the shuffle and a key repeated on a third of all rows stays cheap.
    Columns not in ``order_by`` follow them in the struct as tie-breakers.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("__s")
    return (df.groupBy(*keys).agg(packed)
              .select(*keys, *[F.col(f"__s.{c}").alias(c) for c in order_by + rest])
              .select(*df.columns))
