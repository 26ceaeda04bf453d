"""Key lookups against dimensions, orphan searches and size-checked broadcasts."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from cinestar.context import scratch_path

# Largest dimension we broadcast; anything bigger goes through a shuffle join.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows; larger sides keep a
    shuffle join, whose skewed partitions adaptive execution splits.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def resolve_key(df: DataFrame, dim: DataFrame, natural: str, dim_natural: str,
                surrogate: str, alias: str | None = None, how: str = "inner") -> DataFrame:
    """Look up ``surrogate`` of ``dim`` by exact natural key; misses dropped (inner) or kept (left)."""
    lookup = dim.select(F.col(dim_natural).alias("__nk"), F.col(surrogate).alias(alias or surrogate))
    return (df.join(lookup, df[natural] == lookup["__nk"], how).drop("__nk"))


# A key holding more than this share of a table's rows is joined separately;
# there can be at most 1 / HOT_SHARE such keys.
HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """Values of ``key`` held by more than ``share`` of the rows (at most ``1 / share`` of them).

    Counting is pre-aggregated per partition, so a key on a third of all rows
    costs one partial count per task.  The row total is a scalar subquery over
    the same counts, so finding the keys starts no job of its own.
    """
    counts = df.groupBy(F.col(key).alias("__hot")).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n")).scalar()
    return counts.filter(F.col("__n") > F.lit(share) * total).select("__hot")


def stored_hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> DataFrame:
    """:func:`hot_keys` computed once and stored below the shared folder.

    The set holds at most ``1 / share`` rows, moved into one file after the
    counts are filtered where they are; every
    later reader (both sides of a salted join) reads it instead of scanning
    and counting ``df`` again.
    """
    return _stored(hot_keys(df, key, share).repartition(1), f"hot-keys-{key}")


def _stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written once below the shared folder and read back."""
    spark = df.sparkSession
    path = scratch_path(spark, "lookup", f"{what}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _hashable(df: DataFrame) -> list[Column]:
    return [F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, MapType)]


def resolve_key_salted(df: DataFrame, dim: DataFrame, natural: str, dim_natural: str, surrogate: str,
                       alias: str | None = None, hot: DataFrame | None = None,
                       share: float = HOT_SHARE, salts: int | None = None) -> DataFrame:
    """:func:`resolve_key` (inner) with the rows of hot keys spread over ``salts`` join tasks.

    ``hot`` (a ``__hot`` column, as from :func:`hot_keys`) may be found on a
    staged source of ``df`` so the upstream plan runs once; any set of keys
    gives the same result, only the spread changes.  A hot row's salt hashes
    its map task and its content, so copies of one row in many tasks spread
    as well; each hot key's dimension row is repeated once per salt (at most
    ``1 / share`` keys times ``salts`` extra rows).  Other rows keep salt 0.
    One pass over ``df`` and one shuffle join.
    """
    n = salts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot if hot is not None else hot_keys(df, natural, share)
    flags = F.broadcast(hot.select("__hot", F.lit(n).alias("__spread")))
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *_hashable(df)), F.col("__spread"))
    rows = (df.join(flags, df[natural] == flags["__hot"], "left")
              .withColumn("__rsalt", F.when(F.col("__spread").isNotNull(), salt).otherwise(F.lit(0)))
              .drop("__hot", "__spread"))
    lookup = dim.select(F.col(dim_natural).alias("__nk"), F.col(surrogate).alias(alias or surrogate))
    lookup = (lookup.join(flags, lookup["__nk"] == flags["__hot"], "left")
                    .withColumn("__lsalt", F.explode(F.sequence(
                        F.lit(0), F.coalesce(F.col("__spread"), F.lit(1)) - F.lit(1))))
                    .drop("__hot", "__spread"))
    cond = (rows[natural] == lookup["__nk"]) & (rows["__rsalt"] == lookup["__lsalt"])
    return rows.join(lookup, cond).drop("__nk", "__rsalt", "__lsalt")


def resolve_or_unknown(df: DataFrame, dim: DataFrame, code: str, dim_code: str,
                       surrogate: str, alias: str | None = None, unknown: int = -9999) -> DataFrame:
    """Case-insensitive code lookup; a miss becomes ``unknown`` and the row stays.

    The dimension's unknown member is excluded from matching.  Code lists
    are small, so the dimension is broadcast after a size check.
    """
    name = alias or surrogate
    lookup = (dim.filter(F.col(surrogate) != F.lit(unknown))
                 .select(F.lower(F.col(dim_code)).alias("__code"), F.col(surrogate).alias("__key")))
    # One key per folded code: the lowest wins if a list carries a code twice.
    lookup = lookup.groupBy("__code").agg(F.min("__key").alias("__key"))
    joined = df.join(broadcast_if_small(lookup), F.lower(df[code]) == F.col("__code"), "left")
    return (joined.withColumn(name, F.coalesce(F.col("__key"), F.lit(unknown).cast(dim.schema[surrogate].dataType)))
                  .drop("__code", "__key"))


def orphans(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str,
            max_broadcast: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Child rows whose key matches no parent key; a NULL key is an orphan too.

    Orphan keys are found first, among the distinct child keys (partially
    aggregated, so a key on a third of all rows costs one row per task).
    The orphan keys are stored once, so the size check and the fetch read
    them instead of aggregating the child table twice.  The child rows are
    then fetched with a semi-join on those keys: when they are few (at most
    ``max_broadcast``, checked) the keys are broadcast and the child table
    is never shuffled; otherwise it is a shuffle semi-join, whose skewed
    partitions adaptive execution splits.
    """
    keys = parent.select(F.col(parent_col).alias("__pk")).filter(F.col("__pk").isNotNull()).distinct()
    child_keys = child.select(F.col(child_col).alias("__ck")).filter(F.col("__ck").isNotNull()).distinct()
    missing = _stored(child_keys.join(keys, child_keys["__ck"] == keys["__pk"], "left_anti"), "orphan-keys")
    missing = broadcast_if_small(missing, max_broadcast)
    unmatched = child.join(missing, child[child_col] == missing["__ck"], "left_semi")
    return unmatched.unionByName(child.filter(F.col(child_col).isNull()))


def key_coverage(children: dict[str, DataFrame], parent: DataFrame) -> DataFrame:
    """How the key columns ``children`` (one column each, by name) and the key column ``parent`` match, one row per child.

    ``orphan_rows`` counts a child's rows whose key is NULL or matches no parent key.  The other figures leave NULL
    out: distinct keys on either side and on both, and the most rows that one matched key has on each side.

    All columns are counted together by key, so the parent is read and shuffled once for all its children, and a key
    on a third of all rows costs one partial count per task.
    """
    columns = [*children.values(), parent]
    keys = reduce(DataFrame.union, [df.select(F.col(df.columns[0]).alias("key"), F.lit(i).alias("side")) for i, df in enumerate(columns)])
    counts = keys.groupBy("key").agg(*[F.count_if(F.col("side") == i).alias(f"rows{i}") for i in range(len(columns))])
    known, there = F.col("key").isNotNull(), F.col(f"rows{len(children)}")
    held = known & (there > 0)
    figures = []
    for i in range(len(children)):
        n = F.col(f"rows{i}")
        figures += [F.coalesce(F.sum(F.when(~held, n)), F.lit(0)).alias(f"orphan_rows{i}"), F.count_if(known & (n > 0)).alias(f"child_keys{i}"),
                    F.count_if(held).alias(f"parent_keys{i}"), F.count_if(held & (n > 0)).alias(f"matched_keys{i}"),
                    F.max(F.when(held & (n > 0), n)).alias(f"most_child_rows{i}"), F.max(F.when(held & (n > 0), there)).alias(f"most_parent_rows{i}")]
    names = ["orphan_rows", "child_keys", "parent_keys", "matched_keys", "most_child_rows", "most_parent_rows"]
    return counts.agg(*figures).select(F.inline(F.array(*[
        F.struct(F.lit(child).alias("child"), *[F.col(f"{name}{i}").alias(name) for name in names]) for i, child in enumerate(children)])))
