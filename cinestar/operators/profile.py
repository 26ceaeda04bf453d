"""Column, key and list profiles of text tables.

Each profile scans its input once.  Exact distinct counts go through one
``(column, value) -> count`` aggregation, pre-aggregated before the shuffle,
so a value held by most rows (such as a missing marker) stays cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestar.functions.cleansing import is_decimal_number
from cinestar.functions.common import pct
from cinestar.operators.lists import split_list


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack one-row (or small) results that share a schema."""
    return reduce(DataFrame.unionByName, frames)


def side_by_side(first: DataFrame, *others: DataFrame) -> DataFrame:
    """The columns of several one-row results in one row.

    Each further result is a scalar subquery (it fails if it has more than
    one row), so no join of any kind is planned.
    """
    cols = [F.col(c) for c in first.columns]
    for other in others:
        packed = other.select(F.struct(*other.columns).alias("s")).scalar()
        cols += [packed.getField(c).alias(c) for c in other.columns]
    return first.select(*cols)


def melt(df: DataFrame, dataset: str, columns: list[str] | None = None) -> DataFrame:
    """(dataset, column_name, value) for every cell of ``columns`` (text)."""
    columns = columns or df.columns
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.lit(dataset).alias("dataset"), F.inline(cells))


def value_counts(df: DataFrame, dataset: str, columns: list[str] | None = None) -> DataFrame:
    """Rows per (dataset, column, value), NULL values included."""
    return (melt(df, dataset, columns).groupBy("dataset", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("n")))


def profile_columns(counts: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct values, blanks and literal ``none`` values.

    ``counts`` is the output of :func:`value_counts` (possibly for many tables).
    """
    v = F.col("value")
    agg = counts.groupBy("dataset", "column_name").agg(
        F.sum("n").alias("total_rows"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count(v).alias("unique_count"),
        F.coalesce(F.sum(F.when(F.trim(v) == "", F.col("n"))), F.lit(0)).alias("empty_string_count"),
        F.coalesce(F.sum(F.when(F.lower(F.trim(v)) == "none", F.col("n"))), F.lit(0))
        .alias("none_literal_count"))
    return agg.select(
        "dataset", "column_name", F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("null_count").cast("bigint").alias("null_count"),
        pct("null_count", "total_rows").alias("null_pct"),
        F.col("unique_count").cast("bigint").alias("unique_count"),
        pct("unique_count", "total_rows").alias("cardinality_pct"),
        F.col("empty_string_count").cast("bigint").alias("empty_string_count"),
        F.col("none_literal_count").cast("bigint").alias("none_literal_count"))


def approx_profile(cells: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and NULLs, approximate distinct values (HyperLogLog++, relative sd ``rsd``).

    ``cells`` is the output of :func:`melt` (possibly for many tables).  One
    sketch function grouped by column keeps the aggregation buffer small, and
    only per-partition sketches are shuffled, never the values.  At rsd 0.01
    a 5% error is five standard deviations.
    """
    return cells.groupBy("dataset", "column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.approx_count_distinct("value", rsd).cast("double").alias("approx_unique_count"))


def profile_key(df: DataFrame, dataset: str, keys: list[str]) -> DataFrame:
    """NULL key parts, duplicated key values and surplus rows of a declared key.

    Key values compare exactly; rows with NULL parts form groups too.
    """
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    agg = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.count_if(F.col("n") > 1).alias("duplicated_keys"),
        F.count(F.lit(1)).alias("groups"))
    return agg.select(
        F.lit(dataset).alias("dataset"), F.lit(",".join(keys)).alias("key_columns"), "total_rows",
        "null_key_rows", "duplicated_keys",
        (F.col("total_rows") - F.col("groups")).cast("bigint").alias("surplus_rows"),
        ((F.col("null_key_rows") == 0) & (F.col("duplicated_keys") == 0)).alias("is_valid"))


def profile_list(df: DataFrame, dataset: str, column: str, top: int = 10,
                 separator: str = ",") -> DataFrame:
    """List lengths, distinct non-blank items and the ``top`` most frequent items of a list column.

    Lengths count blank items; items compare untrimmed and case-sensitively;
    ties order by item in binary order.
    """
    values = df.select(F.col(column).alias("v")).filter(F.col("v").isNotNull())
    lengths = values.agg(
        F.min(F.size(split_list("v", separator))).cast("int").alias("min_items"),
        F.max(F.size(split_list("v", separator))).cast("int").alias("max_items"),
        F.avg(F.size(split_list("v", separator))).alias("avg_items"))
    items = (values.select(F.explode(split_list("v", separator)).alias("item"))
             .filter(F.trim("item") != "")
             .groupBy("item").agg(F.count(F.lit(1)).alias("n")))
    distinct = items.agg(F.count(F.lit(1)).alias("distinct_items"))
    w = Window.orderBy(F.desc("n"), F.asc("item"))
    ranked = items.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= top)
    tops = ranked.agg(F.sort_array(F.collect_list(F.struct("rk", "item"))).alias("t"))
    return (side_by_side(lengths, distinct, tops)
            .select(F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"),
                    "min_items", "max_items", "avg_items", "distinct_items",
                    F.coalesce(F.col("t.item"), F.array().cast("array<string>")).alias("top_items")))


def numeric_share(df: DataFrame, dataset: str, threshold: float = 0.8) -> DataFrame:
    """Per column: non-NULL values, values that are decimal numbers, and whether most are."""
    aggs = []
    for c in df.columns:
        aggs += [F.count(c).alias(f"nn::{c}"), F.count_if(is_decimal_number(c)).alias(f"num::{c}")]
    row = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`nn::{c}`").alias("non_null"),
                               F.col(f"`num::{c}`").alias("numeric")) for c in df.columns])
    out = row.select(F.lit(dataset).alias("dataset"), F.inline(cells))
    return out.withColumn("likely_numeric",
                          F.coalesce(F.col("numeric") > F.lit(threshold) * F.col("non_null"), F.lit(False)))


# Rows looked at to bound the smallest values of a column.
FIRST_ROWS = 2000


def smallest_value_bounds(df: DataFrame, n: int) -> list[str | None]:
    """For each text column a value that at least ``n`` distinct values do not exceed, or None if too few were seen.

    The ``n``-th smallest distinct value of any rows is such a bound, so a look at the first few rows is enough.
    """
    seen = [sorted({v for v in values if v is not None}) for values in zip(*df.head(FIRST_ROWS))]
    return [values[n - 1] if len(values) >= n else None for values in seen] or [None] * len(df.columns)


def sample_values(df: DataFrame, dataset: str, n: int = 5) -> DataFrame:
    """The ``n`` smallest distinct non-NULL values of each column, in binary order.

    Larger values than a bound taken from the first rows are left out before values are made distinct, which spares
    shuffling nearly all of them.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    low = [F.when(F.col(c) <= bound, F.col(c)).alias(c) if bound is not None else F.col(c)
           for c, bound in zip(df.columns, smallest_value_bounds(text, n))]
    distinct = melt(text.select(*low), dataset).filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("dataset", "column_name").orderBy("value")
    return (distinct.withColumn("sample_rank", F.row_number().over(w))
            .filter(F.col("sample_rank") <= n)
            .select("dataset", "column_name", F.col("sample_rank").cast("int").alias("sample_rank"),
                    "value"))


def quality_flags(profile: DataFrame) -> DataFrame:
    """Columns with NULLs, blanks or literal ``none`` values, worst NULL share first."""
    return (profile.filter((F.col("null_count") > 0) | (F.col("empty_string_count") > 0)
                           | (F.col("none_literal_count") > 0))
            .select("dataset", "column_name", "null_pct", "empty_string_count", "none_literal_count")
            .orderBy(F.desc("null_pct"), "dataset", "column_name"))
