"""Profiles of the seven raw sources, run before landing them.

Sources are read with every column as text and ``\\N`` as NULL.  The exact
column profile reads every source once for all its columns; the profile and
the row-count baseline are saved as tables for the landing step to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestar.context import RunContext, new_scratch_dir
from cinestar.operators import profile as P
from cinestar.operators.frequent import frequent_values
from cinestar.operators.lists import split_list
from cinestar.plans.catalogue import Catalogue
from cinestar.plans.model import LIST_COLUMNS, SOURCE_KEYS, SOURCES

# Above this many rows a source is profiled on a seeded sample of about
# SAMPLE_ROWS rows.
SAMPLE_THRESHOLD = 1_000_000
SAMPLE_ROWS = 500_000
SAMPLE_SEED = 42


def profile_sources(cat: Catalogue, save_to: str | None = None) -> DataFrame:
    """Exact column profile of all seven sources, saved as a table and read back."""
    counts = P.union_all([P.value_counts(cat.raw(s), s) for s in SOURCES])
    profile = P.profile_columns(counts)
    path = save_to or f"{new_scratch_dir(cat.spark, 'profile')}/source_profile"
    profile.write.mode("overwrite").parquet(path)
    return cat.spark.read.parquet(path)


def approx_profile_sources(cat: Catalogue, rsd: float = 0.01) -> DataFrame:
    """Column profile with approximate distinct counts, one aggregation over all sources."""
    return P.approx_profile(P.union_all([P.melt(cat.raw(s), s) for s in SOURCES]), rsd)


def profile_source_keys(cat: Catalogue) -> DataFrame:
    """Declared key checks: NULL key parts, duplicated keys and surplus rows per source."""
    return P.union_all([P.profile_key(cat.raw(s), s, SOURCE_KEYS[s]) for s in SOURCES])


def profile_list_columns(cat: Catalogue) -> DataFrame:
    """Lengths, distinct items and top ten items of the five comma-separated list columns."""
    return P.union_all([P.profile_list(cat.raw(s), s, c) for s, c in LIST_COLUMNS])


def common_list_items(cat: Catalogue, k: int = 10) -> DataFrame:
    """The ``k`` most frequent items of each list column with their exact counts; blank items don't count."""
    parts = []
    for source, column in LIST_COLUMNS:
        items = cat.raw(source).select(F.explode(split_list(column)).alias("item")).filter(F.trim("item") != "")
        # Ranking takes one task, as there are only k rows.
        position = F.row_number().over(Window.orderBy(F.desc("n"), "value"))
        parts.append(frequent_values(items, "item", k).select(F.lit(source).alias("dataset"), F.lit(column).alias("column_name"),
                                                              position.alias("position"), F.col("value").alias("item"), "n"))
    return P.union_all(parts)


def likely_numeric_columns(cat: Catalogue) -> DataFrame:
    """Text columns whose non-NULL values are mostly decimal numbers (whole column tested)."""
    return P.union_all([P.numeric_share(cat.raw(s), s) for s in SOURCES])


def column_sample_values(cat: Catalogue, n: int = 5) -> DataFrame:
    """The n smallest distinct values of every source column."""
    return P.union_all([P.sample_values(cat.raw(s), s, n) for s in SOURCES])


def column_quality_flags(cat: Catalogue) -> DataFrame:
    """Source columns with NULLs, blanks or literal ``none``, worst first."""
    return P.quality_flags(profile_sources(cat))


def source_overview(cat: Catalogue, ctx: RunContext | None = None,
                    save_to: str | None = None) -> DataFrame:
    """Rows and columns per source plus a total; the counts are saved as the landing baseline."""
    ctx = ctx or cat.ctx
    rows = P.union_all([
        cat.raw(s).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(s).alias("dataset"), "row_count", F.lit(len(SOURCES[s])).alias("column_count"))
        for s in SOURCES])
    path = save_to or new_scratch_dir(cat.spark, "baseline")
    rows.write.mode("overwrite").parquet(f"{path}/overview")
    stored = cat.spark.read.parquet(f"{path}/overview")
    (stored.select("dataset", F.col("dataset").alias("file"), "row_count",
                   ctx.ts().alias("profiling_timestamp"))
     .write.mode("overwrite").parquet(f"{path}/row_count_baseline"))
    total = stored.agg(F.lit("TOTAL").alias("dataset"), F.sum("row_count").cast("bigint").alias("row_count"),
                       F.sum("column_count").cast("int").alias("column_count"))
    return stored.select("dataset", "row_count", F.col("column_count").cast("int")).unionByName(total)


def sampled_profile(cat: Catalogue, threshold: int = SAMPLE_THRESHOLD, rows: int = SAMPLE_ROWS,
                    seed: int = SAMPLE_SEED) -> DataFrame:
    """Column profile of a seeded sample of about ``rows`` rows for sources above ``threshold``.

    Smaller sources are profiled whole.  ``sampled`` and ``profiled_rows``
    tell which, so the figures are read with their sample size.
    """
    parts = []
    for s in SOURCES:
        df = cat.raw(s)
        n = df.count()
        sampled = n > threshold
        src = df.sample(withReplacement=False, fraction=min(1.0, rows / n), seed=seed) if sampled else df
        prof = P.profile_columns(P.value_counts(src, s))
        parts.append(prof.withColumn("sampled", F.lit(sampled))
                         .withColumn("source_rows", F.lit(n).cast("bigint")))
    return P.union_all(parts).withColumnRenamed("total_rows", "profiled_rows")
