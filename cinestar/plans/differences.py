"""Stored tables against a delivery, value by value, reading rows only where fingerprints disagree.

Rows are dealt by the hash of their id into ranges.  A range's fingerprint is its row count and two sums of row
hashes, so neither the order of the rows nor their files matter, and a row lost, doubled or changed in one value
shows.  Fingerprints are a few numbers a range: those of a stored table are kept beside it, and two tables are
compared without a join.  Only rows in ranges that differ are then paired off exactly.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.context import new_scratch_dir
from cinestar.functions.cleansing import marker_to_null
from cinestar.operators.lookup import broadcast_if_small
from cinestar.operators.profile import union_all
from cinestar.plans.catalogue import Catalogue
from cinestar.plans.model import SOURCES
from cinestar.plans.pipeline import Pipeline, Warehouse

log = logging.getLogger("cinestar.differences")

# Ranges a table is dealt into, as a power of two.
RANGE_BITS = 16


def range_of(key: str, bits: int = RANGE_BITS) -> Column:
    """The range that rows with this id fall into."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - bits).alias("range")


def fingerprints(tables: dict[str, DataFrame], bits: int = RANGE_BITS) -> DataFrame:
    """``source_name, range, rows, low, high`` of several tables; a table's first column is its id."""
    def one(name: str, df: DataFrame) -> DataFrame:
        # A NULL would be skipped by the hash, so every value says whether it is there.
        row = F.xxhash64(*[c for col in df.columns for c in (F.col(col), F.col(col).isNull())])
        # Halves of the hash, so that sums stay far below the end of a bigint.
        return (df.select(range_of(df.columns[0], bits), row.alias("h")).groupBy("range")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("h").bitwiseAND(0xFFFFFFFF)).alias("low"),
                     F.sum(F.shiftrightunsigned("h", 32)).alias("high"))
                .select(F.lit(name).alias("source_name"), "range", "rows", "low", "high"))
    return union_all([one(name, df) for name, df in tables.items()])


def differing_ranges(one: DataFrame, other: DataFrame) -> DataFrame:
    """``source_name, range`` wherever two sets of fingerprints disagree, or only one has rows."""
    # Equal fingerprints come in pairs; a pair that doesn't match leaves single rows.
    return (one.unionByName(other).groupBy("source_name", "range", "rows", "low", "high").agg(F.count(F.lit(1)).alias("n"))
            .filter("n = 1").select("source_name", "range").distinct())


def unpaired_rows(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """``id, stored_only, delivered_only``: per id (the first column), rows left over when equal ones pair off."""
    sides = stored.withColumn("__side", F.lit(1)).unionByName(delivered.withColumn("__side", F.lit(-1)))
    left = sides.groupBy(*stored.columns).agg(F.sum("__side").alias("__n")).filter("__n != 0")
    return left.groupBy(F.col(stored.columns[0]).alias("id")).agg(
        F.sum(F.greatest("__n", F.lit(0))).cast("bigint").alias("stored_only"),
        F.sum(F.greatest(-F.col("__n"), F.lit(0))).cast("bigint").alias("delivered_only"))


def table_differences(stored: dict[str, DataFrame], delivered: dict[str, DataFrame], stored_prints: DataFrame | None = None,
                      bits: int = RANGE_BITS) -> DataFrame:
    """``source_name, id, stored_only, delivered_only`` for every id whose rows differ between tables of one name.

    ``stored_prints`` are kept :func:`fingerprints` of the stored tables, which are then not read where nothing differs.
    NULL equals NULL, other values compare exactly, and rows without an id count under the NULL id.
    """
    spark = next(iter(stored.values())).sparkSession
    path = f"{new_scratch_dir(spark, 'differences')}/ranges"
    prints = stored_prints if stored_prints is not None else fingerprints(stored, bits)
    differing_ranges(prints, fingerprints(delivered, bits)).write.parquet(path)
    ranges = spark.read.parquet(path)
    parts = []
    for name, rows in stored.items():
        wanted = broadcast_if_small(ranges.filter(F.col("source_name") == name).select(F.col("range").alias("__range")))

        def within(df: DataFrame) -> DataFrame:
            return df.withColumn("__range", range_of(rows.columns[0], bits)).join(wanted, "__range", "left_semi").select(*rows.columns)

        parts.append(unpaired_rows(within(rows), within(delivered[name])).select(F.lit(name).alias("source_name"), "*"))
    return union_all(parts)


def _source_rows(df: DataFrame, source: str) -> DataFrame:
    return df.select(*[marker_to_null(c).alias(c) for c in SOURCES[source]])


def delivery_differences(cat: Catalogue, delivery: Catalogue, root: str | None = None) -> DataFrame:
    """Ids whose rows differ between the landed bronze tables of ``cat`` and the sources of ``delivery``.

    After landing, every bronze table is first compared with its own source in the same way.  Differences there are
    stored and logged, and don't stop the load.
    """
    root = root or new_scratch_dir(cat.spark, "warehouse")
    pipeline = Pipeline(Catalogue(cat.spark, cat.source_dir, cat.ctx, cat.fmt), Warehouse(root), cat.ctx)
    pipeline.land_bronze()
    landed = {s: _source_rows(pipeline.stored_bronze(s), s) for s in SOURCES}
    fingerprints(landed).write.mode("overwrite").parquet(f"{root}/bronze/_fingerprints")
    prints = cat.spark.read.parquet(f"{root}/bronze/_fingerprints")
    own = f"{root}/bronze/_landing_differences"
    table_differences(landed, {s: _source_rows(cat.raw(s), s) for s in SOURCES}, prints).write.mode("overwrite").parquet(own)
    for row in cat.spark.read.parquet(own).groupBy("source_name").count().collect():
        log.warning("%s: rows of %d ids differ from the source after landing, listed in %s", row.source_name, row["count"], own)
    return table_differences(landed, {s: _source_rows(delivery.raw(s), s) for s in SOURCES}, prints)
