"""Unique numbers for rows, and positions within groups when one group may hold a large share of all rows."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestar.context import scratch_path


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written once to the shared folder and read back."""
    path = scratch_path(df.sparkSession, "text", f"{what}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``: a bigint of its own for each row, ascending with ``doc_id``, NULL last.

    Where no ``doc_id`` is NULL or repeated, it is the number itself.  Otherwise the rows are sorted and stored
    with their numbers, so that every reader sees the same ones.
    """
    doc_id = F.col("doc_id").cast("bigint")
    unclear = docs.groupBy(doc_id.alias("id")).agg(F.count(F.lit(1)).alias("n")).filter("n > 1 OR id IS NULL")
    if unclear.isEmpty():
        return docs.withColumn("__row", doc_id)
    # The place in the input parts rows with one id, so many of them are sorted by many tasks.
    placed = docs.withColumn("__at", F.monotonically_increasing_id()).orderBy(doc_id.asc_nulls_last(), "__at")
    return stored(placed.drop("__at").withColumn("__row", F.monotonically_increasing_id()), "numbered-rows")


def positions(df: DataFrame, groups: list[str], order: Column, name: str, spread: int | None = None,
              about: DataFrame | None = None) -> DataFrame:
    """``df`` with ``name``: each row's place in its group from 0, gapless, in ascending order of ``order``.

    ``order`` is an evenly spread bigint such as ``xxhash64`` of the row's id, and ``groups`` are columns
    without NULLs.  Every group is cut into ``spread`` ranges of the order (the shuffle partitions by
    default); rows are ranked within a range, and a range starts after all rows of the ranges before it.
    So a group that holds a third of all rows is ranked by many tasks.  ``about`` may have more columns
    per group; they join the ranges, not the rows.  ``df`` is read twice, so it should be a stored table.
    """
    n = spread or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.shiftright("__order", 40) + F.lit(1 << 23)
    cells = df.withColumn("__order", order).withColumn("__range", F.floor(place * n / (1 << 24)).cast("int"))
    cell = [*groups, "__range"]
    before = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("__n"))
              .withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n"))
    more = []
    if about is not None:
        more = [c for c in about.columns if c not in groups]
        starts = starts.join(about, groups)
    ranked = cells.withColumn("__row", F.row_number().over(Window.partitionBy(*cell).orderBy("__order")))
    return (ranked.join(starts, cell)
            .withColumn(name, (F.col("__start") + F.col("__row") - 1).cast("bigint"))
            .select(*df.columns, *more, name))
