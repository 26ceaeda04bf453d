"""Publishing gold tables as files: export, inventory, conformed load, clustered layout.

Exports size their file count by row-count tier; clustered rewrites range-
partition and sort by the table's clustering keys so Parquet min/max
statistics let range filters skip files.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from cinestar.plans.model import GOLD, GoldTable
from cinestar.sources.storage import list_dirs

MIB = 1024 * 1024
# (rows above, files): the file count of an exported table by its row count.
FILE_TIERS = [(50_000_000, 10), (10_000_000, 4), (1_000_000, 2)]


def file_count(rows: int) -> int:
    """10 files above 50M rows, 4 above 10M, 2 above 1M, else 1 (1,000,000 rows gives 1)."""
    for above, files in FILE_TIERS:
        if rows > above:
            return files
    return 1


def export_table(df: DataFrame, path: str) -> tuple[int, int]:
    """Write ``df`` to ``path`` replacing earlier output, as many files as its tier says.

    A large stored table that is read in several parts per file is not shuffled: each file takes whole parts, which
    also compress better than mixed rows.  Rows are dealt out anew when the table is small, when there are too few
    parts or when one holds more than a file's share.
    """
    parts = df.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"))
    held = parts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("parts"), F.max("n").alias("most")).first()
    files = file_count(held["rows"])
    whole = files > 1 and held["parts"] >= 2 * files and held["most"] * files <= held["rows"]
    (df.coalesce(files) if whole else df.repartition(files)).write.mode("overwrite").parquet(path)
    return held["rows"], files


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, workers: int = 4) -> DataFrame:
    """Export each table to ``<out_dir>/<name>``, several at a time; one row per table with rows and files."""
    def export(name: str) -> tuple:
        return (name, *export_table(tables[name], f"{out_dir.rstrip('/')}/{name}"))

    with ThreadPoolExecutor(max_workers=workers) as pool:
        rows = list(pool.map(export, tables))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, file_count int")


def manifest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Parquet file count and MiB per table folder, plus a TOTAL over readable folders.

    Files are listed with the ``binaryFile`` source (content not read); a
    folder that cannot be listed is reported as unreadable and skipped.
    """
    rows = []
    for name, path in list_dirs(spark, export_dir):
        try:
            files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
                     .load(path).select("length")
                     .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("length"), F.lit(0)).alias("b"))
                     .first())
            rows.append((name, int(files["n"]), int(files["b"]), True))
        except Exception:
            rows.append((name, None, None, False))
    df = spark.createDataFrame(rows, "table_name string, parquet_files bigint, bytes bigint, readable boolean")
    total = df.filter(F.col("readable")).agg(
        F.lit("TOTAL").alias("table_name"), F.coalesce(F.sum("parquet_files"), F.lit(0)).cast("bigint")
        .alias("parquet_files"), F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.lit(True).alias("readable"))
    return df.unionByName(total).select(
        "table_name", "parquet_files",
        F.round(F.col("bytes").cast("decimal(38,6)") / F.lit(MIB), 2).cast("double").alias("size_mib"),
        "readable")


def conform(df: DataFrame, spec: GoldTable) -> DataFrame:
    """Exactly the declared columns and types; absent columns take their declared default."""
    present = set(df.columns)
    cols = []
    for name, dtype in spec.columns:
        if name in present:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(spec.defaults.get(name)).cast(dtype).alias(name))
    return df.select(*cols)


def declared_schema(spark: SparkSession, spec: GoldTable):
    return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in spec.columns)).schema


def load_conformed(spark: SparkSession, export_dir: str, out_dir: str,
                   names: list[str] | None = None, workers: int = 4) -> DataFrame:
    """Load each exported table into its declared columns, write it, and report conformance; several at a time."""
    def load(name: str) -> tuple:
        spec = GOLD[name]
        loaded = conform(spark.read.parquet(f"{export_dir.rstrip('/')}/{name}"), spec)
        path = f"{out_dir.rstrip('/')}/{name}"
        loaded.write.mode("overwrite").parquet(path, compression="zstd")
        stored = spark.read.parquet(path)
        conforms = [(f.name, f.dataType) for f in loaded.schema] == \
                   [(f.name, f.dataType) for f in declared_schema(spark, spec)]
        return (name, stored.count(), conforms)

    with ThreadPoolExecutor(max_workers=workers) as pool:
        rows = list(pool.map(load, names or list(GOLD)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, conforms boolean")


def write_clustered(df: DataFrame, keys: list[str], path: str, rows_per_file: int = 1_000_000,
                    rows: int | None = None) -> int:
    """Rewrite ``df`` range-partitioned and sorted by ``keys``; files hold successive key ranges.

    A key with more rows than a file should hold is spread over several files by the content of its rows, so only
    copies of one whole row must stay together.
    """
    n = df.count() if rows is None else rows
    files = max(1, math.ceil(n / rows_per_file))
    content = F.xxhash64(*[f.name for f in df.schema.fields if not isinstance(f.dataType, MapType)])
    (df.repartitionByRange(files, *keys, content).sortWithinPartitions(*keys)
       .write.mode("overwrite").parquet(path))
    return n
