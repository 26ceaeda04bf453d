"""Storage helpers: completed-write markers and Parquet writes by path."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """A name, the same in every session, that changes when a table below ``path`` gets other files, sizes or times."""
    fs, p = _fs_path(spark, path)
    seen = []
    for table in fs.listStatus(p):
        for f in fs.listStatus(table.getPath()) if table.isDirectory() else [table]:
            seen.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:16]


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file, replacing ``target``."""
    (from_fs, a), (to_fs, b) = _fs_path(spark, source), _fs_path(spark, target)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(from_fs, a, to_fs, b, False, True, spark.sparkContext._jsc.hadoopConfiguration())


def write_parquet(df: DataFrame, path: str, files: int | None = None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` (optionally as ``files`` files) and return the stored table."""
    out = df.repartition(files) if files else df
    out.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def list_dirs(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, full path) of the sub-folders of ``path``, sorted by name; hidden ones skipped."""
    fs, p = _fs_path(spark, path)
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            out.append((name, status.getPath().toString()))
    return sorted(out)
