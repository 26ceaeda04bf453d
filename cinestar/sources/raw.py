"""Readers for raw catalogue sources.

Sources arrive as tab-separated text (the published format), comma-separated
text, or Parquet holding the same text columns.  Every column is read as a
string; a value exactly ``\\N`` means NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cinestar.context import new_scratch_dir
from cinestar.functions.cleansing import marker_to_null
from cinestar.sources.storage import copy_file


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_tsv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Tab-separated text with a header, quoting off and ``\\N`` as NULL, all strings.

    Quoting is off so an unbalanced ``"`` stays in its field.  Spark reads
    ``.gz`` files transparently.
    """
    return spark.read.csv(path, schema=text_schema(columns), sep="\t", header=True, quote="",
                          nullValue="\\N", mode="PERMISSIVE")


def read_csv(spark: SparkSession, path: str, columns: list[str], multi_line: bool = False) -> DataFrame:
    """Comma-separated text with a header and doubled-quote escaping, all strings.

    ``multi_line`` allows line breaks inside quoted values; such a file is read by one task.
    """
    return spark.read.csv(path, schema=text_schema(columns), header=True, quote='"',
                          escape='"', mode="PERMISSIVE", multiLine=multi_line)


def write_csv(df: DataFrame, path: str) -> None:
    """A small table as one comma-separated file at ``path`` that :func:`read_csv` reads back unchanged."""
    parts = new_scratch_dir(df.sparkSession, "csv-file")
    df.coalesce(1).write.csv(parts, header=True, quote='"', escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False,
                             ignoreTrailingWhiteSpace=False)
    # Spark writes a folder; its only part is the file.
    copy_file(df.sparkSession, df.sparkSession.read.text(parts).inputFiles()[0], path)


def _local_exists(path: str) -> bool | None:
    if "://" in path and not path.startswith("file:"):
        return None
    return os.path.exists(path.replace("file:", "", 1))


def source_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of a source: ``<dir>/<name>.<fmt>``; a TSV falls back to ``.tsv.gz``."""
    base = f"{source_dir.rstrip('/')}/{name}"
    if fmt == "tsv":
        plain = f"{base}.tsv"
        if _local_exists(plain) is False and _local_exists(plain + ".gz"):
            return plain + ".gz"
        return plain
    return f"{base}.{fmt}"


def read_source(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Read one raw source with every column as text and exact ``\\N`` as NULL."""
    path = source_path(source_dir, name, fmt)
    if fmt == "tsv":
        return read_tsv(spark, path, columns)
    if fmt == "csv":
        return read_csv(spark, path, columns)
    df = spark.read.parquet(path)
    cols = columns or df.columns
    return df.select(*[marker_to_null(F.col(c).cast("string")).alias(c) for c in cols])
