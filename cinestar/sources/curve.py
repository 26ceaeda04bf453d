"""Files laid out along a curve through several columns, so a filter on any one of them skips files.

Sorting by two columns keeps the second one scattered over all files.  Here each column's range is cut into steps of
about equal numbers of rows, and rows are ordered by the interleaved bits of their steps (a Z-order curve).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

# Cells of the curve per file, so that files can end close to where they should.
CELLS_PER_FILE = 16


def _number(df: DataFrame, column: str) -> Column:
    """A number that never falls where ``column`` rises; texts count by their first seven bytes."""
    kind, value = df.schema[column].dataType, F.col(column)
    if isinstance(kind, StringType):
        return F.conv(F.rpad(F.substring(F.hex(value), 1, 14), 14, "0"), 16, 10).cast("double")
    return (F.unix_date(value) if isinstance(kind, DateType) else value).cast("double")


def _step(number: Column, cuts: list | None) -> Column:
    """How many of ``cuts`` lie below ``number``."""
    steps = F.array(*[F.lit(float(c)) for c in cuts or []]).cast("array<double>")
    return F.size(F.filter(steps, lambda cut: cut < number)).cast("bigint")


def curve_position(df: DataFrame, keys: list[str], bits: int) -> Column:
    """Each row's place on the curve through ``keys``, with ``2 ** bits`` steps per key; NULL is in the first step."""
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    cuts = df.agg(*[F.percentile_approx(_number(df, k), shares, 10_000).alias(f"cuts{i}") for i, k in enumerate(keys)]).first()
    place = F.lit(0).cast("bigint")
    for i, key in enumerate(keys):
        step = _step(_number(df, key), cuts[i])
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1)), bit * len(keys) + len(keys) - 1 - i)
    return place


def write_along_curve(df: DataFrame, keys: list[str], path: str, rows_per_file: int = 1_000_000) -> int:
    """Write ``df`` to ``path`` in files of about ``rows_per_file`` rows along the curve through ``keys``; returns its rows.

    Rows in one place are ordered by a hash of the whole row, so a value that a third of all rows share is spread over
    as many files as it fills.
    """
    rows = df.count()
    files = max(1, math.ceil(rows / rows_per_file))
    bits = math.ceil(math.log2(files * CELLS_PER_FILE) / len(keys))
    placed = df.withColumn("__place", curve_position(df, keys, bits)).withColumn("__row", F.xxhash64(*df.columns))
    (placed.repartitionByRange(files, "__place", "__row").sortWithinPartitions("__place", *keys)
     .drop("__place", "__row").write.parquet(path))
    return rows


def files_to_read(stored: DataFrame, column: str, value) -> int:
    """How many files of the stored table ``stored`` may hold ``value``, judged by each file's smallest and largest one."""
    ranges = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.min(column).alias("low"), F.max(column).alias("high"))
    return ranges.filter(F.lit(value).between(F.col("low"), F.col("high"))).count()
