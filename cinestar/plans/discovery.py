"""Finding keys and joins in sources nobody has described: which columns identify a row, and which hold each other's values."""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.context import new_scratch_dir
from cinestar.functions.cleansing import is_missing, marker_to_null
from cinestar.operators.lists import split_list
from cinestar.operators.profile import union_all
from cinestar.plans.catalogue import Catalogue
from cinestar.plans.model import LIST_COLUMNS, SOURCES

# Columns whose presence one number can hold.
PER_MASK = 60
# Share of the distinct rows that a key must tell apart; sources carry a few ids twice.
KEY_SHARE = 0.99
# A table's sketches hold about this many hashes (all, if it has fewer rows), and so many standard errors rule a set of columns out.
SKETCH, ERRORS = 2 ** 17, 5


# ------------------------------------------------------------ joins

def column_values(tables: dict[str, DataFrame], lists: list[tuple[str, str]]) -> DataFrame:
    """``column, value`` for every present value, ``column`` being its place among all columns; ``lists`` are split at commas."""
    parts, at = [], 0
    for name, df in tables.items():
        cells = F.array(*[F.struct(F.lit(at + i).alias("column"), (split_list(c) if (name, c) in lists else F.array(c)).alias("values"))
                          for i, c in enumerate(df.columns)])
        at += len(df.columns)
        parts.append(df.select(F.inline(cells)).select("column", F.explode("values").alias("value")))
    return union_all(parts).filter(~is_missing("value")).select("column", F.trim("value").alias("value"))


def containments(tables: dict[str, DataFrame], lists: list[tuple[str, str]] = ()) -> DataFrame:
    """How much of each column is contained in each other one, for all pairs that share a value.

    Values are grouped once, each with the set of columns that hold it.  There are few different sets, so the pairs
    come from counts of sets instead of a join of values.
    """
    names = [f"{t}.{c}" for t, df in tables.items() for c in df.columns]
    values = column_values(tables, lists)
    masks = {f"m{k}": F.bit_or(F.when(F.floor(F.col("column") / PER_MASK) == k, F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("column") % PER_MASK)).otherwise(F.lit(0).cast("bigint"))) for k in range(-(-len(names) // PER_MASK))}
    sets = values.groupBy("value").agg(*[m.alias(k) for k, m in masks.items()]).groupBy(*masks).agg(F.count(F.lit(1)).alias("n"))
    path = new_scratch_dir(values.sparkSession, "column-sets")
    held = F.array_compact(F.array(*[F.when(F.getbit(f"m{i // PER_MASK}", F.lit(i % PER_MASK)) == 1, F.lit(i)) for i in range(len(names))]))
    sets.select(held.alias("columns"), "n").write.parquet(path)
    sets = values.sparkSession.read.parquet(path)
    # From here on there is at most a row for each pair of columns.
    pairs = (sets.select("n", "columns", F.explode("columns").alias("c")).select("n", "c", F.explode("columns").alias("p"))
             .groupBy("c", "p").agg(F.sum("n").alias("shared_values")))
    distinct = pairs.filter("c = p").select("c", F.col("shared_values").alias("d"))
    every = values.groupBy("column").agg(F.count(F.lit(1)).alias("all_values"))
    parents = distinct.join(F.broadcast(every), F.col("c") == F.col("column")).select(F.col("c").alias("p"), (F.col("d") / F.col("all_values")).alias("parent_uniqueness"))
    called = F.array(*map(F.lit, names))
    return (pairs.filter("c != p").join(F.broadcast(distinct), "c").join(F.broadcast(parents), "p")
            .select(called[F.col("c")].alias("child"), called[F.col("p")].alias("parent"), F.col("d").alias("child_values"), "shared_values",
                    (F.col("shared_values") / F.col("d")).alias("containment"), "parent_uniqueness"))


def discover_joins(cat: Catalogue) -> DataFrame:
    """Containment of every source column in every other one; list columns count by item."""
    return containments({s: cat.raw(s).select(*SOURCES[s]) for s in SOURCES}, LIST_COLUMNS)


# ------------------------------------------------------------ keys

def _combinations_of(tables: dict[str, DataFrame], sets: list[tuple[str, tuple]]) -> DataFrame:
    """``nth, low, high``: for every row and every one of ``sets``, a 128-bit hash of the row's values there."""
    parts = []
    for name, df in tables.items():
        wanted = [(i, [v for c in s for v in (F.col(c), F.col(c).isNull())]) for i, (t, s) in enumerate(sets) if t == name]
        if wanted:
            parts.append(df.select(F.inline(F.array(*[F.struct(
                F.lit(i).alias("nth"), F.xxhash64(*v).alias("low"), F.xxhash64(F.lit("again"), *v).alias("high")) for i, v in wanted]))))
    return union_all(parts)


def _distinct(tables: dict[str, DataFrame], sets: list[tuple[str, tuple]]) -> dict[tuple[str, tuple], int]:
    """Exact numbers of distinct combinations; one row per set comes back."""
    found = _combinations_of(tables, sets).distinct().groupBy("nth").count().collect() if sets else []
    return {sets[r["nth"]]: r["count"] for r in found}


def _sketched(tables: dict[str, DataFrame], sets: list[tuple[str, tuple]], parts: dict[str, int]) -> dict[tuple[str, tuple], int]:
    """Numbers of distinct combinations whose hash lies in the first of its table's ``parts`` equal ranges.

    All rows are read.  Each value is hashed once, and a set's hash combines those of its columns.
    """
    def hashes_of(columns: list[str], wanted: list[tuple[int, tuple]], below: np.uint64):
        def in_range(batches):
            for batch in batches:
                hashed = {c: v.to_numpy().view(np.uint64) for c, v in zip(columns, batch.columns)}
                found = []
                for _, s in wanted:
                    # Multiplied, so that the range does not depend on the same bits of each column.
                    h = reduce(np.bitwise_xor, [hashed[c] for c in s]) * np.uint64(0x9E3779B97F4A7C15)
                    found.append(np.unique(h[h <= below]).view(np.int64))
                nth = np.repeat(np.array([i for i, _ in wanted], np.int32), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(nth), pa.array(np.concatenate(found))], ["nth", "hash"])
        return in_range

    found = []
    for name, df in tables.items():
        wanted = [(i, s) for i, (t, s) in enumerate(sets) if t == name]
        if wanted:
            columns = [c for c in df.columns if any(c in s for _, s in wanted)]
            hashed = df.select(*[F.xxhash64(F.lit(c), F.col(c), F.col(c).isNull()).alias(c) for c in columns])
            below = np.uint64((2 ** 64 - 1) // parts[name])
            found.append(hashed.mapInArrow(hashes_of(columns, wanted, below), "nth int, hash bigint"))
    counts = union_all(found).distinct().groupBy("nth").count().collect()
    return {sets[r["nth"]]: r["count"] for r in counts}


def minimal_keys(tables: dict[str, DataFrame], share: float = KEY_SHARE) -> list[tuple[str, str, int, int]]:
    """``(table, columns, distinct rows, distinct keys)`` of every smallest set of columns that tells rows apart.

    Sets are tried by size, all tables at once.  One that contains a key is skipped.  One that a sketch puts far below
    the wanted share is ruled out, and only the rest are counted exactly.  Adding columns never makes rows more alike,
    so a table is done once all its columns outside single-column keys fall short together.
    """
    rows = {t: n for (t, _), n in _distinct(tables, [(t, tuple(df.columns)) for t, df in tables.items()]).items()}
    parts = {t: max(1, n // SKETCH) for t, n in rows.items()}
    least = {t: share * n / parts[t] - (ERRORS * math.sqrt(n / parts[t]) if parts[t] > 1 else 0) for t, n in rows.items()}
    keys: dict[tuple[str, tuple], int] = {}
    left = {t: tuple(tables[t].columns) for t in rows}
    for size in range(1, max([len(c) for c in left.values()], default=0) + 1):
        sets = [(t, s) for t, columns in left.items() for s in combinations(columns, size)
                if not any(t == k[0] and set(k[1]) <= set(s) for k in keys)]
        if not sets:
            break
        possible = [s for s, n in _sketched(tables, sets, parts).items() if n >= least[s[0]]]
        keys |= {s: n for s, n in _distinct(tables, possible).items() if n >= share * rows[s[0]]}
        if size == 1:
            left = {t: tuple(c for c in columns if (t, (c,)) not in keys) for t, columns in left.items()}
            together = _distinct(tables, [(t, c) for t, c in left.items() if c])
            left = {t: c for t, c in left.items() if together.get((t, c), 0) >= share * rows[t]}
    return [(t, ",".join(s), rows[t], n) for (t, s), n in keys.items()]


def discover_keys(cat: Catalogue, share: float = KEY_SHARE) -> DataFrame:
    """The smallest sets of columns that identify a row of each source; a source without rows has none."""
    tables = {s: cat.raw(s).select(*[marker_to_null(c).alias(c) for c in SOURCES[s]]) for s in SOURCES}
    return cat.spark.createDataFrame(minimal_keys(tables, share), "dataset string, key_columns string, distinct_rows bigint, distinct_keys bigint")
