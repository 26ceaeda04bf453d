"""Mixing sources by weight: how often each document is taken so that every source meets its budget.

A source's budget is its share of all words.  Whole passes over the source come
first.  What remains is filled to the word where lengths allow: documents are
counted by exact length, each length gives its even share, and a bounded knapsack
over the counts left closes the gap.  Which documents of a length are taken
follows a seeded hash of their ids, so reruns agree.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestar.llm.chunks import text_or_empty
from cinestar.llm.numbering import numbered, positions, stored
from cinestar.operators.lookup import broadcast_if_small

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
SEED = 17
# Words up to which the gap is closed exactly; longer gaps first take the longest documents that fit.
EXACT_GAP = 16_384


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """``nth, source, source_size, target`` from ``source, source_size``; one small row per source.

    Weights repeat over the sources in code-point order, NULL last.  Targets share all words by weight and
    stop at ``most`` times the source's size; the excess goes to the others by weight.  That is
    one common level ``min(most * size, level * weight)``, found from running sums over sources in the
    order in which they reach their cap: the first source that stays below its cap has the highest
    level of those that do.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "nth").rowsBetween(Window.unboundedPreceding, -1)
    rows = (sizes.withColumn("nth", F.row_number().over(order) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * most)
            .withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(filled), F.lit(0)))
                        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(filled), F.lit(0))))
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(every)))
    return rows.select("nth", "source", "source_size", F.least(
        F.col("cap").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def fit_budget(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take, at most ``counts``, to come as near ``budget`` as possible from below.

    ``lengths`` ascend and are positive.  Every length first gives its even share.
    """
    total = sum(n * k for n, k in zip(lengths, counts))
    if not total:
        return [0] * len(lengths)
    taken = [k * budget // total for k in counts]
    gap = budget - sum(n * t for n, t in zip(lengths, taken))
    for i in reversed(range(len(lengths))):
        more = min(counts[i] - taken[i], max(0, gap - EXACT_GAP) // lengths[i])
        taken[i] += more
        gap -= more * lengths[i]
    # Sums that can be reached, as bits of one integer; a length's free documents go in as powers of two.
    reached, steps, mask = 1, [], (1 << (gap + 1)) - 1
    for i, n in enumerate(lengths):
        free, lot = min(counts[i] - taken[i], gap // n), 1
        while free > 0 and not reached >> gap & 1:
            lot = min(lot, free)
            steps.append((reached, i, lot))
            reached |= reached << lot * n & mask
            free, lot = free - lot, lot * 2
    at = reached.bit_length() - 1
    for before, i, lot in reversed(steps):
        if not before >> at & 1:
            taken[i] += lot
            at -= lot * lengths[i]
    return taken


def mix(docs: DataFrame, weights=WEIGHTS, most: int = MOST_PASSES, seed: int = SEED) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs``.

    ``size`` counts the words of the whole text (NULL: none), ``taken`` the words the mix takes from it,
    repeats counted; a document is taken at most ``most`` times.  Rows with a NULL source form one source.
    """
    rows = docs.select("doc_id", "source", F.regexp_count(text_or_empty(), F.lit("[^ \\t-\\r]+")).cast("bigint").alias("size"))
    rows = stored(rows, "sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("passes", passes).withColumn(
        "budget", F.floor(F.col("target") - F.col("passes") * F.col("source_size")).cast("bigint"))
    small = broadcast_if_small(plan.select(F.col("source").alias("__source"), "nth"))
    rows = stored(rows.join(small, F.col("source").eqNullSafe(F.col("__source"))).drop("__source", "source"), "numbered")

    def fill(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        some = lengths["size"] > 0
        lengths["extra"] = 0
        lengths.loc[some, "extra"] = fit_budget(lengths["size"][some].tolist(), lengths["n"][some].tolist(),
                                                int(lengths["budget"].iloc[0]))
        return lengths[["nth", "size", "extra"]]

    # One row per source and length: a source's table is bounded by its longest document, not by its rows.
    lengths = rows.groupBy("nth", "size").agg(F.count(F.lit(1)).alias("n")).join(plan.select("nth", "budget"), "nth")
    extra = lengths.groupBy("nth").applyInPandas(fill, "nth int, size bigint, extra bigint")
    about = stored(extra.join(plan.select("nth", "source_size", "target", "passes"), "nth"), "extra")
    placed = positions(rows, ["nth", "size"], F.xxhash64("doc_id", F.lit(seed)), "place", about=about)
    times = F.col("passes") + F.when(F.col("place") < F.col("extra"), 1).otherwise(0)
    return placed.select("doc_id", "size", "source_size", "target", (F.col("size") * times).cast("bigint").alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` as mixed: a row for each time a document is taken; documents without words are left out."""
    times = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(0).cast("int")
    rows = numbered(docs)
    taken = mix(rows.withColumn("doc_id", F.col("__row"))).select(F.col("doc_id").alias("__row"), times.alias("__times"))
    return (rows.join(taken.filter("__times > 0"), "__row").withColumn("__time", F.explode(F.sequence(F.lit(1), F.col("__times"))))
            .select(*docs.columns))
