"""Contiguous shards of near equal size that never split equal texts.

Texts are ordered by their hash, and the smallest unit that moves between shards is
one of ``UNITS`` hash ranges: all copies of a text share a unit, however many there are.
The smallest capacity that still fits everything into the given number of shards
is found by binary search over the units' sizes, checking each capacity by filling
shards greedily; the shards are then cut where that filling breaks.  All of it is
DataFrame and SQL expressions; the search runs on one row that holds the units' sizes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.llm.chunks import text_or_empty
from cinestar.llm.numbering import positions, stored

UNIT_BITS = 14
UNITS = 1 << UNIT_BITS


def _fits(sizes: Column, capacity: Column, shards: Column) -> Column:
    """Whether filling shards greedily up to ``capacity`` needs at most ``shards`` of them."""
    start = F.struct(F.lit(1).cast("bigint").alias("used"), F.lit(0).cast("bigint").alias("held"))
    return F.aggregate(sizes, start, lambda s, x: F.when(
        s.held + x.bytes <= capacity, F.struct(s.used.alias("used"), (s.held + x.bytes).alias("held"))).otherwise(
        F.struct((s.used + 1).alias("used"), x.bytes.alias("held"))), lambda s: s.used <= shards)


def smallest_capacity(sizes: Column, shards: Column) -> Column:
    """The least capacity for which ``sizes`` (structs with ``bytes``, in order) fit into ``shards``."""
    total = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda s, x: s + x.bytes)
    largest = F.aggregate(sizes, F.lit(0).cast("bigint"), lambda s, x: F.greatest(s, x.bytes))
    bounds = F.struct(largest.alias("low"), total.alias("high"))

    def halve(b, _):
        middle = F.floor((b.low + b.high) / 2).cast("bigint")
        return F.when(b.low >= b.high, b).otherwise(F.when(
            _fits(sizes, middle, shards), F.struct(b.low.alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), b.high.alias("high"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, halve, lambda b: b.high)


def _first_units(sizes: Column, capacity: Column) -> Column:
    """The unit that begins each shard after the first, filling greedily up to ``capacity``."""
    start = F.struct(F.array().cast("array<int>").alias("cuts"), F.lit(0).cast("bigint").alias("held"))
    return F.aggregate(sizes, start, lambda s, x: F.when(
        s.held + x.bytes <= capacity, F.struct(s.cuts.alias("cuts"), (s.held + x.bytes).alias("held"))).otherwise(
        F.struct(F.concat(s.cuts, F.array(x.unit)).alias("cuts"), x.bytes.alias("held"))), lambda s: s.cuts)


def shard_plan(units: DataFrame, shards: int) -> DataFrame:
    """One row: ``alone``, units heavier than an even share, which get a shard each, and ``cuts``, the
    units that begin the other shards.  ``units`` has ``unit, bytes`` and at most ``UNITS`` rows."""
    row = units.agg(F.array_sort(F.collect_list(F.struct("unit", "bytes"))).alias("all"), F.sum("bytes").alias("total"))
    row = (row.withColumn("alone", F.filter("all", lambda x: x.bytes * shards > F.col("total")))
           .withColumn("others", F.filter("all", lambda x: x.bytes * shards <= F.col("total")))
           .withColumn("left", (F.lit(shards) - F.size("alone")).cast("bigint")))
    # Stored step by step: an expression used inside a fold would be evaluated anew for every element.
    row = stored(row.select("alone", "others", "left"), "shard-units")
    row = stored(row.withColumn("capacity", smallest_capacity(F.col("others"), F.col("left"))), "shard-capacity")
    return row.select(F.struct(F.transform("alone", lambda x: x.unit).alias("alone"),
                               _first_units(F.col("others"), F.col("capacity")).alias("cuts")).alias("plan"))


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8 for the id.  Shards are as equal in size as whole units
    allow; a unit heavier than an even share has a shard of its own.  Equal texts share a shard.
    ``slot`` numbers the rows of a shard from 0 without gaps.  NULL texts count as empty; repeated
    rows each get a slot; of an empty table nothing is returned.
    """
    text = text_or_empty()
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        (F.shiftright(F.xxhash64(text), 64 - UNIT_BITS)).cast("int").alias("unit")), "shard-rows")
    plan = shard_plan(rows.groupBy("unit").agg(F.sum("size").alias("bytes")), shards)
    alone, cuts = plan.first().plan
    own = F.array_position(F.array(*map(F.lit, alone)).cast("array<int>"), F.col("unit"))
    shared = sum((F.when(F.col("unit") >= cut, 1).otherwise(0) for cut in cuts), F.lit(len(alone)))
    placed = stored(rows.withColumn("shard", F.when(own > 0, own - 1).otherwise(shared).cast("int")).drop("unit"),
                    "shards")
    return positions(placed, ["shard"], F.xxhash64("doc_id"), "slot")


def even_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """:func:`assign_shards` with the law it follows: near equal bytes, so no row depends on one more shard."""
    return assign_shards(docs, shards).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                                              "slot", F.lit(None).cast("int").alias("grown_shard"))
