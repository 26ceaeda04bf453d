"""Near copies: documents that share three quarters or more of their five-word shingles.

1. Every document gets its shingle count, a digest of its shingle set and its HyperMinHash registers.
   Documents with equal sets are one from here on.
2. Registers are banded.  Documents that share a band form a bucket, named by its smallest document, the hub.
   A hub's buckets are put together, so a pair that shares several bands meets once.  Few shingles fill few
   registers, so small sets also have buckets for their smallest shingles: as many as similar sets must share one of.
3. Where a hub's documents meet, registers give an estimate of each pair's similarity, corrected for chance
   collisions.  Documents without a likely partner, as most of those that share a passage, leave.
4. The others meet again with their full shingle sets, on which likely pairs are counted.  Only links
   that join two groups go on, so a group of any size sends fewer links than it has documents.
5. The links' connected components are the groups of near copies.

A hub with very many documents is spread over blocks, in steps 3 and 4 alike.  All blocks hold a few of the same
documents, so most members of one large group find a partner, or join, in their own block.  Documents without
a partner, or apart from the hub's largest group, are then sent to every block.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm.chunks import text_or_empty
from cinestar.llm.components import components
from cinestar.llm.numbering import numbered, stored
from cinestar.llm.shingles import REGISTERS, band_keys, estimated_similarity, registers, shingle_set
from cinestar.operators.lookup import HOT_SHARE, broadcast_if_small, resolve_key_salted

PERCENT = 75
# A pair at exactly 75% shares one of 32 bands of 4 registers with a probability of 0.999995.
BAND_ROWS = 4
# Estimates this far below the limit (over five standard errors) rule a pair out, unless both sets have fewer than
# SMALL shingles: a few registers say too little, and counting is cheap.
MARGIN = 0.2
SMALL = 16
# The largest set that can be similar to one with fewer than SMALL shingles.
NEXT_TO_SMALL = (SMALL - 1) * 100 // PERCENT
BLOCK = 3_000
ANCHORS = 100


def small_set_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The smallest of a small set's sorted shingles: of two similar sets, both have one of these in common."""
    n = len(shingles)
    return shingles[:n - -(-n * percent // 100) + 1 if 0 < n <= NEXT_TO_SMALL else 0]


def _sketches(docs: DataFrame) -> DataFrame:
    def sketch(batches):
        for batch in batches:
            sets = [shingle_set(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([registers(s).tobytes() for s in sets], pa.binary()),
                 pa.array([small_set_keys(s).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "registers", "smallest"])

    return docs.mapInArrow(sketch, "doc_id bigint, n_shingles bigint, digest binary, registers binary, smallest array<bigint>")


def _bands(sketches: DataFrame) -> DataFrame:
    """``band, doc_id``: a row per band and document, and per smallest shingle of a small set."""
    def keys(batches):
        for batch in batches:
            if batch.num_rows:
                held = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                found = band_keys(held, BAND_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.reshape(-1)), pa.array(np.repeat(batch.column(0).to_numpy(), found.shape[1]))],
                    ["band", "doc_id"])

    bands = sketches.select("doc_id", "registers").mapInArrow(keys, "band bigint, doc_id bigint")
    return bands.union(sketches.select(F.explode("smallest"), "doc_id"))


def _likely(one: int, others: slice, held: np.ndarray, size: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Which of ``others`` may be similar to document ``one``, by their registers and set sizes."""
    near = estimated_similarity(held[one], held[others]) >= percent / 100 - MARGIN
    small, large = np.minimum(size[others], size[one]), np.maximum(size[others], size[one])
    return (near | (large < SMALL)) & (small * 100 >= large * percent)


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all documents whose sets are similar, directly or over others; none is redundant."""
    held = np.array([registers(s) for s in sets])
    group = np.arange(len(ids))
    size = np.array([len(s) for s in sets])
    # Where each shingle occurs: a pair's common shingles are counted by walking one set's lists.
    every, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(every, kind="stable")
    values, owner = every[order], owner[order]
    links = []
    for i in range(1, len(ids)):
        likely = _likely(i, slice(i), held, size, percent) & (group[:i] != group[i])
        if not likely.any():
            continue
        low, high = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], "right")
        steps = np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        common = np.bincount(owner[np.repeat(low, high - low) + steps], minlength=len(ids))[:i]
        for j in np.flatnonzero(likely & (common * 100 >= (size[:i] + size[i] - common) * percent)):
            if group[j] != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == group[i]] = group[j]
    return links


def _with_partner(placed: DataFrame, sketches: DataFrame) -> DataFrame:
    """``hub, doc_id, near`` of ``placed``: whether the document has a likely partner in its ``hub, block``."""
    def look(table: pa.Table) -> pa.Table:
        held = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        size, found = table["n_shingles"].to_numpy(), np.zeros(len(held), bool)
        for i in range(1, len(held)):
            near = _likely(i, slice(i), held, size)
            found[:i] |= near
            found[i] |= near.any()
        return table.select(["hub", "doc_id"]).append_column("near", pa.array(found))

    return (placed.select("hub", "block", "doc_id").join(sketches, "doc_id").groupBy("hub", "block")
            .applyInArrow(look, "hub bigint, doc_id bigint, near boolean"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """``hub, doc_id, blocks, block``: over how many blocks each hub is spread, and which one is the document's own."""
    blocks = members.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    return members.join(blocks, "hub").select(
        "hub", "doc_id", "blocks", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int").alias("block"))


def _in_other_blocks(placed: DataFrame) -> DataFrame:
    """``placed`` once for each block of the hub but the document's own."""
    every = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return every.filter("other != block").select("hub", "doc_id", "blocks", F.col("other").alias("block"))


def _with_anchors(placed: DataFrame) -> DataFrame:
    """``placed``, where about ``ANCHORS`` documents of each spread hub are in all of its blocks."""
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks") * BLOCK) < ANCHORS
    return placed.union(_in_other_blocks(placed.filter("blocks > 1").filter(drawn)))


def _likely_members(members: DataFrame, sketches: DataFrame) -> DataFrame:
    """The rows of ``members`` (``hub, doc_id``) whose document has a likely partner among the hub's documents."""
    placed = stored(_in_blocks(members), "placed-members")
    met = stored(_with_partner(_with_anchors(placed), sketches).filter("near").select("hub", "doc_id").distinct(), "likely-members")
    large = placed.filter("blocks > 1")
    if not large.limit(1).count():
        return met
    without = large.join(met, ["hub", "doc_id"], "left_anti").select(*large.columns)
    again = _with_partner(large.union(_in_other_blocks(without)), sketches).filter("near").select("hub", "doc_id")
    return stored(met.union(again).distinct(), "likely-members")


def _apart(placed: DataFrame, links: DataFrame) -> DataFrame:
    """The rows of ``placed`` outside the largest group that ``links`` make among their hub's documents."""
    own = placed.join(components(links).toDF("doc_id", "own"), "doc_id", "left").withColumn("own", F.coalesce("own", "doc_id"))
    main = own.groupBy("hub", "own").agg(F.count(F.lit(1)).alias("n")).groupBy("hub").agg(
        F.max(F.struct("n", "own")).alias("main"))
    return own.join(main, "hub").filter("own != main.own").select(*placed.columns)


def _links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links among the documents of each ``hub, block`` of ``members``, verified on ``sets``."""
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        found = linked(table["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return members.join(sets, "doc_id").groupBy("hub", "block").applyInArrow(link, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links between near copies, the
    document itself included, and NULL if all of them are; one row with that id is ``kept``.  Texts without words
    (NULL, empty, white space) have no shingles and no links.
    """
    rows = numbered(docs)
    groups = _groups_of_rows(rows)
    ids = rows.select("__row", F.col("doc_id").cast("bigint").alias("id"))
    if ids.filter("NOT __row <=> id").isEmpty():
        return groups
    groups = stored(groups, "row-groups")
    sizes = groups.groupBy("component_id").agg(F.count(F.lit(1)).alias("n"))
    hot = sizes.filter(F.col("n") > HOT_SHARE * sizes.agg(F.sum("n")).scalar()).select(F.col("component_id").alias("__hot"))
    first = ids.join(sizes, F.col("__row") == F.col("component_id"), "left_semi")
    found = resolve_key_salted(groups, first, "component_id", "__row", "id", alias="first_id", hot=hot)
    return found.join(ids, F.col("doc_id") == F.col("__row")).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("first_id").alias("component_id"), "kept")


def _groups_of_rows(rows: DataFrame) -> DataFrame:
    """:func:`near_copy_groups` with the unique ``__row`` of each row for its ``doc_id``."""
    docs = rows.select(F.col("__row").alias("doc_id"), text_or_empty().alias("text"))
    sketches = stored(_sketches(docs), "sketches")
    worded = sketches.filter("n_shingles > 0")
    same = stored(worded.groupBy("digest").agg(F.min(F.struct("doc_id", "registers", "n_shingles", "smallest")).alias("first"),
                                               F.count(F.lit(1)).alias("n")), "equal-sets")
    first = same.select("first.doc_id", "first.registers", "first.n_shingles", "first.smallest")
    bands = stored(_bands(first), "bands")
    hubs = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = stored(bands.join(hubs, "band").select("hub", "doc_id").distinct(), "hub-members")
    placed = stored(_in_blocks(_likely_members(members, first)), "near-members")

    def shingle(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingle_set(t).tobytes() for t in batch.column(1).to_pylist()], pa.binary())],
                ["doc_id", "shingles"])

    met = broadcast_if_small(placed.select("doc_id").distinct())
    sets = docs.join(met, "doc_id", "left_semi").mapInArrow(shingle, "doc_id bigint, shingles binary")
    large = placed.filter("blocks > 1")
    spread = large.limit(1).count() > 0
    if spread:
        sets = stored(sets, "shingle-sets")
    links = stored(_links(_with_anchors(placed), sets), "near-links")
    if spread:
        again = large.union(_in_other_blocks(_apart(large, links)))
        links = links.union(stored(_links(again, sets), "near-links"))
    group = components(links).toDF("first_id", "component_id")
    named = same.select("digest", "n", F.col("first.doc_id").alias("first_id")).join(group, "first_id", "left")
    named = stored(named.select("digest", "n", F.coalesce("component_id", "first_id").alias("component_id")), "set-components")
    hot = named.filter(F.col("n") > HOT_SHARE * named.agg(F.sum("n")).scalar()).select(F.col("digest").alias("__hot"))
    found = resolve_key_salted(worded.select("doc_id", "n_shingles", "digest"), named, "digest", "digest", "component_id", hot=hot)
    alone = sketches.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (found.select("doc_id", "n_shingles", "component_id").union(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id; a NULL id comes after all others."""
    rows = numbered(docs)
    kept = _groups_of_rows(rows).filter("kept").select(F.col("doc_id").alias("__row"))
    return rows.join(kept, "__row", "left_semi").select(*docs.columns)
