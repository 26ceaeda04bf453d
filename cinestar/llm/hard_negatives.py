"""Hard negatives: for an anchor and each of its nearest rows of the same label, almost as near rows of other labels.

Nearness is the inner product of vectors rounded to whole 256ths, so every score is an exact integer.

1. All vectors are laid along a Hilbert curve through their space and stored in that order, in parts and
   in blocks of ``BLOCK`` vectors.  Neighbours on the curve are neighbours in space, and each block keeps the least and
   greatest value of every dimension: its zone.
2. Anchors are a stated query set, taken ``ANCHORS`` at a time.  Each looks for the best rows within *windows*: of its
   own label at any score, then of other labels between a share of a positive's score and that score.
3. An anchor's own block gives first results.  Interval arithmetic on the zones then bounds what every other block
   can offer; parts without a block that could still improve a window are not read, and the blocks that are
   read meet only the anchors whose windows they can reach.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestar.context import new_scratch_dir
from cinestar.llm.numbering import stored

SCALE = 256
# Scaled components from here on could make a score exceed a bigint.
TOO_LARGE = 1 << 26
BLOCK = 1_024
ANCHORS = 8_192
# Anchors whose scores with a block are held at a time.
AT_ONCE = 1_024
# Bits of each dimension that the curve follows.
CURVE_BITS = 3

BLOCKS = "part int, nth int, ids array<bigint>, labels array<bigint>, low binary, high binary, vectors binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place on the Hilbert curve of each row of ``cells`` (``bits`` bits a dimension), as bytes that sort alike.

    The curve's turns are undone from the highest bit down: where a dimension's bit is set, the first dimension's lower
    bits flip, elsewhere the two swap them.  What remains is a Gray code.
    """
    x = cells.astype(np.uint32).T.copy()
    for bit in reversed(range(1, bits)):
        lower = np.uint32((1 << bit) - 1)
        for i in range(len(x)):
            is_set = (x[i] >> np.uint32(bit) & 1).astype(bool)
            swap = np.where(is_set, 0, (x[0] ^ x[i]) & lower).astype(np.uint32)
            x[0] ^= np.where(is_set, lower, swap).astype(np.uint32)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = np.zeros(x.shape[1], np.uint32)
    for bit in range(1, bits):
        flip ^= np.where(x[-1] >> np.uint32(bit) & 1, np.uint32((1 << bit) - 1), 0).astype(np.uint32)
    x ^= flip
    planes = np.stack([x >> np.uint32(bit) & 1 for bit in reversed(range(bits))]).astype(np.uint8)
    return [row.tobytes() for row in np.packbits(planes.reshape(-1, x.shape[1]).T, axis=1)]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; in floating point where that is exact, because it is faster."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if largest < 1 << 53 else np.int64
    return (a.astype(kind) @ b.T.astype(kind)).astype(np.int64)


def _scaled(rows: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the usable rows, one for each ``vec_id``."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    fits = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < TOO_LARGE))
    usable = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fits, F.lit(False))).select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), scaled.cast("array<int>").alias("vector"))
    if usable.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return usable
    first = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
    return first.select("vec_id", "first.label", "first.vector")


def write_blocks(vectors: DataFrame, path: str, block: int = BLOCK) -> int:
    """Store ``vec_id, label, vector`` in curve order as ``BLOCKS`` below ``path``; the vectors' dimensions.

    Shorter vectors are filled up with zeros, which changes no inner product.
    """
    about = vectors.agg(F.max(F.size("vector")), F.percentile_approx(F.array_min("vector"), 0.01),
                        F.percentile_approx(F.array_max("vector"), 0.99)).first()
    dims, low, high = about[0] or 0, about[1] or 0, about[2] or 0

    def matrix(column: pa.Array) -> np.ndarray:
        sizes = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(column), dims), np.int32)
        out[np.arange(dims) < sizes[:, None]] = column.flatten().to_numpy()
        return out

    def place(column: pa.Array) -> pa.Array:
        cells = (matrix(column).astype(np.float64) - low) * ((1 << CURVE_BITS) / max(1, high - low + 1))
        return pa.array(hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS), pa.binary())

    def pack(batches):
        held, n = [], 0
        part = None

        def blocks(whole: bool):
            nonlocal held, n
            table = pa.Table.from_batches(held).combine_chunks()
            end = len(table) if whole else len(table) - len(table) % block
            for start in range(0, end, block):
                rows = table.slice(start, min(block, end - start)).combine_chunks()
                x = matrix(rows["vector"].chunk(0))
                values = [part, n, rows["vec_id"].to_pylist(), rows["label"].to_pylist(), x.min(axis=0).tobytes(),
                          x.max(axis=0).tobytes(), x.tobytes()]
                n += 1
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)
            held = table.slice(end).to_batches()

        for batch in batches:
            if batch.num_rows:
                part = batch.column(3)[0].as_py()
                held.append(batch)
                if sum(b.num_rows for b in held) >= block:
                    yield from blocks(False)
        if held:
            yield from blocks(True)

    names = [c.split()[0] for c in BLOCKS.split(", ")]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
    placed = stored(vectors.withColumn("curve", F.arrow_udf(place, "binary")("vector")), "curve-places")
    # Equal vectors share a place, so ids split a large group of them.
    (placed.repartitionByRange("curve", "vec_id").sortWithinPartitions("curve", "vec_id")
     .select("vec_id", "label", "vector", F.spark_partition_id().alias("part"))
     .mapInArrow(pack, BLOCKS).write.partitionBy("part").parquet(path))
    return dims


@dataclass
class Windows:
    """What a set of anchors looks for: for each window the anchor's place, and the scores that count."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    same_label: bool
    most: int
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def at_home(self, ids: np.ndarray) -> np.ndarray:
        """Windows whose anchor is in the block with ``ids``."""
        return np.isin(self.ids, ids)[self.anchor]

    def reach(self, low: np.ndarray, high: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Windows for which a block of this zone may hold a row."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most = products(up, high[None])[:, 0] + products(down, low[None])[:, 0]
        least = products(up, low[None])[:, 0] + products(down, high[None])[:, 0]
        own = np.isin(self.labels, labels)
        has_label = own if self.same_label else ~own | (len(np.unique(labels)) > 1)
        return has_label[self.anchor] & (most[self.anchor] >= self.low) & (least[self.anchor] <= self.high)

    def improve(self, best: dict[int, list], chosen: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Merge a block's rows into ``best``: for each window up to ``most`` of ``(-score, vec_id)``, ascending."""
        anchors = np.unique(self.anchor[chosen])
        for start in range(0, len(anchors), AT_ONCE):
            some = anchors[start:start + AT_ONCE]
            scores = products(self.vectors[some], vectors)
            for w in chosen[np.isin(self.anchor[chosen], some)].tolist():
                a, held = self.anchor[w], best.get(w, [])
                score = scores[np.searchsorted(some, a)]
                least = max(self.low[w], -held[-1][0]) if len(held) == self.most else self.low[w]
                fits = (score >= least) & (score <= self.high[w]) & ((labels == self.labels[a]) == self.same_label) & (ids != self.ids[a])
                at = np.flatnonzero(fits)
                if len(at):
                    at = at[np.lexsort((ids[at], -score[at]))[:self.most]]
                    best[w] = sorted(held + list(zip((-score[at]).tolist(), ids[at].tolist())))[:self.most]


def _numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int32)


def _parts(blocks: DataFrame, windows: Windows, home: bool) -> list[int]:
    """Parts of the table with a block that ``windows`` need; only ids, labels and zones are read."""
    shared = blocks.sparkSession.sparkContext.broadcast(windows)

    def choose(batches):
        for batch in batches:
            part, ids, labels, low, high = batch.columns
            needed = [shared.value.at_home(np.array(i.as_py())).any() if home else
                      shared.value.reach(_numbers(a.as_py()), _numbers(b.as_py()), np.array(n.as_py())).any()
                      for i, n, a, b in zip(ids, labels, low, high)]
            yield pa.RecordBatch.from_arrays([part.filter(pa.array(needed, pa.bool_()))], ["part"])

    found = blocks.select("part", "ids", "labels", "low", "high").mapInArrow(choose, "part int").distinct()
    return [r.part for r in found.collect()]


def _best(blocks: DataFrame, windows: Windows, home: bool) -> DataFrame:
    """``window, score, vec_id``: the best rows of the anchors' own blocks (``home``), or of all others that matter."""
    shared = blocks.sparkSession.sparkContext.broadcast(windows)

    def look(batches):
        best, asked = {}, shared.value
        for batch in batches:
            for ids, labels, low, high, vectors in zip(*batch.columns):
                ids, labels = np.array(ids.as_py()), np.array(labels.as_py())
                chosen = asked.at_home(ids)
                if not home:
                    chosen = ~chosen & asked.reach(_numbers(low.as_py()), _numbers(high.as_py()), labels)
                if chosen.any():
                    asked.improve(best, np.flatnonzero(chosen), ids, labels, _numbers(vectors.as_py()).reshape(len(ids), -1))
        rows = [(w, -score, i) for w, held in best.items() for score, i in held]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int64(), pa.int64()))],
                                         ["window", "score", "vec_id"])

    needed = blocks.filter(F.col("part").isin(_parts(blocks, windows, home)))
    return needed.select("ids", "labels", "low", "high", "vectors").mapInArrow(look, "window int, score bigint, vec_id bigint")


def best_in_windows(blocks: DataFrame, windows: Windows) -> DataFrame:
    """``window, rank, score, vec_id``: each window's best rows, higher scores first, ties by smaller id."""
    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")

    def top(df: DataFrame) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= windows.most)

    first = stored(top(_best(blocks, windows, True)), "home-blocks")
    # A full window needs nothing below its last row; at most one row for each window comes back.
    least = first.filter(F.col("rank") == windows.most).select("window", "score").toPandas()
    low = windows.low.copy()
    low[least["window"].to_numpy(np.int64)] = least["score"].to_numpy(np.int64)
    rest = _best(blocks, Windows(**{**windows.__dict__, "low": low}), False)
    return top(first.drop("rank").union(rest)).select("window", "rank", "score", "vec_id")


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   at_once: int = ANCHORS, block: int = BLOCK) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows where ``anchors`` holds.

    ``rows`` has ``vec_id``, an integer ``label`` and ``embedding``.  An anchor's positives are its best ``positives``
    other rows of the same label; for each, the best ``negatives`` rows of other labels follow whose score is between
    ``least_percent`` of the positive's and the positive's own.  Rows with a NULL in any of the three columns or in the
    vector, with a component that is not finite, or with one of 2**18 or more (scores would not fit a bigint) take no part.
    Of rows that share a ``vec_id``, the one with the smallest label and vector counts.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    vectors, path = stored(_scaled(rows), "scaled-vectors"), new_scratch_dir(spark, "curve-blocks")
    dims = write_blocks(vectors, path, block)
    out = new_scratch_dir(spark, "hard-negatives")
    asked = vectors.filter(anchors)
    slices = -(-asked.count() // at_once)
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    if not slices:
        return spark.createDataFrame([], schema)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    for i in range(slices):
        some = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(slices)) == i).toPandas()
        x = np.zeros((len(some), dims), np.int64)
        for row, vector in zip(x, some["vector"]):
            row[:len(vector)] = vector
        every, far = np.arange(len(some)), np.full(len(some), 1 << 62)
        who = some["vec_id"].to_numpy(np.int64), some["label"].to_numpy(np.int64), x
        near = best_in_windows(blocks, Windows(*who, True, positives, every, -far, far)).toPandas().sort_values(["window", "rank"])
        score = near["score"].to_numpy(np.int64)
        found = best_in_windows(blocks, Windows(*who, False, negatives, near["window"].to_numpy(np.int64), -(-least_percent * score // 100), score))
        pairs = spark.createDataFrame(pd.DataFrame({
            "window": np.arange(len(near)), "anchor_id": who[0][near["window"].to_numpy(np.int64)],
            "positive_id": near["vec_id"].to_numpy(np.int64), "positive_score": score}), "window int, anchor_id bigint, positive_id bigint, positive_score bigint")
        # At most ``at_once * positives`` pairs.
        (found.join(F.broadcast(pairs), "window")
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(out))
    return spark.read.schema(schema).parquet(out)
