"""Approximate nearest neighbours over a graph that improves by asking neighbours of neighbours.

Building: vectors that fall into the same cell of a few random partitions are compared first, which gives every
vector some neighbours.  Then, round by round, the neighbours of each vector (those it names and those that name
it) meet, and each keeps whichever of the others are nearer than what it has.  A vector named by very many is split
over several meetings, so none grows with the data and nobody is left out.

Searching: a query starts at its own place in the graph and repeatedly visits the neighbours of the nearest
vectors it has seen, until none of those it keeps is left to visit.

Equal vectors share one node, however many there are; only its smallest ids can be among a query's nearest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from cinestar.llm.numbering import stored

NEIGHBOURS = 24
ROUNDS = 4
# Random partitions for the first neighbours, and vectors compared in one cell.
PARTITIONS, CELL = 8, 400
# Members of one meeting, and how many of the others each is told about.
MEETING, TOLD = 64, 16
# Vectors a query keeps, and how many of them it visits at a time.
KEPT, VISITED = 320, 80


def _matrix(column, kind: str) -> np.ndarray:
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), kind).reshape(len(parts), -1)


def _kind(vectors: DataFrame) -> str:
    """The type of packed components: 32-bit floats if ``embedding`` has those, else 64-bit ones."""
    return "<f4" if vectors.schema["embedding"].dataType.elementType == FloatType() else "<f8"


def _packed(vector: np.ndarray, kind: str) -> bytes:
    """The bytes of ``vector``; equal vectors have equal bytes, as adding zero turns -0.0 into 0.0."""
    return (vector + 0.0).astype(kind).tobytes()


def vector_nodes(vectors: DataFrame, k: int) -> DataFrame:
    """``node, ids, vector``: one row per distinct usable vector with its ``k + 1`` smallest ids.

    NULL and zero vectors and those with a NULL, NaN or infinite component are left out.  ``vector`` holds the
    components as given, so very large ones take no precision from others.
    """
    kind = _kind(vectors)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter(finite & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    first = Window.partitionBy("embedding").orderBy("vec_id")
    few = usable.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
    nodes = few.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))

    def pack(column: pa.Array) -> pa.Array:
        rows = column.values.to_numpy(zero_copy_only=False)
        rows = [rows[a:b] for a, b in zip(column.offsets.to_pylist(), column.offsets.to_pylist()[1:])]
        return pa.array([_packed(r, kind) for r in rows], pa.binary())

    return nodes.select(F.col("ids")[0].alias("node"), "ids", F.arrow_udf(pack, "binary")("embedding").alias("vector"))


def _nearest_within(ids: np.ndarray, vectors: np.ndarray, most: int, limit: np.ndarray | None = None):
    """For each of ``ids`` its ``most`` nearest others, only those nearer than its ``limit`` if given."""
    x = vectors.astype(np.float64)
    far = np.stack([((x - row) ** 2).sum(axis=1) for row in x])
    np.fill_diagonal(far, np.inf)
    most = min(most, len(ids) - 1)
    near = np.argpartition(far, most - 1, axis=1)[:, :most] if most > 0 else np.empty((len(ids), 0), int)
    distance = np.take_along_axis(far, near, axis=1)
    good = np.isfinite(distance) if limit is None else distance < limit[:, None]
    return np.repeat(ids, near.shape[1])[good.reshape(-1)], ids[near][good], distance[good]


EDGE = "a bigint, b bigint, distance double"


def _edges(found) -> pa.RecordBatch:
    a, b, distance = (np.concatenate(c) if c else np.empty(0) for c in (zip(*found) if found else ([], [], [])))
    return pa.RecordBatch.from_arrays([pa.array(a.astype(np.int64)), pa.array(b.astype(np.int64)),
                                       pa.array(distance.astype(np.float64))], ["a", "b", "distance"])


def _meet(meetings: DataFrame, most: int, kind: str) -> DataFrame:
    """What the members of each row of ``meetings`` (an array ``members``) learn about each other."""
    def meet(batches):
        for batch in batches:
            found = []
            for members in batch.column(0).to_pylist():
                ids = np.array([m["node"] for m in members])
                held = np.frombuffer(b"".join(m["vector"] for m in members), kind).reshape(len(ids), -1)
                limit = np.array([m["limit"] for m in members])
                found.append(_nearest_within(ids, held, most, limit))
            yield _edges(found)

    return meetings.select("members").mapInArrow(meet, EDGE)


def _best(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each node, each once."""
    rank = F.dense_rank().over(Window.partitionBy("a").orderBy("distance", "b"))
    return edges.withColumn("n", rank).filter(F.col("n") <= k).drop("n").dropDuplicates(["a", "b"])


def neighbour_graph(nodes: DataFrame, kind: str, k: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """``a, b, distance``: about the ``k`` nearest nodes ``b`` of each node ``a``; distances are squared."""
    nodes = nodes.select("node", "vector")
    total = nodes.count()
    bits = max(0, int(np.ceil(np.log2(max(1, total) / (CELL / 2)))))

    def cells(batches):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1), kind).astype(np.float64)
                for p in range(PARTITIONS):
                    plane = np.random.default_rng(p).standard_normal((x.shape[1], bits))
                    cell = ((x @ plane > 0) @ (1 << np.arange(bits, dtype=np.int64))) * PARTITIONS + p
                    yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64)), *batch.columns],
                                                     ["cell", "node", "vector"])

    placed = stored(nodes.mapInArrow(cells, "cell bigint, node bigint, vector binary"), "cells")
    member = F.struct("node", "vector", F.lit(float("inf")).alias("limit"))
    blocks = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("blocks"))
    meetings = (placed.join(blocks, "cell").groupBy("cell", F.pmod(F.xxhash64("node", "cell"), "blocks"))
                .agg(F.collect_list(member).alias("members")))
    edges = stored(_best(_meet(meetings, k, kind), k), "graph")
    for _ in range(rounds if total > CELL else 0):
        known = nodes.join(edges.groupBy(F.col("a").alias("node")).agg(
            F.when(F.count(F.lit(1)) >= k, F.max("distance")).otherwise(float("inf")).alias("limit")),
            "node", "left").withColumn("limit", F.coalesce("limit", F.lit(float("inf"))))
        both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
        blocks = both.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / MEETING).alias("blocks"))
        named = both.join(known, F.col("b") == F.col("node")).drop("b")
        meetings = (named.join(blocks, "a").groupBy("a", F.pmod(F.xxhash64("node", "a"), "blocks"))
                    .agg(F.collect_list(F.struct("node", "vector", "limit")).alias("members")))
        edges = stored(_best(edges.union(_meet(meetings, TOLD, kind)), k), "graph")
    return edges


def _distance(kind: str):
    """Euclidean distance of two packed vectors, computed with 64-bit floats."""
    def distance(one: pa.Array, other: pa.Array) -> pa.Array:
        apart = _matrix(one, kind).astype(np.float64) - _matrix(other, kind) if len(one) else np.empty((0, 1))
        return pa.array(np.sqrt((apart ** 2).sum(axis=1)), pa.float64())

    return F.arrow_udf(distance, "double")


def search_graph(queries: DataFrame, nodes: DataFrame, edges: DataFrame, kind: str, kept: int = KEPT) -> DataFrame:
    """``query_id, node, distance``: the ``kept`` nearest nodes found for each query (``query_id, node, vector``).

    ``node`` is where the query starts, which has its vector.
    """
    away = _distance(kind)
    links = edges.select("a", "b").union(edges.select("b", "a"))
    asked = queries.select("query_id", F.col("vector").alias("asked"))
    best = Window.partitionBy("query_id").orderBy("distance", "node")
    ahead = Window.partitionBy("query_id", "visited").orderBy("distance", "node")

    def with_turn(seen: DataFrame) -> DataFrame:
        """``seen``, stored with ``now``: whether a node is visited next.  One write a round keeps plans few and short."""
        return stored(seen.withColumn("now", ~F.col("visited") & (F.row_number().over(ahead) <= VISITED)), "search")

    seen = with_turn(queries.select("query_id", "node", F.lit(0.0).alias("distance"), F.lit(False).alias("visited")))
    while not seen.filter("now").isEmpty():
        new = (seen.filter("now").join(links, F.col("node") == F.col("a")).select("query_id", F.col("b").alias("node")).distinct()
               .join(seen.select("query_id", "node"), ["query_id", "node"], "left_anti"))
        new = new.join(nodes.select("node", "vector"), "node").join(asked, "query_id").select(
            "query_id", "node", away("asked", "vector").alias("distance"), F.lit(False).alias("visited"))
        known = seen.select("query_id", "node", "distance", (F.col("visited") | F.col("now")).alias("visited")).union(new)
        seen = with_turn(known.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= kept).drop("n"))
    return seen.select("query_id", "node", "distance")


def nearest_vectors(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors found for each query, nearest first.

    Queries are the rows whose ``vec_id`` is divisible by ``every``.  ``score`` is the Euclidean distance of the
    original vectors; ties go to the smaller ``vec_id``.  With fewer than ``k`` others all are returned.
    """
    kind = _kind(vectors)
    nodes = stored(vector_nodes(vectors, k), "vectors")
    edges = neighbour_graph(nodes, kind)
    queries = stored(_query_nodes(vectors.filter(F.col("vec_id") % every == 0), nodes), "queries")
    asked = queries.select(F.col("start").alias("node")).distinct().join(nodes, "node")
    found = search_graph(asked.select(F.col("node").alias("query_id"), "node", "vector"), nodes, edges, kind)
    near = Window.partitionBy("query_id").orderBy("distance", "node")
    # Each node has an id, so the nearest ids are those of as many nodes.
    found = found.withColumn("n", F.row_number().over(near)).filter(F.col("n") <= k + 1).select(
        F.col("query_id").alias("start"), "node", F.col("distance").alias("score"))
    found = found.join(nodes.select("node", "ids"), "node").select("start", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("start").orderBy("score", "vec_id")
    # One more than asked for, as the query itself may be among them.
    found = found.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1).drop("n")
    final = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (queries.join(found, "start").filter("query_id != vec_id")
            .withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _query_nodes(queries: DataFrame, nodes: DataFrame) -> DataFrame:
    """``query_id, start``: every usable query and the node that holds its vector."""
    kind = _kind(queries)
    pack = F.arrow_udf(lambda column: pa.array(
        [_packed(np.array(v), kind) if v and None not in v else b"" for v in column.to_pylist()], pa.binary()), "binary")
    return queries.select(F.col("vec_id").cast("bigint").alias("query_id"), pack(F.col("embedding").cast("array<double>")).alias("vector")).join(
        nodes.select(F.col("node").alias("start"), "vector"), "vector").select("query_id", "start")
