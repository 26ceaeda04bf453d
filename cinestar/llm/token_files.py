"""Token ids in entropy-coded files, packed with a static range asymmetric numeral system.

A token stream is a folder with three Parquet tables:

* ``table``: how often each token id occurs in the whole stream, the one
  frequency table that all blocks share;
* ``frames``: whole documents in ascending order of their ids, some 260,000
  tokens to a row.  A frame is cut into blocks of ``BLOCK`` tokens.  Each block is
  coded independently over ``LANES`` interleaved lanes and has a checkpoint (the
  lanes' states and where its words start) and a checksum, so blocks can be decoded
  in any order and side by side;
* ``parts``: tokens of each contiguous range of documents, which places every
  document in the stream without reading the ones before it.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestar.context import new_scratch_dir
from cinestar.llm.chunks import ChunkIds, cut_texts, json_tokenizer, text_or_empty

LANES, STEPS = 32, 256
BLOCK = LANES * STEPS
FRAME_TOKENS = 32 * BLOCK
# Frequencies add up to 2**BITS; states stay in [LOW, LOW * 2**32).
BITS, LOW = 20, 1 << 31

# Texts cut and encoded at a time.
TEXTS = 2_000
# Chunks whose ids a worker remembers; some 50 MB.
REMEMBERED = 1_500_000

FRAMES = ("part int, part_start bigint, doc_ids array<bigint>, sizes array<int>, states binary, "
          "word_counts array<int>, words binary, checksums array<bigint>")


class RangeCoder:
    """Packs arrays of token ids by one shared table of their counts, many blocks at a time."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        ids, counts = (ids, counts) if len(ids) else ([0], [1])  # a stream without tokens
        order = np.argsort(ids)
        self.ids = np.asarray(ids, np.uint32)[order]
        self.symbols = np.zeros(int(self.ids[-1]) + 1, np.uint32)
        self.symbols[self.ids] = np.arange(len(self.ids))
        share = 1 + np.asarray(counts, np.float64)[order] * (((1 << BITS) - len(ids)) / max(1, np.sum(counts)))
        self.freq = share.astype(np.uint64)
        self.common = int(np.argmax(self.freq))
        self.freq[self.common] += np.uint64((1 << BITS) - int(self.freq.sum()))
        self.first = np.cumsum(self.freq) - self.freq
        self.slots = np.repeat(np.arange(len(ids), dtype=np.uint32), self.freq.astype(np.int64))

    def pack(self, ids: np.ndarray) -> tuple[bytes, list[int], bytes, list[int]]:
        """Checkpoint states, words per block, words, and checksum per block of ``ids``."""
        blocks = -(-len(ids) // BLOCK)
        symbols = np.full(blocks * BLOCK, self.common)
        symbols[:len(ids)] = self.symbols[ids]
        symbols = symbols.reshape(blocks, STEPS, LANES)
        state = np.full((blocks, LANES), LOW, np.uint64)
        spilled, words = np.zeros(symbols.shape, bool), np.zeros(symbols.shape, "<u4")
        for step in reversed(range(STEPS)):
            freq, first = self.freq[symbols[:, step]], self.first[symbols[:, step]]
            full = state >= freq << np.uint64(63 - BITS)
            spilled[:, step], words[:, step] = full, state & np.uint64(0xFFFFFFFF)
            state = np.where(full, state >> np.uint64(32), state)
            whole, rest = np.divmod(state, freq)
            state = (whole << np.uint64(BITS)) + rest + first
        return (state.astype("<u8").tobytes(), spilled.sum(axis=(1, 2)).tolist(), words[spilled].tobytes(),
                [zlib.crc32(ids[i:i + BLOCK].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK)])

    def unpack(self, n: int, states: bytes, word_counts: list[int], words: bytes,
               checksums: list[int]) -> np.ndarray:
        """The ``n`` ids of the given blocks (any run of a frame's blocks), decoded side by side."""
        state = np.frombuffer(states, "<u8").reshape(-1, LANES).astype(np.uint64)
        stream = np.append(np.frombuffer(words, "<u4"), np.uint32(0)).astype(np.uint64)
        at = np.cumsum([0, *word_counts])[:-1]
        symbols = np.empty((len(state), STEPS, LANES), np.uint32)
        for step in range(STEPS):
            slot = state & np.uint64((1 << BITS) - 1)
            symbols[:, step] = symbol = self.slots[slot]
            state = self.freq[symbol] * (state >> np.uint64(BITS)) + slot - self.first[symbol]
            short = state < LOW
            read = np.cumsum(short, axis=1)
            state = np.where(short, state << np.uint64(32) | stream[np.where(short, at[:, None] + read - 1, -1)], state)
            at = at + read[:, -1]
        ids = self.ids[symbols.reshape(-1)[:n]]
        if checksums != [zlib.crc32(ids[i:i + BLOCK].astype("<u4").tobytes()) for i in range(0, n, BLOCK)]:
            raise ValueError("token file is damaged: a block's checksum does not match its tokens")
        return ids


_worker = {}


def _worker_cache(tokenizer: bytes, kind: str) -> ChunkIds:
    """This worker's packed ids by chunk, kept from task to task."""
    if _worker.get("tokenizer") != tokenizer:
        _worker.update(tokenizer=tokenizer, cache=ChunkIds(json_tokenizer(tokenizer), kind, REMEMBERED))
    return _worker["cache"]


def _encoded(texts: pa.Array, cache: ChunkIds, end: bytes) -> list[bytes]:
    """The packed ids of each text with ``end`` after them.  Each different chunk of the texts is looked up once."""
    chunks, starts = cut_texts(texts)
    chunks = chunks.dictionary_encode()
    ids = cache.ids_of(chunks.dictionary).take(chunks.indices)
    raw = memoryview(ids.buffers()[2] or b"")
    at = np.frombuffer(ids.buffers()[1], np.int64)[starts].tolist() if len(ids) else [0] * len(starts)
    return [bytes(raw[a:b]) + end for a, b in zip(at, at[1:])]


def encode_for_files(docs: DataFrame, tokenizer: bytes, end_id: int | None = 0) -> DataFrame:
    """``doc_id`` and the packed ids of each whole text, ``end_id`` appended unless None.

    ``tokenizer`` is the content of a byte-level BPE ``.json`` file of the tokenizers library, which
    is asked without added tokens.  NULL and empty texts have only the end id.
    """
    kind = "<u2" if json_tokenizer(tokenizer).get_vocab_size() <= 1 << 16 else "<u4"
    end = b"" if end_id is None else np.array([end_id], kind).tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches):
        cache = _worker_cache(shared.value, kind)
        for batch in batches:
            texts = batch.column(1)
            coded = [ids for i in range(0, len(texts), TEXTS) for ids in _encoded(texts.slice(i, TEXTS), cache, end)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(coded, pa.binary()), pa.array([int(kind[-1])] * len(coded), pa.int32())],
                ["doc_id", "ids", "width"])

    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty()).mapInArrow(
        encode, "doc_id bigint, ids binary, width int")


def _ids(packed: bytes, width: int) -> np.ndarray:
    return np.frombuffer(packed, f"<u{width}").astype("<u4")


def _frequencies(coded: DataFrame) -> DataFrame:
    def count(batches):
        seen = np.zeros(0, np.int64)
        for batch in batches:
            texts = [_ids(packed, width) for packed, width in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            if texts:
                one = np.bincount(np.concatenate(texts), minlength=len(seen))
                one[:len(seen)] += seen
                seen = one
        ids = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(seen[ids], pa.int64())], ["id", "n"])

    return coded.select("ids", "width").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def _coder(spark: SparkSession, path: str):
    """The broadcast coder of a token stream; its table has a row per vocabulary entry at most."""
    table = spark.read.parquet(f"{path}/table").toPandas()
    return spark.sparkContext.broadcast(RangeCoder(table["id"].to_numpy(), table["n"].to_numpy()))


def write_token_files(coded: DataFrame, path: str) -> None:
    """Write the ids of :func:`encode_for_files` to ``path``, documents in ascending order of ``doc_id``.

    The ids are first kept once beside the stream's scratch data, because the shared table has to be
    complete before the first block is packed.  Rows with a NULL id come first; repeated ids all stay.
    """
    spark = coded.sparkSession
    kept = new_scratch_dir(spark, "token-ids")
    coded.write.parquet(kept)
    coded = spark.read.parquet(kept)
    _frequencies(coded).write.parquet(f"{path}/table")
    coder = _coder(spark, path)

    def frames(batches):
        part, start, docs, texts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def frame():
            ids = np.concatenate(texts)
            states, counts, words, checks = coder.value.pack(ids)
            values = [part, start, docs, list(map(len, texts)), states, counts, words, checks]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            for doc, packed, width in zip(*(c.to_pylist() for c in batch.columns)):
                docs.append(doc)
                texts.append(_ids(packed, width))
                held += len(texts[-1])
                if held >= FRAME_TOKENS:
                    yield frame()
                    start, docs, texts, held = start + held, [], [], 0
        if docs:
            yield frame()

    names = [c.split()[0] for c in FRAMES.split(", ")]
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary(),
             pa.list_(pa.int32()), pa.binary(), pa.list_(pa.int64())]
    (coded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(frames, FRAMES).write.parquet(f"{path}/frames"))
    total = F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    (spark.read.parquet(f"{path}/frames").groupBy("part").agg(F.sum(total).alias("n"))
     .select("part", F.coalesce(F.sum("n").over(
         Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
     .coalesce(1).write.parquet(f"{path}/parts"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token stream: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` holds little-endian unsigned
    32-bit integers.  A block that does not match its checksum raises an error.
    """
    coder = _coder(spark, path)

    def documents(batches):
        for batch in batches:
            for f in batch.to_pylist():
                ends = np.cumsum([0, *f["sizes"]])
                ids = coder.value.unpack(int(ends[-1]), f["states"], f["word_counts"], f["words"], f["checksums"])
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f["part"]] * len(f["sizes"]), pa.int32()), pa.array(f["doc_ids"], pa.int64()),
                     pa.array(f["part_start"] + ends[:-1], pa.int64()), pa.array(f["sizes"], pa.int64()),
                     pa.array([raw[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    docs = spark.read.parquet(f"{path}/frames").mapInArrow(
        documents, "part int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    # One row per range of documents, as many as the write had tasks.
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))
    return docs.join(parts, "part").select("doc_id", (F.col("start") + F.col("offset")).alias("start"),
                                           "n_tokens", "ids")


def token_file_round_trip(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Write all documents to token files and report what reading them back gives, with a crc32 of the ids."""
    path = new_scratch_dir(docs.sparkSession, "token-files")
    write_token_files(encode_for_files(docs, tokenizer), path)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
