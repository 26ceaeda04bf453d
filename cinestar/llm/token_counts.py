"""Token counts per document, from two tiers of known chunk lengths.

The first tier is a table of frequent chunks with their token counts, broadcast
to every worker.  A tokenizer's vocabulary lists what is frequent in texts, so the
table comes from there: no text is read for it, and its size is fixed.  The second
is each worker's own cache, which asks the tokenizer about chunks it has not met.
Chunks are never shuffled.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm.chunks import CHUNK, LONGEST_CACHED, ChunkCache, json_tokenizer, text_or_empty

# Chunks in the broadcast table.
FREQUENT = 32_768


def frequent_chunks(tokenizer: bytes, n: int = FREQUENT) -> list[str]:
    """The first ``n`` entries of the tokenizer's vocabulary that are whole chunks; merges learned early are the most frequent."""
    known = json_tokenizer(tokenizer)
    entries = dict.fromkeys(known.decode_batch([[i] for i in range(known.get_vocab_size())]))
    return [c for c in entries if len(c) <= LONGEST_CACHED and CHUNK.fullmatch(c)][:n]


def count_tokens(docs: DataFrame, tokenizer: bytes, text: str = "text", count: str = "n_tokens") -> DataFrame:
    """``docs`` with each whole text's token count (NULL and empty texts: 0) in ``count``.

    ``tokenizer`` is the content of a byte-level BPE ``.json`` file.  Counts are those of the
    tokenizers library without added tokens; special tokens' strings in a text count as one
    token each, as that library does by default.  A column already called ``count`` is replaced.
    """
    known = frequent_chunks(tokenizer)
    lengths = [len(e) for e in json_tokenizer(tokenizer).encode_batch_fast(known, add_special_tokens=False)]
    context = docs.sparkSession.sparkContext
    table, shared = context.broadcast(dict(zip(known, lengths))), context.broadcast(tokenizer)

    def lengths_of(texts: pa.Array) -> pa.Array:
        cache = worker_cache(table, shared)
        return pa.array([sum(cache.values_of(CHUNK.findall(t))) for t in texts.to_pylist()], pa.int64())

    return docs.withColumn(count, F.arrow_udf(lengths_of, "bigint")(text_or_empty(text)))


class TwoTiers(ChunkCache):
    """A chunk cache that keeps its first tier when it starts anew."""

    def __init__(self, encode, first: dict[str, int]):
        super().__init__(encode)
        self.first = first
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.update(self.first)


_worker = {}


def worker_cache(table, tokenizer) -> TwoTiers:
    """This worker's cache over the broadcast ``table``; tasks of one job share it."""
    if table.value is not _worker.get("table"):
        known = json_tokenizer(tokenizer.value)
        _worker.update(table=table.value, cache=TwoTiers(
            lambda new: [len(e) for e in known.encode_batch_fast(new, add_special_tokens=False)], table.value))
    return _worker["cache"]


def token_counts(docs: DataFrame, tokenizer: bytes, limit: int = 1024) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it has more than ``limit`` tokens."""
    counted = count_tokens(docs.select("doc_id", "text"), tokenizer)
    return counted.select("doc_id", F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
