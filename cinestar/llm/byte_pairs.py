"""Byte-level BPE encoding and decoding as a monoid: halves are encoded alone, then joined.

A text is halved until its parts are short.  Two encoded neighbours join by
encoding again only what lies around the cut:

* Between chunks (see :mod:`cinestar.llm.chunks`) no token can cross, so at most
  the last chunk of the left half and the first of the right half change.
* Inside one long unbroken piece (a key, encoded data) the window around the cut
  grows until both its edges are settled.  Tokens are the BPE encoding of
  their bytes exactly if every two neighbours encode to themselves, so two
  pairs decide whether anything outside the window can still change.

Joining is associative: any way of cutting a text gives the same tokens.
"""

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestar.llm.chunks import CHUNK, LONGEST_CACHED, ChunkCache, text_or_empty

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters and bytes up to which a part is encoded without halving it.
TEXT_LEAF = 8192
PIECE_LEAF = 256


class BytePairCodec:
    """Encodes texts to token ids and ids back to bytes, by a table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN,
                 text_leaf: int = TEXT_LEAF, piece_leaf: int = PIECE_LEAF):
        import regex
        import tiktoken
        self.words = {rank: word for word, rank in ranks.items()}
        self.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.pieces = regex.compile(pattern)
        self.text_leaf, self.piece_leaf = text_leaf, piece_leaf
        self.cache = ChunkCache(lambda chunks: [self._packed(c) for c in chunks])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; special tokens' strings count as ordinary text."""
        return np.frombuffer(b"".join(self._tree(text)[1]), dtype="<i4")

    def decode(self, ids) -> bytes:
        """The bytes that ``ids`` stand for: concatenation needs no look at the neighbours."""
        return b"".join(map(self.words.__getitem__, ids))

    def _tree(self, text: str) -> tuple[list[str], list[bytes]]:
        """The chunks of ``text`` and the packed ids of each."""
        if len(text) <= self.text_leaf:
            chunks = CHUNK.findall(text)
            return chunks, self.cache.values_of(chunks)
        middle = len(text) // 2
        return self._join(self._tree(text[:middle]), self._tree(text[middle:]))

    def _join(self, left, right):
        chunks = CHUNK.findall(left[0][-1] + right[0][0])
        return (left[0][:-1] + chunks + right[0][1:],
                left[1][:-1] + self.cache.values_of(chunks) + right[1][1:])

    def _packed(self, chunk: str) -> bytes:
        if len(chunk) <= LONGEST_CACHED:
            ids = self.library.encode_ordinary(chunk)
        else:
            ids = [i for piece in self.pieces.findall(chunk) for i in self.encode_piece(piece.encode())]
        return np.array(ids, dtype="<i4").tobytes()

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one pre-token."""
        if len(piece) <= self.piece_leaf:
            return self._merged(piece)
        middle = len(piece) // 2
        return self.join_pieces(self.encode_piece(piece[:middle]), self.encode_piece(piece[middle:]))

    def join_pieces(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two encoded neighbours' bytes together."""
        reach = 2
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            window = self._merged(self.decode(left[a:] + right[:b]))
            if ((a == 0 or self._settled(left[a - 1], window[0]))
                    and (b == len(right) or self._settled(window[-1], right[b]))):
                return left[:a] + window + right[b:]
            reach *= 2

    def _settled(self, first: int, second: int) -> bool:
        return self._merged(self.words[first] + self.words[second]) == [first, second]

    def _merged(self, piece: bytes) -> list[int]:
        return self.library._encode_single_piece(piece)


@lru_cache(maxsize=4)
def codec(rank_file: bytes) -> BytePairCodec:
    """The codec for a rank file's content (lines of a base64 word and its rank), once per worker."""
    return BytePairCodec({base64.b64decode(word): int(rank)
                          for word, rank in map(bytes.split, rank_file.splitlines())})


def encode_texts(docs: DataFrame, rank_file: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids`` (an array; NULL and empty texts: empty).

    A column already called ``ids`` is replaced.  Rows are encoded where they are; nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(texts: pa.Array) -> pa.Array:
        coded = [codec(shared.value).encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, "<i4"), *coded]))

    return docs.withColumn(ids, F.arrow_udf(encode, "array<int>")(text_or_empty(text)))


def decode_ids(docs: DataFrame, rank_file: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``ids`` stand for in ``decoded`` (NULL ids: no bytes)."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def decode(column: pa.Array) -> pa.Array:
        ends, values = column.offsets.to_pylist(), column.values.to_numpy(zero_copy_only=False)
        return pa.array([codec(shared.value).decode(values[a:b].tolist()) for a, b in zip(ends, ends[1:])],
                        type=pa.binary())

    return docs.withColumn(decoded, F.arrow_udf(decode, "binary")(
        F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def byte_pair_round_trip(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per document: token count and digests of its ids and of the bytes they decode to.

    ``ids_sha256`` hashes the decimal ids joined by one space, ``decoded_sha256`` the decoded bytes.
    """
    coded = decode_ids(encode_texts(docs.select("doc_id", "text"), rank_file), rank_file)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
