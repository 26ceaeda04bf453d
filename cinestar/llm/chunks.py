"""Cutting text where no token can cross, and bounded caches of encoded chunks.

Byte-level BPE first splits a text into pre-tokens.  Whatever surrounds it, a
pre-token starts where a visible character is followed by white space, so a
text can be cut at all such places and every chunk encoded by itself.  Chunks
repeat far more often than texts, which makes a cache per worker worth having.
"""

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's White_Space characters, as a character class.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# The same, with a cut between a word and the punctuation after it as well: fewer different chunks.
WORD_CHUNK = re.compile(f"[{WHITE_SPACE}]*(?:[^\\W_]+(?=[,.;:!?])|[^{WHITE_SPACE}]+)|[{WHITE_SPACE}]+")

# Longer chunks (keys, encoded data) hardly ever repeat and are not cached.
LONGEST_CACHED = 48
# Entries of one worker's cache; at some 200 bytes each it stays near 30 MB.
CACHE_ENTRIES = 150_000


class ChunkCache(dict):
    """Values by chunk, computed by ``encode`` for a list of chunks at a time.

    Holds at most ``limit`` entries and starts anew when full, so frequent
    chunks come back at once and memory stays bounded.
    """

    def __init__(self, encode, limit: int = CACHE_ENTRIES, longest: int = LONGEST_CACHED):
        super().__init__()
        self.encode, self.limit, self.longest = encode, limit, longest

    def values_of(self, chunks: list[str]) -> list:
        """The value of each chunk, in order."""
        new = list({c for c in chunks if c not in self})
        if not new:
            return list(map(self.__getitem__, chunks))
        if len(self) + len(new) > self.limit:
            self.clear()
            new = list(set(chunks))
        self.update(zip(new, self.encode(new)))
        values = list(map(self.__getitem__, chunks))
        for chunk in new:
            if len(chunk) > self.longest:
                del self[chunk]
        return values


class LastingCache(ChunkCache):
    """A chunk cache that asks about a chunk again only when a whole filling of the cache went by without it."""

    def __init__(self, encode, limit: int = CACHE_ENTRIES, longest: int = LONGEST_CACHED):
        super().__init__(self._recall, limit, longest)
        self.compute, self.older = encode, {}

    def _recall(self, new: list[str]) -> list:
        unknown = [c for c in new if c not in self.older]
        found = dict(zip(unknown, self.compute(unknown))) if unknown else {}
        return [found[c] if c in found else self.older[c] for c in new]

    def clear(self) -> None:
        self.older = dict(self)
        super().clear()


# What a byte can be in UTF-8: white space, a visible character, the start of one, a letter or digit, a mark that ends a word.
WHITE, VISIBLE, STARTS, WORD, MARK, SPACE = 1, 2, 4, 8, 16, 32
# These bytes start visible characters and white space beyond ASCII alike.
UNSURE = b"\xc2\xe1\xe2\xe3"


def _byte_kinds() -> bytes:
    def kind(b: int) -> int:
        c = chr(b)
        return (WHITE * (c in "\t\n\v\f\r ") | VISIBLE * (0x20 < b < 0x7F) | STARTS * (0x20 < b < 0x7F or 0xC2 <= b < 0xF5 and b not in UNSURE)
                | WORD * (b < 0x80 and c.isalnum()) | MARK * (c in ",.;:!?") | SPACE * (c == " "))
    return bytes(map(kind, range(256)))


BYTE_KINDS = _byte_kinds()


def cut_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All chunks of ``texts`` (strings without NULL) in order, and where each text starts among them, with the end.

    Cuts are at the places of :data:`WORD_CHUNK` that the bytes around them prove, found for all texts at once.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = bytes(memoryview(texts.buffers()[2] or b"")[ends[0]:ends[-1]])
    ends = ends - ends[0]
    kinds = np.frombuffer(raw.translate(BYTE_KINDS), np.uint8)
    before, here, after = kinds[:-1], kinds[1:], np.append(kinds[2:], np.uint8(0))[:max(0, len(kinds) - 1)]
    cut = np.zeros(len(raw) + 1, bool)
    cut[1:len(raw)] = (here & WHITE) * np.uint8(VISIBLE // WHITE) & before
    cut[1:len(raw)] |= (here & MARK) // np.uint8(MARK // WORD) & before != 0
    cut[1:len(raw)] |= (here & SPACE) // np.uint8(SPACE // STARTS) & after != 0
    cut[ends] = True
    at = np.flatnonzero(cut)
    chunks = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(raw))
    return chunks, np.searchsorted(at, ends)


class ChunkIds:
    """Packed ids of chunks by a byte-level tokenizer, kept in columns, so that no chunk is a Python object.

    Beyond ``limit`` different chunks only those of the latest call are remembered.
    """

    def __init__(self, tokenizer, kind: str, limit: int):
        self.tokenizer, self.kind, self.limit = tokenizer, np.dtype(kind), limit
        self.line = tokenizer.encode("\n", add_special_tokens=False).ids
        self.chunks, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def ids_of(self, chunks: pa.Array) -> pa.Array:
        """The packed ids of each of the different ``chunks``."""
        new = chunks.filter(pc.invert(pc.is_in(chunks, value_set=self.chunks)))
        plain = pc.match_substring_regex(new, f"^ ?[^{WHITE_SPACE}]+$") if len(self.line) == 1 else pa.array([False] * len(new), pa.bool_())
        words, rest = new.filter(plain), new.filter(pc.invert(plain))
        self.chunks = pa.concat_arrays([self.chunks, words, rest])
        self.ids = pa.concat_arrays([self.ids, self._of_words(words), self._of_each(rest)])
        found = self.ids.take(pc.index_in(chunks, value_set=self.chunks))
        if len(self.chunks) > self.limit:
            self.chunks, self.ids = chunks, found
        return found

    def _of_each(self, chunks: pa.Array) -> pa.Array:
        found = self.tokenizer.encode_batch_fast(chunks.to_pylist(), add_special_tokens=False)
        return pa.array([np.array(e.ids, self.kind).tobytes() for e in found], pa.large_binary())

    def _of_words(self, words: pa.Array, together: int = 100) -> pa.Array:
        """Words are asked about many at a time, one to a line: no token crosses a line break, and its id parts the answers."""
        if not len(words):
            return pa.array([], pa.large_binary())
        groups = pa.array([*range(0, len(words), together), len(words)], pa.int32())
        lines = pc.binary_join(pa.ListArray.from_arrays(groups, words), pa.scalar("\n", pa.large_string())).to_pylist()
        found = self.tokenizer.encode_batch_fast([t + "\n" for t in lines], add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, self.kind) for e in found])
        breaks = ids == self.line[0]
        # Without the line breaks, every word ends as many ids earlier as there were breaks before it.
        ends = np.append(0, np.flatnonzero(breaks) - np.arange(len(words))) * self.kind.itemsize
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids[~breaks])])


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer's vocabulary file (a few MB at most) in ``folder`` or TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def json_tokenizer(content: bytes):
    """The tokenizers library's tokenizer for a ``.json`` file's content, once per worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return Tokenizer.from_str(content.decode())


def text_or_empty(name: str = "text") -> Column:
    """The text column with NULL as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))
