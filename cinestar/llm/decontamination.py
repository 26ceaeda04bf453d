"""Benchmark passages in documents: which words of a text repeat a benchmark item, and which items those are.

An item stands for its windows of ``WINDOW`` consecutive words; a shorter item is one window.  A window is in a
text when all its words follow each other there, so this is a set join with full containment:

1. The shingles of the windows (three words each) are ordered by how often they occur in all documents, counted
   in one pass.  For full containment the necessary prefix is a single shingle: a text without a window's
   rarest shingle cannot hold the window.
2. A text is searched for those rarest shingles alone.  Where one occurs, its place within the window says where
   the window would start and end; one that would reach over the text's edge is out.
3. What is left is compared word by word with the windows of that very length.

The items are a stated query set and may be many, so they are taken in blocks of a fixed number of words.  Only the
index of one block is sent to the workers at a time; texts never move.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.llm.chunks import text_or_empty
from cinestar.llm.numbering import numbered, stored
from cinestar.llm.shingles import BASE, hashed_words, mixed, powers_to

WINDOW = 10
SHINGLE = 3
# Words of the items in one block: its index takes some 80 bytes a word on each worker.
BLOCK_WORDS = 1_000_000
# A table of so many bits tells at once that most hashes are none of the wanted ones.
FILTER_BITS = 22

# Bytes between words: ASCII other than digits and letters.
_BREAK = np.ones(256, bool)
_BREAK[48:58] = _BREAK[65:91] = _BREAK[97:123] = _BREAK[128:] = False


class Words:
    """The lower-cased words of a text, and hashes of runs of them."""

    def __init__(self, text: str):
        self.raw = text.encode()
        self.start, self.end, hashes = hashed_words(np.frombuffer(self.raw, np.uint8), _BREAK)
        up, self.down = powers_to(len(hashes) + 1)
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * up[:len(hashes)]))

    def __len__(self) -> int:
        return len(self.start)

    def runs(self, first: np.ndarray, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each of ``first`` on."""
        return mixed((self.sums[first + size] - self.sums[first]) * self.down[first] + np.uint64(size * BASE % (1 << 64)))

    def spelled(self, first: int, size: int) -> bytes:
        """The words from ``first`` on, with one space between them."""
        return b" ".join([self.raw[a:b] for a, b in zip(
            self.start[first:first + size].tolist(), self.end[first:first + size].tolist())]).lower()


class Lookup:
    """Sorted different hashes, and which of many others are among them."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.held = np.zeros(1 << FILTER_BITS, bool)
        self.held[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``wanted`` that are known, and their places among the keys."""
        maybe = np.flatnonzero(self.held[wanted >> np.uint64(64 - FILTER_BITS)])
        if not len(maybe):
            return maybe, maybe
        at = np.minimum(np.searchsorted(self.keys, wanted[maybe]), len(self.keys) - 1)
        same = self.keys[at] == wanted[maybe]
        return maybe[same], at[same]


class WindowIndex:
    """Finds the windows of some items in texts, by the one shingle of each that is rarest."""

    def __init__(self, texts: list[str]):
        self.words = Words("\n".join(texts))
        # An item's words lie between those of its neighbours, because items are joined by a break.
        ends = np.cumsum([len(t.encode()) + 1 for t in texts], dtype=np.int64)
        item = np.searchsorted(ends, self.words.start, "right")
        count = np.bincount(item, minlength=len(texts))
        before = np.cumsum(count) - count
        n = np.where(count, np.maximum(count - WINDOW, 0) + 1, 0)
        self.item = np.repeat(np.arange(len(texts)), n)
        self.first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + before[self.item]
        self.size = np.minimum(count, WINDOW)[self.item]
        self.sizes = np.unique(self.size).tolist()
        self.shingle_sizes = sorted({min(SHINGLE, s) for s in self.sizes})
        self.shingles = Lookup(np.concatenate([np.empty(0, np.uint64), *[self._shingles(s)[1].reshape(-1) for s in self.sizes]]))

    def _shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The windows of ``size`` words, and a row of shingles for each."""
        of_size, short = np.flatnonzero(self.size == size), min(SHINGLE, size)
        return of_size, self.words.runs(self.first[of_size, None] + np.arange(size - short + 1), short)

    def count(self, text: str, seen: np.ndarray) -> None:
        """Add the occurrences of the windows' shingles in ``text`` to ``seen``."""
        words = Words(text)
        for short in self.shingle_sizes:
            found = self.shingles.find(words.runs(np.arange(max(0, len(words) - short + 1)), short))[1]
            np.add.at(seen, found, 1)

    def choose(self, counts: np.ndarray) -> "WindowIndex":
        """Keep of each window's shingles the one with the smallest of ``counts``."""
        runs, keys, places = np.empty(len(self.size), np.uint64), [np.empty(0, np.uint64)], [np.empty((0, 2), np.int64)]
        for size in self.sizes:
            of_size, shingles = self._shingles(size)
            runs[of_size] = self.words.runs(self.first[of_size], size)
            rarest = np.argmin(counts[np.searchsorted(self.shingles.keys, shingles)], axis=1)
            keys.append(shingles[np.arange(len(of_size)), rarest])
            places.append(np.stack([rarest, np.full(len(of_size), size)], axis=1))
        # Where windows start, seen from a prefix shingle, and how long they are: a few ways for each shingle.
        ways = np.unique(np.rec.fromarrays([np.concatenate(keys), *np.concatenate(places).T], names="key,offset,size"))
        self.prefix = Lookup(ways["key"])
        self.way = np.append(np.searchsorted(ways["key"], self.prefix.keys), len(ways))
        self.way_offset, self.way_size = ways["offset"].copy(), ways["size"].copy()
        order = np.argsort(runs, kind="stable")
        self.runs, self.first, self.size, self.item = runs[order], self.first[order], self.size[order], self.item[order]
        self.shingles = None
        return self

    def find(self, words: Words) -> list[tuple[int, int, list[int]]]:
        """Every window in the text: its first word, its length and its items."""
        found = []
        for short in self.shingle_sizes:
            at, key = self.prefix.find(words.runs(np.arange(max(0, len(words) - short + 1)), short))
            if not len(at):
                continue
            ways = self.way[key + 1] - self.way[key]
            way = np.arange(ways.sum()) - np.repeat(np.cumsum(ways) - ways, ways) + np.repeat(self.way[key], ways)
            first, size = np.repeat(at, ways) - self.way_offset[way], self.way_size[way]
            fits = (first >= 0) & (first + size <= len(words)) & (np.minimum(size, SHINGLE) == short)
            for n in np.unique(size[fits]).tolist():
                starts = np.unique(first[fits & (size == n)])
                runs = words.runs(starts, n)
                low, high = np.searchsorted(self.runs, runs), np.searchsorted(self.runs, runs, "right")
                for a, i, j in zip(starts.tolist(), low.tolist(), high.tolist()):
                    if i < j:
                        spelled = words.spelled(a, n)
                        items = [self.item[k] for k in range(i, j) if self.words.spelled(self.first[k], self.size[k]) == spelled]
                        if items:
                            found.append((a, n, items))
        return found


def covered(runs) -> list[dict[str, int]]:
    """The stretches that ``(first, end)`` runs cover together, ascending."""
    out = []
    for first, end in sorted(runs):
        if out and first <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"first": first, "end": end})
    return out


SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
SPANS_TYPE = "array<struct<first:bigint,end:bigint>>"
FOUND = f"n_words bigint, spans {SPANS_TYPE}, items array<string>"


def _search(docs: DataFrame, text: Column, texts: list[str], names: list[str | None]) -> Column:
    """A column ``FOUND`` for ``text`` of ``docs``, by the items ``texts`` called ``names``."""
    context, index = docs.sparkSession.sparkContext, WindowIndex(texts)
    counting = context.broadcast(index)

    def count(batches):
        seen = np.zeros(len(counting.value.shingles.keys), np.int64)
        for batch in batches:
            for t in batch.column(0).to_pylist():
                counting.value.count(t, seen)
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(seen[some])], ["at", "n"])

    # At most one row for each shingle of the block.
    found = docs.select(text).mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(index.shingles.keys), np.int64)
    counts[found["at"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    counting.unpersist()
    shared = context.broadcast((index.choose(counts), names))

    def look(column: pa.Array) -> pa.Array:
        index, called = shared.value
        sizes, spans, items = [], [], []
        for t in column.to_pylist():
            words = Words(t)
            found = index.find(words)
            sizes.append(len(words))
            spans.append(covered((a, a + n) for a, n, _ in found))
            items.append(sorted({called[i] for f in found for i in f[2]} - {None}))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"])

    return F.arrow_udf(look, FOUND)(text)


def _together(spans: pa.Array) -> pa.Array:
    return pa.array([covered((s["first"], s["end"]) for s in one) for one in spans.to_pylist()], SPANS)


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with the benchmark passages in each whole text.

    ``items`` has ``item_id`` and ``text``.  New columns (those already called so are replaced): ``n_words``; ``spans``,
    the stretches of words ``first`` to before ``end``, from 0, that repeat a window of an item; and ``items``, the
    ids of the items with such windows as text, sorted.  Words are runs of digits, letters and non-ASCII characters, A-Z
    read as a-z.  NULL and empty texts have no words; items without words are in no text.  Items that share an id
    count as one, and an item with a NULL id marks words but has no name to report.
    """
    asked = items.select(F.col("item_id").cast("string").alias("item_id"), text_or_empty().alias("text"))
    # Two bytes a word at least, so this bounds a block's words without reading them.
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // (2 * block_words)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))

    def search(df: DataFrame, block: int) -> Column:
        part = asked.filter(F.col("block") == block).toPandas()
        return _search(df, text_or_empty(text), part["text"].tolist(), [n if isinstance(n, str) else None for n in part["item_id"]])

    if blocks == 1:
        found = docs.withColumn("__found", search(docs, 0))
        return found.withColumns({c: F.col(f"__found.{c}") for c in ("n_words", "spans", "items")}).drop("__found")
    rows = numbered(docs)
    hits = [stored(rows.select("__row", search(rows, b).alias("f")).filter("size(f.spans) > 0"), "passages") for b in range(1, blocks)]
    more = hits[0]
    for other in hits[1:]:
        more = more.union(other)
    more = more.groupBy("__row").agg(F.flatten(F.collect_list("f.spans")).alias("__spans"), F.flatten(F.collect_list("f.items")).alias("__items"))
    joined = rows.withColumn("__found", search(rows, 0)).join(more, "__row", "left")
    both = {c: F.concat(f"__found.{c}", F.coalesce(f"__{c}", F.array())) for c in ("spans", "items")}
    return joined.withColumns({"n_words": F.col("__found.n_words"), "spans": F.arrow_udf(_together, SPANS_TYPE)(both["spans"]),
                               "items": F.array_sort(F.array_distinct(both["items"]))}).drop("__found", "__spans", "__items", "__row")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: its words, those that repeat benchmark items, and the items' number and digest."""
    found = find_passages(docs.select("doc_id", "text"), items)
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
