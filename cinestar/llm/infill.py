"""Fill-in-the-middle texts: documents cut in three and reordered, so a model learns to write the middle part.

Cuts fall between units (words of a-z, or single other characters) at random numbers of units, which takes
each text's unit count and the place of its k-th unit.  Both come from chunk summaries:

1. A rolling hash over the last ``WINDOW`` bytes chooses where chunks end, so a passage that many documents
   share falls into the same chunks in all of them, whatever stands before it.
2. Each worker remembers the summary of a chunk under the chunk's own bytes: how many units and code points
   begin in it, and whether it starts or ends within a word.  Only new chunks are looked at.
3. Summaries add up, less one unit wherever a word runs over a chunk's edge.  The sums name the chunk that
   holds a cut, and only that chunk is searched.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestar.llm.chunks import ChunkCache, text_or_empty

WINDOW = 32
# Bytes of a chunk: the least is longer than the window, so a chunk depends on nothing before it.
LEAST, MOST = 64, 2_048
# One byte in 2**CUT_BITS ends a chunk.
CUT_BITS = 8
# Chunks that a worker remembers; at some 350 bytes each they take about 25 MB.
REMEMBERED = 60_000
# Bytes of text that are hashed, or cut into chunks, at a time.
AT_ONCE = 1 << 21

_GEAR = np.random.default_rng(32_077).integers(0, 1 << 32, 256, dtype=np.uint32)
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True

MARKERS = ("<P>", "<S>", "<M>")


def chunk_ends(raw: np.ndarray) -> list[int]:
    """Places in ``raw`` after which the rolling hash allows a chunk to end, ascending."""
    found = []
    for start in range(0, len(raw), AT_ONCE):
        low = max(0, start - WINDOW + 1)
        rolled = _GEAR[raw[low:start + AT_ONCE]]
        for i in range(WINDOW.bit_length() - 1):
            step = 1 << i
            earlier = rolled[:-step] << np.uint32(step)
            rolled[step:] += earlier
        found.append(np.flatnonzero(rolled[start - low:] >> np.uint32(32 - CUT_BITS) == 0) + start + 1)
    return np.concatenate(found).tolist() if found else []


def chunks_of(ends: list[int], start: int, end: int) -> list[int]:
    """Where the chunks of the text at ``start:end`` end."""
    cuts, i = [], 0
    while start < end:
        i = bisect_left(ends, start + LEAST, i)
        start = min(ends[i] if i < len(ends) else end, start + MOST, end)
        cuts.append(start)
    return cuts


def _unit_starts(raw: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte: does a unit start there, a code point, and is it a letter; ``first`` are chunks' first bytes."""
    letter = _LETTER[raw]
    goes_on = np.append(False, letter[:-1])
    goes_on[first] = False
    point = raw & 0xC0 != 0x80
    return point & ~(letter & goes_on), point, letter


def summaries(chunks: list[bytes]) -> list[tuple[int, int, bool, bool]]:
    """Units and code points that begin in each chunk, and whether it starts and ends with a letter."""
    raw = np.frombuffer(b"".join(chunks), np.uint8)
    edges = np.cumsum([0, *map(len, chunks)])
    first = edges[:-1]
    starts, point, letter = _unit_starts(raw, first)
    return list(zip(np.add.reduceat(starts.view(np.uint8), first, dtype=np.int64).tolist(),
                    np.add.reduceat(point.view(np.uint8), first, dtype=np.int64).tolist(),
                    letter[first].tolist(), letter[edges[1:] - 1].tolist()))


class UnitIndex:
    """Unit counts and cut places of texts, from remembered chunk summaries."""

    def __init__(self, remembered: int = REMEMBERED):
        self.known = ChunkCache(summaries, remembered, longest=MOST)

    def locate(self, raw: np.ndarray, edges: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Per text: its units, and the code points before its two cuts.

        Texts lie behind each other in ``raw`` between ``edges``.  A cut comes after ``draw % (units + 1)``
        units, for both ``draws`` of the text; the smaller cut is given first.
        """
        ends, bounds, owner = chunk_ends(raw), [], []
        for i, (start, end) in enumerate(zip(edges.tolist(), edges[1:].tolist())):
            cuts = chunks_of(ends, start, end)
            bounds += cuts
            owner += [i] * len(cuts)
        out = np.zeros((len(edges) - 1, 3), np.int64)
        if not bounds:
            return out
        data = raw.tobytes()
        chunks = [data[a:b] for a, b in zip([int(edges[0]), *bounds], bounds)]
        owner, held = np.array(owner), np.array(self.known.values_of(chunks))
        # A word that runs over from the chunk before was counted there.
        joined = np.append(False, (owner[1:] == owner[:-1]) & (held[:-1, 3] & held[1:, 2] == 1))
        units = np.append(0, np.cumsum(held[:, 0] - joined))
        points = np.append(0, np.cumsum(held[:, 1]))
        first = np.searchsorted(owner, np.arange(len(out) + 1))
        out[:, 0] = units[first[1:]] - units[first[:-1]]
        cuts = np.sort(draws % (out[:, :1] + 1), axis=1)
        place = np.searchsorted(units, units[first[:-1], None] + cuts, "right") - 1
        for i, j in zip(*np.nonzero(cuts)):
            if cuts[i, j] == out[i, 0]:
                out[i, 1 + j] = points[first[i + 1]] - points[first[i]]
                continue
            at = place[i, j]
            inside = np.frombuffer(chunks[at], np.uint8)
            starts, point, _ = _unit_starts(inside, np.zeros(1, np.int64))
            nth = units[first[i]] + cuts[i, j] - units[at] + joined[at]
            out[i, 1 + j] = points[at] - points[first[i]] + np.count_nonzero(point[:np.flatnonzero(starts)[nth]])
        return out


_worker = {}


def _places(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    index = _worker.setdefault("index", UnitIndex())
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    draws, found, start = np.stack([one.to_numpy(), two.to_numpy()], axis=1), [np.zeros((0, 3), np.int64)], 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(edges, edges[start] + AT_ONCE)))
        own = edges[start:end + 1]
        found.append(index.locate(raw[own[0]:own[-1]], own - own[0], draws[start:end]))
        start = min(end, len(texts))
    return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(found).T)), ["units", "one", "two"])


def cut_for_infill(docs: DataFrame, text: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``docs`` with each whole text reordered for infilling.

    New columns (those already called so are replaced): ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and
    ``infill``, the reordered text.  ``markers`` precede the prefix, suffix and middle part.  ``form`` is ``psm``
    or ``spm`` after the order of the parts, or ``plain`` for texts left as they are, whose two lengths are NULL:
    ``plain_percent`` of all, empty and NULL ones, and those that contain a marker.  Cuts and forms follow a hash
    of ``seed`` and ``doc_id`` (NULL counts as empty), so repeated rows get the same ones and reruns agree.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]
    whole = text_or_empty(text)
    marked = (whole == "") | F.contains(whole, F.lit(markers[0])) | F.contains(whole, F.lit(markers[1])) | F.contains(whole, F.lit(markers[2]))
    form = (F.when(marked | (draw[2] % 100 >= 100 - plain_percent), "plain")
            .when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm"))
    places = F.arrow_udf(_places, "units bigint, one bigint, two bigint")(whole.cast("binary"), draw[0], draw[1])
    cut = docs.withColumn("__cut", places).withColumn("form", form)
    one, two = F.col("__cut.one"), F.col("__cut.two")
    prefix = F.concat(F.lit(markers[0]), F.substring(whole, F.lit(1), one.cast("int")))
    suffix = F.concat(F.lit(markers[1]), F.substring(whole, (two + 1).cast("int"), F.length(whole)))
    middle = F.concat(F.lit(markers[2]), F.substring(whole, (one + 1).cast("int"), (two - one).cast("int")))
    cut_up = F.col("form") != "plain"
    return cut.withColumns({
        "infill": F.when(~cut_up, whole).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle)),
        "units": F.col("__cut.units"), "prefix_chars": F.when(cut_up, one), "middle_chars": F.when(cut_up, two - one),
    }).drop("__cut")


def restored_text(infill: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`cut_for_infill` reordered, from the result and its form alone."""
    p, s, m = markers
    ahead, middle = F.substring_index(infill, m, 1), F.substring_index(infill, m, -1)

    def parts(first: str, second: str) -> tuple[Column, Column]:
        return F.substring(F.substring_index(ahead, second, 1), len(first) + 1, 1 << 30), F.substring_index(ahead, second, -1)

    prefix, suffix = parts(p, s)
    suffix_first, prefix_second = parts(s, p)
    return (F.when(form == "plain", infill).when(form == "psm", F.concat(prefix, middle, suffix))
            .otherwise(F.concat(prefix_second, middle, suffix_first)))


def infill_round_trip(docs: DataFrame) -> DataFrame:
    """Per document: how its text was cut, with digests of the reordered text and of the text restored from it."""
    cut = cut_for_infill(docs.select("doc_id", "text"))
    return cut.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                      F.sha2("infill", 256).alias("output_sha256"),
                      F.sha2(restored_text(F.col("infill"), F.col("form")), 256).alias("restored_sha256"))
