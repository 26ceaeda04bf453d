"""Word shingles as 64-bit hashes, and HyperMinHash registers of a shingle set."""

import numpy as np

SHINGLE = 5
REGISTER_BITS = 7
REGISTERS = 1 << REGISTER_BITS
# A register holds 6 bits of leading zeros and this many bits that follow the first one.
MANTISSA_BITS = 10
EMPTY = 0xFFFF

_random = np.random.default_rng(20_051)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
_BACK = pow(BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers_to(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, for ``n`` places at least."""
    while len(_powers[0]) < n:
        for i, base in enumerate((BASE, _BACK)):
            _powers[i] = np.append(_powers[i], _powers[i] * np.uint64(pow(base, len(_powers[i]), 1 << 64)))
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(32)


def hashed_words(raw: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word of ``raw``, A-Z read as a-z; ``breaks`` marks the bytes between words."""
    edges = np.flatnonzero(np.diff(breaks[raw], prepend=True, append=True))
    start, end = edges[::2], edges[1::2]
    if not len(start):
        return start, end, np.empty(0, np.uint64)
    up, down = powers_to(len(raw) + 1)
    sums = np.append(np.uint64(0), np.cumsum(_BYTE[raw] * up[:len(raw)]))
    return start, end, mixed((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def shingle_set(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles, A-Z read as a-z.

    Words are runs of anything but ASCII white space.  A text of fewer than five words has one shingle,
    all its words; one without words has none.
    """
    words = hashed_words(np.frombuffer(text.encode(), np.uint8), _WHITE)[2]
    if not len(words):
        return words
    n = max(1, len(words) - SHINGLE + 1)
    total = np.full(n, min(len(words), SHINGLE), np.uint64)
    for i in range(min(len(words), SHINGLE)):
        total += words[i:i + n] * _PLACE[i]
    return np.unique(mixed(total))


def registers(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers: the smallest hash of each bucket, as leading zeros and mantissa bits."""
    out = np.full(REGISTERS, EMPTY, np.uint16)
    bucket = (shingles >> np.uint64(64 - REGISTER_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    rest = shingles[first] << np.uint64(REGISTER_BITS) >> np.uint64(11)  # 53 bits, which a double holds exactly
    part, exponent = np.frexp(rest.astype(np.float64))
    zeros = np.clip(53 - exponent, 0, 62)
    mantissa = np.clip((part - 0.5) * (2 << MANTISSA_BITS), 0, (1 << MANTISSA_BITS) - 1)
    out[bucket[first]] = zeros << MANTISSA_BITS | mantissa.astype(np.int64)
    return out


def band_keys(held: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key per band of ``rows`` registers; ``held`` has a row of registers per document.

    An empty bucket borrows the next filled one's register together with the distance to it, so small
    sets collide as often as their similarity says.
    """
    wide = np.concatenate([held, held], axis=1)
    place = np.where(wide != EMPTY, np.arange(wide.shape[1]), wide.shape[1])
    source = np.minimum.accumulate(place[:, ::-1], axis=1)[:, ::-1][:, :REGISTERS]
    filled = np.take_along_axis(wide, np.minimum(source, wide.shape[1] - 1), axis=1).astype(np.uint64)
    filled += (source - np.arange(REGISTERS)).astype(np.uint64) << np.uint64(16)
    bands = filled.reshape(len(held), REGISTERS // rows, rows)
    key = np.broadcast_to(np.arange(REGISTERS // rows, dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        key = mixed(key * np.uint64(BASE) + bands[:, :, i])
    return key.view(np.int64)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of one row of registers with each of ``others``.

    Different sets share a register by chance with a probability of about a third of 2**-MANTISSA_BITS
    for each bucket that both fill; that share is taken off.
    """
    both = (one != EMPTY) & (others != EMPTY)
    either = (one != EMPTY) | (others != EMPTY)
    equal = ((one == others) & both).sum(axis=1) - both.sum(axis=1) / (3 << MANTISSA_BITS)
    return np.maximum(0, equal) / np.maximum(1, either.sum(axis=1))
