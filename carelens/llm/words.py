"""Words of whole Arrow text columns as 64-bit hashes, computed with array arithmetic.

A text's UTF-8 bytes are folded to lower case (A-Z only), cut into words by a
table of separator bytes, and each word is hashed from running sums over the
column's buffer, so no Python code runs per word. A column is taken in chunks
of whole texts to keep the arrays small whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BYTE = np.arange(256)
# separators: ASCII white space only, or every ASCII byte that is no digit or letter
WHITE_SPACE = (_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D))

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_VALUES = np.random.default_rng(20240).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]
_STEPS = np.random.default_rng(20241).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive texts of at most ``max_bytes`` together (one longer text stands alone).

    Yields the first row, the row after the last, the bytes and the row offsets
    into them. A null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
                ) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (one more entry at the end)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    word = ~separators[data]
    starts, ends = word.copy(), word
    starts[1:] &= ~word[:-1] | cut[1:-1]
    ends = word & np.append(~word[1:] | cut[1:-1], True)
    first, after = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power(_BASE, n), out=total[1:])
    hashes = mix((total[after] - total[first]) * _power(pow(_BASE, -1, 1 << 64), n)[first])
    return hashes, np.searchsorted(first, offsets)


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the run of ``n`` words that starts at each word (runs may cross texts; the caller slices)."""
    size = max(0, len(words) - n + 1)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total += words[k:k + size] * _STEPS[k]
    return mix(total)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Distinct runs of ``n`` words of each text, sorted; a shorter text's whole sequence counts as one run."""
    words, at = word_hashes(data, offsets)
    runs = run_hashes(words, n)
    sets = []
    for lo, hi in zip(at[:-1].tolist(), at[1:].tolist()):
        if hi - lo >= n:
            own = np.sort(runs[lo:hi - n + 1])
            fresh = np.ones(len(own), bool)
            fresh[1:] = own[1:] != own[:-1]
            sets.append(own[fresh])
        else:
            sets.append(run_hashes(np.append(words[lo:hi], np.uint64(hi - lo)), hi - lo + 1) if hi > lo
                        else np.zeros(0, np.uint64))
    return sets
