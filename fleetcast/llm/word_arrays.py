"""Words and word windows of Arrow text columns, found and hashed as arrays.

A column of texts is one byte buffer. Word bounds come from comparing
neighbouring bytes, and a word's hash from differences of a running
polynomial sum, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER_ASCII = np.arange(256, dtype=np.uint8)
_LOWER_ASCII[65:91] += 32

#: Bytes hashed at a time; the two tables of powers have this many entries.
BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_U64 = (1 << 64) - 1
_powers: list[np.ndarray] = []


def _power_tables() -> list[np.ndarray]:
    # Powers of an odd base and of its inverse modulo 2**64.
    if not _powers:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(BLOCK + 1, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, limit: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, end row, bytes, row bounds.

    A null text counts as empty. A text longer than the limit comes alone.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1)
        yield row, end, data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each text's first word."""
    inside = ~_IS_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    # A text's first and last bytes bound words whatever its neighbours hold.
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word's bytes; ``lower`` folds A-Z first."""
    up, down = _power_tables()
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = int(np.searchsorted(ends, first + BLOCK, side="right"))
        if j <= i:  # one word longer than a block
            word = data[first:ends[i]]
            out[i] = xxhash.xxh64((_LOWER_ASCII[word] if lower else word).tobytes()).intdigest()
            i += 1
            continue
        part = data[first:ends[j - 1]]
        part = (_LOWER_ASCII[part] if lower else part).astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        s, e = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = j
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive word hashes (empty when there are fewer)."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    # Joins windows whose lengths are powers of two, from the low bit up.
    done, total, power, width = 0, None, words, 1
    step = int(_STEP)
    while True:
        if size & width:
            if total is None:
                total = power
            else:
                n = len(words) - done - width + 1
                total = total[:n] * np.uint64(pow(step, width, 1 << 64)) + power[done:done + n]
            done += width
        if done == size:
            return mix(total + np.uint64(size))
        power = power[:-width] * np.uint64(pow(step, width, 1 << 64)) + power[width:]
        width *= 2
