"""Word shingles of whole texts as 64-bit hashes, computed on UTF-8 bytes with numpy.

A word is a maximal run of bytes other than space and 0x09-0x0D; A-Z is
lower-cased and nothing else is changed.  A text's shingle set holds its
distinct runs of ``width`` consecutive words; a text with fewer words has its
whole word sequence as the only shingle, a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

_SLICE = 1 << 18  # bytes hashed at a time; bounds the working arrays and the tables of powers that a worker keeps, not the text
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (invertible)."""
    x = values + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint64)
_FOLD = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + np.uint64(32), _BYTES)
_CODE = mix(_FOLD * np.uint64(0xD6E8FEB86659FD93))
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_CODE[_SPACE] = 0
_BASE = 0xC2B2AE3D27D4EB4F
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    if base not in _powers or len(_powers[base]) < size:
        steps = np.full(max(size, _SLICE + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base]


def _slice_words(data: np.ndarray) -> np.ndarray:
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    start, end = edge[0::2], edge[1::2]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODE[data] * _power(_BASE, len(data))[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * _power(_UNBASE, len(data) + 1)[start])


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word of a text's bytes, in order."""
    if len(data) <= _SLICE:
        return _slice_words(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + _SLICE, len(data))
        if end < len(data):  # cut at the last space of the slice, or after the word that fills it
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                while end < len(data) and not _SPACE[data[end]]:
                    end += 1
        parts.append(_slice_words(data[at:end]))
        at = end
    return np.concatenate(parts)


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text's bytes starts and ends."""
    edge = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    return edge[0::2], edge[1::2]


def run_hashes(words: np.ndarray, starts: np.ndarray, width: int, base: int) -> np.ndarray:
    """One hash per run of ``width`` words, for the runs that begin at ``starts``; ``base`` is any odd number."""
    total = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _power(base, len(words))[: len(words)], out=total[1:])
    return mix((total[starts + width] - total[starts]) * _power(pow(base, -1, 1 << 64), len(words))[starts])


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[: len(values) - width + span], values[width - span :])


@cache
def _factors(width: int) -> np.ndarray:
    """Unrelated odd factors, one per place in a shingle: sums of some must not equal sums of others."""
    return mix(np.arange(width, dtype=np.uint64)) | np.uint64(1)


def shingle_set(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of a sequence of word hashes."""
    if not len(words):
        return words
    count = max(1, len(words) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for k in range(min(width, len(words))):
        total += words[k : k + count] * _factors(width)[k]
    ordered = np.sort(mix(total))
    keep = np.ones(count, dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=keep[1:])
    return ordered[keep]


def texts(column) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every value of an Arrow string or binary column (null: no bytes), without copying."""
    import pyarrow as pa

    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for k in range(len(column)):
        yield raw[ends[k] : ends[k + 1]] if valid[k] else raw[:0]
