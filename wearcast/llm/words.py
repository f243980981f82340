"""Words, word windows and character shingles of Arrow text columns as NumPy hashes.

A word is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``. Hashes are
64-bit polynomials, so the hash of any window comes from two prefix sums. All
functions work on slices of a few MB, so memory does not follow the batch size;
one longer text is a slice of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
# Arrays over a slice of this size stay in a core's cache.
CACHED_BYTES = 1 << 18

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k] = np.multiply.accumulate(factors)
    return _powers[0][:n], _powers[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batches, column: str = "text", limit: int = SLICE_BYTES):
    """Record batches cut into runs of rows with at most ``limit`` bytes of text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def first_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The first row of every ``id`` in a batch."""
    _, first = np.unique(batch.column("id").to_numpy(), return_index=True)
    return batch if len(first) == batch.num_rows else batch.take(pa.array(np.sort(first)))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each text in them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, byte after the last, and text index of every word."""
    solid = ~_SPACE[data]
    first = np.empty(len(data), bool)
    first[:1] = True
    first[1:] = ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = True
    last = np.empty(len(data), bool)
    last[-1:] = True
    last[:-1] = ~solid[1:]
    last[edges[edges > 0] - 1] = True
    starts = np.flatnonzero(solid & first)
    return starts, np.flatnonzero(solid & last) + 1, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every word."""
    starts, ends, text = word_spans(data, offsets)
    return span_hashes(_BYTE[data], starts, ends), text


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``values[start:end]``."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(values: np.ndarray, group: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` values from each position on, and whether they lie in one group."""
    n = max(0, len(values) - size + 1)
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * down[:n]), group[:n] == group[size - 1 :][:n]


def word_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every window of ``size`` words; a shorter text that has
    words gives one shingle of all its words."""
    words, text = word_hashes(*text_bytes(column))
    hashes, whole = window_hashes(words, text, size)
    counts = np.bincount(text, minlength=len(column))
    short = np.flatnonzero((counts > 0) & (counts < size))
    begin = np.searchsorted(text, short)
    rest = span_hashes(words, begin, begin + counts[short])
    return np.concatenate([hashes[whole], rest]), np.concatenate([text[: len(hashes)][whole], short])


def char_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every window of ``size`` bytes (at most 8); a shorter text
    gives one shingle of all its bytes, an empty one none."""
    data, offsets = text_bytes(column)
    lengths = np.diff(offsets)
    # The eight bytes from each position on, read as one number.
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    ahead = np.ndarray(len(data), "<u8", padded, strides=(1,))
    inside = np.ones(len(data), bool)
    for k in range(1, size):
        inside[offsets[1:][lengths >= k] - k] = False
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    whole = mix((ahead[inside] << np.uint64(64 - 8 * size)) + np.uint64(size))
    rest = mix((ahead[offsets[short]] << (64 - 8 * lengths[short]).astype(np.uint64)) + lengths[short].astype(np.uint64))
    return np.concatenate([whole, rest]), np.concatenate(
        [np.repeat(np.arange(len(column)), np.maximum(lengths - size + 1, 0)), short]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is many times faster here than the hash
    table that ``np.unique`` builds."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    return values[first]


def fingerprint_lists(hashes: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    """Per text, its distinct shingles as a sorted list of 32-bit fingerprints."""
    keys = distinct((text.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
    offsets = np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << np.uint64(32)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
