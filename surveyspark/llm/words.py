"""Words and word shingles of Arrow text columns as 64-bit hashes.

A word is a run of bytes other than space and tab to carriage return; A-Z count as
a-z. All work is on whole byte buffers, in chunks of fixed size, so a text of any
length needs 8 bytes a word beyond the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
MOST_SHINGLE_WORDS = 16
CHUNK = 1 << 17
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, CHUNK)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), CHUNK)
_SPACES = [0x20, *range(0x09, 0x0E)]
# A random value for each byte, none for white space, the same for both cases.
_VALUE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_VALUE[65:91] = _VALUE[97:123]
_VALUE[_SPACES] = 0
_IN_WORD = _VALUE != 0
_PLACE = mix(np.arange(1001, 1001 + MOST_SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text; a longer text is alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, begins = text_buffer(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(begins, begins[first] + most, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()  # workers live on after their task


def word_hashes(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and for each text (and the end) the index of its first word."""
    hashes, starts = [], []
    last_start, inside = 0, False
    for low in range(0, len(data), CHUNK):
        part = data[low:low + CHUNK]
        word = _IN_WORD[part]
        start = word.copy()
        start[1:] &= ~word[:-1]
        start[0] &= not inside
        here = begins[np.searchsorted(begins, low):np.searchsorted(begins, low + len(part))] - low
        start[here] = word[here]
        at = np.flatnonzero(start)
        value = _VALUE[part] * _POWER[:len(part)]
        if inside:  # a word that began in an earlier chunk goes on
            rest = int(value[:at[0] if len(at) else None].sum(dtype=np.uint64))
            hashes[-1][-1:] += np.uint64(rest * pow(_BASE, low - last_start, 1 << 64) & _MASK)
        if len(at):
            hashes.append(np.add.reduceat(value, at) * _INVERSE[at])
            starts.append(at + low)
            last_start = int(starts[-1][-1])
        inside = bool(word[-1])
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(begins), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), begins)


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words, at most 16; fewer words count as one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total += words[k:k + len(total)] * _PLACE[k]
    return mix(total)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text its distinct shingles' hashes, sorted."""
    words, first = word_hashes(*text_buffer(column))
    for k in range(len(column)):
        yield np.unique(shingle_hashes(words[first[k]:first[k + 1]]))
