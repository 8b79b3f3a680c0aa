"""Words and word n-grams of text batches as 64-bit hashes, computed with NumPy.

A batch of texts is one byte buffer with offsets (the Arrow layout), so words
are found and hashed for all its texts at once instead of text by text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in blocks of about this many bytes, which bounds the
# memory of a task; a longer text forms a block of its own.
BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2^64

WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """Words of a block: hashes, and for text i the range offsets[i]:offsets[i + 1]."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray  # byte position of each word in the block
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into blocks: (first row, end row, bytes, offsets); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(
        np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, b, np.uint64), dtype=np.uint64)])
        for b in (BASE, inverse)
    )


def span_sums(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function giving a number for each range of bytes that depends on the bytes alone, not their place."""
    power, inverse = _powers(1 << max(20, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * power[: len(data)], out=total[1:])
    return lambda starts, ends: (total[ends] - total[starts]) * inverse[starts]


def span_hashes(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function giving a hash for each range of 64-bit values that depends on the values alone, not their place."""
    power, inverse = _powers(1 << max(20, len(values).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[starts])


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> Words:
    """Hash every word ``[^\\x20\\x09-\\x0D]+`` of a block.

    The hash is a polynomial over random byte codes modulo 2^64, taken from a
    running sum, so its cost does not depend on the number of words.
    """
    n = len(data)
    inside = WORD_BYTE[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = mix(span_sums(LOWER[data] if lower else data)(starts, ends))
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def ngrams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of words, and their offsets by text.

    A text of fewer than ``n`` words, but at least one, has its whole sequence
    as its only n-gram.
    """
    size = len(hashes)
    counts = np.diff(offsets)
    end = np.repeat(offsets[1:], counts)
    at = np.arange(size)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    factor = np.random.default_rng(7).integers(1, 1 << 63, n, dtype=np.uint64) | np.uint64(1)
    total = np.zeros(size, np.uint64)
    for j in range(n):
        total += np.where(at + j < end, padded[j : j + size], np.uint64(0)) * factor[j]
    whole = at + n <= end
    whole[offsets[:-1][(counts > 0) & (counts < n)]] = True
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(made)])
