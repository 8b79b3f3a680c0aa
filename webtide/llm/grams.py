"""Which byte n-grams occur in texts, as rows of 0 and 1 over a hashed space.

Rows have a fixed width whatever the length of the text, so fitting samples and
memory per task are bounded.  Bits are packed when rows leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from webtide.llm.words import LOWER, text_blocks, words

GRAM_BITS = 15  # n-grams are hashed to 2^15 columns
SHAPE_BITS = 12  # and n-grams of word shapes to 2^12 more
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
BLOCK = 1 << 19


def _mark(table: np.ndarray, codes: np.ndarray, owner: np.ndarray, end: np.ndarray, longest: int, bits: int, base: int) -> None:
    """Set the columns of all n-grams up to ``longest`` of a sequence of small codes."""
    n = len(codes)
    at = np.arange(n)
    gram = np.zeros(n, np.uint32)
    for k in range(longest):
        gram[: n - k] = (gram[: n - k] << np.uint32(8)) | codes[k:]
        whole = at + k < end
        hashed = (gram * np.uint32(2654435761) + np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        table[owner[whole], base + (hashed[whole] >> np.uint32(32 - bits)).astype(np.int64)] = 1


def _shapes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One code per word for its letter case, symbols and digits, and whether it repeats the word before."""
    w = words(data, offsets)
    if not len(w.hashes):
        return np.zeros(0, np.uint32), w.offsets

    def any_in(mask: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(mask)])
        return total[w.ends] > total[w.starts]

    upper = (data >= 65) & (data <= 90)
    last = data[w.ends - 1]
    again = np.concatenate([[False], w.hashes[1:] == w.hashes[:-1]])
    flags = [upper[w.starts], any_in((data >= 97) & (data <= 122)), any_in(SYMBOLS[data]), any_in(data == 33),
             any_in((data >= 48) & (data <= 57)), (last == 46) | (last == 44), again]
    return sum((f.astype(np.uint32) << np.uint32(i) for i, f in enumerate(flags)), np.uint32(1 << 7)), w.offsets


def gram_rows(texts: pa.Array, longest: int = 3, shapes: bool = False) -> Iterator[np.ndarray]:
    """Blocks of rows, one row per text: 1 where an n-gram of up to ``longest`` bytes occurs.

    A-Z are lower-cased.  ``shapes`` adds n-grams of word shapes.
    """
    width = (1 << GRAM_BITS) + (1 << SHAPE_BITS if shapes else 0)
    for first, end, data, offsets in text_blocks(texts, BLOCK):
        # Many short texts make wide tables, so a block is cut by rows too.
        for low in range(0, end - first, 512):
            at = offsets[low : min(low + 512, end - first) + 1]
            part, at = data[at[0] : at[-1]], at - at[0]
            table = np.zeros((len(at) - 1, width), np.uint8)
            sizes = np.diff(at)
            _mark(table, LOWER[part].astype(np.uint32), np.repeat(np.arange(len(sizes)), sizes), np.repeat(at[1:], sizes),
                  longest, GRAM_BITS, 0)
            if shapes:
                codes, by = _shapes(part, at)
                sizes = np.diff(by)
                _mark(table, codes, np.repeat(np.arange(len(sizes)), sizes), np.repeat(by[1:], sizes), 3, SHAPE_BITS, 1 << GRAM_BITS)
            yield table


def packed_rows(texts: pa.Array, **kind) -> pa.Array:
    return pa.array([row.tobytes() for t in gram_rows(texts, **kind) for row in np.packbits(t, axis=1)], pa.binary())


def unpack(rows: list[bytes]) -> np.ndarray:
    return np.unpackbits(np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1), axis=1)
