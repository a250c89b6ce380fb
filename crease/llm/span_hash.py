"""CRC-32 of many overlapping spans of one byte array at once."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np

from crease.llm.common import LOWER, UPPER

STRETCH = 64  # bytes that the table covers; longer spans are folded
WORD_BYTES = bytes(c for c in range(256) if c >= 0x80 or chr(c).isalnum())
FOLD = bytes(ord(LOWER[UPPER.index(chr(c))]) if chr(c) in UPPER else c if c in WORD_BYTES else 32 for c in range(256))


@cache
def position_table() -> np.ndarray:
    """What a byte adds to a checksum, by its distance from the end (row) and its value (column).

    A CRC is linear: it is the XOR of what each byte adds and of the checksum of as many zeros.
    """
    return np.array([[zlib.crc32(bytes([value]) + bytes(after)) ^ zlib.crc32(bytes(1 + after))
                      for value in range(256)] for after in range(STRETCH)], np.uint32)


@cache
def zeros_crc(length: int) -> int:
    return zlib.crc32(bytes(length))


def _added(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The XOR of what the bytes of each span add; spans have 1 to ``STRETCH`` bytes."""
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) + np.repeat(starts - first, sizes)
    row = np.repeat(ends - 1, sizes) - at
    return np.bitwise_xor.reduceat(position_table().ravel()[(row << 8) + data[at]], first)


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span [start, end) of ``data``; spans have a byte at least."""
    table, sizes = position_table(), ends - starts
    crcs = np.zeros(len(sizes), np.uint32)
    short = np.flatnonzero(sizes <= STRETCH)
    if len(short):
        crcs[short] = _added(data, starts[short], ends[short])
    # Longer spans, stretch by stretch: what came before moves on by a whole stretch, which
    # is as if its four bytes stood at the start of one.
    left = np.flatnonzero(sizes > STRETCH)
    end = starts[left] + (sizes[left] - 1) % STRETCH + 1
    begin = starts[left]
    while len(left):
        before, moved = crcs[left], np.zeros(len(left), np.uint32)
        for byte in range(4):
            moved ^= table[STRETCH - 1 - byte][(before >> np.uint32(8 * byte)) & np.uint32(255)]
        crcs[left] = moved ^ _added(data, begin, end)
        more = end < ends[left]
        left, begin = left[more], end[more]
        end = begin + STRETCH
    lengths, which = np.unique(sizes, return_inverse=True)
    return crcs ^ np.array([zeros_crc(int(n)) for n in lengths], np.uint32)[which]


def _stretches(text: str, limit: int, context: int) -> Iterator[tuple[int, bytes]]:
    """The words of a text, joined by one space, in stretches of about ``limit`` characters.
    Each begins with up to ``context`` words of the one before; their number comes first."""
    at, tail = 0, []
    while at < len(text):
        end = at + limit
        while end < len(text) and (text[end] >= "\x80" or text[end].isalnum()):
            end += 1
        words = text[at:end].encode().translate(FOLD).split()
        if words:
            yield len(tail), b" ".join(tail + words)
            tail = (tail + words)[-context:]
        at = end


def word_run_crcs(texts: Iterable[str | None], longest: int, limit: int = 1 << 17
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The CRC-32 of every run of 1 to ``longest`` words of each text, and the text it is from.

    A-Z are lower-cased; ASCII characters other than letters and digits separate words.
    Comes in lots of about ``limit`` characters, longer texts in several.
    """
    rows, parts, repeated, size = [], [], [], 0

    def finish() -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b" ".join(parts) + b" ", np.uint8)
        ends = np.flatnonzero(data == 32)
        starts = np.append(0, ends[:-1] + 1)
        counts = [part.count(b" ") + 1 for part in parts]
        part = np.repeat(np.arange(len(parts)), counts)
        first = np.cumsum(counts) - counts
        fresh = np.arange(len(ends)) >= (first + repeated)[part]
        begin, last = [], []
        for back in range(longest):
            end = np.flatnonzero(fresh & (np.arange(len(ends)) - back >= first[part]))
            begin.append(end - back)
            last.append(end)
        begin, last = np.concatenate(begin), np.concatenate(last)
        return np.asarray(rows)[part[last]], span_crcs(data, starts[begin], ends[last])

    for row, text in enumerate(texts):
        for seen, part in _stretches(text or "", limit, longest - 1):
            rows.append(row)
            parts.append(part)
            repeated.append(seen)
            size += len(part)
            if size > limit:
                yield finish()
                rows, parts, repeated, size = [], [], [], 0
    if parts:
        yield finish()
