"""Directly addressable codes: variable-length integers with random access.

A value is cut into chunks of 8 bits, lowest first. Level 0 holds the first chunk of every
value; level k holds chunk k of the values that need it. A bitmap per level marks the values
that continue on the next level, and a directory holds the number of marks before every
512th value. The position of a value's next chunk is the number of marks before it, so any
value is read from a few bytes without decoding its neighbours.

Layout (little endian): count of levels (uint32), then for each level its number of values
(uint64), the chunks, the bitmap, and the directory (uint32 each).
"""

from __future__ import annotations

import numpy as np

BLOCK = 512


def encode(values: np.ndarray) -> bytes:
    """Codes of non-negative integers below 2**32."""
    rest = np.asarray(values, dtype=np.uint32)
    levels = []
    while True:
        chunks = (rest & np.uint32(255)).astype(np.uint8)
        rest = rest >> np.uint32(8)
        more = rest > 0
        padded = np.zeros(-(-len(more) // BLOCK) * BLOCK, dtype=bool)
        padded[: len(more)] = more
        marks = padded.reshape(-1, BLOCK).sum(axis=1)
        directory = (np.cumsum(marks) - marks).astype("<u4")
        levels += [np.uint64(len(chunks)).tobytes(), chunks.tobytes(), np.packbits(padded, bitorder="little").tobytes(), directory.tobytes()]
        rest = rest[more]
        if not len(rest):
            return np.uint32(len(levels) // 4).tobytes() + b"".join(levels)


class Codes:
    """Reader of encoded values; ``codes[i]`` touches one chunk, mark and directory entry per level."""

    def __init__(self, data: bytes) -> None:
        self.levels = []
        at = 4
        for _ in range(int(np.frombuffer(data, "<u4", 1)[0])):
            n = int(np.frombuffer(data, "<u8", 1, at)[0])
            blocks = -(-n // BLOCK)
            at += 8
            chunks = np.frombuffer(data, np.uint8, n, at)
            at += n
            bitmap = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at)
            at += len(bitmap)
            self.levels.append((chunks, bitmap, np.frombuffer(data, "<u4", blocks, at)))
            at += 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for k, (chunks, bitmap, directory) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * k)
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = i // BLOCK
            before = bitmap[block * BLOCK // 8 : byte].tobytes() + bytes([int(bitmap[byte]) & ((1 << bit) - 1)])
            i = int(directory[block]) + int.from_bytes(before, "little").bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every value, in order."""
        values = np.zeros(0, dtype=np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            upper = values
            values = chunks.astype(np.uint32)
            more = np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)
            values[more] |= upper << np.uint32(8)
        return values
