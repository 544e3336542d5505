"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for a sequence of token IDs.

Level 0 stores the lowest bits of every ID. A continuation bitmap flags the IDs that have more bits,
level 1 stores the next bits of only those IDs, and so on. An ID's index on the next level is its rank
(the number of set bits before it), which a rank directory provides from a single bitmap block. Random
access therefore takes a few small reads per level and does not decode neighbouring IDs.

Layout, little-endian: the number of levels (u32); each level's width in bits and its number of
chunks (u32 each); then each level's chunks, followed on all but the last level by its blocks. A block
is its rank (u32) followed by 512 bits of the bitmap. Chunks and bits are packed LSB-first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_BLOCK_BITS = 512
_BLOCK_DTYPE = np.dtype([("rank", "<u4"), ("bits", "u1", _BLOCK_BITS // 8)])

# Positional read: (size, offset) -> bytes.
ReadAt = Callable[[int, int], bytes]


def encode(ids: np.ndarray, widths: Sequence[int] = CHUNK_WIDTHS) -> bytes:
    """Encode fewer than 2^32 non-negative IDs in levels of `widths` bits. Each width must be 1, 2, 4 or 8."""
    if not set(widths) <= {1, 2, 4, 8}:
        raise ValueError("a chunk has 1, 2, 4 or 8 bits")
    header, sections = [], []
    for width in widths:
        header += [width, len(ids)]
        sections.append(_pack(ids.astype(np.uint8) & (1 << width) - 1, width))
        ids = ids >> width
        continuation_mask = ids != 0
        ids = ids.compress(continuation_mask)
        if not len(ids):
            return b"".join(
                [np.array([len(header) // 2, *header], "<u4").tobytes(), *sections]
            )
        sections.append(_encode_ranked_bitmap(continuation_mask))
    raise ValueError(f"an id is negative or needs more than {sum(widths)} bits")


class CodeReader:
    """Random-access reader for encoded IDs starting at byte `offset`."""

    def __init__(self, read_at: ReadAt, offset: int = 0):
        self._read_at = read_at
        n_levels = int.from_bytes(read_at(4, offset), "little")
        header = (
            np.frombuffer(read_at(8 * n_levels, offset + 4), "<u4")
            .reshape(-1, 2)
            .tolist()
        )
        self._length = header[0][1]
        self._levels = []
        offset += 4 + 8 * n_levels
        for width, count in header:
            blocks_offset = offset + _ceil_div(count * width, 8)
            self._levels.append((width, offset, blocks_offset))
            offset = (
                blocks_offset + _ceil_div(count, _BLOCK_BITS) * _BLOCK_DTYPE.itemsize
            )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, position: int) -> int:
        return int(self.read(position, position + 1)[0])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Decode the IDs at positions [start, stop)."""
        if not 0 <= start <= stop <= self._length:
            raise IndexError(f"{start} to {stop} is not within {self._length} ids")
        return self._from_level(0, start, stop - start)

    def _from_level(self, level: int, start: int, count: int) -> np.ndarray:
        if not count:
            return np.zeros(0, np.uint32)
        width, chunks_offset, blocks_offset = self._levels[level]
        first, skip = divmod(start, 8 // width)
        packed = self._read_at(
            _ceil_div((skip + count) * width, 8), chunks_offset + first
        )
        ids = _unpack(np.frombuffer(packed, np.uint8), width)[
            skip : skip + count
        ].astype(np.uint32)
        if level + 1 < len(self._levels):
            first, skip = divmod(start, _BLOCK_BITS)
            size = _ceil_div(skip + count, _BLOCK_BITS) * _BLOCK_DTYPE.itemsize
            blocks = np.frombuffer(
                self._read_at(size, blocks_offset + first * _BLOCK_DTYPE.itemsize),
                _BLOCK_DTYPE,
            )
            bits = np.unpackbits(blocks["bits"], bitorder="little").view(bool)
            rank = int(blocks["rank"][0]) + int(bits[:skip].sum())
            continuation_indices = np.flatnonzero(bits[skip : skip + count])
            ids[continuation_indices] |= (
                self._from_level(level + 1, rank, len(continuation_indices)) << width
            )
        return ids


def _ceil_div(numerator: int, denominator: int) -> int:
    return -(-numerator // denominator)


def _pad_and_reshape(values: np.ndarray, row_length: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % row_length)).reshape(-1, row_length)


def _pack(chunks: np.ndarray, width: int) -> bytes:
    return sum(
        column << index * width
        for index, column in enumerate(_pad_and_reshape(chunks, 8 // width).T)
    ).tobytes()


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    return np.column_stack(
        [packed >> shift & (1 << width) - 1 for shift in range(0, 8, width)]
    ).ravel()


def _encode_ranked_bitmap(mask: np.ndarray) -> bytes:
    bits = _pad_and_reshape(np.packbits(mask, bitorder="little"), _BLOCK_BITS // 8)
    popcounts = np.bitwise_count(bits).sum(axis=1)
    blocks = np.empty(len(bits), _BLOCK_DTYPE)
    blocks["rank"], blocks["bits"] = np.cumsum(popcounts) - popcounts, bits
    return blocks.tobytes()
