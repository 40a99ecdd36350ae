"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length encoding with random access.

Ids are replaced by their frequency rank, and each rank is split into bytes, least significant first. Level 0
stores the first byte of every rank. Its bitmap flags the ranks that have a second byte, level 1 stores only
those bytes, and so on. A rank directory gives the number of set bits before any position, which is the index
of the next byte in the next level. Reading one id accesses one byte, one bitmap word and one count per level.

Binary layout (little-endian, each section padded to a multiple of eight bytes):

    "DAC1", number of distinct ids (u32), size of each of the four levels (u32)
    the distinct ids, most frequent first (u32 each)
    for each non-empty level:
        its bytes
        except for the last level: its bitmap (u64 words), then the set bits before each 512-bit block (u32 each)
"""

import struct
from typing import NamedTuple

import numpy as np

_HEADER, _MAGIC, _MAX_LEVELS = "<4s5I", b"DAC1", 4
_WORDS_PER_RANK_BLOCK = 8
_BITS_PER_RANK_BLOCK = 64 * _WORDS_PER_RANK_BLOCK


def encode(ids: np.ndarray) -> bytes:
    """Encode ids from a zero-based vocabulary."""
    frequencies = np.bincount(ids)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    rank_by_id = np.zeros(len(frequencies), np.uint32)
    rank_by_id[symbols] = np.arange(len(symbols))

    sections, sizes, remaining = [symbols.astype("<u4")], [], rank_by_id[ids]
    while len(remaining):
        sizes.append(len(remaining))
        sections.append(remaining.astype(np.uint8))
        has_next_byte = remaining > 0xFF
        remaining = remaining[has_next_byte] >> 8
        if len(remaining):
            bitmap = np.packbits(
                np.pad(has_next_byte, (0, -len(has_next_byte) % _BITS_PER_RANK_BLOCK)),
                bitorder="little",
            )
            popcounts = (
                np.bitwise_count(bitmap.view("<u8"))
                .reshape(-1, _WORDS_PER_RANK_BLOCK)
                .sum(axis=1)
            )
            sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype("<u4")]
    header = struct.pack(
        _HEADER, _MAGIC, len(symbols), *sizes, *[0] * (_MAX_LEVELS - len(sizes))
    )
    return b"".join(
        [
            header,
            *(section.tobytes() + bytes(-section.nbytes % 8) for section in sections),
        ]
    )


class _Level(NamedTuple):
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def is_marked(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def marks_before(self, positions: np.ndarray) -> np.ndarray:
        block_indices, bit_offsets = np.divmod(positions, _BITS_PER_RANK_BLOCK)
        n_bits = (
            (bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK_BLOCK))
            .clip(0, 64)
            .astype(np.uint64)
        )
        words = self.bitmap.reshape(-1, _WORDS_PER_RANK_BLOCK)[block_indices] & (
            (np.uint64(1) << n_bits) - np.uint64(1)
        )
        return self.directory[block_indices] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )


class DirectCodes:
    """Zero-copy reader for encoded ids stored in bytes or any other buffer."""

    def __init__(self, buffer):
        magic, n_symbols, *sizes = struct.unpack_from(_HEADER, buffer)
        if magic != _MAGIC:
            raise ValueError("these bytes are not directly addressable codes")
        self._buffer = buffer
        self._read = struct.calcsize(_HEADER)
        self._symbols = self._section("<u4", n_symbols)
        self._size = sizes[0]
        self._levels = []
        for size, next_size in zip(sizes, [*sizes[1:], 0]):
            n_rank_blocks = -(-size // _BITS_PER_RANK_BLOCK) if next_size else 0
            chunks = self._section("u1", size)
            bitmap = self._section("<u8", n_rank_blocks * _WORDS_PER_RANK_BLOCK)
            self._levels.append(
                _Level(chunks, bitmap, self._section("<u4", n_rank_blocks))
            )

    def __len__(self) -> int:
        return self._size

    def take(self, positions) -> np.ndarray:
        """Decode only the ids at the given positions."""
        positions = np.asarray(positions, np.int64)
        if len(positions) and not 0 <= positions.min() <= positions.max() < len(self):
            raise IndexError(f"positions must lie between 0 and {len(self) - 1}")
        ranks = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        for level_index, level in enumerate(self._levels):
            ranks[pending] |= (
                level.chunks[positions].astype(np.int64) << 8 * level_index
            )
            if not len(level.bitmap):
                break
            has_next_byte = level.is_marked(positions)
            pending = pending[has_next_byte]
            positions = level.marks_before(positions[has_next_byte])
        return self._symbols[ranks]

    def to_numpy(self) -> np.ndarray:
        """Decode all ids in order. Sequential decoding does not need the rank directory."""
        ranks = np.zeros(0, np.uint32)
        for level in reversed(self._levels):
            high_bits = ranks
            ranks = level.chunks.astype(np.uint32)
            if len(high_bits):
                ranks[
                    np.flatnonzero(
                        np.unpackbits(level.bitmap.view(np.uint8), bitorder="little")
                    )
                ] |= (high_bits << 8)
        return self._symbols[ranks]

    def _section(self, dtype: str, count: int) -> np.ndarray:
        section = np.frombuffer(self._buffer, dtype, count, self._read)
        self._read += section.nbytes + -section.nbytes % 8
        return section
