"""Vectorised word tokenisation and hashing for batches of texts.

Operators compare words and n-grams by their 64-bit hashes. Two distinct values collide
with probability 1 in 2**64.
"""

import string
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.arrays import get_values_and_offsets, mix64

# Lookup tables marking which bytes are part of a word. All non-ASCII characters count as word characters.
NON_SPACE_TABLE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
).view(np.int64)
_LONG_WORD_BYTES = 48
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, concatenated in one buffer with A to Z lower-cased. Null texts have no words."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes) -> "Words":
        buffer, text_starts = get_values_and_offsets(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        data = buffer.tobytes().lower() + b" " * 8
        in_word = np.frombuffer(b"\0" + data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        return cls(
            data,
            text_starts,
            boundaries[::2].copy(),
            boundaries[1::2] - boundaries[::2],
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def words_left(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_beginnings(self.lengths)

    def hash_beginnings(self, lengths: np.ndarray) -> np.ndarray:
        """Hash the first `lengths` bytes of each word in 8-byte blocks."""
        blocks = np.ndarray(len(self.data) - 7, "<i8", self.data, strides=(1,))
        hashes = mix64(
            (lengths * _HASH_MULTIPLIER)
            ^ (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    blocks[self.starts[pending] + offset]
                    & _LOW_BYTE_MASKS[remaining.clip(max=8)]
                )
            )
            pending = pending[remaining > 8]
        for idx in pending:
            digest = blake2b(
                self.data[self.starts[idx] : self.starts[idx] + lengths[idx]],
                digest_size=8,
            )
            hashes[idx] = int.from_bytes(digest.digest(), signed=True)
        return hashes

    def grams(self, n_words: int) -> np.ndarray:
        """Hash the n-gram of `n_words` words starting at each word, truncated at the end of its text."""
        padded = np.concatenate([self.hashes, np.zeros(n_words, np.int64)])
        ngram_hashes = self.hashes.copy()
        for offset in range(1, n_words):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes += padded[offset : offset + len(ngram_hashes)] * (
                self.words_left > offset
            )
        return mix64(ngram_hashes)

    def character_offsets(self, row: int, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code-point offsets within the text at index `row`."""
        text = np.frombuffer(self.data, np.uint8)[
            self.text_starts[row] : self.text_starts[row + 1]
        ]
        return np.cumsum(text & 0xC0 != 0x80)[byte_offsets - self.text_starts[row]] - 1
