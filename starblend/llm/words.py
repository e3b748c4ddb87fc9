"""Vectorised tokenisation and word hashing on the raw UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starblend.llm.arrays import HASH_BASE, RaggedArray, mix64, batch_slices

WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation
# Bytes of text a task processes per batch. Larger documents are never split.
BATCH_BYTES = 3 * 2**20

_SPACE_BYTE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Words up to this length use vectorised hashing in 8-byte chunks.
_SHORT_WORD_BYTES = 64


def text_batch_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices that split a text column into batches by byte size."""
    return batch_slices(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts.

    Attributes:
        folded: Concatenated text bytes, with A-Z lowercased and separators replaced by spaces.
        starts: Start byte offset of each word, grouped by text.
        ends: Exclusive end byte offset of each word.
    """

    folded: np.ndarray
    starts: RaggedArray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: RaggedArray, separators: str = WHITESPACE) -> Words:
        """Split texts into non-empty words on the ASCII ``separators``."""
        translation_table = bytes.maketrans(
            (string.ascii_uppercase + separators).encode(),
            (string.ascii_lowercase + " " * len(separators)).encode(),
        )
        folded = np.frombuffer(
            texts.values.tobytes().translate(translation_table), np.uint8
        )
        is_word_byte = folded != _SPACE_BYTE
        continues_word = np.zeros(len(folded) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            folded, RaggedArray(starts, np.searchsorted(starts, texts.bounds)), ends
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, grouped by text."""
        padded = np.concatenate([self.folded, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.folded), "<u8", padded, strides=(1,))
        starts = self.starts.values
        lengths = self.ends - starts
        first_chunk = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(first_chunk ^ lengths.astype(np.uint64) * HASH_BASE)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(self.folded[starts[i] : self.ends[i]])
        return RaggedArray(hashes, self.starts.bounds)


def word_hashes(texts: pa.Array, separators: str = WHITESPACE) -> RaggedArray:
    """Tokenise each text and return a 64-bit hash per word, ignoring ASCII case."""
    return Words.split(text_bytes(texts), separators).hashes()
