"""Language-agnostic style metrics for text batches: word shapes, repetition and hashed features.

Non-ASCII characters are treated as uncased letters.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starblend.llm.arrays import RaggedArray, mix64, run_bounds
from starblend.llm.linear import SparseRows
from starblend.llm.words import WHITESPACE, Words, text_bytes

FEATURE_BITS = 18

# A word shape is a bitmask: one bit per character class, plus one for repeating the previous word.
_LOWER, _UPPER, _FOREIGN, _DIGIT, _STOP, _BANG, _MARK, _SYMBOL, _REPEAT = (
    1 << np.arange(9)
)
_LETTER = _LOWER | _UPPER | _FOREIGN
_BYTE_CLASSES = np.array([_SYMBOL] * 128 + [_FOREIGN] * 128, np.uint8)
for _characters, _kind in (
    (WHITESPACE, 0),
    (string.ascii_lowercase, _LOWER),
    (string.ascii_uppercase, _UPPER),
    (string.digits, _DIGIT),
    (".?", _STOP),
    ("!", _BANG),
    (",;:'\"()-", _MARK),
):
    _BYTE_CLASSES[list(_characters.encode())] = _kind


@dataclass(frozen=True)
class TextStyle:
    """Per-text style metrics. Unless noted, each is a fraction of the word count, ``words``.

    Attributes:
        letters: The fraction of non-whitespace bytes that are letters.
        plain: Words of letters and common punctuation, excluding all-caps and consecutive repeats.
        capitals: Words with uppercase but no lowercase letters.
        exclamations: Words with an exclamation mark.
        symbols: Words with a character that is rare in prose, such as ``|`` or ``$``.
        letterless: Words without any letters.
        stutters: Words that repeat the previous word.
        sentences: Plain words with a full stop or question mark.
        top_word: Occurrences of the most frequent word.
        distinct_pairs: The ratio of distinct word bigrams to total word bigrams.
    """

    words: np.ndarray
    letters: np.ndarray
    plain: np.ndarray
    capitals: np.ndarray
    exclamations: np.ndarray
    symbols: np.ndarray
    letterless: np.ndarray
    stutters: np.ndarray
    sentences: np.ndarray
    top_word: np.ndarray
    distinct_pairs: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextStyle:
        """Compute style metrics over each full text."""
        byte_classes, words, shapes = _read(texts)
        n_words = np.maximum(words.lengths(), 1)

        def has_any(flags: int) -> np.ndarray:
            return shapes & flags > 0

        def word_fraction(mask: np.ndarray) -> np.ndarray:
            return words.sum(mask) / n_words

        is_all_caps = has_any(_UPPER) & ~has_any(_LOWER)
        is_plain = (
            has_any(_LETTER) & ~is_all_caps & ~has_any(_DIGIT | _SYMBOL | _REPEAT)
        )
        n_letters, n_word_bytes = (
            byte_classes.sum(byte_classes.values & np.uint8(flags) > 0)
            for flags in (_LETTER, 255)
        )
        bigrams = words.ngrams(2, short_whole=True)
        word_counts = _value_counts_per_row(words)
        return cls(
            words=words.lengths(),
            letters=n_letters / np.maximum(n_word_bytes, 1),
            plain=word_fraction(is_plain),
            capitals=word_fraction(is_all_caps),
            exclamations=word_fraction(has_any(_BANG)),
            symbols=word_fraction(has_any(_SYMBOL)),
            letterless=word_fraction(~has_any(_LETTER)),
            stutters=word_fraction(has_any(_REPEAT)),
            sentences=word_fraction(is_plain & has_any(_STOP)),
            top_word=word_counts.reduce(np.maximum, word_counts.values) / n_words,
            distinct_pairs=_value_counts_per_row(bigrams).lengths()
            / np.maximum(bigrams.lengths(), 1),
        )


def hashed_features(texts: pa.Array) -> SparseRows:
    """Return feature-hashed relative frequencies of words, word shapes and shape bigrams."""
    _, words, shapes = _read(texts)
    shapes = RaggedArray(mix64(shapes.astype(np.uint64)), words.bounds)
    families = (words, shapes, shapes.ngrams(2, short_whole=True))
    rows = np.concatenate([family.rows() for family in families])
    buckets = np.concatenate([family.values for family in families]) >> np.uint64(
        64 - FEATURE_BITS
    )
    frequencies = 1 / np.concatenate(
        [family.per_value(family.lengths()) for family in families]
    )
    return SparseRows(
        rows, buckets.view(np.int64), frequencies, (len(words), 2**FEATURE_BITS)
    )


def _read(texts: pa.Array) -> tuple[RaggedArray, RaggedArray, np.ndarray]:
    """Tokenize texts and return per-byte character classes, word hashes and word shapes."""
    data = text_bytes(texts)
    classes = np.frombuffer(
        data.values.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8
    )
    words = Words.split(data)
    hashes = words.hashes()
    is_repeat = (hashes.values == np.roll(hashes.values, 1)) & (hashes.positions() > 0)
    shapes = np.bitwise_or.reduceat(classes, words.starts.values) | is_repeat * _REPEAT
    return RaggedArray(classes, data.bounds), hashes, shapes


def _value_counts_per_row(hashes: RaggedArray) -> RaggedArray:
    """Count the occurrences of each distinct value within each row."""
    keys = np.sort(
        hashes.rows() << 40 | (hashes.values >> np.uint64(24)).view(np.int64)
    )
    runs = run_bounds(keys)
    return RaggedArray.by_row(np.diff(runs), keys[runs[:-1]] >> 40, len(hashes))
