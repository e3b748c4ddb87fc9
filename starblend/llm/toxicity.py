"""Compression-based toxicity scoring, with one zstandard dictionary per class.

Labels are document-level, and even a toxic document consists mostly of non-toxic words. The toxic
dictionary is therefore trained only on discriminative words, and the words in a window are
compressed individually so that many small chance savings do not mask the few significant ones.
A window's gain is the total bytes saved by using the toxic dictionary instead of the ordinary one,
counting only words whose savings meet a threshold. The threshold and the mapping from gains to
probabilities are calibrated on held-out documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
)
from starblend.llm.corpus import (
    SampleSize,
    make_text_udf,
    select_texts,
    sample_training_data,
)
from starblend.llm.linear import LinearModel, SparseRows, cross_entropy
from starblend.llm.words import WHITESPACE_AND_PUNCTUATION, Words, text_bytes

WINDOW_WORDS = 100
DICTIONARY_BYTES = 110 * 2**10
TRAINING_SAMPLE = SampleSize(documents=2000, total_bytes=6 * 2**20)

_COMPRESSION_LEVEL = 5
_MIN_SAMPLES, _MIN_SAMPLE_BYTES = 8, 512
_FOLDS = 4
_THRESHOLDS = range(1, 9)
_REG_PARAM = 0.1
# A word is flagged as toxic if one of its prefixes meets both the minimum log-likelihood ratio
# and the minimum ratio of its frequency in toxic documents to that in non-toxic documents.
_STEM_BYTES = range(4, 13)
_MIN_EVIDENCE = 7.0
_MIN_RATE_RATIO = 15.0
# zstandard stores very short inputs uncompressed. Compressible padding forces a match search.
_PADDING = bytes(32)
_SHIFT_PER_POSITION = 7


@dataclass(frozen=True)
class _EncodedTexts:
    """Texts encoded as rows of indices into a vocabulary of space-padded words.

    Each byte is offset according to its position in the word, so a prefix does not match the
    middle of an unrelated, harmless word, or vice versa.
    """

    texts: RaggedArray
    spellings: list[bytes]
    hashes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> _EncodedTexts:
        words = Words.split(text_bytes(texts), WHITESPACE_AND_PUNCTUATION)
        hashes = words.hashes()
        encoded = pa.array(hashes.values).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        token_indices = np.empty(len(encoded.dictionary), np.int64)
        token_indices[word_ids] = np.arange(len(word_ids))
        starts = words.starts.values[token_indices]
        lengths = words.ends[token_indices] - starts + 2
        vocab = RaggedArray(
            np.pad(words.folded, 1)[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )
        vocab.values[vocab.bounds[:-1]] = vocab.values[vocab.bounds[1:] - 1] = ord(" ")
        shifted = (
            (vocab.values + _SHIFT_PER_POSITION * vocab.positions())
            .astype("u1")
            .tobytes()
        )
        spellings = [
            shifted[start:end] for start, end in pairwise(vocab.bounds.tolist())
        ]
        return cls(RaggedArray(word_ids, hashes.bounds), spellings, hashes)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries for toxic and non-toxic text. Either may be empty."""

    toxic: bytes
    ordinary: bytes

    def savings(self, tokens: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per token by the toxic dictionary relative to the ordinary one."""
        padded = [token + _PADDING for token in tokens]
        return _compressed_lengths(self.ordinary, padded) - _compressed_lengths(
            self.toxic, padded
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with dictionaries, a per-word savings threshold and a calibration curve."""

    dictionaries: CompressionDictionaries
    threshold: int
    curve: LinearModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        sample_size: SampleSize = TRAINING_SAMPLE,
    ) -> ToxicityModel:
        """Fit on up to ``sample_size`` per class in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

        Null labels and labels with no matching document are ignored. If no labels remain, every
        score is 0.5.
        """
        binary_labels = labels.select(
            "doc_id", (F.col("toxic").cast("int") == 1).alias("label")
        )
        sample = sample_training_data(documents, binary_labels, sample_size)
        return cls.fit_sample(
            sample["text"].combine_chunks(), sample["label"].to_numpy()
        )

    @classmethod
    def fit_sample(cls, texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
        """Fit the model on an in-memory sample."""
        encoded = _EncodedTexts.of(texts)
        # Drop near-duplicates, otherwise their rare words would all appear predictive of a class.
        shingles = encoded.hashes.ngrams(5, short_whole=True)
        min_hashes = shingles.reduce(np.minimum, shingles.values)
        fold_ids = np.full(len(texts), -1)
        for class_rows in (np.flatnonzero(is_toxic), np.flatnonzero(~is_toxic)):
            unique_rows = class_rows[
                np.unique(min_hashes[class_rows], return_index=True)[1]
            ]
            fold_ids[unique_rows] = np.arange(len(unique_rows)) % _FOLDS
        train_mask = fold_ids >= 0

        out_of_fold_savings = np.zeros(len(encoded.texts.values), np.int64)
        for fold in range(_FOLDS):
            dictionaries = _train_dictionaries(
                encoded, is_toxic, train_mask & (fold_ids != fold)
            )
            holdout_mask = encoded.texts.per_value(fold_ids == fold)
            word_ids, inverse = np.unique(
                encoded.texts.values[holdout_mask], return_inverse=True
            )
            savings = dictionaries.savings(
                [encoded.spellings[word_id] for word_id in word_ids]
            )
            out_of_fold_savings[holdout_mask] = savings[inverse]

        targets = np.eye(2)[is_toxic[train_mask].astype(int)]
        trials = []
        for threshold in _THRESHOLDS:
            gains = _window_gains(
                replace(encoded.texts, values=out_of_fold_savings), threshold
            )
            features = _build_features(gains[train_mask])
            curve = LinearModel.fit(features, targets, _REG_PARAM)
            trials.append(
                (
                    cross_entropy(curve.probabilities(features), targets),
                    threshold,
                    curve,
                )
            )
        _, threshold, curve = min(trials)
        return cls(_train_dictionaries(encoded, is_toxic, train_mask), threshold, curve)

    def measure(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``score`` and the windowed ``top_gain`` and ``mean_gain`` for in-memory texts."""
        encoded = _EncodedTexts.of(texts)
        savings = self.dictionaries.savings(encoded.spellings)[encoded.texts.values]
        gains = _window_gains(replace(encoded.texts, values=savings), self.threshold)
        scores = self.curve.probabilities(_build_features(gains))[:, 1]
        return pa.StructArray.from_arrays(
            [scores, *gains.T], ["score", "top_gain", "mean_gain"]
        )

    def column(self, text_col: Column | str = "text") -> Column:
        """Apply ``measure`` as a UDF and return a struct column."""
        return make_text_udf(
            self.measure, "score double, top_gain double, mean_gain double"
        )(text_col)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return a ``score`` in [0, 1] and the underlying gains for each row with a ``doc_id``.

        Scores depend only on the full text, so duplicate rows get the same score. Text that is
        null or has no words is scored as zero gain. Empty input produces no rows.
        """
        scored = select_texts(documents).select(
            "doc_id", self.column().alias("toxicity")
        )
        return scored.select("doc_id", "toxicity.*")


def _window_gains(savings: RaggedArray, threshold: int) -> np.ndarray:
    """Return each text's maximum sliding-window gain and mean gain per full window."""
    cumsum = lengths_to_offsets(
        np.where(savings.values >= threshold, savings.values, 0)
    )
    ends = np.arange(len(savings.values)) + 1
    window_sums = (
        cumsum[ends] - cumsum[ends - np.minimum(savings.positions() + 1, WINDOW_WORDS)]
    )
    mean_gain = np.diff(cumsum[savings.bounds]) / np.maximum(
        savings.lengths() / WINDOW_WORDS, 1
    )
    return np.stack([savings.reduce(np.maximum, window_sums), mean_gain], axis=1)


def _build_features(gains: np.ndarray) -> SparseRows:
    return SparseRows.from_dense(np.log1p(gains))


def _train_dictionaries(
    encoded: _EncodedTexts, is_toxic: np.ndarray, train_mask: np.ndarray
) -> CompressionDictionaries:
    is_toxic_token = _flag_toxic_words(encoded, is_toxic, train_mask)[
        encoded.texts.values
    ]

    def build_samples(texts: RaggedArray, mask: np.ndarray) -> list[bytes]:
        rows = (
            texts[row].tolist() for row in np.flatnonzero(mask & (texts.lengths() > 0))
        )
        return [
            b"".join([encoded.spellings[word_id] for word_id in row]) for row in rows
        ]

    toxic = build_samples(encoded.texts.where(is_toxic_token), train_mask & is_toxic)
    ordinary = build_samples(
        encoded.texts.where(~is_toxic_token), train_mask & ~is_toxic
    )
    return CompressionDictionaries(
        _train_dictionary(toxic), _train_dictionary(ordinary)
    )


def _flag_toxic_words(
    encoded: _EncodedTexts, is_toxic: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of vocabulary words with a prefix overrepresented in toxic documents."""
    texts = encoded.texts.where(encoded.texts.per_value(train_mask))
    doc_word_keys = np.sort(texts.rows() << 32 | texts.values)
    rows, word_ids = np.divmod(doc_word_keys[run_bounds(doc_word_keys)[:-1]], 2**32)
    is_toxic_word, in_toxic = np.zeros(len(encoded.spellings), bool), is_toxic[rows]
    doc_freqs = [
        np.bincount(word_ids, mask, len(is_toxic_word))
        for mask in (in_toxic, ~in_toxic)
    ]
    toxic_prior = (in_toxic.sum() + 1) / (len(word_ids) + 2)
    for length in _STEM_BYTES:
        prefixes = pa.array(
            [word[: length + 1] for word in encoded.spellings], pa.binary()
        )
        prefix_ids = prefixes.dictionary_encode().indices.to_numpy()
        toxic, ordinary = (np.bincount(prefix_ids, freqs) for freqs in doc_freqs)
        log_likelihood_ratio = sum(
            count
            * np.log(np.maximum(count, 1) / np.maximum(toxic + ordinary, 1) / expected)
            for count, expected in ((toxic, toxic_prior), (ordinary, 1 - toxic_prior))
        )
        is_overrepresented = toxic / toxic_prior >= _MIN_RATE_RATIO * ordinary / (
            1 - toxic_prior
        )
        is_toxic_word |= (is_overrepresented & (log_likelihood_ratio >= _MIN_EVIDENCE))[
            prefix_ids
        ]
    return is_toxic_word


def _train_dictionary(samples: list[bytes]) -> bytes:
    """Train a dictionary, falling back to a raw-content dictionary if there is too little data."""
    if len(samples) < _MIN_SAMPLES or sum(map(len, samples)) < _MIN_SAMPLE_BYTES:
        return b"".join(samples)[-DICTIONARY_BYTES:] + bytes(8) if samples else b""
    options = {"k": 64, "d": 6, "level": _COMPRESSION_LEVEL, "split_point": 1.0}
    return zstandard.train_dictionary(DICTIONARY_BYTES, samples, **options).as_bytes()


def _compressed_lengths(dictionary: bytes, inputs: Sequence[bytes]) -> np.ndarray:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dict_data, write_dict_id=False
    ).compress
    return np.fromiter(map(len, map(compress, inputs)), np.int64, len(inputs))
