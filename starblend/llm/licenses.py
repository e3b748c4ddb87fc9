"""Detect license notices with a paragraph classifier and confirm them against templates.

A logistic regression on binary unigram and bigram features labels each paragraph with a license
family or 'unknown'. Positive examples are known notices augmented with random word dropout and
corpus text; 'unknown' examples are corpus paragraphs and hard negatives. The temperature and the
'unknown' logit shift are calibrated on held-out examples. A prediction is confirmed if the
paragraph contains most of the bigrams of one of its family's templates.

Paragraphs are split at blank lines and at line breaks that follow the end of a sentence, so a
notice wrapped across several lines remains one paragraph.
"""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.llm import license_notices
from starblend.llm.arrays import RaggedArray, lengths_to_offsets, find, run_bounds
from starblend.llm.corpus import (
    SampleSize,
    make_text_udf,
    select_texts,
    sample_training_data,
)
from starblend.llm.linear import LinearModel, SparseRows, cross_entropy, softmax
from starblend.llm.words import (
    WHITESPACE_AND_PUNCTUATION,
    Words,
    text_bytes,
    word_hashes,
)
from starblend.settings import SEED

UNKNOWN = "unknown"
CONFIRMATION_THRESHOLD = 0.8
BACKGROUND_SAMPLE = SampleSize(documents=300, total_bytes=2**20)

_PARAGRAPH_BREAK = rb"\n(?:(?<=[.!?]\n)|(?<=[.!?][ \r]\n)|[ \t\r]*\n)\s*"
_EXAMPLES_PER_FAMILY = 150
_BACKGROUND_PARAGRAPHS = 2000
_HELD_OUT_SHARE = 0.2
_WORD_DROPOUT_RATE = 0.05
_REG_PARAM = 0.1
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)
_PREFILTER_BITS = 20
_FINDING_SCHEMA = (
    "struct<start_byte bigint, end_byte bigint, family string, probability double, "
    "similarity double, confirmed boolean>"
)


class LicenseTemplates:
    """Known license notices, whose unigrams and bigrams form the classifier's vocabulary."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        self.families = np.array([UNKNOWN, *notices])
        self._classes = np.repeat(
            1 + np.arange(len(notices)), [len(n) for n in notices.values()]
        )
        words = _hash_words(
            [notice for family in notices.values() for notice in family]
        )
        bigrams = words.ngrams(2, short_whole=True)
        self._grams = np.unique(np.concatenate([words.values, bigrams.values]))
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self._sieve[self._grams >> np.uint64(64 - _PREFILTER_BITS)] = True
        self._pairs = np.zeros((len(self._grams), len(words)), bool)
        self._pairs[find(self._grams, bigrams.values), bigrams.rows()] = True

    def features(self, paragraphs: RaggedArray) -> SparseRows:
        """Return binary unigram and bigram features, one row per paragraph."""
        n_features, flat_indices = len(self._grams), []
        for ngrams in (paragraphs, paragraphs.ngrams(2)):
            buckets = (ngrams.values >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
            ngrams = ngrams.where(self._sieve[buckets])
            columns = find(self._grams, ngrams.values)
            flat_indices.append((ngrams.rows() * n_features + columns)[columns >= 0])
        flat_indices = np.sort(np.concatenate(flat_indices))
        rows, columns = np.divmod(
            flat_indices[run_bounds(flat_indices)[:-1]], n_features
        )
        return SparseRows(
            rows, columns, np.ones(len(rows)), (len(paragraphs), n_features)
        )

    def similarities(self, features: SparseRows, rows: np.ndarray) -> np.ndarray:
        """Return the highest fraction of a template's bigrams matched, per given row and family."""
        row_features = RaggedArray.by_row(
            features.columns, features.rows, features.shape[0]
        )
        sizes = self._pairs.sum(axis=0)
        best_scores = np.zeros((len(rows), len(self.families)))
        for row, scores in zip(rows, best_scores):
            np.maximum.at(
                scores,
                self._classes,
                self._pairs[row_features[row]].sum(axis=0) / sizes,
            )
        return best_scores


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated license classifier and the templates used to confirm its predictions."""

    templates: LicenseTemplates
    classifier: LinearModel
    temperature: float = 1.0
    unknown_shift: float = 0.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        notices: Mapping[str, Sequence[str]] | None = None,
        size: SampleSize = BACKGROUND_SAMPLE,
    ) -> LicenseModel:
        """Train on each family's ``notices``, sampling documents up to ``size`` as negatives."""
        labels = documents.select("doc_id", F.lit(False).alias("label"))
        background = sample_training_data(documents, labels, size)[
            "text"
        ].combine_chunks()
        return cls.fit_sample(background, notices or license_notices.templates())

    @classmethod
    def fit_sample(
        cls, background: pa.Array, notices: Mapping[str, Sequence[str]]
    ) -> LicenseModel:
        """Train with in-memory texts as negatives, excluding paragraphs that match a template."""
        templates = LicenseTemplates(notices)
        rng = random.Random(SEED)
        paragraphs = _split_paragraphs(text_bytes(background))
        sampled_rows = rng.sample(
            range(len(paragraphs)), min(len(paragraphs), _BACKGROUND_PARAGRAPHS)
        )
        negatives = [
            paragraphs[row].tobytes().decode(errors="replace") for row in sampled_rows
        ]
        similarities = templates.similarities(
            templates.features(_hash_words(negatives)), np.arange(len(negatives))
        )
        negatives = [
            text
            for text, scores in zip(negatives, similarities)
            if scores.max() < CONFIRMATION_THRESHOLD
        ]

        examples = [(text, 0) for text in negatives]
        for label, texts in enumerate(
            [license_notices.build_negative_examples(), *notices.values()]
        ):
            n_copies = -(-_EXAMPLES_PER_FAMILY // len(texts))
            examples += [
                (_augment_notice(text, negatives, rng), label)
                for text in list(texts) * n_copies
            ]
        rng.shuffle(examples)

        def encode_examples(
            subset: list[tuple[str, int]],
        ) -> tuple[SparseRows, np.ndarray]:
            texts, labels = map(list, zip(*subset))
            return (
                templates.features(_hash_words(texts)),
                np.eye(len(templates.families))[labels],
            )

        n_held_out = int(len(examples) * _HELD_OUT_SHARE)
        model = cls(
            templates,
            LinearModel.fit(*encode_examples(examples[n_held_out:]), _REG_PARAM),
        )
        features, targets = encode_examples(examples[:n_held_out])
        candidates = (
            replace(model, temperature=temperature, unknown_shift=shift)
            for temperature, shift in product(_TEMPERATURES, _UNKNOWN_SHIFTS)
        )
        return min(
            candidates, key=lambda m: cross_entropy(m.probabilities(features), targets)
        )

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return calibrated probabilities for 'unknown' and each license family."""
        margins = self.classifier.margins(features) / self.temperature
        margins[:, 0] += self.unknown_shift
        return softmax(margins)

    def measure(self, texts: pa.Array) -> pa.ListArray:
        """Return findings per in-memory text: paragraphs with a family probability above 0.5."""
        doc_bytes = text_bytes(texts)
        paragraphs = _split_paragraphs(doc_bytes)
        words = Words.split(paragraphs, WHITESPACE_AND_PUNCTUATION).hashes()
        features = self.templates.features(words)
        nonempty_rows, rows = np.unique(features.rows, return_inverse=True)
        features = replace(
            features, rows=rows, shape=(len(nonempty_rows), features.shape[1])
        )

        probabilities = self.probabilities(features)
        hits, classes = np.nonzero(probabilities[:, 1:] > 0.5)
        classes += 1
        similarity = self.templates.similarities(features, hits)[
            np.arange(len(hits)), classes
        ]
        start = paragraphs.bounds[nonempty_rows[hits]]
        end = paragraphs.bounds[nonempty_rows[hits] + 1]
        doc_indices = np.searchsorted(doc_bytes.bounds, start, "right") - 1
        findings = pa.record_batch(
            {
                "start_byte": start - doc_bytes.bounds[doc_indices],
                "end_byte": end - doc_bytes.bounds[doc_indices],
                "family": pa.array(self.templates.families[classes], pa.string()),
                "probability": probabilities[hits, classes],
                "similarity": similarity,
                "confirmed": similarity >= CONFIRMATION_THRESHOLD,
            }
        )
        offsets = lengths_to_offsets(
            np.bincount(doc_indices, minlength=len(texts))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, findings.to_struct_array())

    def column(self, text: Column | str = "text") -> Column:
        """Apply ``measure`` as a UDF and return an array column of findings."""
        return make_text_udf(self.measure, f"array<{_FINDING_SCHEMA}>")(text)

    def scan(self, documents: DataFrame) -> DataFrame:
        """Classify every paragraph of each row with a non-null ``doc_id``.

        Duplicate rows get identical results. A text that is null or has no words yields no
        findings. Empty input returns no rows.

        Returns:
            ``doc_id``; ``license``, the family of the first confirmed finding or else 'unknown';
            all confirmed ``families`` in text order; and the ``findings``, each with its byte
            offsets, ``family``, ``probability``, template ``similarity`` and ``confirmed`` flag.
        """
        scanned = select_texts(documents).select(
            "doc_id", self.column().alias("findings")
        )
        families = F.array_distinct(
            F.filter("findings", lambda finding: finding.confirmed)["family"]
        )
        first_family = F.coalesce(F.get(families, 0), F.lit(UNKNOWN)).alias("license")
        return scanned.select(
            "doc_id", first_family, families.alias("families"), "findings"
        )


def _split_paragraphs(texts: RaggedArray) -> RaggedArray:
    """Split texts into one row per paragraph, reusing the underlying byte buffer."""
    pattern = re.compile(_PARAGRAPH_BREAK)
    bounds = [0]
    for row, start in enumerate(texts.bounds[:-1].tolist()):
        bounds += [
            start + match.end() for match in pattern.finditer(texts[row].tobytes())
        ]
        bounds.append(texts.bounds[row + 1])
    return RaggedArray(texts.values, np.array(bounds))


def _hash_words(texts: Sequence[str]) -> RaggedArray:
    return word_hashes(pa.array(texts, pa.string()), WHITESPACE_AND_PUNCTUATION)


def _augment_notice(notice: str, background: Sequence[str], rng: random.Random) -> str:
    """Apply word dropout to a notice and prepend a corpus paragraph with probability 0.5."""
    words = [word for word in notice.split() if rng.random() >= _WORD_DROPOUT_RATE]
    return " ".join(
        [rng.choice(background), *words] if background and rng.random() < 0.5 else words
    )
