"""A weakly supervised document quality classifier that requires no labelled data.

Heuristic labelling functions vote 'good' or 'junk' on the documents they match and abstain on the
rest. Because their coverage overlaps, their accuracies can be inferred from how often they agree.
Expectation-maximisation (EM) estimates these accuracies from the votes on all documents, as in
Ratner et al., "Data programming" (2016). The resulting probabilistic labels train a linear model
on hashed words and word shapes, which also scores documents that no labelling function covers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.functions.numeric import array_literal
from starblend.llm.corpus import (
    SampleSize,
    stored_steps,
    make_text_udf,
    select_texts,
    sample_training_data,
)
from starblend.llm.linear import LinearModel, SparseRows
from starblend.llm.text_style import TextStyle, hashed_features
from starblend.llm.words import text_batch_slices
from starblend.reporting import log_metrics

GOOD, JUNK = 1, -1
KEEP_THRESHOLD = 0.5
TRAINING_SAMPLE = SampleSize(documents=2000, total_bytes=4 * 2**20)

_REG_PARAM = 0.1
# Features are many times larger than the input text until duplicate entries are summed.
_TRAINING_BATCH_BYTES = 2**18
_EM_ITERATIONS = 200
# A prior of 7 correct votes out of 10 per labelling function breaks the symmetry between classes.
_PRIOR_RIGHT, _PRIOR_VOTES = 7.0, 10.0


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that assigns the label ``vote`` to texts matching the ``applies`` predicate."""

    name: str
    vote: int
    applies: Callable[[TextStyle], np.ndarray]


LABELLING_FUNCTIONS = (
    LabellingFunction("shouting", JUNK, lambda style: style.capitals > 0.5),
    LabellingFunction("exclaiming", JUNK, lambda style: style.exclamations > 0.25),
    LabellingFunction("many_symbols", JUNK, lambda style: style.symbols > 0.15),
    LabellingFunction("few_letters", JUNK, lambda style: style.letters < 0.8),
    LabellingFunction("few_plain_words", JUNK, lambda style: style.plain < 0.6),
    LabellingFunction("letterless_words", JUNK, lambda style: style.letterless > 0.3),
    LabellingFunction("stuttering", JUNK, lambda style: style.stutters > 0.25),
    LabellingFunction(
        "one_word_dominates",
        JUNK,
        lambda style: (style.top_word > 0.25) & (style.words >= 20),
    ),
    LabellingFunction("repetitive", JUNK, lambda style: style.distinct_pairs < 0.4),
    LabellingFunction("plain_words", GOOD, lambda style: style.plain > 0.8),
    LabellingFunction(
        "sentences", GOOD, lambda style: (style.sentences > 0.03) & (style.plain > 0.5)
    ),
    LabellingFunction(
        "mostly_letters",
        GOOD,
        lambda style: (style.letters > 0.92) & (style.stutters < 0.1),
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and the estimated accuracy of each labelling function."""

    good_share: float
    accuracies: Mapping[str, float]

    @classmethod
    def fit(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model with EM from the document count for each vote pattern.

        Each pattern is a bitmask in which bit ``i`` is set if labelling function ``i`` voted.
        """
        votes = _decode_votes(patterns)
        names = [lf.name for lf in LABELLING_FUNCTIONS]
        model = cls(0.5, dict.fromkeys(names, _PRIOR_RIGHT / _PRIOR_VOTES))
        for _ in range(_EM_ITERATIONS):
            expected_good = model.posterior(patterns) * counts
            expected_correct = expected_good @ (votes == GOOD) + (
                counts - expected_good
            ) @ (votes == JUNK)
            accuracies = (expected_correct + _PRIOR_RIGHT) / (
                counts @ (votes != 0) + _PRIOR_VOTES
            )
            good_share = float(expected_good.sum() + 1) / float(counts.sum() + 2)
            model = cls(good_share, dict(zip(names, accuracies.tolist())))
        return model

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good for each vote pattern."""
        probs = np.array([self.good_share, *self.accuracies.values()])
        prior_log_odds, *weights = np.log(probs / (1 - probs))
        return 1 / (1 + np.exp(-prior_log_odds - _decode_votes(patterns) @ weights))


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer over hashed features, together with the label model used to train it."""

    labels: LabelModel
    scorer: LinearModel

    @classmethod
    def fit(
        cls, documents: DataFrame, sample_size: SampleSize = TRAINING_SAMPLE
    ) -> QualityModel:
        """Fit the label model on all documents, then the scorer on a sample.

        The sample is limited to ``sample_size`` per class.
        """
        with stored_steps(documents.sparkSession) as scratch:
            pattern = make_text_udf(vote_patterns, "int")("text").alias("pattern")
            doc_votes = scratch.store(
                select_texts(documents).select("doc_id", pattern), "votes"
            ).dropna()
            pattern_counts = np.array(
                sorted(doc_votes.groupBy("pattern").count().collect()), np.int64
            )
            label_model = LabelModel.fit(*pattern_counts.reshape(-1, 2).T)
            log_metrics(
                "quality labellers",
                good_share=label_model.good_share,
                **label_model.accuracies,
            )

            posteriors = array_literal(
                label_model.posterior(np.arange(2 ** len(LABELLING_FUNCTIONS))).tolist()
            )
            prob_good = posteriors[F.col("pattern")]
            examples = doc_votes.where("pattern != 0").withColumns(
                {"good": prob_good, "label": prob_good >= 0.5}
            )
            sample = sample_training_data(documents, examples, sample_size)

        texts = sample["text"].combine_chunks()
        prob_good = sample["good"].to_numpy()
        batch_slices = [slice(0), *text_batch_slices(texts, _TRAINING_BATCH_BYTES)]
        feature_batches = (
            hashed_features(texts[batch_slice]) for batch_slice in batch_slices
        )
        targets = np.stack([1 - prob_good, prob_good], axis=1)
        return cls(
            label_model,
            LinearModel.fit(SparseRows.stacked(feature_batches), targets, _REG_PARAM),
        )

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each in-memory text is good, or 0 if it has no words."""
        features = hashed_features(texts)
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        return pa.array(self.scorer.probabilities(features)[:, 1] * has_words)

    def column(self, text: Column | str = "text") -> Column:
        """Return a column expression that applies ``measure`` to ``text``."""
        return make_text_udf(self.measure, "double")(text)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return a ``score`` in [0, 1] and a ``keep`` flag for each row with a non-null ``doc_id``.

        The score depends only on the full text, so duplicate rows get the same score. Text that is
        null or has no words scores 0. ``KEEP_THRESHOLD`` is inclusive. Empty input returns no rows.
        """
        scored = select_texts(documents).select("doc_id", self.column().alias("score"))
        return scored.withColumn("keep", F.col("score") >= KEEP_THRESHOLD)

    def filter(self, documents: DataFrame) -> DataFrame:
        """Return the full rows that have a ``doc_id`` and score at least ``KEEP_THRESHOLD``."""
        return documents.where(
            F.isnotnull("doc_id") & (self.column() >= KEEP_THRESHOLD)
        )


def vote_patterns(texts: pa.Array) -> pa.Array:
    """Return a bitmask of the labelling functions matching each text; null if it has no words."""
    style = TextStyle.of(texts)
    bits = [lf.applies(style) << bit for bit, lf in enumerate(LABELLING_FUNCTIONS)]
    return pa.array(np.sum(bits, axis=0), pa.int32(), mask=style.words == 0)


def _decode_votes(patterns: np.ndarray) -> np.ndarray:
    has_voted = patterns[:, None] >> np.arange(len(LABELLING_FUNCTIONS)) & 1
    return has_voted * [lf.vote for lf in LABELLING_FUNCTIONS]
