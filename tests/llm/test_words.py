import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starblend.llm.arrays import batch_slices
from starblend.llm.corpus import SampleSize, sample_training_data
from starblend.llm.linear import LinearModel, SparseRows
from starblend.llm.words import word_hashes
from tests.llm.made_up_corpus import documents, ngrams, words_of

TEXT_FRAGMENTS = [
    "a",
    "A",
    "\xc9",
    "\xe9",
    "\x00",
    "\x1c",
    "\xa0",
    " ",
    "\n",
    "\x0b",
    "b" * 7,
    "c" * 31,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS, n=st.integers(1, 4), offset=st.integers(0, 2))
def test_hashes_match_iff_ngrams_are_equal(texts, n, offset):
    hashed = word_hashes(pa.array(texts, pa.string())[offset:]).ngrams(
        n, short_whole=True
    )
    words = [words_of(text) for text in texts[offset:]]
    expected = [ngrams(row, n) or [tuple(row)] * bool(row) for row in words]
    assert hashed.lengths().tolist() == [len(row) for row in expected]
    pairs = set(zip(hashed.values.tolist(), (gram for row in expected for gram in row)))
    assert (
        len(pairs)
        == len({value for value, _ in pairs})
        == len({gram for _, gram in pairs})
    )


def test_oversized_row_gets_its_own_batch():
    batches = batch_slices(np.array([2, 3, 99, 0, 5, 1]), 5)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_training_sample_respects_row_and_byte_limits_without_truncation(spark):
    docs_df = documents(spark, [(n, "x" * (10 if n % 2 else 400)) for n in range(100)])
    labels_df = spark.range(200).select(
        F.col("id").alias("doc_id"), F.expr("id % 2 = 1 AS label")
    )
    sample = sample_training_data(
        docs_df, labels_df, SampleSize(documents=7, total_bytes=1000)
    )
    assert sorted(map(len, sample["text"].to_pylist())) == [10] * 7 + [400] * 2


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(200, 6)) * (rng.random((200, 6)) < 0.5)
    targets = rng.dirichlet([0.3] * 3, 200)
    features = SparseRows.from_dense(dense)
    model = LinearModel.fit(features, targets, penalty=0.5)
    errors = (model.probabilities(features) - targets)[:, 1:]
    assert dense.T @ errors + 0.5 * model.weights == pytest.approx(
        np.zeros((6, 2)), abs=0.05
    )
