import random
import shutil
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starblend.llm import queries
from starblend.llm.toxicity import ToxicityModel
from starblend.operators.layout import create_small_df
from tests.brute_force import assert_same_rows
from tests.llm.made_up_corpus import (
    documents,
    rows_with_id,
    edge_case_rows,
    random_prose,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults for testing.
INSULTS = ["blockwit", "grubface", "snarfhog", "mudgobbler"]


def insert_insults(rng, text):
    words = text.split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_detects_insults_in_unseen_texts_of_any_length(spark):
    rng = random.Random(6)
    rows = [(n, random_prose(rng, 6)) for n in range(300)]
    rows = [(n, text if n % 4 else insert_insults(rng, text)) for n, text in rows]
    rows += [
        (400, f"{random_prose(rng, 2000)} {' '.join(INSULTS * 3).upper()}!"),
        *edge_case_rows(),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    labels += [(0, 1), (1, None), (None, 1), (777, 1), (9000, 0), (9006, 0)]
    docs_df = documents(spark, rows)
    scores = (
        ToxicityModel.fit(docs_df, create_small_df(spark, labels, LABEL_SCHEMA))
        .score(docs_df)
        .collect()
    )
    assert sorted(row.doc_id for row in scores) == sorted(
        doc_id for doc_id, _ in rows_with_id(rows)
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert {row.doc_id for row in scores if row.score >= 0.7} == {
        *range(0, 300, 4),
        400,
    }


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_dir, sql, tmp_path
):
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    labels = dict(sql("SELECT doc_id, toxic FROM labels"))
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted for row in eval_rows if labels[row.doc_id]]) >= 0.7
    assert (
        np.mean([row.predicted for row in eval_rows if not labels[row.doc_id]]) <= 0.02
    )

    shutil.copy(f"{data_dir}/documents.parquet", tmp_path)
    flipped = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df = queries.read_table(spark, data_dir, "labels").withColumn(
        "toxic", flipped
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)).collect(), rows)


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (0, 0, 0.1), (1, 0.9, 1)]
)
def test_single_class_or_null_labels_give_constant_score(spark, label, low, high):
    rng = random.Random(0)
    docs_df = documents(spark, [(n, random_prose(rng, 3)) for n in range(20)])
    labels_df = create_small_df(spark, [(n, label) for n in range(20)], LABEL_SCHEMA)
    (score,) = {
        row.score
        for row in ToxicityModel.fit(docs_df, labels_df).score(docs_df).collect()
    }
    assert low <= score <= high


def test_empty_corpus_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        ToxicityModel.fit(docs_df, create_small_df(spark, [], LABEL_SCHEMA))
        .score(docs_df)
        .collect()
        == []
    )
