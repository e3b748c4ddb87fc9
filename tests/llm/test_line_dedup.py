import random
from collections import Counter

from pyspark.sql import functions as F

from starblend.llm import line_dedup
from starblend.llm.line_dedup import drop_duplicate_lines, keep_bitmaps
from starblend.session import overridden
from tests.brute_force import assert_same_rows
from tests.llm.made_up_corpus import (
    CONFLICTING_COLUMNS,
    documents,
    fold,
    rows_with_id,
    edge_case_rows,
)


def by_hand(rows):
    def normalize(line):
        return fold(line.strip(" \t\n\x0b\x0c\r"))

    first_doc_ids = {}
    for doc_id, text in sorted(rows_with_id(rows), key=lambda row: row[0]):
        for line in (text or "").split("\n"):
            first_doc_ids.setdefault(normalize(line), doc_id)
    for doc_id, text in rows_with_id(rows):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines)


def test_keeps_duplicate_lines_only_in_first_document(spark, without_broadcasts):
    rng = random.Random(1)
    lines = [
        "A common line",
        " a COMMON line\r",
        "\xa0a common line",
        "nine char",
        "ten chars!",
    ]
    lines += [
        "",
        "\xc9" * 10,
        "\xe9" * 10,
        "\xe9" * 9,
        "Caf\xe9 AU lait",
        "caf\xe9 au lait\x0b",
    ]
    rows = [
        (n - 20, "\n".join(rng.choices(lines, k=rng.randint(1, 6)))) for n in range(60)
    ]
    rows += [
        (n, "The line of a third of all rows") for n in range(100, 700)
    ] + edge_case_rows()
    actual = drop_duplicate_lines(documents(spark, rows))
    assert actual.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(actual.select("doc_id", "text").collect(), by_hand(rows))


def test_stores_only_bitmap_words_with_dropped_lines(spark):
    lines = [f"line number {n}" for n in range(1000)]
    rows = [(1, "\n".join(lines[n] for n in (0, 63, 640))), (2, "\n".join(lines))]
    df = documents(spark, rows)
    (bitmap,) = keep_bitmaps(df).collect()
    assert (bitmap.doc_id, bitmap.keep) == (2, [(0, 2**63 - 2), (9, -2)])
    assert_same_rows(
        drop_duplicate_lines(df).select("doc_id", "text").collect(), by_hand(rows)
    )


def test_hot_key_is_spread_across_range_partitions_without_python_udfs(spark, capsys):
    text = F.expr(
        "IF(id % 3 = 0, 'the one hot line', 'line number ' || id % 1000) AS text"
    )
    lines_df = line_dedup._hash_lines(
        spark.range(6000).select(F.expr("id AS doc_id"), text), 10
    )
    with overridden(spark, {"spark.sql.shuffle.partitions": "32"}):
        duplicates_df = line_dedup._find_duplicate_lines(lines_df)
        duplicates_df.explain()
        partition_sizes = Counter(
            pid for (pid,) in duplicates_df.select(F.spark_partition_id()).collect()
        )
    plan = capsys.readouterr().out
    assert plan.split("Exchange ")[1].startswith("rangepartitioning")
    assert "Python" not in plan and "Arrow" not in plan
    assert max(partition_sizes.values()) < 6000 / 10


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []
