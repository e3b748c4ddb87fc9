"""Synthetic test documents and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.operators.layout import create_small_df

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "\xe9", "un", "dra", "pel"]
# Column names the operators also use, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "score keep label pattern words document row first text_hash position component_id profile "
    "item_id coverage start passages findings domain epoch n_tokens count"
).split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fold(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", fold(text))


def ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    sentences = (
        " ".join(random_words(rng, rng.randint(5, 14))) for _ in range(num_sentences)
    )
    return "".join(
        f"{sentence.capitalize()}.{rng.choice('   ' + chr(10))}"
        for sentence in sentences
    ).strip()


def edge_case_rows() -> list[tuple]:
    """Return null, empty, blank, short and very long texts, a duplicate row and a null-id row."""
    rng = random.Random(99)
    duplicate_text = random_prose(rng, 9)
    texts = [None, "", " \t\n\x0b\x0c\r", "x", "\N{GRINNING FACE}\x00", "y" * 70_000]
    texts += [random_prose(rng, 3000), duplicate_text]
    return [
        *enumerate(texts, start=9000),
        (9007, duplicate_text),
        (None, duplicate_text),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame of id, text, ``extra_schema`` and conflicting columns."""
    df = create_small_df(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    ).repartition(3)
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def rows_with_id(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[0] is not None]
