"""Cleaning, tokenization and feature hashing of review text. Everything runs in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_letters, ascii_lowercase, ascii_uppercase

from pyspark.ml.feature import HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The Unicode White_Space characters plus the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Only ASCII whitespace delimits tokens.
TOKEN_DELIMITER_PATTERN = "[\t\n\x0b\x0c\r ]"

# Java regex matches a class of listed Latin-1 characters with one table lookup, but checks ranges
# and non-Latin-1 characters one by one. Moving the latter to a lookbehind is several times faster.
_LATIN1_WHITESPACE = "".join(char for char in WHITE_SPACE if ord(char) < 256)
_NON_LATIN1_WHITESPACE = "".join(char for char in WHITE_SPACE if ord(char) >= 256)
_DISALLOWED_CHAR_PATTERN = (
    f"[^{ascii_letters}{_LATIN1_WHITESPACE}](?<![{_NON_LATIN1_WHITESPACE}])"
)


def _keep_letters_and_spaces(text: Column) -> Column:
    cleaned = F.regexp_replace(
        F.coalesce(text, F.lit("")), _DISALLOWED_CHAR_PATTERN, ""
    )
    return F.btrim(cleaned, F.lit(WHITE_SPACE))


def clean_text(text: Column) -> Column:
    """Keep only ASCII letters and whitespace, then trim and lowercase. Null becomes ''."""
    # Only ASCII letters remain, so the Unicode case tables that lower() loads are not needed.
    return F.translate(_keep_letters_and_spaces(text), ascii_uppercase, ascii_lowercase)


def text_length(text: Column) -> Column:
    """Return the number of Unicode code points, or 0 for null."""
    return F.coalesce(F.length(text), F.lit(0))


def with_tokens(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Tokenize the cleaned ``text``, adding ``tokens`` and ``filtered_tokens`` (no stop words).

    Consecutive delimiters produce an empty token, and an empty text yields a single empty token.
    """
    # The tokenizer lowercases using the JVM locale. "I" is the only locale-sensitive ASCII letter.
    letters = F.replace(_keep_letters_and_spaces(F.col("text")), F.lit("I"), F.lit("i"))
    tokenizer = RegexTokenizer(
        inputCol="_letters",
        outputCol="tokens",
        pattern=TOKEN_DELIMITER_PATTERN,
        minTokenLength=0,
    )
    remover = StopWordsRemover(
        inputCol="tokens",
        outputCol="filtered_tokens",
        stopWords=[word.lower() for word in stop_words],
        caseSensitive=True,
    )
    tokenized = tokenizer.transform(reviews.withColumn("_letters", letters))
    return remover.transform(tokenized).drop("_letters")


def with_terms(reviews: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``terms``: the tokens of ``text`` that are neither empty nor stop words."""
    return (
        with_tokens(reviews, stop_words)
        .withColumn("terms", F.array_remove("filtered_tokens", ""))
        .drop("tokens", "filtered_tokens")
    )


def hash_tokens(df: DataFrame, tokens_col: str, num_features: int) -> DataFrame:
    """Replace a token column with ``term_counts``, the token counts per MurmurHash3 bucket."""
    hasher = HashingTF(
        inputCol=tokens_col, outputCol="term_counts", numFeatures=num_features
    )
    return hasher.transform(df).drop(tokens_col)


def with_term_counts(
    reviews: DataFrame, stop_words: Sequence[str], num_features: int
) -> DataFrame:
    """Add ``term_counts``: the filtered tokens of ``text`` as a sparse vector of bucket counts."""
    tokenized = with_tokens(reviews, stop_words).drop("tokens")
    return hash_tokens(tokenized, "filtered_tokens", num_features)


def bucket_counts(term_counts: Column) -> Column:
    """Convert a sparse ``term_counts`` vector to an array of (bucket, count) structs."""
    sparse = F.unwrap_udt(term_counts)
    return F.arrays_zip(
        sparse["indices"].alias("bucket"), sparse["values"].alias("count")
    )
