import math
import sys
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starblend.functions.text import WHITE_SPACE, clean_text, with_tokens
from starblend.queries import text
from tests import brute_force
from tests.brute_force import assert_same_rows
from tests.made_up_shop import EDGE_CASE_TEXTS


def test_whitespace_matches_python_isspace():
    assert set(WHITE_SPACE) == {
        chr(n) for n in range(sys.maxunicode + 1) if chr(n).isspace()
    }


def test_cleaning_and_tokenization_handle_unicode_in_any_position(spark):
    characters = [chr(n) for n in [*range(0x3100), 0xFEFF, 0x1F600, 0x12000]]
    texts = [f"{c}A{c}{c}b{c}" for c in characters] + EDGE_CASE_TEXTS + [None]
    df = with_tokens(
        spark.createDataFrame(list(enumerate(texts)), "id int, text string"), ["B"]
    )
    cleaned = clean_text(F.col("text"))
    actual = df.select(
        "id", cleaned, clean_text(cleaned), "tokens", "filtered_tokens"
    ).collect()
    assert_same_rows(
        actual,
        [
            (
                n,
                *[brute_force.clean(t)] * 2,
                brute_force.tokens(t),
                brute_force.tokens(t, ["B"]),
            )
            for n, t in enumerate(texts)
        ],
    )


def test_tfidf_features_match_brute_force(shop):
    term_freqs = {
        review_id: Counter(
            map(brute_force.bucket, brute_force.tokens(body, shop.stop_words))
        )
        for review_id, body in zip(shop.reviews.review_id, shop.reviews.text)
    }
    doc_freqs = Counter(bucket for buckets in term_freqs.values() for bucket in buckets)
    expected = [
        (
            review_id,
            bucket,
            tf,
            tf * math.log((len(term_freqs) + 1) / (doc_freqs[bucket] + 1)),
        )
        for review_id, buckets in term_freqs.items()
        for bucket, tf in buckets.items()
    ]
    assert_same_rows(shop.rows(text.hashed_tfidf_features), expected)


def count_term_occurrences(texts, stop_words):
    return Counter(
        term for t in texts for term in brute_force.tokens(t, stop_words) if term
    )


def test_bucket_collisions_match_brute_force(shop):
    buckets = defaultdict(dict)
    for term, count in count_term_occurrences(
        shop.reviews.text, shop.stop_words
    ).items():
        buckets[brute_force.bucket(term)][term] = count
    expected = []
    for bucket in range(1000):
        terms = buckets[bucket]
        top = min(terms, key=lambda term: (-terms[term], term), default=None)
        total = sum(terms.values())
        expected.append(
            (bucket, len(terms), total, top, terms[top] / total if terms else None)
        )
    assert_same_rows(shop.rows(text.hash_bucket_collisions), expected)


def test_frequent_terms_are_within_error_bounds(shop):
    actual = shop.rows(text.approx_frequent_terms)
    is_positive = shop.reviews.rating >= 4
    for sentiment, mask in (("positive", is_positive), ("negative", ~is_positive)):
        counts = count_term_occurrences(shop.reviews.text[mask], shop.stop_words)
        estimates = {term: count for label, term, count in actual if label == sentiment}
        assert {t for t, n in counts.items() if n >= 0.005 * counts.total()} <= set(
            estimates
        )
        for term, estimate in estimates.items():
            assert counts[term] >= 0.004 * counts.total()
            assert abs(estimate - counts[term]) <= 0.001 * counts.total()
