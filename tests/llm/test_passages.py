import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starblend.llm import queries, span_join
from starblend.llm.arrays import RaggedArray, lengths_to_offsets, argsort_hashes, mix64
from starblend.llm.compact_windows import (
    compact_windows,
    find_matching_runs,
    overlaps,
    encode_shingles,
)
from starblend.llm.passages import (
    PassageSettings,
    find_duplicate_passages,
    remove_passages,
)
from tests.brute_force import assert_same_rows
from tests.llm.made_up_corpus import (
    documents,
    rows_with_id,
    random_words,
    ngrams,
    edge_case_rows,
    words_of,
)


@settings(deadline=None, database=None)
@given(rows=st.lists(st.lists(st.integers(0, 12), max_size=40)), span=st.integers(1, 8))
def test_compact_windows_assign_min_hash_to_each_span(rows, span):
    values = mix64(np.array(sum(rows, []), np.uint64))
    segments = RaggedArray(
        values, lengths_to_offsets(np.array([len(row) for row in rows], int))
    )
    (unit_windows,) = compact_windows(segments, 1, n_hashes=1)
    hashes = RaggedArray(unit_windows.signatures, segments.bounds)
    expected = [
        min(gram)
        for row in range(len(rows))
        for gram in ngrams(list(hashes[row]), span)
    ]
    (windows,) = compact_windows(segments, span, n_hashes=1)
    assert list(np.repeat(windows.signatures, windows.n_spans)) == expected


def make_corpus_with_shared_passages():
    rng = random.Random(5)
    passage = random_words(rng, 120)
    long_passage = random_words(rng, 2500)

    def add_filler(*parts):
        return " ".join(
            sum(([*random_words(rng, 70), *part] for part in parts), []) + ["end"]
        )

    texts = [
        add_filler(passage, long_passage),
        add_filler(passage[30:80]).upper().replace("\xc9", "\xe9"),
        add_filler(passage[:40]),
        add_filler([*passage[:60], "changed", *passage[61:]]),
        add_filler([*passage[:60], "added", *passage[60:]], passage),
        add_filler([word if n % 12 else "often" for n, word in enumerate(passage)]),
        "\n".join(long_passage[700:]),
        add_filler(*[random_words(rng, 60)] * 2),
        "again " * 300,
        " again\t" * 200,
    ]
    return [
        *enumerate(texts),
        *((n, add_filler(passage[:55])) for n in range(100, 140)),
    ]


def test_removes_spans_matching_an_earlier_document(spark, without_broadcasts):
    rows = make_corpus_with_shared_passages()
    docs_df = documents(spark, rows + edge_case_rows())
    actual = remove_passages(docs_df, find_duplicate_passages(docs_df)).collect()
    removed = {
        row.doc_id: {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        for row in actual
    }

    span_index = {}
    for doc_id, text in rows:
        spans = [frozenset(span) for span in ngrams(ngrams(words_of(text), 5), 46)]
        near, exact = set(), set()
        for start, span in enumerate(spans):
            earlier = set().union(
                *(span_index.get(shingle, ()) for shingle in sorted(span)[:10])
            )
            if any(len(span & other) >= 0.8 * len(span | other) for other in earlier):
                near.update(range(start, start + 50))
            if span in earlier:
                exact.update(range(start, start + 50))
        assert exact <= removed[doc_id] <= near
        assert len(removed[doc_id]) >= 0.9 * len(near)
        for span in spans:
            for shingle in span:
                span_index.setdefault(shingle, set()).add(span)
    assert [doc_id for doc_id in range(10) if removed[doc_id]] == [1, 3, 4, 6, 9]
    assert not any(removed[doc_id] for doc_id, _ in rows_with_id(edge_case_rows()))

    expected = []
    for doc_id, text in rows_with_id(rows + edge_case_rows()):
        start, *words = re.split(r"(?<![^ \t-\r])(?=[^ \t-\r])", text or "")
        kept_text = "".join(
            word for pos, word in enumerate(words) if pos not in removed[doc_id]
        )
        expected.append((doc_id, len(words), len(removed[doc_id]), start + kept_text))
    assert_same_rows([(*row[:3], row.kept_text) for row in actual], expected)


def removed_words(passages_df):
    removed = {}
    for passage in passages_df.collect():
        removed.setdefault(passage.doc_id, set()).update(
            range(passage.start, passage.end)
        )
    return removed


def test_earlier_fragments_do_not_mask_duplicate_passages(spark):
    passage = random_words(random.Random(8), 90)
    fragments = [passage[start : start + 30] for start in range(0, 61, 20)]
    edited = [*passage[:45], "changed", *passage[46:]]
    texts = [*fragments, passage, passage[20:70], edited, passage]
    docs_df = documents(spark, list(enumerate(map(" ".join, texts))))
    removed = removed_words(find_duplicate_passages(docs_df))
    assert removed.keys() == {5, 6, 7}
    assert removed[5] == set(range(50)) and removed[7] == set(range(90))
    assert len(removed[6]) >= 80


@pytest.mark.parametrize("shingle_words", [2, 12])
def test_deduplicates_spans_across_documents_with_small_vocabulary(
    spark, shingle_words
):
    rng = random.Random(3)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(5, 90)))) for n in range(60)]
    exact_config = PassageSettings(
        min_words=12, shingle_words=shingle_words, min_percent=100
    )
    passages = find_duplicate_passages(documents(spark, rows), exact_config).collect()
    matched = {
        (row.doc_id, start)
        for row in passages
        for start in range(row.start, row.end - 11)
    }
    spans = {
        (doc_id, start): span
        for doc_id, text in rows
        for start, span in enumerate(ngrams(words_of(text), 12))
    }
    assert matched and matched <= spans.keys()
    remaining = {
        (span, location[0])
        for location, span in spans.items()
        if location not in matched
    }
    assert len(remaining) == len(dict(remaining))


def assert_exact_matching_spans(spark, rows, config):
    locations, encoded_spans, codes = [], [], {}
    for doc_id, text in rows:
        shingles = ngrams(words_of(text), config.shingle_words)
        for start, span in enumerate(ngrams(shingles, config.span)):
            locations.append((doc_id, start))
            encoded_spans.append(
                [codes.setdefault(shingle, len(codes)) for shingle in span]
            )
    membership = np.zeros((len(encoded_spans), len(codes)), np.float32)
    np.put_along_axis(membership, np.array(encoded_spans), 1, axis=1)
    (doc_ids, starts), sizes = np.array(locations).T, membership.sum(axis=1)
    sources = {}
    for offset in range(0, len(encoded_spans), 1000):
        for span, overlap in enumerate(
            membership[offset : offset + 1000] @ membership.T, offset
        ):
            is_similar = 100 * overlap >= config.min_percent * (
                sizes + sizes[span] - overlap
            )
            if len(earlier := np.flatnonzero(is_similar & (doc_ids < doc_ids[span]))):
                sources[locations[span]] = earlier

    actual = [
        ((row.doc_id, start), row)
        for row in find_duplicate_passages(documents(spark, rows), config).collect()
        for start in range(row.start, row.end - config.min_words + 1)
    ]
    matched = {location for location, _ in actual}
    assert len(matched) == len(sources) > 0
    assert matched == sources.keys()
    for location, row in actual:
        source_starts = starts[
            sources[location][doc_ids[sources[location]] == row.source_doc_id]
        ]
        assert any(
            (row.source_start <= source_starts)
            & (source_starts + config.min_words <= row.source_end)
        )


def test_matches_every_boilerplate_variant_to_its_source(spark):
    rng = random.Random(11)
    # Synthetic boilerplate with three placeholders that each take one of 60 values.
    template, rows = random_words(rng, 60), []
    for doc_id in range(1000):
        for pos in (16, 29, 42):
            template[pos] = f"value{rng.randrange(60)}"
        rows.append((doc_id, " ".join(template)))
    assert_exact_matching_spans(spark, rows, PassageSettings())


def test_spans_with_unequal_shingle_sets_match_across_tiles(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr("starblend.llm.span_join.TILE_PIECES", 16)
    rng = random.Random(12)
    rows = [
        (n, " ".join(rng.choices("abc", (5, 2, 1), k=rng.randint(5, 70))))
        for n in range(80)
    ]
    relaxed_config = PassageSettings(min_words=16, shingle_words=3, min_percent=70)
    assert_exact_matching_spans(spark, rows, relaxed_config)


def test_removes_exact_duplicate_spans_from_realistic_documents(spark, data_dir, sql):
    actual = {
        row.doc_id: row
        for row in queries.deduplicated_passages(spark, data_dir).collect()
    }
    seen, n_duplicates, n_missed = set(), 0, 0
    for doc_id, text in sql("SELECT doc_id, text FROM documents ORDER BY 1"):
        spans = [hash(span) for span in ngrams(words_of(text), 50)]
        expected = {
            n + offset
            for n, span in enumerate(spans)
            if span in seen
            for offset in range(50)
        }
        removed = {
            pos for row in actual[doc_id].passages for pos in range(row.start, row.end)
        }
        assert removed or not expected
        n_duplicates = n_duplicates + len(expected)
        n_missed = n_missed + len(expected - removed)
        seen.update(spans)
    assert n_duplicates > 10_000 and n_missed == 0


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")]], ids=["no rows", "short"]
)
def test_removes_nothing_when_there_are_no_spans(spark, rows):
    docs_df = documents(spark, rows)
    actual = remove_passages(docs_df, find_duplicate_passages(docs_df)).collect()
    assert_same_rows(
        actual, [(n, len(words_of(text)), 0, [], text or "") for n, text in rows]
    )


@settings(deadline=None, database=None)
@given(
    shingles=st.lists(st.integers(0, 9), min_size=8, max_size=20),
    span=st.integers(1, 8),
)
def test_overlaps_returns_intersection_and_union_sizes(shingles, span):
    sets = [set(gram) for gram in ngrams(shingles, span)]
    starts, other_starts = np.indices((len(sets), len(sets))).reshape(2, -1)
    sizes = overlaps(
        encode_shingles(mix64(np.array(shingles, np.uint64))),
        starts,
        other_starts,
        span,
    )
    expected = [
        [len(left & right), len(left | right)] for left in sets for right in sets
    ]
    assert sizes.T.tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 2**64 - 1), st.sampled_from([0, 1, 2, 2**62])))
)
def test_argsort_hashes_handles_equal_leading_bits(pairs):
    hashes, groups = np.array(pairs, np.uint64).reshape(-1, 2).T
    for keys in (hashes, mix64(hashes)):
        assert list(argsort_hashes(keys, groups.astype(np.int64))) == list(
            np.lexsort((keys, groups))
        )


def test_skips_windowing_for_segment_identical_to_source(monkeypatch):
    values = mix64(np.arange(200, dtype=np.uint64))
    bounds = np.array([0, 120, 200])
    input_sizes = []
    changed = np.append(values[:-1], np.uint64(7))

    def compact_windows_spy(segments, *args):
        input_sizes.append(len(segments.values))
        return compact_windows(segments, *args)

    monkeypatch.setattr(
        "starblend.llm.compact_windows.compact_windows", compact_windows_spy
    )
    runs = find_matching_runs(
        RaggedArray(values, bounds), RaggedArray(changed, bounds), 46, 12, 6, 80
    )
    assert sorted(zip(*runs.values())) == [
        (0, 0, 74, 0, 74, 1.0),
        (1, 0, 34, 0, 34, 45 / 47),
    ]
    assert input_sizes == [80, 80]


def test_prefix_postings_exclude_singleton_shingles():
    shingles = np.arange(10).tobytes()
    counts = np.array([1, 1] + [2] * 8, np.int32).tobytes()
    segment = {"stretch_id": 0, "doc_id": 0, "shingles": shingles, "counts": counts}
    postings = span_join._prefixes(pa.RecordBatch.from_pylist([segment]), 10, 80)
    assert postings["signature"].to_pylist() == [2]


@settings(deadline=None, database=None)
@given(rows=st.lists(st.lists(st.integers(0, 2**64 - 1))), offset=st.integers(0, 3))
def test_packed_rows_round_trip_at_any_slice_offset(rows, offset):
    bounds = lengths_to_offsets(np.array([len(row) for row in rows], int))
    unpacked = RaggedArray.of_packed(
        RaggedArray(np.array(sum(rows, []), np.uint64), bounds).packed()[offset:]
    )
    assert [unpacked[row].tolist() for row in range(len(unpacked))] == rows[offset:]
