"""Tests for word- and byte-level substring deduplication against a brute-force reference."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spotheat.llm import arrays
from spotheat.llm.exchange import Routing
from spotheat.llm.repeated_bytes import (
    _Fragments,
    _minimizers,
    _route_candidate_fragments,
    remove_repeated_bytes,
)
from spotheat.llm.repeated_words import remove_repeated_words
from spotheat.llm.suffix_array import longest_previous_factors, sort_suffixes
from tests.llm.samples import (
    collect_row_counts,
    find_repeated_positions,
    apply_random_edits,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)


def make_overlapping_docs():
    """Build documents in equal thirds: exact duplicates, shared-line texts, and near duplicates or small-vocabulary texts."""
    rng = random.Random(0)
    base_text = generate_text(10, 200)
    shared_line = generate_text(11, 9)
    texts = [generate_text(12, 70)] * 60 + [
        f"{generate_text(100 + n, 12, 4)} {shared_line} {generate_text(200 + n, 12, 4)}"
        for n in range(60)
    ]
    texts += [apply_random_edits(base_text, n, n % 7) for n in range(40)] + [
        generate_text(300 + n, 150, 1) for n in range(20)
    ]
    return list(zip(rng.sample(range(10**6), len(texts)), texts))


def drop_positions(items, positions):
    return [item for position, item in enumerate(items) if position not in positions]


def positions_to_spans(positions):
    next_positions = {pos + 1 for pos in positions}
    return tuple(
        zip(sorted(positions - next_positions), sorted(next_positions - positions))
    )


def count_rows_with_spans(df, *columns):
    return Counter(
        (*row[:-1], tuple(map(tuple, row[-1])))
        for row in df.select(*columns, "removed").collect()
    )


@pytest.mark.parametrize(
    ("docs", "window"),
    [
        (make_edge_case_docs(), 50),
        (make_overlapping_docs(), 50),
        (make_overlapping_docs(), 7),
    ],
)
def test_word_deduplication_matches_brute_force(spark, either_routing, docs, window):
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in docs
    ]
    expected = Counter(
        (
            doc_id,
            b" ".join(drop_positions(words, removed_positions)).decode(),
            len(words),
            len(removed_positions),
            positions_to_spans(removed_positions),
        )
        for (doc_id, words), removed_positions in zip(
            tokenized_docs, find_repeated_positions(tokenized_docs, window)
        )
    )
    result_df = remove_repeated_words(
        create_docs_df(spark, docs), window, block_bytes=20_000
    )
    assert (
        count_rows_with_spans(result_df, "doc_id", "text", "n_words", "n_removed")
        == expected
    )


def test_window_doubles_until_no_repeats_remain(spark):
    words = generate_text(1, 100).split()
    docs = [(size, " ".join(words[:size])) for size in (3, 4, 7, 8, 31, 32, 100)] + [
        (200, f"{generate_text(2, 40)} " * 2)
    ]
    actual = dict(
        remove_repeated_words(create_docs_df(spark, docs), window=4)
        .select("doc_id", "longest_repeat")
        .collect()
    )
    assert actual == {3: 0, 4: 4, 7: 4, 8: 8, 31: 16, 32: 32, 100: 32, 200: 0}


@pytest.mark.parametrize(
    ("docs", "length", "frequent"),
    [
        (make_edge_case_docs(), 50, 4096),
        (make_overlapping_docs(), 50, 4096),
        (make_overlapping_docs(), 50, 5),
        (make_overlapping_docs(), 9, 50),
    ],
)
def test_byte_deduplication_matches_brute_force(
    spark, either_routing, docs, length, frequent
):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = Counter(
        (
            doc_id,
            bytes(drop_positions(data, removed_positions)),
            len(data),
            len(removed_positions),
            positions_to_spans(removed_positions),
        )
        for (doc_id, data), removed_positions in zip(
            encoded_docs, find_repeated_positions(encoded_docs, length)
        )
    )
    options = {"whole_characters": False, "block_bytes": 20_000, "frequent": frequent}
    result_df = remove_repeated_bytes(create_docs_df(spark, docs), length, **options)
    assert (
        count_rows_with_spans(
            result_df, "doc_id", col("text").cast("binary"), "n_bytes", "n_removed"
        )
        == expected
    )


def test_preserves_partially_repeated_multibyte_characters(spark):
    shared_text = "0123456789" * 5
    result_df = remove_repeated_bytes(
        create_docs_df(spark, [(1, f"é{shared_text}é"), (2, f"ũ{shared_text}è")])
    )
    assert collect_row_counts(result_df, "doc_id", "text", "n_removed") == {
        (1, f"é{shared_text}é", 0): 1,
        (2, "ũè", 50): 1,
    }


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
def test_handles_passthrough_columns_and_empty_input(spark, remove):
    result_df = remove(
        create_docs_df(spark, [(1, "text")]),
        keep=["block", "digest", "carried", "n_removed"],
    )
    assert collect_row_counts(result_df, "block", "digest", "carried", "n_removed") == {
        ("extra", "extra", "extra", 0): 1
    }
    assert remove(create_docs_df(spark, [])).collect() == []


@given(st.text("ab", min_size=1, max_size=60), st.integers(1, 4))
def test_suffix_array_and_longest_previous_factors_match_brute_force(text, min_length):
    data = np.frombuffer(text.encode() + bytes(len(text) + 16), np.uint8)
    starts = np.arange(len(text))
    suffix_array, lcp = sort_suffixes(data, starts, len(text) - starts)
    assert suffix_array.tolist() == sorted(starts, key=lambda start: text[start:])
    match_lengths = (
        [
            len(os.path.commonprefix([text[pos:], text[prev_pos:]]))
            for prev_pos in range(pos)
        ]
        for pos in suffix_array
    )
    max_lengths = [max(lengths, default=0) for lengths in match_lengths]
    assert longest_previous_factors(suffix_array, lcp, min_length).tolist() == [
        length * (length >= min_length) for length in max_lengths
    ]


def test_adjacent_suffixes_share_minimizers_at_expected_rate():
    text = generate_text(1, 20_000).encode()
    minimizers = _minimizers(np.frombuffer(text + bytes(116), np.uint8), len(text), 50)
    assert np.mean(minimizers[1:] != minimizers[:-1]) == pytest.approx(2 / 27, rel=0.05)


def test_fragments_are_deduplicated_within_block_before_shuffle():
    block = pa.table(
        {"doc_id": [1, 2], "text": [b"=" * (49 + 26 * 4000)] * 2, "block": [0, 0]}
    )
    assert _Fragments(block, 50).questions().details.tolist() == [0]
    routed_fragments = _route_candidate_fragments(
        block,
        pa.table({"bucket": [0], "answers": [b"\x01"]}),
        length=50,
        routing=Routing(8),
    )
    assert (
        arrays.unpack_cells(
            pa.array(routed_fragments["text"]), np.uint8, are_compressed=True
        )[0].tobytes()
        == b"=" * 75
    )
