"""Tests that sequence packing round-trips token IDs exactly and chooses minimum-cost splits."""

from __future__ import annotations

import zlib
from collections import Counter
from functools import partial
from itertools import accumulate, combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spotheat.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
    get_tokenizer_path,
)
from spotheat.llm.queries import TOKENIZER, packed_sequences, piece_digests, read_table
from spotheat.llm.tokenizing import Encoder
from tests.llm.samples import create_docs_df, make_edge_case_docs
from tests.physical import CLUSTER_LIKE_CONF


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(TOKENIZER)


@pytest.fixture(scope="module")
def both_encoders(path):
    return Tokenizer.from_file(path), Encoder(Path(path).read_text(encoding="utf-8"))


def group_by_sequence(pieces_df) -> list[list]:
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    return [
        list(group)
        for _, group in groupby(sorted_pieces, lambda piece: piece.sequence_id)
    ]


def assert_round_trip(sequences, docs, path, length):
    rebuilt_docs = []
    for pieces in sequences:
        *offsets, total_tokens = accumulate(
            (piece.length for piece in pieces), initial=0
        )
        assert [piece.offset for piece in pieces] == offsets and total_tokens <= length
        for piece in pieces:
            if piece.start == 0:
                rebuilt_docs.append((piece.doc_id, piece.doc_tokens, []))
            doc_id, _, ids = rebuilt_docs[-1]
            assert (piece.doc_id, piece.start, 4 * piece.length) == (
                doc_id,
                len(ids),
                len(piece.ids),
            )
            ids.extend(np.frombuffer(piece.ids, "<u4").tolist())
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    assert Counter(
        (doc_id, num_tokens, tuple(ids)) for doc_id, num_tokens, ids in rebuilt_docs
    ) == Counter(
        (doc_id, len(encoding.ids) + 1, (*encoding.ids, 1))
        for (doc_id, _), encoding in zip(docs, encodings)
    )
    doc_ids = [doc_id for doc_id, _, _ in rebuilt_docs if doc_id is not None]
    assert doc_ids == sorted(doc_ids)


@pytest.mark.parametrize(
    ("name", "length"), [(TOKENIZER, 2048), (TOKENIZER, 20), ("byte_bpe_50k.json", 512)]
)
def test_edge_case_documents_round_trip(spark, name, length):
    pieces_df = pack_documents(
        create_docs_df(spark, make_edge_case_docs()),
        get_tokenizer_path(name),
        PackingConfig(length),
        range_bytes=100_000,
    )
    assert_round_trip(
        group_by_sequence(pieces_df),
        make_edge_case_docs(),
        get_tokenizer_path(name),
        length,
    )


def test_padding_stays_low_across_multiple_batches(spark, data_root, path):
    base_df = read_table(spark, str(data_root / "sf0.01"), "documents").select(
        "doc_id", "text"
    )
    docs_df = base_df.union(base_df.selectExpr("doc_id + 5000", "upper(text)"))
    sequences = group_by_sequence(pack_documents(docs_df, path))
    assert_round_trip(sequences, docs_df.collect(), path, 2048)
    assert sum(
        piece.length for pieces in sequences for piece in pieces
    ) > 0.985 * 2048 * len(sequences)


def test_packed_sequences_are_consistent_across_actions(spark, data_root, monkeypatch):
    monkeypatch.setattr(
        "spotheat.llm.queries.pack_documents",
        partial(pack_documents, range_bytes=1_500_000),
    )
    pieces_df = packed_sequences(spark, str(data_root / "sf0.01"))
    unsplit_df = pieces_df.filter("length = doc_tokens")
    split_df = pieces_df.filter("length < doc_tokens")
    assert Counter(unsplit_df.collect() + split_df.collect()) == Counter(
        pieces_df.collect()
    )


@pytest.mark.parametrize("range_bytes", [200_000, 80 << 20])
def test_packing_is_independent_of_partitioning_and_batch_size(
    spark, data_root, path, settings, range_bytes
):
    base_df = read_table(spark, str(data_root / "sf0.01"), "documents").select(
        "doc_id", "text"
    )
    docs_df = base_df.union(
        base_df.selectExpr("if(doc_id % 2 = 0, 7L, NULL)", "upper(text)")
    )
    baseline = piece_digests(
        pack_documents(docs_df, path, range_bytes=range_bytes), "ids"
    ).collect()
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in baseline)
    pieces_per_range = Counter(piece.sequence_id >> 32 for piece in baseline)
    assert (
        len(pieces_per_range) == 1
        if range_bytes > 10**7
        else max(pieces_per_range.values()) < len(baseline) / 10
    )

    settings(
        CLUSTER_LIKE_CONF
        | {
            "spark.sql.shuffle.partitions": 5,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 77,
        }
    )
    repartitioned = piece_digests(
        pack_documents(docs_df.repartition(3), path, range_bytes=range_bytes), "ids"
    ).collect()
    assert Counter(repartitioned) == Counter(baseline)


def test_cost_ties_prefer_later_split():
    assert find_optimal_splits([0, 3, 5, 8], [0, 0, 0, 0], length=5) == [0, 5, 8]


def test_splits_prefer_document_then_sentence_boundaries(spark, path):
    docs = [(1, "a b c . d e"), (2, "f g h i j k . l m n o"), (3, "p")]
    sequences = group_by_sequence(
        pack_documents(
            create_docs_df(spark, docs), path, PackingConfig(length=10, forced_step=1)
        )
    )
    assert [
        [(piece.doc_id, piece.length) for piece in pieces] for pieces in sequences
    ] == [
        [(1, 7)],
        [(2, 7)],
        [(2, 5), (3, 2)],
    ]


def test_assemble_sequences_concatenates_and_pads(spark, path):
    pieces_df = pack_documents(
        create_docs_df(spark, [(2, "a"), (1, None)]), path, PackingConfig(length=5)
    )
    (row,) = assemble_sequences(pieces_df, length=5, pad_id=300).collect()
    token_id = Tokenizer.from_file(path).token_to_id("a</w>")
    assert (row.doc_ids, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (
        [1, 2],
        3,
        [1, token_id, 1, 300, 300],
    )


def test_empty_input_produces_no_pieces(spark, path):
    assert pack_documents(create_docs_df(spark, []), path).collect() == []


@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(0, 12)), min_size=1, max_size=9),
    st.booleans(),
)
def test_split_cost_matches_brute_force_minimum(steps, is_final):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(splits):
        padding = [8 - (end - start) for start, end in pairwise(splits)]
        penalized_padding = padding if is_final else padding[:-1]
        return (
            sum(penalized_padding) + sum(map(penalties.get, splits))
            if min(padding) >= 0
            else float("inf")
        )

    interior = positions[1:-1]
    candidates = (
        [0, *subset, positions[-1]]
        for size in range(len(interior) + 1)
        for subset in combinations(interior, size)
    )
    assert compute_cost(
        find_optimal_splits(positions, list(penalties.values()), 8, is_final)
    ) == min(map(compute_cost, candidates))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.sampled_from([*" \n.,'!ÉßÿΣİJa1̌ \x1c", "'s", "<|endoftext|>"])
    ).map("".join)
)
def test_cached_encoding_matches_reference_tokenizer(both_encoders, text):
    tokenizer, encoder = both_encoders
    ids, offsets = encoder.encode([text.encode(), b"", text.encode()])
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert (ids.tolist(), np.diff(offsets).tolist()) == (
        expected * 2,
        [len(expected), 0, len(expected)],
    )
