"""Tests for exact and fuzzy matching of license notices. The misspellings are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from spotheat.llm.licenses import Notice, scan_licenses
from tests.llm.samples import collect_row_counts, create_docs_df, make_edge_case_docs


def distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def test_match_offsets_refer_to_original_text(spark):
    text = (
        "Über… ALL  Rights,\nreserved! acc by; GNU Genral Public Licence (CC-BY) cc bye"
    )
    (row,) = scan_licenses(create_docs_df(spark, [(1, text)])).collect()
    assert [
        (match.label, match.edits, match.first_word, text[match.start : match.end])
        for match in row.notices
    ] == [
        ("reserved", 0, 1, "ALL  Rights,\nreserved"),
        ("gpl", 2, 7, "Genral Public Licence"),
        ("cc-by", 0, 10, "CC-BY"),
    ]


def test_exact_matches_can_overlap(spark):
    (row,) = scan_licenses(
        create_docs_df(spark, [(1, "ha ha ha ha")]), [Notice("laugh", "ha ha", 1)]
    ).collect()
    assert [(match.first_word, match.edits) for match in row.notices] == [
        (0, 0),
        (1, 0),
        (2, 0),
    ]


def test_seeded_search_matches_brute_force_edit_distance(spark):
    rng = random.Random(0)
    notice = Notice("gpl", "general public license", 3)
    docs = []
    for doc_id in range(400):
        chars = list(notice.phrase)
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", " ", "e", "ö"])
        docs.append(
            (
                doc_id,
                f"{rng.choice(['', 'a ', 'the '])}{''.join(chars)}{rng.choice(['', ' e', ' v3'])}",
            )
        )
    expected = {}
    for doc_id, text in docs:
        words = text.split()
        ngrams = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(distance(ngram, notice.phrase) for ngram in ngrams)
        expected[doc_id] = min_distance if min_distance <= notice.max_edits else None
    result_df = scan_licenses(create_docs_df(spark, docs), [notice]).selectExpr(
        "doc_id", "array_min(notices.edits)"
    )
    assert dict(result_df.collect()) == expected
    assert set(expected.values()) == {0, 1, 2, 3, None}


def test_handles_edge_cases_and_empty_input(spark):
    docs = [
        (doc_id, text and f"{text} cc by") for doc_id, text in make_edge_case_docs()
    ]
    result_df = scan_licenses(
        create_docs_df(spark, docs), keep=["score", "n_words"]
    ).selectExpr("*", "size(notices) AS found")
    assert collect_row_counts(
        result_df, "doc_id", "n_words", "found", "score"
    ) == Counter(
        (
            doc_id,
            len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")),
            int(bool(text)),
            "extra",
        )
        for doc_id, text in docs
    )
    assert scan_licenses(create_docs_df(spark, [])).collect() == []


def test_notice_phrase_must_be_longer_than_max_edits(spark):
    with pytest.raises(ValueError):
        scan_licenses(create_docs_df(spark, []), [Notice("short", "cc", 2)])
