"""Tests for phrase search and benchmark contamination against a brute-force word scan."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from spotheat.llm.decontamination import find_contamination
from spotheat.llm.phrase_index import PhraseIndex
from tests.llm.samples import create_docs_df, make_edge_case_docs, generate_text


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_phrase_matches(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if phrase and word == phrase[0]):
        remaining_positions = iter(
            range(start, min(start + len(phrase) + slop, len(words)))
        )
        matched_positions = [
            next((i for i in remaining_positions if words[i] == term), None)
            for term in phrase
        ]
        if None not in matched_positions:
            yield range(start, matched_positions[-1] + 1)


def benchmark(spark, items):
    return create_docs_df(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("slop", [0, 2])
def test_stored_index_search_matches_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    docs = [
        (n, " ".join(rng.choices("aaaabbcde", k=rng.randrange(40)))) for n in range(80)
    ]
    phrases = [
        (n // 2, rng.choices("aaabbcdez", k=rng.randrange(6))) for n in range(60)
    ]
    PhraseIndex.build(
        create_docs_df(spark, docs), str(tmp_path / "index"), segment_bytes=1500
    )
    queries_df = spark.createDataFrame(phrases, "query_id long, terms array<string>")
    actual = defaultdict(lambda: [0, set()])
    expected = defaultdict(lambda: [0, set()])
    for row in (
        PhraseIndex.open(spark, str(tmp_path / "index"))
        .search(queries_df, slop)
        .collect()
    ):
        actual[row.doc_id, row.query_id][0] += row.n_matches
        actual[row.doc_id, row.query_id][1].update(range(row.start, row.end))
    for doc_id, text in docs:
        for query_id, phrase in {
            (query_id, tuple(phrase)) for query_id, phrase in phrases
        }:
            for span in find_phrase_matches(text.split(), phrase, slop):
                expected[doc_id, str(query_id)][0] += 1
                expected[doc_id, str(query_id)][1].update(span)
    assert actual == expected


def test_contamination_matches_brute_force_on_edge_cases(spark):
    shared_words = generate_text(1, 70).split()
    long_doc_words = generate_text(2, 30_000).split()
    items = [
        (10, " ".join(shared_words[:30])),
        (9, ", ".join(shared_words[20:40])),
        (9, " ".join(shared_words[20:40])),
        (3, "One!"),
    ]
    items += [
        (4, None),
        (5, "?!"),
        (6, " ".join(long_doc_words[-13:])),
        (None, "a " * 14),
        (7, " ".join([*shared_words[50:62], "no"])),
    ]
    docs = [*make_edge_case_docs(), (30, "one " + "b " * 19), (31, "one " + "b " * 20)]
    expected = Counter()
    for doc_id, text in docs:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for item_id, terms in ((item_id, tokenize(item)) for item_id, item in items):
            for span in (
                s
                for i in range(max(len(terms) - 12, 1))
                for s in find_phrase_matches(words, terms[i : i + 13], 0)
            ):
                hit_positions.update(span)
                matched_ids.add(item_id)
        sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            sorted_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1
    rows = find_contamination(
        create_docs_df(spark, docs), benchmark(spark, items)
    ).collect()
    assert (
        Counter(
            (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
            for r in rows
        )
        == expected
    )


def test_contamination_handles_empty_inputs(spark):
    (row,) = find_contamination(
        create_docs_df(spark, [(1, "some text")]), benchmark(spark, [])
    ).collect()
    assert tuple(row) == (1, 2, 0, [], [], False)
    assert (
        find_contamination(
            create_docs_df(spark, []), benchmark(spark, [(1, "some text")])
        ).collect()
        == []
    )
