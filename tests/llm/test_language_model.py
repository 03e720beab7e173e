"""Tests for the probabilistic suffix tree against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from spotheat.llm import corpus, language_model
from spotheat.llm.language_model import TreeConfig, fit_suffix_tree, score_texts
from spotheat.llm.queries import language_model_scores, read_table
from spotheat.llm.sieve import SIEVE_BYTES_SETTING, BitmapFilter
from tests.llm.samples import create_docs_df, make_edge_case_docs, rank
from tests.physical import get_physical_plan


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


class ReferenceContextTree:
    def __init__(self, texts, rules: TreeConfig):
        self.rules = rules
        self.seen = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.seen[history[start:]][token] += 1
        self.total = {context: counts.total() for context, counts in self.seen.items()}
        min_count = rules.min_count
        selected = [
            context
            for context, n in self.total.items()
            if context and n >= min_count and self.gain(context) >= rules.min_divergence
        ]
        self.states = {
            context[start:] for context in selected for start in range(len(context))
        } | {()}

    def steps(self, text):
        tokens = [None, *tokenize(text)]
        return [
            (tuple(tokens[max(i - self.rules.max_depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token, left_out=0):
        counts = self.seen[context]
        total = self.total.get(context, 0) - left_out
        if not context:
            return (counts[token] - left_out + 0.5) / (total + 0.5 * (len(counts) + 1))
        backoff_mass = self.rules.discount * (
            len(counts) - (left_out == counts[token] == 1)
        )
        discounted_count = max(counts[token] - left_out - self.rules.discount, 0)
        return (
            discounted_count
            + backoff_mass * self.probability(context[1:], token, left_out)
        ) / total

    def gain(self, context):
        log_ratios = (
            n
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, n in self.seen[context].items()
        )
        return sum(log_ratios) / self.total[context]

    def figures(self, text):
        steps = [
            (
                next(
                    history[i:]
                    for i in range(len(history) + 1)
                    if history[i:] in self.states
                ),
                token,
            )
            for history, token in self.steps(text)
        ]
        return (
            len(steps),
            sum(token in self.seen[()] for _, token in steps),
            sum(math.log10(self.probability((), token)) for _, token in steps),
            sum(math.log10(self.probability(state, token)) for state, token in steps),
            sum(len(state) for state, _ in steps) / len(steps),
        )


def count_states_by_depth(model):
    return Counter([0, *(row.depth for row in model.states.collect())])


def make_patterned_docs():
    rng = random.Random(0)
    phrases = ["a b c d", "x b c y", "q c", "A", "r", "s", "t u"]
    return [
        (n, " ".join([*rng.choices(phrases, k=rng.randrange(30)), f"rare{n % 90}"]))
        for n in range(150)
    ]


@pytest.fixture(
    params=["sifted", "sifted and relayed", "unsifted", "unsifted and relayed"]
)
def any_scale(request, spark):
    """Cover each code path that depends on corpus size: with and without bitmap filtering and relayed routing."""
    if "relayed" in request.param:
        request.getfixturevalue("relayed")
    if "unsifted" in request.param:
        spark.conf.set(SIEVE_BYTES_SETTING, 0)
    yield
    spark.conf.unset(SIEVE_BYTES_SETTING)


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(8000).selectExpr(
        "id < 4000 AS is_member", "xxhash64(id) AS key"
    )
    members, non_members = np.split(
        hashes_df.toArrow()["key"].to_numpy().view(np.uint64), 2
    )
    bitmap_filter = BitmapFilter.of(hashes_df.filter("is_member"), "key")
    assert (
        bitmap_filter.passes(members).all()
        and bitmap_filter.passes(non_members).mean() < 0.14
    )
    assert not BitmapFilter.of(hashes_df.limit(0), "key").passes(members).any()


@pytest.mark.parametrize(
    "training", [make_patterned_docs()[:100], make_edge_case_docs(), []]
)
def test_scores_match_reference_tree(spark, any_scale, training):
    config = TreeConfig(min_count=5, min_divergence=0.05)
    docs = make_patterned_docs() + make_edge_case_docs()
    reference = ReferenceContextTree([text for _, text in training], config)
    model = fit_suffix_tree(create_docs_df(spark, training), config)
    assert count_states_by_depth(model) == Counter(map(len, reference.states))
    scored_df = score_texts(create_docs_df(spark, docs), model, block_bytes=30_000)
    actual = sorted((rank(row[0]), *row[1:]) for row in scored_df.collect())
    expected = sorted((rank(doc_id), *reference.figures(text)) for doc_id, text in docs)
    assert actual == [pytest.approx(row) for row in expected]
    assert score_texts(create_docs_df(spark, []), model, keep=["block"]).collect() == []


def test_state_count_grows_with_corpus_size(spark, either_routing):
    state_counts = {}
    for num_phrases in (300, 30):
        # Synthetic words. Each phrase occurs 20 times, less than once per 10,000 tokens in the larger corpus.
        texts = [f"a{n} b{n} c{n} d{n}" + " filler" * 45 for n in range(num_phrases)]
        reference, model = ReferenceContextTree(
            texts * 20, TreeConfig()
        ), fit_suffix_tree(create_docs_df(spark, list(enumerate(texts * 20))))
        actual = sorted(
            map(
                tuple,
                score_texts(
                    create_docs_df(spark, list(enumerate(texts))), model
                ).collect(),
            )
        )
        assert actual == [
            pytest.approx((n, *reference.figures(text))) for n, text in enumerate(texts)
        ]
        assert count_states_by_depth(model) == Counter(map(len, reference.states))
        state_counts[num_phrases] = model.states.count()
    assert state_counts[300] > 9 * state_counts[30] > 0


@pytest.fixture
def written(monkeypatch):
    """Record the physical plan and row count of every table materialized during a test."""
    writes, original_stored = [], corpus.stored

    def record_write(df, path=None):
        stored_df = original_stored(df, path)
        writes.append((get_physical_plan(df), stored_df.count()))
        return stored_df

    monkeypatch.setattr(corpus, "stored", record_write)
    return writes


def test_fit_stores_packed_counts_and_joins_pairs_without_sorting(
    spark, cluster_like, written
):
    fit_suffix_tree(
        create_docs_df(spark, make_patterned_docs()), TreeConfig(max_depth=1)
    )
    assert [
        row_count for plan, row_count in written if "FlatMapGroupsInArrow" in plan
    ] == [1, 1]
    assert ["Sort" in plan for plan, _ in written if "in_parent" in plan] == [False]


def test_sort_merge_join_fallback_produces_same_states(
    spark, cluster_like, written, monkeypatch
):
    monkeypatch.setattr(language_model, "_HASHED_ROWS_PER_TASK", 0)
    config = TreeConfig(max_depth=2)
    docs = make_patterned_docs()
    reference = ReferenceContextTree([text for _, text in docs], config)
    model = fit_suffix_tree(create_docs_df(spark, docs), config)
    assert not any("ShuffledHashJoin" in plan for plan, _ in written)
    assert count_states_by_depth(model) == Counter(map(len, reference.states))


def test_scores_match_reference_when_counts_are_too_large_to_pack(spark):
    config = TreeConfig(max_depth=2)
    docs = make_patterned_docs()
    reference = ReferenceContextTree([text for _, text in docs], config)
    model = fit_suffix_tree(create_docs_df(spark, docs), config)
    reference.total[()], model = 2**60, replace(
        model, tree=replace(model.tree, tokens=2**60)
    )
    actual = sorted(
        map(tuple, score_texts(create_docs_df(spark, docs), model).collect())
    )
    assert actual == [
        pytest.approx((doc_id, *reference.figures(text))) for doc_id, text in docs
    ]


def test_tree_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    baseline = ReferenceContextTree(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
        TreeConfig(max_depth=0),
    )
    rows = language_model_scores(spark, data_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            baseline.figures(texts[row.doc_id])[:3]
        )
        assert row.train_tokens == baseline.total[()]
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
