"""Tests that resharding preserves all rows, balances shard sizes and minimizes data movement."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import crc32, lit

from spotheat.llm.min_cost_flow import solve_min_cost_flow
from spotheat.llm.queries import read_table, shard_slots
from spotheat.llm.sharding import ShardedCorpus
from tests.llm.samples import (
    collect_row_counts,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
)

DOCS = [(n, generate_text(n % 2500, 5 + n % 2500 % 40)) for n in range(3000)]


def get_shard_assignments(corpus: ShardedCorpus) -> dict[int, int]:
    return dict(corpus.read().select("doc_id", "shard").collect())


def compute_shard_sizes(assignments, docs=DOCS) -> Counter:
    sizes = Counter()
    for doc_id, text in docs:
        sizes[assignments[doc_id]] += len(text.encode()) + 1
    return sizes


@pytest.mark.parametrize("weights", [[1] * 8, [1] * 3, [3, 1, 1, 1, 2]])
def test_reshard_moves_only_surplus_bytes(spark, tmp_path, weights):
    old = ShardedCorpus.create(
        create_docs_df(spark, DOCS), str(tmp_path / "old"), shards=5, file_bytes=20_000
    )
    old.reshard(weights, str(tmp_path / "new"))
    new = ShardedCorpus.open(spark, str(tmp_path / "new"))
    before = get_shard_assignments(old)
    after = get_shard_assignments(new)
    assert collect_row_counts(new.read(), "doc_id", "text") == Counter(DOCS)

    target_sizes = Counter(
        {
            shard: compute_shard_sizes(before).total() * weight / sum(weights)
            for shard, weight in enumerate(weights)
        }
    )
    assert compute_shard_sizes(after) == pytest.approx(target_sizes, rel=0.02)
    moved_bytes = compute_shard_sizes(
        after, [doc for doc in DOCS if before[doc[0]] != after[doc[0]]]
    ).total()
    assert moved_bytes == pytest.approx(
        (compute_shard_sizes(before) - target_sizes).total(), rel=0.02
    )
    assert len(set(old.files) & set(new.files)) >= len(old.files) / 3
    assert all(after[doc_id] == after[doc_id + 2500] for doc_id in range(500))


def test_reshard_splits_oversized_duplicate_group(spark, tmp_path):
    docs = DOCS + [(10_000 + n, generate_text(1, 25)) for n in range(1500)]
    old = ShardedCorpus.create(
        create_docs_df(spark, docs), str(tmp_path / "old"), shards=2
    )
    sizes = compute_shard_sizes(
        get_shard_assignments(old.reshard([1] * 8, str(tmp_path / "new"))), docs
    )
    assert sizes == pytest.approx(dict.fromkeys(range(8), sizes.total() / 8), rel=0.03)


@pytest.mark.parametrize("old_shards", [1, 20])
def test_reshard_does_not_split_groups_that_nearly_fill_a_shard(
    spark, tmp_path, old_shards
):
    base_bytes = compute_shard_sizes(defaultdict(int)).total()
    groups = {}
    for percent in (8, 10, 12):
        text = generate_text(9000 + percent, 30)
        groups[percent] = [
            (percent * 10**4 + n, text)
            for n in range(base_bytes * percent // 70 // (len(text.encode()) + 1))
        ]
    docs = DOCS + [doc for group in groups.values() for doc in group]
    old = ShardedCorpus.create(
        create_docs_df(spark, docs), str(tmp_path / "old"), old_shards
    )
    assignments = get_shard_assignments(old.reshard([1] * 8, str(tmp_path / "new")))
    assert all(
        len({assignments[doc_id] for doc_id, _ in group}) == 1
        for group in groups.values()
    )
    sizes = compute_shard_sizes(assignments, docs)
    assert sizes == pytest.approx(dict.fromkeys(range(8), sizes.total() / 8), rel=0.02)


def test_reshard_balances_sample_documents(spark, data_root, tmp_path):
    docs_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    slots_df = shard_slots(
        ShardedCorpus.create(docs_df, f"{tmp_path}/old", 5).reshard(
            [1] * 8, f"{tmp_path}/new"
        )
    )
    assert collect_row_counts(slots_df, "doc_id", "text_crc32") == collect_row_counts(
        docs_df, "doc_id", crc32("text")
    )
    sizes = dict(slots_df.groupBy("shard").sum("size").collect())
    assert sizes == pytest.approx(
        dict.fromkeys(range(8), sum(sizes.values()) / 8), rel=0.02
    )
    assert len(collect_row_counts(slots_df, "text_crc32", "shard")) == len(
        collect_row_counts(docs_df, "text")
    )


def test_min_cost_flow_breaks_ties_by_lowest_index():
    assert solve_min_cost_flow(
        np.array([3, 3]), np.array([4, 4]), np.ones((2, 2), int)
    ).tolist() == [[3, 0], [1, 2]]


def test_resharding_twice_preserves_edge_case_rows_with_contiguous_slots(
    spark, tmp_path
):
    docs_df = create_docs_df(spark, make_edge_case_docs()).withColumn(
        "shard", lit("extra")
    )
    corpus = ShardedCorpus.create(docs_df, str(tmp_path / "first folder"), 3).reshard(
        [1] * 8, str(tmp_path / "second")
    )
    corpus = corpus.reshard([1, 1], str(tmp_path / "third"))
    assert collect_row_counts(
        corpus.read(), *docs_df.columns[:-1]
    ) == collect_row_counts(docs_df, *docs_df.columns[:-1])
    slots_df = shard_slots(corpus)
    slots_by_shard = defaultdict(list)
    assert collect_row_counts(slots_df, "doc_id", "size", "text_crc32") == Counter(
        (doc_id, len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
        for doc_id, text in make_edge_case_docs()
    )
    for row in slots_df.collect():
        slots_by_shard[row.shard].append(row.slot)
    assert slots_by_shard.keys() == {0, 1} and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_reshard_handles_empty_corpus(spark, tmp_path):
    corpus = ShardedCorpus.create(
        create_docs_df(spark, []), str(tmp_path / "old"), 3
    ).reshard([1] * 8, str(tmp_path / "new"))
    assert shard_slots(corpus).collect() == []


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=3, max_size=3),
    st.lists(st.integers(0, 9), min_size=9, max_size=9),
)
def test_min_cost_flow_matches_brute_force(supplies, flat_costs):
    costs = np.reshape(flat_costs, (3, 3))
    capacities = np.array([1, 2, 3])
    unit_sources = np.repeat(range(3), supplies)
    assignments = (list(sinks) for sinks in product(range(3), repeat=len(unit_sources)))
    min_cost = min(
        costs[unit_sources, sinks].sum()
        for sinks in assignments
        if all(sinks.count(sink) <= capacities[sink] for sink in range(3))
    )
    flow = solve_min_cost_flow(np.array(supplies), capacities, costs)
    assert (
        flow.sum(axis=1).tolist() == supplies
        and (flow >= 0).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    assert (flow * costs).sum() == min_cost
