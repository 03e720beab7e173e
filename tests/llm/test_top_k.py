"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spotheat.llm import top_k
from spotheat.llm.top_k import SearchPlan, find_top_k_inner_products, quantize
from tests.physical import get_physical_plan

SMALL_SEARCH_PLAN = SearchPlan(
    batch_bytes=4000,
    shard_vectors=60,
    block_queries=25,
    bucket_vectors=8,
    seed_vectors=12,
    coordinate_cosine=0.5,
)


def create_vectors_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ("norm", "score", "rank", "shard", "block", "threshold", "query_id"),
        lit("extra"),
    )
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").withColumns(
        conflicting_columns
    )


def saturating_dot_product(query, item):
    return min(max(sum(a * b for a, b in zip(query, item)), -(2**63)), 2**63 - 1)


def brute_force_top_k(queries, items, k):
    def get_top_matches(query_id, query):
        candidates = ((vec_id, item) for vec_id, item in items if vec_id != query_id)
        return sorted(
            (-saturating_dot_product(query, item), vec_id)
            for vec_id, item in candidates
        )[:k]

    return sorted(
        (query_id, rank, vec_id, -negated_score)
        for query_id, query in queries
        for rank, (negated_score, vec_id) in enumerate(
            get_top_matches(query_id, query), 1
        )
    )


@pytest.mark.parametrize(
    ("width", "spread", "scale"),
    [(3, 0, 40), (16, 1, 10), (2, 0, 1), (4, 0.1, 2e8), (4, 5, 1e6)],
)
def test_pruned_search_matches_brute_force(spark, width, spread, scale):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(500, width)) * rng.lognormal(0, spread, (500, 1)) * scale
    vectors[::3] = vectors[0]
    items = list(enumerate(np.floor(vectors).astype(int).tolist()))
    result_df = find_top_k_inner_products(
        create_vectors_df(spark, items[::7]),
        create_vectors_df(spark, items),
        5,
        SMALL_SEARCH_PLAN,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        items[::7], items, 5
    )


def test_batches_avoid_item_shuffles_and_push_down_norm_filter(
    spark, cluster_like, monkeypatch
):
    items = [
        (n, [1000 + n, 1000 - n] if n < 20 else [1 + n % 7, 1 + n % 5])
        for n in range(200)
    ]
    plans, original_ranked = [], top_k._ranked
    monkeypatch.setattr(
        top_k,
        "_ranked",
        lambda scores, k: plans.append(get_physical_plan(scores))
        or original_ranked(scores, k),
    )
    result_df = find_top_k_inner_products(
        create_vectors_df(spark, items),
        create_vectors_df(spark, items),
        5,
        SMALL_SEARCH_PLAN,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(items, items, 5)
    assert len(plans) == 3 and not any(
        re.search("Exchange|Generate|Join", plan) for plan in plans
    )
    assert all(
        float(re.search(r"GreaterThanOrEqual\(norm,(.*?)\)", plan)[1]) > 1000
        for plan in plans
    )


def test_search_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [-5, 1, 9]),
        (4, [2]),
        (-5, [2, 3]),
        (6, [2, 3]),
    ]
    valid_rows += [
        (9, [2**62]),
        (10, [2**63 - 1, 2**63 - 1]),
        (11, [2**62 + 1, -(2**62)]),
        (12, [-(2**63)]),
        (13, [1, 1]),
    ]
    df = create_vectors_df(
        spark,
        [
            *valid_rows,
            (6, [2, 3]),
            (6, [1, 9]),
            (None, [9, 9]),
            (7, None),
            (8, [1, None]),
        ],
    )
    assert sorted(
        map(tuple, find_top_k_inner_products(df, df, 20).collect())
    ) == brute_force_top_k(valid_rows, valid_rows, 20)
    empty_df = create_vectors_df(spark, [])
    assert find_top_k_inner_products(df, empty_df, 3).collect() == []
    assert find_top_k_inner_products(empty_df, df, 3).collect() == []


def test_quantize_floors_values_and_maps_non_finite_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],)],
        "embedding array<float>",
    )
    assert df.select(quantize("embedding", 64)).first()[0] == [
        32,
        -1,
        None,
        None,
        None,
        2**63 - 1,
    ]
