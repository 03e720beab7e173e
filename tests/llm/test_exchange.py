"""Tests for how relays forward requests to buckets and return responses to blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, lit

from spotheat.llm import arrays, exchange
from spotheat.llm.repeated_bytes import (
    _ORIGIN_DTYPE,
    _merge_covered_spans,
    _compute_factors,
    _RelayedFragments,
    _route_candidate_fragments,
)


def collect_responses_by_block(
    spark, num_blocks: int, route_fn
) -> dict[int, list[int]]:
    """Look up key 7 from every block. Each response is the number of requests its task received for that key."""

    def build_requests(rows):
        return exchange.LookupRequests(
            np.array([route_fn(rows["block"][0].as_py())], np.uint64),
            np.array([7], np.uint32),
        )

    def count_requests(requests):
        groups = exchange.group_request_keys(requests, np.uint32)
        return groups.spread(groups.sizes)

    docs_df = (
        spark.range(num_blocks)
        .toDF("doc_id")
        .withColumns({"text": lit(b""), "block": col("doc_id").cast("int")})
    )
    responses_df = exchange.Blocks(docs_df, num_blocks).consult(
        build_requests, count_requests, np.uint32
    )
    return {
        row.block: np.frombuffer(row.answers, np.int64).tolist()
        for row in responses_df.collect()
    }


def test_bucket_receives_one_request_per_block_without_relays(spark):
    assert collect_responses_by_block(
        spark, 100, lambda block: 2**63
    ) == dict.fromkeys(range(100), [100])


def test_relays_reduce_hot_key_requests_to_sqrt_of_block_count(spark, relayed):
    assert collect_responses_by_block(
        spark, 100, lambda block: 2**63
    ) == dict.fromkeys(range(100), [10])


def test_relay_does_not_deduplicate_keys_across_buckets(spark, relayed):
    assert collect_responses_by_block(
        spark, 16, lambda block: block << 60
    ) == dict.fromkeys(range(16), [1])


def test_relay_forwards_only_earliest_duplicate_fragment():
    is_repeated = pa.table({"bucket": [0], "answers": [b"\x01"]})
    routing = exchange.Routing(buckets=16, span=4)
    blocks = (
        pa.table({"doc_id": [doc_id], "text": [b"=" * 60], "block": [n]})
        for n, doc_id in enumerate([9, 4, 7, 4])
    )
    cells = pa.concat_tables(
        pa.table(_route_candidate_fragments(rows, is_repeated, 50, routing))
        for rows in blocks
    )
    relay = _RelayedFragments(cells, routing.span, 50)
    forwarded = pa.table(relay.forward())
    assert arrays.unpack_cells(
        forwarded["origins"], _ORIGIN_DTYPE, are_compressed=True
    )[0]["rank"].tolist() == [4]
    responses = pa.table(relay.reply(pa.table(_compute_factors(forwarded, 50))))
    assert [
        _merge_covered_spans(responses.slice(block, 1))[1].tolist()
        for block in range(4)
    ] == [[60], [], [60], []]
