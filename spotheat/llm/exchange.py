"""Corpus-wide lookups for every word position, shuffling only a few bytes per request.

One Spark row per position would be many times larger than the text. Instead, texts are hash-partitioned into
*blocks* of a few megabytes, and keys into the same number of *buckets*. A block sends each bucket its distinct
keys packed into one binary *cell*, and the bucket responds in the same order. The block is then cogrouped with
its responses and recomputes its positions, so they are never shuffled. Spark reuses one shuffle of the texts
for all passes.

With ``n`` blocks there are ``n * n`` cells, and a key present in every block reaches its bucket ``n`` times.
Above ``FAN_OUT_SETTING`` buckets, cells are therefore routed through *relays*. Each relay connects ``sqrt(n)``
blocks to ``sqrt(n)`` buckets, holds about as much data as one block sends, and deduplicates the entries it
forwards. This limits each task's fan-in to ``sqrt(n)``, about 5,000 for 100 TB, without changing the results.

Assignment to blocks, relays and buckets depends only on row content, so a retried task produces the same
output.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spotheat.llm import arrays
from spotheat.llm.corpus import ROW_BYTES, Columns, make_table_builder

# Aggregates the details in request cells to one value per group of equal keys.
type Merge = Callable[[arrays.HashGroups, pa.Table], np.ndarray]

FAN_OUT_SETTING = "spark.spotheat.exchangeFanOut"

# At roughly this fan-out, a cell's payload shrinks to the size of its Spark row overhead.
_DEFAULT_FAN_OUT = 1 << 15
_RESPONSE_SCHEMA = "bucket int, block int, answers binary"
_MIN_BLOCK_BYTES = 256 << 10


class LookupRequests(NamedTuple):
    """A block's requests. ``route`` is ascending and selects the buckets; only ``keys`` and ``details`` are sent."""

    route: np.ndarray
    keys: np.ndarray
    details: np.ndarray | None = None


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to buckets that cover equal ranges of the hash space."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


def bucket_column(hash_col: Column, num_buckets: int) -> Column:
    """Return the Spark column expression equivalent to ``assign_buckets``."""
    return shiftright(shiftrightunsigned(hash_col, 32) * num_buckets, 32).cast("int")


def _build_cell_addresses(
    receivers: np.ndarray, sender: int
) -> tuple[dict[str, object], np.ndarray]:
    """Return cell addresses and bounds, given each entry's receiver in ascending order."""
    cell_starts = arrays.run_starts(receivers)
    return {
        "bucket": receivers[cell_starts],
        "block": np.full(len(cell_starts), sender),
    }, np.append(cell_starts, len(receivers))


class Relay(ABC):
    """An intermediate hop for ``cells`` from ``span`` blocks to ``span`` buckets, which see it as a single block."""

    def __init__(self, cells: pa.Table, span: int) -> None:
        self.cells = cells.sort_by("block")
        bucket_offsets, self.bounds = arrays.unpack_cells(
            self.cells["onward"], np.uint16
        )
        self.buckets = cells["bucket"][0].as_py() * span + bucket_offsets.astype(
            np.int64
        )
        self._region = cells["block"][0].as_py() // span

    def address(
        self, entry_indices: np.ndarray
    ) -> tuple[dict[str, object], np.ndarray]:
        """Return the outgoing cell addresses and bounds for ``entry_indices``, which must be ordered by bucket."""
        return _build_cell_addresses(self.buckets[entry_indices], self._region)

    @abstractmethod
    def forward(self) -> Columns:
        """Return the cells to forward to the buckets, with their entries deduplicated."""

    @abstractmethod
    def reply(self, responses: pa.Table) -> Columns:
        """Build one response per incoming cell from the buckets' responses to the forwarded cells."""


@dataclass(frozen=True)
class Routing:
    """Routes cells from blocks to ``buckets`` and back, through relays of this ``span`` or directly if it is 1."""

    buckets: int
    span: int = 1

    def schema(self, payload_ddl: str) -> str:
        """Return the DDL schema for cells with the given payload columns."""
        return f"bucket int, block int, {payload_ddl}" + (
            ", onward binary" if self.span > 1 else ""
        )

    def address(
        self, hashes: np.ndarray, block: int
    ) -> tuple[dict[str, object], np.ndarray]:
        """Return the cell addresses and bounds for a block's entries, given their ascending routing ``hashes``."""
        bucket_ids = assign_buckets(hashes, self.buckets)
        if self.span == 1:
            return _build_cell_addresses(bucket_ids, block)
        address, bounds = _build_cell_addresses(bucket_ids // self.span, block)
        return (
            address
            | {
                "onward": arrays.pack_cells(
                    (bucket_ids % self.span).astype(np.uint16), bounds
                )
            },
            bounds,
        )

    def deliver(
        self,
        cells: DataFrame,
        serve: Callable[[DataFrame], DataFrame],
        make_relay: Callable[[pa.Table, int], Relay],
    ) -> DataFrame:
        """Route ``cells`` and return one addressed response per cell. ``serve`` computes the buckets' responses."""
        if self.span == 1:
            return serve(cells)
        spark = cells.sparkSession
        span = self.span
        schema = cells.drop("onward").schema
        cells_by_relay = cells.withColumn(
            "region", floor(col("block") / span).cast("int")
        ).groupBy("region", "bucket")
        build_cells = make_table_builder(spark, schema)
        responses = serve(
            cells_by_relay.applyInArrow(
                lambda group: build_cells(make_relay(group, span).forward()), schema
            )
        )
        routed_responses = responses.withColumn(
            "district", floor(col("bucket") / span).cast("int")
        )
        build_responses = make_table_builder(spark, responses.schema)
        cogrouped = cells_by_relay.cogroup(
            routed_responses.groupBy("block", "district")
        )
        return cogrouped.applyInArrow(
            lambda group, group_responses: build_responses(
                make_relay(group, span).reply(group_responses)
            ),
            responses.schema,
        )


def group_request_keys(requests: pa.Table, dtype) -> arrays.HashGroups:
    """Group the 32-bit or 64-bit hash keys in a bucket's requests."""
    keys, _ = arrays.unpack_cells(requests["keys"], dtype)
    return arrays.HashGroups(
        keys.astype(np.uint64) << np.uint64(64 - 8 * keys.itemsize)
    )


def get_document_ranks(rows: pa.Table) -> np.ndarray:
    """Return each row's document sort key: its id, with null ids sorting last."""
    return rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


@dataclass(frozen=True)
class Blocks:
    """Rows hash-partitioned by ``doc_id`` and ``text`` into ``count`` blocks. Tasks receive a block sorted by both."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, texts: DataFrame, block_bytes: int) -> Blocks:
        """Measure ``texts`` and partition them into blocks of about ``block_bytes``, or less for full parallelism."""
        total_bytes = texts.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 1
        num_partitions = int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_blocks = math.ceil(
            max(
                total_bytes / block_bytes,
                min(num_partitions, total_bytes / _MIN_BLOCK_BYTES),
            )
        )
        return cls(
            texts.withColumn(
                "block", pmod(xxhash64("doc_id", "text"), num_blocks).cast("int")
            ),
            num_blocks,
        )

    def routing(self, num_buckets: int | None = None) -> Routing:
        """Return the routing for ``num_buckets`` buckets, by default one per block."""
        num_buckets = num_buckets or self.count
        fan_out = int(
            self.rows.sparkSession.conf.get(FAN_OUT_SETTING, str(_DEFAULT_FAN_OUT))
        )
        return Routing(
            num_buckets,
            1 if num_buckets <= fan_out else math.ceil(math.sqrt(num_buckets)),
        )

    def consult(
        self,
        extract_requests: Callable[[pa.Table], LookupRequests],
        answer: Callable[..., np.ndarray],
        key_type: type,
        lookup_df: DataFrame | None = None,
        num_buckets: int | None = None,
        merge: Merge | None = None,
    ) -> DataFrame:
        """Send each block's lookup requests to their buckets, which return one response per key of ``key_type``.

        ``answer`` receives a bucket's cells of ``keys`` and ``details``, plus its rows of ``lookup_df`` if given.
        A relay deduplicates requests across its blocks and combines their details with ``merge``. The correct
        response must therefore be the maximum of the bucket's response and the one computed from the relay's
        own cells without lookup rows.
        """
        spark = self.rows.sparkSession
        routing = self.routing(num_buckets)
        schema = routing.schema("keys binary, details binary")
        build_requests = make_table_builder(spark, schema)
        build_responses = make_table_builder(spark, _RESPONSE_SCHEMA)
        empty_lookup_args = (
            []
            if lookup_df is None
            else [to_arrow_schema(lookup_df.schema).empty_table()]
        )

        def emit_requests(group_key, rows):
            hashes, keys, details = extract_requests(_sort_block(rows))
            return build_requests(
                _pack_requests(
                    *routing.address(hashes, group_key[0].as_py()), keys, details
                )
            )

        def respond(requests, *lookup_args):
            _, bounds = arrays.unpack_cells(requests["keys"], key_type)
            return build_responses(
                _pack_responses(requests, answer(requests, *lookup_args), bounds)
            )

        def serve(cells: DataFrame) -> DataFrame:
            cells_by_bucket = cells.groupBy("bucket")
            if lookup_df is None:
                return cells_by_bucket.applyInArrow(
                    lambda requests: respond(requests), _RESPONSE_SCHEMA
                )
            cogrouped = cells_by_bucket.cogroup(lookup_df.groupBy("bucket"))
            return cogrouped.applyInArrow(
                lambda requests, lookup: respond(requests, lookup), _RESPONSE_SCHEMA
            )

        make_relay = partial(
            _RelayedRequests,
            key_type=key_type,
            merge=merge,
            answer=lambda cells: answer(cells, *empty_lookup_args),
        )
        return routing.deliver(
            self.rows.groupBy("block").applyInArrow(emit_requests, schema),
            serve,
            make_relay,
        )

    def meet(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], Columns],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each block with its ``responses`` and apply ``func`` to the pair."""
        build_table = make_table_builder(self.rows.sparkSession, schema)
        cogrouped = self.rows.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, block_responses: build_table(
                func(_sort_block(rows), block_responses)
            ),
            schema,
        )


def unpack_responses(responses: pa.Table, dtype) -> np.ndarray:
    """Unpack one block's responses from ``consult``, in request order."""
    return arrays.unpack_cells(responses.sort_by("bucket")["answers"], dtype)[0]


class _RelayedRequests(Relay):
    def __init__(
        self,
        cells: pa.Table,
        span: int,
        key_type: type,
        merge: Merge | None,
        answer: Callable[[pa.Table], np.ndarray],
    ) -> None:
        super().__init__(cells, span)
        self._key_type = key_type
        self._merge = merge
        self._answer = answer
        # Group by bucket and key, since equal keys routed to different buckets are distinct requests.
        key_ids = _group_ids(group_request_keys(self.cells, key_type), np.uint64)
        self._equal = arrays.HashGroups(
            self.buckets.view(np.uint64) << np.uint64(32) | key_ids
        )

    def forward(self) -> Columns:
        keys, _ = arrays.unpack_cells(self.cells["keys"], self._key_type)
        details = self._merge(self._equal, self.cells) if self._merge else None
        return _pack_requests(
            *self.address(self._equal.first), keys[self._equal.first], details
        )

    def reply(self, responses: pa.Table) -> Columns:
        keys = arrays.pack_cells(_group_ids(self._equal, self._key_type), self.bounds)
        local_values = self._answer(
            pa.table({"keys": keys, "details": self.cells["details"]})
        )
        remote_values = self._equal.spread(
            unpack_responses(responses, local_values.dtype)
        )
        return _pack_responses(
            self.cells, np.maximum(local_values, remote_values), self.bounds
        )


def _group_ids(groups: arrays.HashGroups, dtype) -> np.ndarray:
    return groups.spread(np.arange(len(groups.sizes), dtype=dtype))


def _pack_requests(
    address: Columns, bounds: np.ndarray, keys: np.ndarray, details: np.ndarray | None
) -> Columns:
    detail_cells = (
        pa.nulls(len(bounds) - 1)
        if details is None
        else arrays.pack_cells(details, bounds)
    )
    return {**address, "keys": arrays.pack_cells(keys, bounds), "details": detail_cells}


def _pack_responses(
    requests: pa.Table, values: np.ndarray, bounds: np.ndarray
) -> Columns:
    return {
        "bucket": requests["bucket"],
        "block": requests["block"],
        "answers": arrays.pack_cells(values, bounds),
    }


def _sort_block(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
