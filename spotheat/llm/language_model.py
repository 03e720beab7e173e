"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A *context* is a sequence of preceding words. Frequent contexts are candidates, and a candidate becomes a
*state* of the tree if its next-token distribution diverges enough from that of its parent (its suffix, one
word shorter). Each token is scored using the longest state that is a suffix of its history. The root is the
unigram distribution with add-half smoothing; every other state is interpolated with its parent using
absolute discounting.

Candidates, states and counts all grow with the corpus, so they stay in DataFrames: they are joined to one
another and queried through the key exchange (a distributed lookup). Words and contexts are 64-bit hashes. The
key of a (context, token) pair is context XOR token, and mixing that key gives the hash of the extended context.

Most contexts are neither frequent nor states. When a bitmap filter of the relevant contexts is small enough
to broadcast, it is used to skip lookups for the rest. This does not affect the tree or the scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    ln,
    sequence,
    when,
    xxhash64,
)

from spotheat.llm import arrays, corpus, exchange
from spotheat.llm.corpus import Columns, Scratch
from spotheat.llm.sieve import BitmapFilter
from spotheat.llm.words import LOWER_CASE, Words

_COUNT_CELLS_SCHEMA = "context binary, token binary, n binary"
_LOOKUP_SCHEMA = "bucket int, lows binary, gaps binary, numbers binary"
# Per-context counts of next tokens: total occurrences, distinct tokens, and tokens seen exactly once.
_CONTEXT_STAT_COLUMNS = ("total", "kinds", "singles")
# A counts table has one row of packed cells per bucket: lookup entries for all its pairs, the pairs seen at
# least twice, and partial statistics for each context listed in ``followed``.
_COUNTS_SCHEMA = f"{_LOOKUP_SCHEMA}, {_COUNT_CELLS_SCHEMA}, followed binary, total binary, kinds binary, singles binary"
_STATES_SCHEMA = "depth int, key long, context long, total long, kinds long"
_RESULT_SCHEMA = "doc_id long, n_tokens long, n_known long, unigram_score double, score double, mean_depth double"
# Terminates every text and doubles as the start token in the history of the next text.
_END_TOKEN = arrays.GOLDEN_GAMMA
_ROOT_CONTEXT = 0
_BLOCK_BYTES = 6 << 20
# Lookup keys take several times the space of the texts, so the texts are scored one portion at a time.
_PORTIONS_PER_LEVEL = 1.5
_HASHED_ROWS_PER_TASK = 1 << 20


@dataclass(frozen=True)
class TreeConfig:
    """Hyperparameters for fitting a suffix tree.

    A candidate has at most ``max_depth`` words and occurs at least ``min_count`` times, regardless of corpus size.
    ``min_divergence`` is in nats per token. Divergence uses a leave-one-out estimate, because the plug-in
    estimate would make every sparse context look informative.
    """

    max_depth: int = 3
    min_count: int = 20
    min_divergence: float = 0.01
    discount: float = 0.85

    def __post_init__(self) -> None:
        if self.min_count < 2 or not 0 < self.discount < 1:
            raise ValueError(
                "Needs min_count of 2 or more, and a discount between 0 and 1."
            )


@dataclass(frozen=True)
class TreeStats:
    """Summary statistics sent to every task.

    ``depth`` is the length of the longest state, and ``mean_depth`` is the mean state length per training token.
    """

    tokens: int
    vocabulary: int
    discount: float
    depth: int
    mean_depth: float


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted probabilistic suffix tree.

    ``states`` holds each state's ``depth``, its hash ``key``, and its number of distinct next tokens (``kinds``).
    ``facts`` is the lookup table of states and counts, packed for a key exchange with ``buckets`` buckets.
    ``sieve`` is an optional bitmap filter over the state contexts, with no false negatives.
    """

    tree: TreeStats
    states: DataFrame
    facts: DataFrame
    buckets: int
    sieve: BitmapFilter | None


def fit_suffix_tree(
    docs: DataFrame, rules: TreeConfig = TreeConfig()
) -> SuffixTreeModel:
    """Fit a suffix tree by counting n-grams in the full texts, one depth at a time, and pruning the candidates.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended to each. Null texts
    are treated as empty, duplicate rows are counted each time, and other columns are ignored. On empty
    input, the model contains only the unknown token, with probability 1.
    """
    # IDs are only used to spread identical texts across blocks here, so any type is accepted.
    blocks = exchange.Blocks.of(
        corpus.select_texts(docs.withColumn("doc_id", xxhash64("doc_id"))), _BLOCK_BYTES
    )
    with Scratch.open(docs.sparkSession, "suffix-tree") as scratch:
        counts = [scratch.table(_count_all_contexts(blocks, 0))]
        n_tokens, vocab_size = (
            _sizes(counts[0]).groupBy().sum("total", "kinds").fillna(0).first()
        )
        for depth in range(1, rules.max_depth + 1):
            frequent = scratch.table(
                _filter_frequent_pairs(counts[-1], rules.min_count).selectExpr(
                    "context ^ token AS key"
                )
            )
            if frequent.isEmpty():
                break
            counts.append(
                scratch.table(_count_frequent_contexts(blocks, depth, frequent))
            )

        candidates = _score_candidates(
            counts, n_tokens + 0.5 * (vocab_size + 1), rules, scratch
        )
        # limit(0) tells Spark the DataFrame is empty, so it does not start Python workers to evaluate it.
        empty_states = docs.sparkSession.createDataFrame([], _STATES_SCHEMA).limit(0)
        states = corpus.stored(
            reduce(
                DataFrame.unionByName,
                _prune_candidates(candidates, rules.min_divergence),
                empty_states,
            )
        )
        lookup_table = corpus.stored(
            _build_lookup_table(reduce(DataFrame.union, counts), states, blocks.count)
        )
    depth, state_occurrences = (
        states.agg(F.max("depth"), F.sum("total")).fillna(0).first()
    )
    tree = TreeStats(
        n_tokens,
        vocab_size,
        rules.discount,
        depth,
        state_occurrences / max(n_tokens, 1),
    )
    return SuffixTreeModel(
        tree, states, lookup_table, blocks.count, BitmapFilter.of(states, "context")
    )


def score_texts(
    docs: DataFrame,
    model: SuffixTreeModel,
    keep: Sequence[str] = (),
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Score every token of every text. Return a materialized DataFrame with one row per input row:

    ``doc_id``, ``n_tokens``
    ``n_known``        number of tokens that are in the training vocabulary
    ``score``          log10 probability of the text; all out-of-vocabulary words map to one unknown token
    ``unigram_score``  log10 probability under the root (unigram) distribution alone
    ``mean_depth``     mean context length, in words, of the states used

    A null text is treated as empty and contains only the end token. IDs are passed through and may be null
    or duplicated. Columns in ``keep`` are passed through unless their name collides with a result column.
    Each text is processed in full by a single task, regardless of length. Empty input gives an empty result.
    """
    texts = corpus.select_texts(docs, keep)
    schema = corpus.schema_with_passthrough(_RESULT_SCHEMA, texts)
    tree, state_filter = model.tree, model.sieve
    # Each token needs one key per tree level it looks up, so divide the block size by the number of levels.
    levels = 1 + (tree.mean_depth if state_filter else tree.depth)
    blocks = exchange.Blocks.of(texts, math.ceil(block_bytes / levels))
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_portions = math.ceil(
        min(_PORTIONS_PER_LEVEL * levels, blocks.count / n_partitions)
    )
    blocks_per_portion = math.ceil(blocks.count / n_portions)
    # If a portion has more blocks than the model has buckets, split each bucket and replicate its entries to every split.
    n_splits = math.ceil(blocks_per_portion / model.buckets)
    first_bucket = col("bucket") * n_splits
    lookup_table = model.facts.withColumn(
        "bucket", explode(sequence(first_bucket, first_bucket + n_splits - 1))
    )

    def build_requests(rows: pa.Table) -> exchange.LookupRequests:
        return _BlockScorer(rows, tree, state_filter).questions()

    def score_block(rows: pa.Table, packed_responses: pa.Table) -> Columns:
        key_stats = exchange.unpack_responses(
            packed_responses, _ResponseCodec(tree).dtype
        )
        return corpus.to_column_dict(rows) | _BlockScorer(
            rows, tree, state_filter
        ).scores(key_stats)

    def score_portion(index: int) -> DataFrame:
        rows = blocks.rows.filter(col("block") % n_portions == index)
        portion = exchange.Blocks(
            rows.withColumn("block", floor(col("block") / n_portions).cast("int")),
            blocks_per_portion,
        )
        responses = portion.consult(
            build_requests,
            partial(_lookup_key_stats, tree),
            np.uint64,
            lookup_table,
            model.buckets * n_splits,
        )
        return corpus.stored(portion.meet(responses, score_block, schema))

    return corpus.unpack_passthrough_columns(
        reduce(DataFrame.union, map(score_portion, range(n_portions)))
    )


def _tokenize(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = Words(corpus.as_bytes(rows["text"]), LOWER_CASE)
    return np.insert(
        words.hashes(), words.bounds[1:], _END_TOKEN
    ), arrays.sizes_to_bounds(words.counts + 1)


def _as_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _filter_frequent_pairs(counts: DataFrame, min_count: int = 2) -> DataFrame:
    """Return one row per (``context``, ``token``) pair with ``n >= min_count``. ``min_count`` must be at least 2."""

    def filter_batch(batch: pa.RecordBatch) -> Columns:
        pairs = _unpack_pair_counts(batch)
        return {
            name: values[pairs["n"] >= min_count].view(np.int64)
            for name, values in pairs.items()
        }

    return _map_batches(
        counts.select("context", "token", "n"),
        filter_batch,
        "context long, token long, n long",
    )


def _sizes(counts: DataFrame) -> DataFrame:
    """Return partial context statistics, which must be summed by ``context`` to get the totals."""

    def aggregate_batch(batch: pa.RecordBatch) -> Columns:
        contexts, bounds = arrays.unpack_cells(batch["followed"], np.uint64)
        groups = arrays.HashGroups(contexts)
        stats = {
            name: groups.reduce(np.add, arrays.decode_int_cells(batch[name], bounds))
            for name in _CONTEXT_STAT_COLUMNS
        }
        return stats | {"context": groups.keys.view(np.int64)}

    return _map_batches(
        counts.select("followed", *_CONTEXT_STAT_COLUMNS),
        aggregate_batch,
        "context long, total long, kinds long, singles long",
    )


def _map_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    build_table = corpus.make_table_builder(rows.sparkSession, schema)
    return rows.mapInArrow(
        lambda batches: (
            out for batch in batches for out in build_table(func(batch)).to_batches()
        ),
        schema,
    )


def _iter_context_hashes(
    tokens: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a per-position validity mask and context hashes for each context length from 0 to ``depth``."""
    has_context = np.ones(len(tokens), bool)
    contexts = np.broadcast_to(np.uint64(_ROOT_CONTEXT), len(tokens))
    yield has_context, contexts
    for prev_depth in range(depth):
        if prev_depth:
            has_context = np.roll(has_context & (tokens != _END_TOKEN), 1)
        extended = np.empty(len(tokens) + 1, np.uint64)
        for chunk in arrays.iter_cache_chunks(len(tokens)):
            extended[1:][chunk] = arrays.mix64(contexts[chunk] ^ tokens[chunk])
        extended[0], contexts = extended[-1], extended[:-1]
        yield has_context, contexts


def _count_all_contexts(blocks: exchange.Blocks, depth: int) -> DataFrame:
    """Count how often each token follows each context of ``depth`` words, without shuffling the texts."""
    routing = blocks.routing()

    def count_pairs(rows: pa.RecordBatch) -> Columns:
        tokens, _ = _tokenize(rows)
        if depth:
            *_, (has_context, contexts) = _iter_context_hashes(tokens, depth)
            counts = _PairCounts(contexts[has_context], tokens[has_context])
        else:
            words, n = np.unique(tokens, return_counts=True)
            counts = _PairCounts(np.full_like(words, _ROOT_CONTEXT), words, n)
        return counts.cells(routing, rows["block"][0].as_py())

    return _aggregate_counts(
        corpus.map_texts(
            blocks.rows, count_pairs, routing.schema(_COUNT_CELLS_SCHEMA), _BLOCK_BYTES
        ),
        routing,
    )


def _count_frequent_contexts(
    blocks: exchange.Blocks, depth: int, frequent: DataFrame
) -> DataFrame:
    """Count how often each token follows the ``depth``-word contexts whose keys are in ``frequent``.

    Keys are matched with a bitmap filter if available, otherwise through the key exchange on their bucket and low
    32 bits. Neither has false negatives. False positives are harmless: they are counted but never become candidates.
    """
    routing = blocks.routing()
    key_filter = BitmapFilter.of(frequent, "key")
    if depth == 1 and not key_filter:
        # Nearly every token follows a frequent word, so the lookup would cost more than it saves.
        return _count_all_contexts(blocks, 1)

    def extract_keys(
        rows: pa.Table | pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, _ = _tokenize(rows)
        *_, (has_context, contexts) = _iter_context_hashes(tokens, depth - 1)
        return (
            tokens,
            contexts ^ tokens,
            has_context & ((tokens != _END_TOKEN) | (depth == 1)),
        )

    def build_requests(rows: pa.Table) -> exchange.LookupRequests:
        _, keys, can_extend = extract_keys(rows)
        keys = arrays.distinct(keys[can_extend])
        return exchange.LookupRequests(keys, keys.astype(np.uint32))

    def count_pairs(
        rows: pa.Table | pa.RecordBatch, packed_responses: pa.Table | None = None
    ) -> Columns:
        tokens, keys, can_extend = extract_keys(rows)
        if key_filter:
            positions = np.flatnonzero(can_extend & key_filter.passes(keys))
        else:
            positions = np.flatnonzero(can_extend)[
                arrays.HashGroups(keys[can_extend]).spread(
                    exchange.unpack_responses(packed_responses, bool)
                )
            ]
        return _PairCounts(
            arrays.mix64(keys[positions]), tokens.take(positions + 1, mode="wrap")
        ).cells(routing, rows["block"][0].as_py())

    if key_filter:
        return _aggregate_counts(
            corpus.map_texts(
                blocks.rows,
                count_pairs,
                routing.schema(_COUNT_CELLS_SCHEMA),
                _BLOCK_BYTES,
            ),
            routing,
        )
    lookup_table = frequent.select(
        "key", exchange.bucket_column(col("key"), routing.buckets).alias("bucket")
    )
    responses = blocks.consult(build_requests, _is_frequent, np.uint32, lookup_table)
    return _aggregate_counts(
        blocks.meet(responses, count_pairs, routing.schema(_COUNT_CELLS_SCHEMA)),
        routing,
    )


def _is_frequent(questions: pa.Table, frequent: pa.Table) -> np.ndarray:
    keys, _ = arrays.unpack_cells(questions["keys"], np.uint32)
    return pc.is_in(
        keys, pa.array(_as_uint64(frequent["key"]).astype(np.uint32))
    ).to_numpy(zero_copy_only=False)


def _pack_pair_counts(
    context: np.ndarray, token: np.ndarray, n: np.ndarray, bounds: np.ndarray
) -> Columns:
    """Pack pair counts into binary cells. Only repeated hashes compress, so that is left to the shuffle codec."""
    hashes = {
        "context": arrays.pack_cells(context, bounds),
        "token": arrays.pack_cells(token, bounds),
    }
    return hashes | {"n": arrays.encode_int_cells(n, bounds)}


def _unpack_pair_counts(cells: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    (context, bounds), (token, _) = (
        arrays.unpack_cells(cells[name], np.uint64) for name in ("context", "token")
    )
    return {
        "context": context,
        "token": token,
        "n": arrays.decode_int_cells(cells["n"], bounds),
    }


class _PairCounts:
    """Counts of distinct (context, token) pairs, sorted by key. Input pairs are weighted by ``n`` (default 1)."""

    def __init__(
        self, context: np.ndarray, token: np.ndarray, n: np.ndarray | None = None
    ) -> None:
        pairs = arrays.HashGroups(context ^ token)
        self._keys = pairs.keys
        self._context = context.take(pairs.first)
        self._n = pairs.sizes if n is None else pairs.reduce(np.add, n)

    @classmethod
    def of(cls, cells: pa.Table) -> _PairCounts:
        return cls(**_unpack_pair_counts(cells))

    def cells(self, routing: exchange.Routing, sender: int) -> Columns:
        address, bounds = routing.address(self._keys, sender)
        return address | _pack_pair_counts(
            self._context, self._context ^ self._keys, self._n, bounds
        )

    def row(self, buckets: int) -> Columns:
        """Build the counts table row for one bucket."""
        repeated_indices = np.flatnonzero(self._n > 1)
        context = self._context[repeated_indices]
        n = self._n[repeated_indices]
        repeated_pairs = _pack_pair_counts(
            context,
            context ^ self._keys[repeated_indices],
            n,
            arrays.sizes_to_bounds([len(repeated_indices)]),
        )
        unique_contexts, n_distinct = np.unique(self._context, return_counts=True)
        repeated_groups = arrays.HashGroups(context)
        bounds = arrays.sizes_to_bounds([len(unique_contexts)])
        indices = np.searchsorted(unique_contexts, repeated_groups.keys)
        total = n_distinct.copy()
        n_singletons = n_distinct.copy()
        total[indices] += repeated_groups.reduce(np.add, n - 1)
        n_singletons[indices] -= repeated_groups.sizes
        stats = {
            name: arrays.encode_int_cells(values, bounds)
            for name, values in zip(
                _CONTEXT_STAT_COLUMNS, (total, n_distinct, n_singletons)
            )
        }
        lookup_entries = _pack_lookup_entries(self._keys, self._n, buckets)
        return (
            lookup_entries
            | repeated_pairs
            | stats
            | {"followed": arrays.pack_cells(unique_contexts, bounds)}
        )


def _aggregate_counts(cells: DataFrame, routing: exchange.Routing) -> DataFrame:
    """Sum the counts in ``cells`` by bucket, pre-aggregating at relays if there are any. A bucket's rows are co-located."""
    spark = cells.sparkSession
    span = routing.span
    direct_routing = exchange.Routing(routing.buckets)
    schema = direct_routing.schema(_COUNT_CELLS_SCHEMA)
    build_cells = corpus.make_table_builder(spark, schema)
    build_counts = corpus.make_table_builder(spark, _COUNTS_SCHEMA)
    if span > 1:
        grouped = cells.withColumn("region", floor(col("block") / span)).groupBy(
            "region", "bucket"
        )
        cells = grouped.applyInArrow(
            lambda key, group: build_cells(
                _PairCounts.of(group).cells(direct_routing, key[0].as_py())
            ),
            schema,
        )
    return cells.groupBy("bucket").applyInArrow(
        lambda group: build_counts(_PairCounts.of(group).row(direct_routing.buckets)),
        _COUNTS_SCHEMA,
    )


def _score_candidates(
    counts: list[DataFrame], root_total: float, rules: TreeConfig, scratch: Scratch
) -> list[DataFrame]:
    """Return the candidates and their ``divergence``, as one DataFrame per depth starting at 1.

    All tokens that follow a context exactly once have the same gain, regardless of their probability in the
    parent. Only the repeated pairs, which are also repeated in the parent, therefore need to be joined.
    """
    n, candidates = col("n"), []
    # The ``suffix`` key is null unless the pair is itself a candidate. The root's key is its context hash.
    root_columns = {
        "left_out": (n - 0.5) / (root_total - 1),
        "suffix": when(n >= rules.min_count, col("context")),
    }
    scored_pairs = scratch.table(
        _filter_frequent_pairs(counts[0])
        .withColumns(root_columns)
        .selectExpr("context ^ token AS key", *root_columns)
    )
    for level_counts in counts[1:]:
        contexts = _map_batches(
            scored_pairs.select("key", "suffix").dropna(),
            _extend_contexts,
            "key long, context long, parent long",
        )
        stats = (
            _sizes(level_counts)
            .groupBy("context")
            .agg(*(F.sum(name).alias(name) for name in _CONTEXT_STAT_COLUMNS))
        )
        nodes = scratch.table(
            contexts.join(stats.filter(col("total") >= rules.min_count), "context")
        )
        scored_pairs = scratch.table(
            _with_leave_one_out_scores(
                _filter_frequent_pairs(level_counts), nodes, scored_pairs, rules
            )
        )
        gains = scored_pairs.groupBy("context").agg(F.sum("gain").alias("gain"))
        singleton_gain = col("singles") * ln(
            rules.discount * (col("kinds") - 1) / (col("total") - 1)
        )
        gain = coalesce("gain", lit(0.0)) + when(
            col("singles") > 0, singleton_gain
        ).otherwise(0.0)
        candidates.append(
            nodes.join(gains, "context", "left").withColumn(
                "divergence", gain / col("total")
            )
        )
    return candidates


def _extend_contexts(frequent: pa.RecordBatch) -> Columns:
    """Hash each frequent (context, token) pair into a ``context`` one word longer, with its suffix as ``parent``."""
    keys = _as_uint64(frequent["key"])
    extended = {
        "key": keys,
        "context": arrays.mix64(keys),
        "parent": arrays.mix64(_as_uint64(frequent["suffix"])),
    }
    return {name: hashes.view(np.int64) for name, hashes in extended.items()}


def _with_leave_one_out_scores(
    repeated_pairs: DataFrame,
    nodes: DataFrame,
    parent_pairs: DataFrame,
    rules: TreeConfig,
) -> DataFrame:
    """Compute each pair's leave-one-out probability and its total log-likelihood gain over the parent, in nats."""
    n = col("n")
    token = col("token")
    discount = rules.discount
    parents = parent_pairs.select(
        col("key").alias("suffix"), col("left_out").alias("in_parent")
    )
    leave_one_out_prob = (
        n - 1 - discount + discount * col("kinds") * col("in_parent")
    ) / (col("total") - 1)
    pairs = repeated_pairs.join(_with_hash_join_hint(nodes), "context").withColumn(
        "suffix", col("parent").bitwiseXOR(token)
    )
    return pairs.join(_with_hash_join_hint(parents), "suffix").select(
        "context",
        col("context").bitwiseXOR(token).alias("key"),
        when(
            (n >= rules.min_count) & (token != int(_END_TOKEN.view(np.int64))),
            col("suffix"),
        ).alias("suffix"),
        leave_one_out_prob.alias("left_out"),
        (n * ln(leave_one_out_prob / col("in_parent"))).alias("gain"),
    )


def _with_hash_join_hint(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting if each partition fits in memory, otherwise a sort-merge join.

    Expects a materialized DataFrame with unique join keys.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.hint(
        "shuffle_hash"
        if rows.count() <= n_partitions * _HASHED_ROWS_PER_TASK
        else "merge"
    )


def _prune_candidates(
    candidates: list[DataFrame], min_divergence: float
) -> Iterator[DataFrame]:
    """Yield the candidates that reach ``min_divergence`` and their ancestors, deepest level first."""
    required_parents = None
    for depth, level in reversed(list(enumerate(candidates, 1))):
        should_keep = col("divergence") >= min_divergence
        if required_parents is not None:
            level = level.join(required_parents, "context", "left")
            should_keep = should_keep | col("is_needed")
        states = level.filter(should_keep)
        required_parents = states.select(
            col("parent").alias("context"), lit(True).alias("is_needed")
        ).distinct()
        yield states.select(
            lit(depth).alias("depth"), "key", "context", "total", "kinds"
        )


def _build_lookup_table(
    counts: DataFrame, states: DataFrame, buckets: int
) -> DataFrame:
    """Build a packed table mapping keys to their count or, in ``is_state`` rows, their number of distinct next tokens."""

    def pack_states(rows: pa.RecordBatch) -> Columns:
        order = np.argsort(_as_uint64(rows["key"]))
        return _pack_lookup_entries(
            _as_uint64(rows["key"])[order], _as_uint64(rows["kinds"])[order], buckets
        )

    bucket = exchange.bucket_column(col("key"), buckets)
    bucketed_states = (
        states.select("key", "kinds").repartition(bucket).sortWithinPartitions(bucket)
    )
    state_entries = _map_batches(bucketed_states, pack_states, _LOOKUP_SCHEMA)
    count_entries = counts.select(state_entries.columns)
    return count_entries.withColumn("is_state", lit(False)).union(
        state_entries.withColumn("is_state", lit(True))
    )


def _pack_lookup_entries(
    keys: np.ndarray, numbers: np.ndarray, buckets: int
) -> Columns:
    """Pack ascending keys and their values by bucket. Each key's low 32 bits are stored raw; the high 32 are delta-encoded."""
    address, bounds = exchange.Routing(buckets).address(keys, 0)
    high_bits = keys >> np.uint64(32)
    deltas = np.diff(high_bits, prepend=np.uint64(0))
    deltas[bounds[:-1]] = high_bits[bounds[:-1]]
    cells = {
        "gaps": arrays.encode_int_cells(deltas, bounds),
        "numbers": arrays.encode_int_cells(numbers, bounds),
    }
    return address | cells | {"lows": arrays.pack_cells(keys.astype(np.uint32), bounds)}


def _lookup_values(keys: np.ndarray, facts: pa.Table) -> np.ndarray:
    """Look up each key in the packed table ``facts``, returning 0 for missing keys."""
    low_bits, bounds = arrays.unpack_cells(facts["lows"], np.uint32)
    table_keys = arrays.decode_int_cells(facts["gaps"], bounds).view(np.uint64)
    for segment in np.split(table_keys, bounds[1:-1]):
        np.cumsum(segment, out=segment)
    table_keys <<= np.uint64(32)
    table_keys |= low_bits
    return arrays.hash_lookup(
        keys, table_keys, arrays.decode_int_cells(facts["numbers"], bounds)
    )


class _ResponseCodec:
    """Encodes a key's count and its number of distinct next tokens as a single value.

    Both are bit-packed into an int64 if the tree's statistics show they fit in 63 bits. Otherwise they are stored
    as the real and imaginary parts of a complex number, which are exact up to 2 ** 53.
    """

    def __init__(self, tree: TreeStats) -> None:
        self._bits = tree.tokens.bit_length()
        self.dtype = (
            np.int64
            if self._bits + tree.vocabulary.bit_length() < 64
            else np.complex128
        )

    def joined(self, counts: np.ndarray, n_distinct: np.ndarray) -> np.ndarray:
        return (
            counts | n_distinct << self._bits
            if self.dtype is np.int64
            else counts + 1j * n_distinct
        )

    def split(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.dtype is np.int64:
            return answers & (1 << self._bits) - 1, answers >> self._bits
        return answers.real, answers.imag


def _lookup_key_stats(
    tree: TreeStats, questions: pa.Table, facts: pa.Table
) -> np.ndarray:
    keys, _ = arrays.unpack_cells(questions["keys"], np.uint64)
    counts, n_distinct = (
        _lookup_values(keys, facts.filter(mask))
        for mask in (pc.invert(facts["is_state"]), facts["is_state"])
    )
    return _ResponseCodec(tree).joined(counts, n_distinct)


class _BlockScorer:
    """Builds the lookup requests for a block's tokens and computes text scores from the responses."""

    def __init__(
        self, rows: pa.Table, tree: TreeStats, state_filter: BitmapFilter | None
    ) -> None:
        self._tree, (tokens, self._bounds) = tree, _tokenize(rows)
        self._positions = []
        keys = []
        follows_deeper_state = np.zeros(len(tokens), bool)
        _, *histories = _iter_context_hashes(tokens, tree.depth)
        for needs_lookup, contexts in reversed(histories):
            if state_filter:
                # A key is needed if its context is a state, or if it is itself a state for the next token.
                follows_state = needs_lookup & state_filter.passes(contexts)
                needs_lookup = follows_state | needs_lookup & np.roll(
                    follows_deeper_state, -1
                )
                follows_deeper_state = follows_state
            self._positions.insert(0, np.flatnonzero(needs_lookup))
            keys.insert(
                0, contexts.take(self._positions[0]) ^ tokens.take(self._positions[0])
            )
        self._positions.insert(0, np.arange(len(tokens)))
        keys.insert(0, tokens)
        self._needed = arrays.HashGroups(np.concatenate(keys))

    def questions(self) -> exchange.LookupRequests:
        return exchange.LookupRequests(self._needed.keys, self._needed.keys)

    def scores(self, answers: np.ndarray) -> dict[str, np.ndarray]:
        tree = self._tree
        starts = self._bounds[:-1]
        n_tokens = np.diff(self._bounds)
        level_bounds = arrays.sizes_to_bounds(
            [len(indices) for indices in self._positions]
        )
        levels = map(
            _ResponseCodec(tree).split,
            np.split(self._needed.spread(answers), level_bounds[1:-1]),
        )
        unigram_counts, n_distinct = next(levels)
        unigram = (unigram_counts + 0.5) / (tree.tokens + 0.5 * (tree.vocabulary + 1))
        counts = unigram_counts
        probability = unigram.copy()
        depth = np.zeros(len(unigram), np.min_scalar_type(tree.depth))
        for prev_positions, positions, level in zip(
            self._positions, self._positions[1:], levels
        ):
            # A token's context is the key ending at the previous position, and that key's count is the context total.
            states = np.flatnonzero(n_distinct > 0)
            indices, total, backoff_mass = (
                prev_positions.take(states) + 1,
                counts.take(states),
                tree.discount * n_distinct.take(states),
            )
            indices[-1:] %= len(unigram)
            (counts, n_distinct), pair_counts = level, np.zeros(len(unigram))
            pair_counts[positions] = counts
            probability[indices] = (
                np.maximum(pair_counts.take(indices) - tree.discount, 0)
                + backoff_mass * probability.take(indices)
            ) / total
            depth[indices] += 1
        return {
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(np.log10(unigram), starts),
            "score": np.add.reduceat(np.log10(probability), starts),
            "mean_depth": np.add.reduceat(depth, starts, dtype=np.int64) / n_tokens,
        }
