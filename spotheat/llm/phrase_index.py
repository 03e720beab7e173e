"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document: each *segment* covers a few megabytes of text and stores one posting
list per term. Posting lists therefore do not grow with the corpus, even for frequent terms, and building the
index needs no shuffle. A phrase query scans only the segments that contain its rarest term. Within each, its
posting lists are shifted by their offsets in the phrase and intersected, from shortest to longest.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    translate,
    xxhash64,
)

from spotheat.llm import arrays, corpus
from spotheat.llm.corpus import Columns, Scratch
from spotheat.llm.words import LOWER_ALPHANUMERIC, Words

_DOCUMENT_TYPE = "struct<doc_id: long, n_words: long>"
_POSTINGS_SCHEMA = f"segment long, term binary, frequency long, gaps binary, documents array<{_DOCUMENT_TYPE}>"
_MATCH_SCHEMA = "segment long, place long, doc_id long, query_id string, start long, end long, n_matches long"
# Sentinel term for the row that lists a segment's documents. Words are never empty, so it cannot collide.
_DIRECTORY_TERM = b""
_CANDIDATE_BATCH_SIZE = 1 << 20


def extract_terms(text: Column | str) -> Column:
    """Tokenize text the same way as the index: lowercase A-Z and split on non-alphanumeric ASCII characters."""
    lowercased = translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index. Each corpus row is identified by its ``segment`` and its row index there, ``place``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, segment_bytes: int = 8 << 20
    ) -> PhraseIndex:
        """Index every word in ``docs`` and write the index to the new directory ``path``.

        A null text has no words, and a text is never split across segments. Rows are indexed
        independently, so ids may be null or duplicated. Other columns are ignored.
        """
        build_table = corpus.make_table_builder(docs.sparkSession, _POSTINGS_SCHEMA)

        def index_partition(batches):
            segment_ids = count(TaskContext.get().partitionId() << 32)
            for batch in batches:
                for row_slice in corpus.iter_text_batches(batch["text"], segment_bytes):
                    yield from build_table(
                        _build_segment(batch[row_slice], next(segment_ids))
                    ).to_batches()

        return cls(
            corpus.stored(
                corpus.select_texts(docs).mapInArrow(index_partition, _POSTINGS_SCHEMA),
                path,
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    @property
    def documents(self) -> DataFrame:
        """The ``segment``, ``place``, ``doc_id`` and ``n_words`` of every indexed row."""
        exploded = self.postings.select(
            "segment", posexplode("documents").alias("place", "document")
        )
        return exploded.select("segment", col("place").cast("long"), "document.*")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Search for ``phrases``, given as ``query_id`` and ``terms`` columns; several phrases may share an id.

        A match starts at the first term and greedily takes the next occurrence of each following term, skipping
        at most ``slop`` words in total; 0 requires the exact phrase. Overlapping or adjacent matches with the same
        query id are merged. Returns ``segment``, ``place``, ``doc_id``, ``query_id`` as a string, the word offsets
        ``start`` and ``end`` (exclusive), and ``n_matches``. A phrase without terms matches nothing.
        """
        spark = phrases.sparkSession
        phrases = phrases.select(
            col("query_id").cast("string"), col("terms").cast("array<binary>")
        )
        term_hashes = transform("terms", lambda term: xxhash64(term))
        query_terms = phrases.withColumn("key", explode(array_distinct(term_hashes)))
        with Scratch.open(spark, "phrase-search") as scratch:
            # Term hashes are only used for pruning; matching within a segment compares the actual terms.
            lookup_keys = (
                query_terms.select("key")
                .union(spark.range(1).select(xxhash64(lit(_DIRECTORY_TERM))))
                .distinct()
            )
            posting_lists = self.postings.withColumn("key", xxhash64("term")).join(
                scratch.lookup(lookup_keys), "key", "left_semi"
            )
            segment_freqs = scratch.table(
                posting_lists.groupBy("key", "segment").agg(
                    F.sum("frequency").alias("frequency")
                )
            )
            corpus_freqs = scratch.lookup(
                segment_freqs.groupBy("key").agg(F.sum("frequency").alias("total"))
            )
            rarest_terms = (
                query_terms.join(corpus_freqs, "key", "left")
                .groupBy("query_id", "terms")
                .agg(F.min(struct("total", "key"))["key"].alias("key"))
            )
            segment_queries = scratch.table(
                rarest_terms.join(segment_freqs, "key").select(
                    "segment", "query_id", "terms"
                )
            )
            segment_postings = posting_lists.join(
                scratch.lookup(segment_queries.select("segment").distinct()),
                "segment",
                "left_semi",
            )
            build_table = corpus.make_table_builder(spark, _MATCH_SCHEMA)
            cogrouped = segment_postings.groupBy("segment").cogroup(
                segment_queries.toDF(*segment_queries.columns).groupBy("segment")
            )
            matches = cogrouped.applyInArrow(
                lambda postings, queries: build_table(
                    _Segment(postings).search(queries, slop)
                ),
                _MATCH_SCHEMA,
            )
            return corpus.stored(matches)


def _build_segment(batch: pa.RecordBatch, segment_id: int) -> Columns:
    """Build a segment's posting lists, followed by its directory row. Positions are relative to the segment."""
    words = Words(corpus.as_bytes(batch["text"]), LOWER_ALPHANUMERIC)
    encoded = words.as_arrow().dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    frequencies = np.bincount(term_ids, minlength=len(encoded.dictionary) + 1)
    bounds = arrays.sizes_to_bounds(frequencies)
    positions = np.sort(
        term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
    ).astype(np.uint32)
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[bounds[:-2]] = positions[bounds[:-2]]
    documents = pa.StructArray.from_arrays(
        [batch["doc_id"], words.counts], ["doc_id", "n_words"]
    )
    return {
        "segment": np.full(len(frequencies), segment_id),
        "term": pa.concat_arrays(
            [encoded.dictionary, pa.array([_DIRECTORY_TERM], encoded.dictionary.type)]
        ),
        "frequency": frequencies,
        "gaps": arrays.pack_cells(gaps, bounds),
        "documents": pa.ListArray.from_arrays(
            np.append(np.zeros_like(frequencies), len(documents)), documents
        ),
    }


class _Segment:
    """A subset of one segment's posting lists, stored as a sorted array of packed (term id, position) keys."""

    def __init__(self, posting_lists: pa.Table) -> None:
        self._terms = posting_lists["term"].combine_chunks()
        self._documents = posting_lists["documents"].combine_chunks().flatten()
        self._document_bounds = arrays.sizes_to_bounds(
            self._documents.field("n_words").to_numpy()
        )
        gaps, self._bounds = arrays.unpack_cells(posting_lists["gaps"], np.uint32)
        self._sizes = np.diff(self._bounds)
        prefix_sums = arrays.sizes_to_bounds(gaps)
        bases = (np.arange(len(self._sizes)) << 32) - prefix_sums[self._bounds[:-1]]
        self._postings = np.append(
            prefix_sums[1:] + np.repeat(bases, self._sizes), np.iinfo(np.int64).max >> 1
        )

    def search(self, phrases: pa.Table, slop: int) -> Columns:
        terms = phrases["terms"].combine_chunks()
        bounds = arrays.sizes_to_bounds(terms.value_lengths().to_numpy())
        missing_term_id = self._terms.index(_DIRECTORY_TERM).as_py()
        term_ids = (
            pc.index_in(terms.flatten(), self._terms)
            .fill_null(missing_term_id)
            .to_numpy()
            .astype(np.int64)
        )
        freq_order = np.lexsort(
            (self._sizes[term_ids], np.repeat(np.arange(len(terms)), np.diff(bounds)))
        )
        query_ids = (
            phrases["query_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        # Give each query a disjoint position range, with a gap after every document, so spans cannot merge across either.
        query_offsets = query_ids.indices.to_numpy().astype(np.int64) << 33
        starts = ends = counts = np.empty(0, np.int64)
        for batch in arrays.batch_by_size(
            self._sizes[term_ids[freq_order[bounds[:-1]]]] * (slop + 1),
            _CANDIDATE_BATCH_SIZE,
        ):
            phrase_idx, start = self._intersect(
                np.arange(batch.start, batch.stop), term_ids, bounds, freq_order, slop
            )
            end = (
                self._follow(phrase_idx, start, term_ids, bounds)
                if slop
                else start + np.diff(bounds)[phrase_idx]
            )
            doc_idx = arrays.find_part_indices(self._document_bounds, start)
            is_valid = (end - start <= np.diff(bounds)[phrase_idx] + slop) & (
                end <= self._document_bounds[doc_idx + 1]
            )
            shift = (query_offsets[phrase_idx] + doc_idx)[is_valid]
            unmerged_starts = np.append(starts, start[is_valid] + shift)
            weights = np.append(counts, np.ones(len(shift)))
            starts, ends = arrays.merge_spans(
                unmerged_starts, np.append(ends, end[is_valid] + shift)
            )
            counts = np.bincount(
                arrays.find_part_indices(starts, unmerged_starts), weights
            ).astype(np.int64)
        padded_bounds = self._document_bounds + np.arange(len(self._document_bounds))
        local_starts = starts & (1 << 33) - 1
        doc_idx = arrays.find_part_indices(padded_bounds, local_starts)
        return {
            "segment": np.full(len(starts), phrases["segment"][0].as_py()),
            "place": doc_idx,
            "doc_id": self._documents.field("doc_id").take(doc_idx),
            "query_id": query_ids.dictionary.take(starts >> 33),
            "start": local_starts - padded_bounds[doc_idx],
            "end": local_starts - padded_bounds[doc_idx] + ends - starts,
            "n_matches": counts,
        }

    def _distance_to_next(
        self, term_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the distance to each term's next posting at or after the position, or a very large value if none."""
        search_keys = (term_ids << 32) + positions
        return (
            self._postings[np.searchsorted(self._postings, search_keys)] - search_keys
        )

    def _intersect(
        self,
        phrase_idx: np.ndarray,
        term_ids: np.ndarray,
        bounds: np.ndarray,
        freq_order: np.ndarray,
        slop: int,
    ):
        """Find the start positions where every term of a phrase occurs at its offset, or up to ``slop`` words later."""
        rarest_idx = freq_order[bounds[phrase_idx]]
        sizes = self._sizes[term_ids[rarest_idx]]
        rarest_positions = (
            self._postings[
                arrays.concat_ranges(self._bounds[term_ids[rarest_idx]], sizes)
            ]
            & 0xFFFFFFFF
        )
        start = (rarest_positions - np.repeat(rarest_idx - bounds[phrase_idx], sizes))[
            :, None
        ] - np.arange(slop + 1)
        candidates = arrays.distinct(
            ((np.repeat(phrase_idx, sizes)[:, None] << 32) + start)[start >= 0]
        )
        phrase_idx = candidates >> 32
        start = candidates & 0xFFFFFFFF
        for rank in range(np.diff(bounds)[phrase_idx].max(initial=0)):
            term_idx = freq_order[
                np.minimum(bounds[phrase_idx] + rank, bounds[phrase_idx + 1] - 1)
            ]
            offset = term_idx - bounds[phrase_idx]
            is_match = self._distance_to_next(
                term_ids[term_idx], start + offset
            ) <= np.where(offset, slop, 0)
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]
        return phrase_idx, start

    def _follow(
        self,
        phrase_idx: np.ndarray,
        start: np.ndarray,
        term_ids: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return each candidate's end position by greedily matching the next occurrence of each term in order."""
        end = start.copy()
        lengths = np.diff(bounds)[phrase_idx]
        for offset in range(lengths.max(initial=0)):
            is_active = (offset < lengths) & (end <= self._document_bounds[-1])
            end[is_active] += (
                self._distance_to_next(
                    term_ids[bounds[phrase_idx[is_active]] + offset], end[is_active]
                )
                + 1
            )
        return end
