"""Language identification using prediction by partial matching (PPM): pick the model that compresses a text best.

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in its longest context seen
in training. If it never followed that context, an escape is encoded and the model backs off to the next shorter
context, excluding the bytes already ruled out (method C with exclusion; Moffat, 1990). The counts are
frozen after training, so texts are scored independently of each other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, octet_length, pmod, xxhash64

from spotheat.llm import arrays, corpus
from spotheat.llm.corpus import Columns
from spotheat.operators.scaling import broadcast_if_small

UNDETERMINED = "und"

_RESULT_SCHEMA = "doc_id long, language string, confidence double, bits_per_byte double"
# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_PADDING = b"\xff"
_SAMPLE_HASH_RANGE = 1 << 40
_SCORING_BATCH_BYTES = 2 << 20


class _ContextLevel(NamedTuple):
    """Statistics for contexts of one length. An n-gram is a context plus the next byte, packed into an integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    counted_in_parent: np.ndarray


class ContextTree:
    """A frozen PPM model for one language, built from counts of n-grams of ``order + 1`` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._levels: list[_ContextLevel] = []
        for length in range(order + 1):
            level_ngrams, inverse = np.unique(
                ngrams & arrays.LOW_BYTE_MASKS[length + 1], return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            starts = arrays.run_starts(level_ngrams >> np.uint64(8))
            parent_counts = np.ones(len(level_ngrams))
            if length:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(
                        parent.grams, level_ngrams & arrays.LOW_BYTE_MASKS[length]
                    )
                ]
            totals = np.add.reduceat(level_counts, starts)
            num_symbols = np.diff(starts, append=len(level_ngrams))
            contexts = level_ngrams[starts] >> np.uint64(8)
            self._levels.append(
                _ContextLevel(
                    level_ngrams,
                    level_counts,
                    contexts,
                    totals,
                    num_symbols,
                    np.add.reduceat(parent_counts, starts),
                )
            )
        self.bits_per_training_byte = float(
            np.average(self.code_lengths(ngrams), weights=counts)
        )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its preceding bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_count = num_excluded_symbols = 0
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = ngrams[pending] & arrays.LOW_BYTE_MASKS[length + 1]
            context_idx, has_context = arrays.search_sorted(
                level.contexts, suffixes >> np.uint64(8)
            )
            ngram_idx, has_ngram = arrays.search_sorted(level.grams, suffixes)
            num_symbols = level.kinds[context_idx] - num_excluded_symbols
            weight = np.where(has_ngram, level.counts[ngram_idx], num_symbols)
            total_weight = level.totals[context_idx] - excluded_count + num_symbols
            emits_code = has_context & (num_symbols > 0)
            bits[pending[emits_code]] += np.log2(
                total_weight[emits_code] / weight[emits_code]
            )
            excluded_count = (level.counted_in_parent[context_idx] * has_context)[
                ~has_ngram
            ]
            num_excluded_symbols = (level.kinds[context_idx] * has_context)[~has_ngram]
            pending = pending[~has_ngram]
        bits[pending] += np.log2(256 - num_excluded_symbols)
        return bits


@dataclass(frozen=True)
class LanguageModels:
    order: int
    trees: dict[str, ContextTree]

    @property
    def foreign_from(self) -> float:
        """The bits-per-byte threshold at which a text is considered to be in an unknown language.

        It is the midpoint between the highest training rate of any language and the uncompressed rate of 8 bits.
        """
        return (
            max(
                (tree.bits_per_training_byte for tree in self.trees.values()), default=8
            )
            + 8
        ) / 2


def fit_language_models(
    labelled_docs: DataFrame, order: int = 4, sample_bytes: int = 8 << 20
) -> LanguageModels:
    """Train one PPM model per language on the rows that have both a ``lang`` and a non-empty text.

    ``sample_bytes`` is split equally between languages. Whole texts are sampled in hash order until each
    language's quota is reached. This bounds the models, which are collected and broadcast, to at most one
    n-gram per sampled byte. Duplicate rows each count. If there are no valid rows, no models are trained.
    """
    if not 0 <= order <= 7:
        raise ValueError("The order must be from 0 to 7.")

    def count_ngrams(batch: pa.RecordBatch) -> Columns:
        tables = []
        for language in pc.unique(batch["lang"]):
            texts = corpus.as_bytes(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            ngrams, counts = np.unique(
                _extract_ngrams(texts, order), return_counts=True
            )
            columns = {
                "lang": pa.repeat(language, len(ngrams)),
                "gram": ngrams.view(np.int64),
                "n": counts,
            }
            tables.append(pa.table(columns))
        return corpus.to_column_dict(pa.concat_tables(tables))

    partial_counts = corpus.map_texts(
        _sample_per_language(labelled_docs, sample_bytes),
        count_ngrams,
        "lang string, gram long, n long",
    )
    ngram_counts = (
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    trees = {}
    for language in sorted(pc.unique(ngram_counts["lang"]).to_pylist()):
        lang_counts = ngram_counts.filter(pc.field("lang") == language)
        trees[language] = ContextTree(
            lang_counts["gram"].to_numpy().view(np.uint64),
            lang_counts["n"].to_numpy(),
            order,
        )
    return LanguageModels(order, trees)


def identify_languages(
    docs: DataFrame, models: LanguageModels, keep: Sequence[str] = ()
) -> DataFrame:
    """Score each full text against every model, without a shuffle. Returns one row per input row:

    ``doc_id``
    ``language``       the language with the shortest code length; ties go to the first by name
    ``confidence``     its posterior probability under a uniform prior
    ``bits_per_byte``  its code length per byte, which is high for a text unlike any trained language

    Texts that are null or contain no letters are labelled ``und``, with confidence 0 and null ``bits_per_byte``,
    as are all texts if no language was trained. Ids are only passed through, so they may be null or duplicated.
    Columns in ``keep`` pass through unless they collide with an output column. Empty input gives empty output.
    """
    texts = corpus.select_texts(docs, keep).withColumn(
        "has_letter", col("text").cast("string").rlike(r"\p{L}")
    )
    broadcast_models = docs.sparkSession.sparkContext.broadcast(models)
    schema = corpus.schema_with_passthrough(_RESULT_SCHEMA, texts)
    predictions = corpus.map_texts(
        texts,
        lambda batch: _identify_batch(batch, broadcast_models.value),
        schema,
        _SCORING_BATCH_BYTES,
    )
    return corpus.unpack_passthrough_columns(predictions)


def _sample_per_language(labelled_docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Downsample each language map-side to a few times its quota, then apply the exact cutoff in one small window."""
    valid_docs = labelled_docs.select(
        col("lang").cast("string"),
        col("text").cast("binary"),
        octet_length("text").alias("size"),
        pmod(xxhash64("doc_id", "text"), _SAMPLE_HASH_RANGE).alias("draw"),
    ).filter(col("lang").isNotNull() & (col("size") > 0))
    totals = broadcast_if_small(
        valid_docs.groupBy("lang").agg(
            F.sum("size").alias("total"), F.min("draw").alias("lowest")
        )
    )
    quota_bytes = sample_bytes / max(totals.count(), 1)
    is_sampled = col("draw") <= greatest(
        "lowest", 4 * quota_bytes / col("total") * _SAMPLE_HASH_RANGE
    )
    running_window = (
        Window.partitionBy("lang")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_bytes = F.sum("size").over(running_window) - col("size")
    sampled_docs = (
        valid_docs.join(totals, "lang")
        .filter(is_sampled)
        .withColumn("before", preceding_bytes)
    )
    return sampled_docs.filter(col("before") < quota_bytes).select("lang", "text")


def _extract_ngrams(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Return one packed n-gram per byte of text, made of that byte and the ``order`` bytes before it."""
    data = (_START_PADDING * order).join([b"", *texts, bytes(8)])
    is_text = np.repeat(
        [True, False] * len(texts),
        [size for text in texts for size in (len(text), order)],
    )
    ngrams = arrays.sliding_64bit_view(data)[: len(is_text)][is_text].byteswap(
        inplace=True
    )
    ngrams >>= np.uint64(8 * (7 - order))
    return ngrams


def _identify_batch(batch: pa.RecordBatch, models: LanguageModels) -> Columns:
    is_scorable = batch["has_letter"].to_numpy(zero_copy_only=False) & bool(
        models.trees
    )
    language = np.full(len(batch), UNDETERMINED, object)
    confidence = np.zeros(len(batch))
    bits_per_byte = np.zeros(len(batch))
    if is_scorable.any():
        texts = corpus.as_bytes(batch["text"])[is_scorable]
        bounds = arrays.sizes_to_bounds([len(text) for text in texts])
        dict_encoded = pa.array(
            _extract_ngrams(texts, models.order)
        ).dictionary_encode()
        ngrams, inverse = np.unique(
            dict_encoded.dictionary.to_numpy(), return_inverse=True
        )
        dict_indices = dict_encoded.indices.to_numpy()
        bits = np.array(
            [
                np.add.reduceat(
                    tree.code_lengths(ngrams)[inverse][dict_indices], bounds[:-1]
                )
                for tree in models.trees.values()
            ]
        )
        language[is_scorable] = np.array(list(models.trees), object)[
            bits.argmin(axis=0)
        ]
        confidence[is_scorable] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
        bits_per_byte[is_scorable] = bits.min(axis=0) / np.diff(bounds)
    scores = {
        "language": language,
        "confidence": confidence,
        "bits_per_byte": pa.array(bits_per_byte, mask=~is_scorable),
    }
    return corpus.to_column_dict(batch) | scores
