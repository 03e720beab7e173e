"""Benchmark contamination detection based on n-gram overlap between training documents and benchmark items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
)

from spotheat.llm import corpus
from spotheat.llm.phrase_index import PhraseIndex, extract_terms
from spotheat.sources.files import Folder

_ROW_KEYS = ["segment", "place"]


def compute_benchmark_overlap(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    percent: int = 5,
) -> DataFrame:
    """Search the index for every n-gram of ``window`` words in each benchmark item.

    ``benchmark`` needs ``item_id`` and ``text``. Shorter items form a single n-gram and empty items are skipped.
    A match may contain up to ``slop`` intervening words. Returns one row per indexed row:

    ``doc_id``, ``n_words``
    ``n_hit``         number of words covered by any match
    ``item_ids``      distinct ids of the matched items, sorted as strings
    ``passages``      ``start``, ``end`` and ``item_id`` of each maximal match, with zero-based word offsets
    ``contaminated``  whether there is a match and at least ``percent`` percent of the words are covered

    Null texts have no words. Duplicate items count once. Items with a null id count towards ``n_hit`` but are
    omitted from ``item_ids``. An empty benchmark flags nothing, and an empty corpus gives an empty result. Other
    columns are ignored.
    """
    items = benchmark.select(
        col("item_id").alias("query_id"), extract_terms("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = explode(transform(starts, lambda start: F.slice("words", start, window)))
    matches = index.search(
        items.filter("size(words) > 0").select("query_id", ngrams.alias("terms")), slop
    )

    preceding_window = (
        Window.partitionBy(_ROW_KEYS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_word_count = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    passage = struct("start", "end", col("query_id").alias("item_id"))
    overlap_stats = (
        matches.withColumn("new_words", new_word_count)
        .groupBy(_ROW_KEYS)
        .agg(
            F.sum("new_words").alias("n_hit"),
            array_sort(collect_set("query_id")).alias("item_ids"),
            array_sort(collect_list(passage)).alias("passages"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    return index.documents.join(overlap_stats, _ROW_KEYS, "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "passages")),
        ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias("contaminated"),
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run ``compute_benchmark_overlap`` on a temporary index of ``docs``, which is deleted afterwards."""
    with Folder.temporary(docs.sparkSession, "phrase-index") as folder:
        return corpus.stored(
            compute_benchmark_overlap(
                PhraseIndex.build(docs, folder.path("postings")), benchmark, **options
            )
        )
