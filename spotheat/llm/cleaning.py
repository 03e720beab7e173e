"""Document cleaning filters. Each takes documents and returns the retained rows with the same columns.

Extra columns pass through unchanged regardless of their names, and empty input gives empty output. Handling
of nulls, duplicate ids and long texts is documented on the underlying operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    octet_length,
    struct,
    when,
    xxhash64,
)

from spotheat.llm import corpus
from spotheat.llm.decontamination import find_contamination
from spotheat.llm.language import LanguageModels, identify_languages
from spotheat.llm.near_duplicates import Similarity, group_near_duplicates
from spotheat.llm.repeated_bytes import remove_repeated_bytes

# Tolerance in bits, so that a single name or number does not get a very short text rejected as an unknown language.
_SURPRISAL_BITS = 32


def filter_by_language(
    docs: DataFrame, models: LanguageModels, min_confidence: float = 0.5
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match a trained language.

    The predicted language must reach ``min_confidence``, and its model must also compress the text: on an
    unseen script or encoded data, even the best model needs more bits than the raw input.
    A null ``lang`` is filled with the prediction. With no trained languages, every text with a letter is kept.
    """
    if not models.trees:
        return docs.filter(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        _nest_metadata(docs), models, keep=["text", "others"]
    )
    excess_bits = (col("bits_per_byte") - models.foreign_from) * octet_length("text")
    accepted = predictions.filter(
        (excess_bits <= _SURPRISAL_BITS) & (col("confidence") >= min_confidence)
    )
    return _restore_document_columns(
        accepted, docs, lang=coalesce("others.lang", "language")
    )


def deduplicate_documents(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group, and drop exact duplicates among them."""
    groups = group_near_duplicates(docs, similarity)
    remaining = _exclude_documents(docs, groups.filter(~col("kept")))
    duplicate_ids = corpus.stored(
        groups.filter("kept AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return remaining
    duplicates = remaining.join(
        corpus.with_join_hint(duplicate_ids.select("doc_id")), "doc_id", "left_semi"
    )
    return _exclude_documents(remaining, duplicate_ids).unionByName(
        duplicates.dropDuplicates(["doc_id", "text"])
    )


def remove_repeated_passages(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left with only whitespace.

    ``n_chars`` is updated to match. Documents with nothing removed are kept unchanged, even if their text is null.
    """
    nested_docs = _nest_metadata(docs).withColumn("is_null", col("text").isNull())
    cleaned = remove_repeated_bytes(nested_docs, min_length, keep=["others", "is_null"])
    is_changed = col("n_removed") > 0
    overrides = {"text": when(~col("is_null"), col("text"))}
    if "n_chars" in docs.columns:
        overrides["n_chars"] = when(is_changed, length("text")).otherwise(
            col("others.n_chars")
        )
    return _restore_document_columns(
        cleaned.filter(~is_changed | col("text").rlike(r"\S")), docs, **overrides
    )


def filter_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark. Each text is scored independently."""
    rekeyed_docs = docs.select(xxhash64("doc_id", "text").alias("doc_id"), "text")
    contaminated = (
        find_contamination(rekeyed_docs, benchmark)
        .filter("contaminated")
        .select("doc_id")
    )
    excluded_keys = corpus.with_join_hint(contaminated)
    return docs.join(
        excluded_keys,
        xxhash64(docs["doc_id"], docs["text"]) == excluded_keys["doc_id"],
        "left_anti",
    )


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    ids = corpus.with_join_hint(excluded.select(col("doc_id").alias("listed")))
    return docs.join(ids, docs["doc_id"] == ids["listed"], "left_anti")


def _nest_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct to avoid name collisions with operator columns."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _restore_document_columns(
    rows: DataFrame, original: DataFrame, **overrides
) -> DataFrame:
    columns = {"text": col("text")} | overrides
    return rows.select(
        *(
            columns.get(name, rows["others"][name]).alias(name)
            for name in original.columns
        )
    )
