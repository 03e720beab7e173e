"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the input table directory. All stages but the last preserve the columns of ``docs``. See
``spotheat.llm.cleaning`` and ``spotheat.llm.packing`` for the handling of nulls, duplicates and other edge cases.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spotheat.llm import cleaning, corpus, queries
from spotheat.llm.language import fit_language_models
from spotheat.llm.packing import pack_documents, get_tokenizer_path

type Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language models on the labelled documents and drop documents that cannot be classified."""
    return cleaning.filter_by_language(docs, fit_language_models(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with a five-word shingle similarity of at least 0.8, keeping the first."""
    return cleaning.deduplicate_documents(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of at least 50 bytes, keeping each only in the first document that contains it."""
    return cleaning.remove_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the benchmark."""
    return cleaning.filter_uncontaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each document chunk with its token IDs."""
    return queries.piece_digests(
        pack_documents(docs, get_tokenizer_path(queries.TOKENIZER)), "ids"
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]

# ``STAGES`` deduplicates before decontaminating. That can split a benchmark passage, or lose a passage if the
# document with the only remaining copy is then dropped as contaminated. This order avoids both problems.
DECONTAMINATION_FIRST_STAGES = [STAGES[index] for index in (0, 3, 1, 2, 4)]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] | None = None
) -> DataFrame:
    """Run ``stages`` (default: ``STAGES``) on ``documents``, materializing intermediate results as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = stages or STAGES
    with corpus.Scratch.open(spark, "pipeline") as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return corpus.stored(final_stage(spark, docs, sf_dir))
