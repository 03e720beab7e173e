"""Queries that run each operator on a folder of ``documents``, ``benchmark`` and ``embeddings`` Parquet tables.

Each query has the signature ``(spark, data_dir) -> DataFrame`` and reports on all rows, replacing long outputs
with digests. The ``.sql`` files next to this module express the full or partial results in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    broadcast,
    coalesce,
    col,
    crc32,
    get,
    least,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
)

from spotheat.llm.clustering import assign_clusters, describe_clusters, fit_centroids
from spotheat.llm.corpus import Scratch, stored
from spotheat.llm.decontamination import find_contamination
from spotheat.llm.language import identify_languages, fit_language_models
from spotheat.llm.language_model import fit_suffix_tree, score_texts
from spotheat.llm.licenses import scan_licenses
from spotheat.llm.near_duplicates import Similarity, group_near_duplicates
from spotheat.llm.packing import pack_documents, get_tokenizer_path
from spotheat.llm.quality_rules import BASE_POLICY, CURRENT_POLICY, RuleLedger
from spotheat.llm.repeated_bytes import remove_repeated_bytes
from spotheat.llm.repeated_words import remove_repeated_words
from spotheat.llm.sharding import ShardedCorpus, row_size
from spotheat.llm.top_k import find_top_k_inner_products, quantize
from spotheat.llm.vectors import MAX_LONG, complete
from spotheat.llm.whitening import Mean, fit_whitening, identity_error, whiten
from spotheat.operators.scaling import with_position

TOKENIZER = "word_bpe_49k.json"
# Phrases whose exact matches are counted in the licence report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_query_sql(query: Callable | str) -> str | None:
    """Read the ``.sql`` file for a query function or name. Return None if the file does not exist."""
    path = Path(__file__).with_name(
        f"{query if isinstance(query, str) else query.__name__}.sql"
    )
    return path.read_text(encoding="utf-8") if path.exists() else None


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact ``BASE_PHRASES`` matches, all detected labels and the highest similarity."""

    def join_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    base_matches = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.similarity"), lit(0.0)).alias("score"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens and return one row per document chunk."""
    return piece_digests(
        pack_documents(
            read_table(spark, data_dir, "documents"), get_tokenizer_path(TOKENIZER)
        )
    )


def piece_digests(chunks: DataFrame, *extra_cols: str) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and summarize the result per document."""
    cleaned = remove_repeated_words(read_table(spark, data_dir, "documents"), window=50)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("text", 256).alias("kept_sha256"),
        "longest_repeat",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, quantized to steps of 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return find_top_k_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(percent=85)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 13-grams, and report the matching benchmark items."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(
        docs, fit_language_models(docs.filter(~_is_held_out(3)))
    ).select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        col("language").alias("lang_pred"),
        col("confidence").alias("score"),
        "bits_per_byte",
    )


def shard_slots(shards: ShardedCorpus) -> DataFrame:
    """Return each document's shard and its position within the shard, for a corpus balanced by byte size."""
    assignments = shards.read().select(
        col("doc_id").cast("long"),
        row_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
    )
    numbered = with_position(assignments, ["doc_id", "text_crc32"], within=["shard"])
    return numbered.select(
        *assignments.columns,
        (col("position") - 1).alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize the result per document."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_bytes(docs, min_length=50, whole_characters=False).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_suffix_tree(docs.filter(~_is_held_out(5)))
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tree.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "mean_depth",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main metrics, its verdicts under the base and current policies, and its failed rules."""
    ledger = RuleLedger.build(read_table(spark, data_dir, "documents"))
    return ledger.verdicts(CURRENT_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~ledger.keeps(BASE_POLICY)).alias("base_failed"),
        "kept",
        col("failed").alias("rule_bits"),
        "reasons",
        "policy_version",
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, count the documents that fail it and those the current policy would keep without it."""
    return RuleLedger.build(read_table(spark, data_dir, "documents")).ablation(
        CURRENT_POLICY
    )


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 64-dimensional embeddings, quantized to steps of 1/64, to 16 centroids fitted in three iterations."""
    embeddings = read_table(spark, data_dir, "embeddings")
    with Scratch.open(spark, "clustering") as scratch:
        vectors = scratch.table(
            embeddings.select("vec_id", quantize("embedding", 64).alias("vector"))
        )
        centroids = fit_centroids(vectors, k=16, rounds=3, seed=1, width=64)
        assignments = stored(assign_clusters(vectors, centroids))
    cluster_stats = stored(describe_clusters(assignments, centroids))
    inertias = {
        "cluster_inertia": col("inertia"),
        "inertia": cluster_stats.agg(F.sum("inertia")).scalar(),
    }
    clusters = cluster_stats.select(
        "cluster",
        *(
            least(inertia, lit(MAX_LONG)).cast("long").alias(name)
            for name, inertia in inertias.items()
        ),
        sha2(array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return assignments.join(broadcast(clusters), "cluster").select(
        *assignments.columns, *clusters.columns[1:]
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten each embedding using the top 16 principal components of the distinct vectors, with fit diagnostics.

    Values are quantized to steps of 1/64 and offset by one million, which requires numerically stable centring.
    """

    def add_offset(value: Column) -> Column:
        return when(value > MAX_LONG - 10**6, MAX_LONG).otherwise(value + 10**6)

    shifted = transform(quantize("embedding", 64), add_offset)
    vectors = complete(
        stored(
            read_table(spark, data_dir, "embeddings").select(
                "vec_id", shifted.alias("vector")
            )
        )
    )
    with Scratch.open(spark, "whitening") as scratch:
        distinct_vectors = scratch.table(vectors.select("vector").distinct())
        whitening = fit_whitening(distinct_vectors, components=16)
        error = identity_error(distinct_vectors, whitening)
    whitened = whiten(
        vectors.withColumn("deviation", _scaled_squared_distance(whitening.mean)),
        whitening,
        keep=["deviation"],
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    ).select(
        "vec_id",
        (col("index") + 1).alias("component"),
        lit(whitening.mean.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(whitening.explained.tolist()).cast("array<double>"), "index").alias(
            "explained"
        ),
        lit(error).alias("identity_error"),
    )


def _scaled_squared_distance(mean: Mean) -> Column:
    """Return the squared distance from the mean times the squared count as an exact long, or null on overflow."""
    quotients = lit([total // mean.count for total in mean.sums]).cast("array<long>")
    remainders = lit([total % mean.count for total in mean.sums]).cast("array<long>")

    def scaled_diff(value: Column, index: Column) -> Column:
        scaled = try_multiply(
            try_subtract(value, get(quotients, index)), lit(mean.count)
        )
        return try_subtract(scaled, get(remainders, index))

    zero = lit(0).cast("long")
    return aggregate(
        transform("vector", scaled_diff),
        zero,
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )


def _is_held_out(folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(1)
