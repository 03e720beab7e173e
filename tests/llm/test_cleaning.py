"""Tests for the individual cleaning filters and the end-to-end pipeline."""

from __future__ import annotations

import base64
import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from spotheat.llm import cleaning, corpus
from spotheat.llm.language import fit_language_models
from spotheat.llm.queries import read_table
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    apply_random_edits,
    make_edge_case_docs,
    generate_text,
)

SAMPLE_TEXT = generate_text(90, 30)


def documents(spark, rows):
    """Create a corpus DataFrame from (doc_id, text, lang) rows, with extra columns to test for name collisions."""
    extra_cols = dict.fromkeys(
        (*CONFLICTING_COLUMNS, "language", "is_null", "listed", "count"), lit("extra")
    )
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return df.withColumns(
        {
            "source": lit(None).cast("string"),
            "n_chars": length("text").cast("long"),
            **extra_cols,
        }
    )


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    spark.createDataFrame(
        [(1, SAMPLE_TEXT)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_language_filter_drops_unidentified_texts_and_fills_missing_labels(spark):
    docs_df = documents(
        spark,
        [
            (1, "aa ab", "a"),
            (2, "zz zy", "z"),
            (3, "zy", None),
            (4, "123", "a"),
            (5, None, "a"),
        ],
    )
    result_df = cleaning.filter_by_language(docs_df, fit_language_models(docs_df))
    assert sorted(collect_row_counts(result_df, "doc_id", "text", "lang")) == [
        (1, "aa ab", "a"),
        (2, "zz zy", "z"),
        (3, "zy", "z"),
    ]
    assert (
        cleaning.filter_by_language(
            docs_df, fit_language_models(docs_df.limit(0))
        ).count()
        == 3
    )


def test_language_filter_drops_unseen_scripts_and_base64_but_keeps_real_texts(
    spark, data_root
):
    real_df = read_table(spark, str(data_root / "sf0.01"), "documents").select(
        "doc_id", "text", "lang"
    )
    # Synthetic texts: base64-encoded random bytes, and the same sentence in Chinese and Russian.
    unsupported_texts = [
        base64.b64encode(random.Random(0).randbytes(300)).decode(),
        "温室今晚需要供暖。",
        "Теплице нужен обогрев.",
    ]
    docs_df = real_df.union(
        spark.createDataFrame(
            [(-n, text, None) for n, text in enumerate(unsupported_texts, 1)],
            real_df.schema,
        )
    )
    retained_ids = collect_row_counts(
        corpus_pipeline.identify_language(spark, docs_df, ""), "doc_id"
    )
    assert min(retained_ids) >= (0,) and len(retained_ids) >= 0.998 * real_df.count()


def test_deduplication_keeps_one_row_per_group_including_identical_rows(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (7, apply_random_edits(text, 0, 1)),
        (8, "a"),
        (8, "b"),
        (None, text),
        (9, None),
    ]
    result_df = cleaning.deduplicate_documents(
        documents(spark, [(*row, "en") for row in rows])
    )
    assert collect_row_counts(result_df, "doc_id", "text") == dict.fromkeys(
        [(3, text), (8, "a"), (8, "b"), (None, text), (9, None)], 1
    )


def test_removing_repeated_passages_updates_n_chars(spark):
    passage = generate_text(1, 40)
    rows = [(1, passage), (2, f"né:{passage}"), (3, f"{passage}\n"), (4, None), (5, "")]
    result_df = cleaning.remove_repeated_passages(
        documents(spark, [(*row, "en") for row in rows])
    )
    assert sorted(collect_row_counts(result_df, "doc_id", "text", "n_chars")) == [
        (1, passage, len(passage)),
        (2, "né:", 3),
        (4, None, None),
        (5, "", 0),
    ]


def test_contamination_is_checked_per_text_not_per_id(spark, data_dir):
    docs_df = documents(
        spark,
        [
            (1, SAMPLE_TEXT, "en"),
            (1, "clean", "en"),
            (None, SAMPLE_TEXT, "en"),
            (None, None, None),
        ],
    )
    result_df = corpus_pipeline.decontaminate(spark, docs_df, data_dir)
    assert collect_row_counts(result_df, "doc_id", "text") == {
        (1, "clean"): 1,
        (None, None): 1,
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filters_preserve_columns_and_handle_edge_cases_and_empty_input(
    spark, data_dir, stage
):
    docs_df = documents(
        spark,
        [
            (*doc, None if n % 3 else "en")
            for n, doc in enumerate(make_edge_case_docs())
        ],
    )
    result_df = stage(spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert set(
        collect_row_counts(result_df, "source", *CONFLICTING_COLUMNS, "language")
    ) == {(None, *["extra"] * (len(CONFLICTING_COLUMNS) + 1))}
    assert stage(spark, documents(spark, []), data_dir).collect() == []


def test_pipeline_applies_every_stage(spark, data_dir):
    original_text = generate_text(1, 200)
    passage = generate_text(2, 60)
    texts = {
        1: original_text,
        2: "12345",
        3: apply_random_edits(original_text, 0, 2),
        4: f"{passage} {generate_text(3, 100)}",
        5: f"own words {passage}",
        6: f"{generate_text(4, 100)} {SAMPLE_TEXT}",
        7: generate_text(5, 3000),
    }
    documents(spark, [(*doc, "en") for doc in texts.items()]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    token_counts = dict(
        corpus_pipeline.run(spark, data_dir).groupBy("doc_id").sum("length").collect()
    )
    assert token_counts.keys() == {1, 4, 5, 7}
    assert token_counts[5] == 3


def test_decontaminating_first_detects_all_contamination_and_keeps_clean_passages(
    spark, data_dir
):
    passage = generate_text(2, 60)
    benchmark_words = SAMPLE_TEXT.split()
    texts = {
        1: f"{generate_text(3, 300)} {' '.join(benchmark_words[7:17])}",
        2: f"{generate_text(4, 10)} {' '.join(benchmark_words[:24])}",
        3: f"{passage} {SAMPLE_TEXT}",
        4: passage,
    }
    documents(spark, [(*doc, "en") for doc in texts.items()]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(
        spark, data_dir, corpus_pipeline.DECONTAMINATION_FIRST_STAGES
    )
    assert collect_row_counts(packed_df, "doc_id").keys() == {(1,), (4,)}


@pytest.mark.parametrize("has_rows", [True, False])
def test_pipeline_handles_edge_cases_text_exceeding_batch_size_and_empty_input(
    spark, data_dir, has_rows
):
    long_text = generate_text(7, 450_000, 10**9) if has_rows else ""
    rows = (
        [*((*doc, "en") for doc in make_edge_case_docs()), (99, long_text, "en")]
        if has_rows
        else []
    )
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, data_dir)
    sizes = collect_row_counts(
        packed_df.filter("doc_id = 99").groupBy("doc_tokens").sum("length"), "*"
    )
    assert packed_df.isEmpty() != has_rows
    assert [
        doc_tokens == packed_tokens > 450_000 for doc_tokens, packed_tokens in sizes
    ] == [len(long_text) > corpus.BATCH_BYTES] * has_rows


def test_overlapping_jobs_restore_shuffle_cleanup_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first_context = corpus.freeing_shuffles(spark)
    second_context = corpus.freeing_shuffles(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"
