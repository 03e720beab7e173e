"""Tests for the built-in queries against reference SQL in DuckDB or brute-force results."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from spotheat.llm import queries
from tests.comparison import assert_matches_sql
from tests.llm.samples import collect_row_counts, find_repeated_positions


@pytest.mark.parametrize(
    ("query", "sql", "beyond_sql"),
    [
        (queries.license_notices, "base_notice_places", ["labels", "score"]),
        (queries.repeated_word_removal, "kept_words", ["longest_repeat"]),
        (queries.nearest_vectors, "nearest_vectors", []),
        (queries.near_duplicate_groups, "near_duplicate_groups", []),
        (queries.benchmark_contamination, "benchmark_contamination", []),
    ],
)
def test_query_matches_reference_sql(
    spark, data_root, cluster_like, query, sql, beyond_sql
):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        query(spark, str(data_dir)).drop(*beyond_sql),
        queries.load_query_sql(sql),
        data_dir,
    )


def test_repeated_byte_removal_digests_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = sorted(
        (row.doc_id, row.text.encode())
        for row in queries.read_table(spark, data_dir, "documents").collect()
    )
    expected = []
    for (doc_id, data), removed_positions in zip(
        docs, find_repeated_positions(docs, 50)
    ):
        deduplicated = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        num_spans = sum(pos - 1 not in removed_positions for pos in removed_positions)
        expected.append(
            (
                doc_id,
                len(data),
                len(removed_positions),
                num_spans,
                sha256(deduplicated).hexdigest(),
            )
        )
    assert sorted(queries.repeated_byte_removal(spark, data_dir).collect()) == expected


def write_documents(spark, data_dir, rows) -> str:
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def test_fuzzy_license_matches_appear_in_labels_but_not_base_columns(spark, tmp_path):
    texts = [
        "All rihgts reserved",
        "x " * 2_200_000 + "CC-BY, or the General Public Licence",
        None,
    ]
    report_df = queries.license_notices(
        spark,
        write_documents(spark, tmp_path, [(*doc, "en") for doc in enumerate(texts)]),
    )
    assert sorted(report_df.collect()) == [
        (0, 3, 0, None, None, "", "reserved", pytest.approx(1 - 2 / 19)),
        (1, 2_200_007, 1, 2_200_000, 2_200_000, "cc-by", "cc-by,gpl", 1),
        (2, 0, 0, None, None, "", "", 0),
    ]


def test_language_classifier_does_not_train_on_held_out_documents(spark, tmp_path):
    rows = [
        (n, *(("zz", "z") if zlib.crc32(b"%d" % n) % 3 == 1 else ("aa", "a")))
        for n in range(30)
    ]
    predictions_df = queries.predicted_languages(
        spark, write_documents(spark, tmp_path, rows)
    )
    assert collect_row_counts(predictions_df, "held_out", "lang_pred").keys() == {
        (True, "a"),
        (False, "a"),
    }
