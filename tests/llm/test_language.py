"""Tests for language identification: exact code lengths and accuracy on held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from spotheat.llm.language import identify_languages, fit_language_models
from spotheat.llm.queries import predicted_languages, read_table
from tests.llm.samples import collect_row_counts, create_docs_df, make_edge_case_docs

LABELLED_DOCS = [
    (1, "the cat sat on the mat", "en"),
    (2, "then the rat ran", "en"),
    (3, "die Katze saß dort", "de"),
    (4, None, "fr"),
    (5, "no label", None),
]


def create_labelled_df(spark, rows=LABELLED_DOCS):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def compute_reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def iter_contexts(data: bytes):
        padded = b"\xff" * order + data
        return (
            (padded[offset : offset + order], byte) for offset, byte in enumerate(data)
        )

    context_counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair for sample in training_texts for pair in iter_contexts(sample.encode())
    ):
        for backoff in range(order + 1):
            context_counts[context[backoff:]][byte] += 1
    for context, byte in iter_contexts(text.encode()):
        excluded = set()
        for backoff in range(order + 1):
            counts = {
                symbol: n
                for symbol, n in context_counts[context[backoff:]].items()
                if symbol not in excluded
            }
            if counts:
                bits += math.log2(
                    (sum(counts.values()) + len(counts)) / counts.get(byte, len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 7])
def test_code_lengths_match_reference(spark, order):
    docs = list(enumerate(["the rat sat", "die Ratte saß", "Zürich 😀", "t"]))
    rows = (
        identify_languages(
            create_docs_df(spark, docs),
            fit_language_models(create_labelled_df(spark), order),
        )
        .orderBy("doc_id")
        .collect()
    )
    for (_, text), row in zip(docs, rows):
        bits = {
            lang: compute_reference_bits(
                [sample for _, sample, label in LABELLED_DOCS if label == lang],
                text,
                order,
            )
            for lang in ("de", "en")
        }
        assert row.language == min(bits, key=bits.get)
        assert row.bits_per_byte == pytest.approx(
            bits[row.language] / len(text.encode())
        )
        assert row.confidence == pytest.approx(
            2 ** -bits[row.language] / sum(2**-length for length in bits.values())
        )


def test_next_byte_probabilities_sum_to_one(spark):
    tree = fit_language_models(create_labelled_df(spark), order=3).trees["en"]
    for context in (b"the", b" ra", b"zzt", b"zzz", b"\xff\xff\xff"):
        ngrams = np.arange(256, dtype=np.uint64) + np.uint64(
            int.from_bytes(context) << 8
        )
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = predicted_languages(spark, data_dir).filter("held_out")
    eval_df = held_out_df.join(read_table(spark, data_dir, "documents"), "doc_id")
    assert (
        eval_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )


def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [(n, f"{n:09d}x", "many") for n in range(5000)] + [(-1, "y" * 3000, "few")]
    models = fit_language_models(
        create_labelled_df(spark, rows), order=0, sample_bytes=2000
    )
    unseen = np.array([ord("?")], np.uint64)
    unseen_probs = {
        lang: 2 ** -tree.code_lengths(unseen)[0] for lang, tree in models.trees.items()
    }
    assert unseen_probs == pytest.approx(
        {"few": 1 / 3001 / 255, "many": 11 / 1011 / 245}
    )


def test_handles_edge_cases_ties_and_empty_input(spark):
    docs = [*make_edge_case_docs(), (20, "12 + 34")]
    identical_models = fit_language_models(
        create_labelled_df(spark, [(1, "same", "b"), (None, "same", "a")])
    )
    result_df = identify_languages(
        create_docs_df(spark, docs), identical_models, keep=["score"]
    )
    assert collect_row_counts(
        result_df, "doc_id", "language", "confidence", "score"
    ) == Counter(
        (
            doc_id,
            *(("a", 0.5) if any(map(str.isalpha, text or "")) else ("und", 0)),
            "extra",
        )
        for doc_id, text in docs
    )
    assert collect_row_counts(
        identify_languages(
            create_docs_df(spark, docs),
            fit_language_models(create_labelled_df(spark, [])),
        ),
        "language",
    ) == {("und",): len(docs)}
    assert (
        identify_languages(create_docs_df(spark, []), identical_models).collect() == []
    )
