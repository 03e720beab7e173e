"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

type Doc = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "block",
    "bucket",
    "digest",
    "carried",
    "others",
    "n_words",
    "n_removed",
    "score",
    "kept",
    "row",
    "size",
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wéßx')}{rng.randrange(vocab_size)}" for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Return null, empty, blank, long and duplicate texts; duplicate, null and extreme IDs; control characters."""
    shared_text = generate_text(1, 70)
    long_text = generate_text(2, 30_000)
    return [
        (5, None),
        (6, ""),
        (7, " \t\n\x0b\x0c\r "),
        (8, "one"),
        (9, "ONE"),
        (10, f"{generate_text(3, 20)}\n{shared_text}"),
        (-(2**63), shared_text[:200]),
        (11, shared_text),
        (11, shared_text),
        (12, generate_text(4, 60)),
        (12, f"{generate_text(4, 60)} and more"),
        (None, shared_text),
        (None, generate_text(5, 60)),
        (None, generate_text(5, 60)),
        (None, None),
        (13, long_text),
        (2**62, f"{generate_text(6, 10)} {long_text[50_000:120_000]}"),
        (14, "a " * 300),
        (15, "a " * 80 + "\x00" * 70 + "b"),
        (16, "\x00" * 60 + " 😀 ẞ İ" * 30 + "x" * 500),
        (17, "😀 ẞ İ " * 40 + "x" * 499 + "y"),
    ]


def create_docs_df(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    """Create a documents DataFrame with extra columns to test for column name collisions."""
    return spark.createDataFrame(docs, "doc_id long, text string").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def find_repeated_positions(
    docs: list[tuple[int | None, tuple | bytes]], length: int
) -> list[set[int]]:
    """Find, by brute force, each document's positions covered by an n-gram that occurs in an earlier document."""
    min_rank_by_ngram = {}
    for doc_id, tokens in sorted(docs, key=lambda doc: rank(doc[0])):
        for start in range(len(tokens) - length + 1):
            min_rank_by_ngram.setdefault(tokens[start : start + length], rank(doc_id))
    return [
        {
            position
            for start in range(len(tokens) - length + 1)
            if min_rank_by_ngram[tokens[start : start + length]] < rank(doc_id)
            for position in range(start, start + length)
        }
        for doc_id, tokens in docs
    ]
