"""Compute the text metrics used by quality rules in a single pass over each full text."""

from __future__ import annotations

import string
import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spotheat.llm import arrays, corpus
from spotheat.llm.corpus import Columns
from spotheat.llm.words import PRESERVE_CASE, Words

MEASURES = {
    "n_words": "what ASCII white space separates",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_letters": "letters of any script",
    "n_capitals": "upper-case letters",
    "n_digits": "digits of any script",
    "n_garbled": "control characters, and marks of bytes that could not be decoded",
    "n_letter_words": "words with a letter",
    "n_top_word": "occurrences of the commonest word",
    "n_repeat_words": "words inside a window of REPEAT_WINDOW words that the text has twice or more",
    "n_lines": "lines with a word; only a line feed ends a line",
    "n_dup_lines": "those that equal an earlier line",
    "n_bullet_lines": "those that begin with a bullet",
    "n_ellipsis_lines": "those that end with an ellipsis",
}
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

_BULLET_PREFIXES = tuple(prefix.encode() for prefix in ("- ", "* ", "•", "‣", "◦", "▪"))
_ELLIPSES = tuple(suffix.encode() for suffix in ("...", "…"))
# Maps each metric to the character class bit flag that it counts.
_CHAR_CLASS_BITS = {
    "word_chars": 1,
    "n_symbols": 2,
    "n_letters": 4,
    "n_capitals": 8,
    "n_digits": 16,
    "n_garbled": 32,
}
_MEASURE_BATCH_SIZE = 1 << 20


def compute_text_metrics(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_id`` and all ``MEASURES`` for each input row, without a shuffle.

    Null text is treated as empty, so all its metrics are 0. Each text is processed in a single task,
    regardless of length. Words and windows are compared by 64-bit hash, and lines by content. Ids are only
    passed through, so they may be null or duplicated. Columns in ``keep`` are passed through unless they
    conflict with an output column. Empty input produces an empty result.
    """
    texts = corpus.select_texts(docs, keep)
    schema = corpus.schema_with_passthrough(
        ", ".join(f"{name} long" for name in ("doc_id", *MEASURES)), texts
    )
    return corpus.unpack_passthrough_columns(
        corpus.map_texts(texts, _compute_batch_metrics, schema, _MEASURE_BATCH_SIZE)
    )


def _compute_batch_metrics(rows: pa.RecordBatch) -> Columns:
    texts = corpus.as_bytes(rows["text"])
    return (
        corpus.to_column_dict(rows)
        | _compute_char_metrics(texts)
        | _compute_word_metrics(texts)
        | _compute_line_metrics(texts)
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table mapping each code point to its ``_CHAR_CLASS_BITS`` flags."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = code_points.view("U1")
    is_word_char = ~np.isin(code_points, [*string.whitespace.encode()])
    is_letter = np.char.isalpha(characters)
    is_control = (code_points < 0x20) | (code_points >= 0x7F) & (code_points < 0xA0)
    class_masks = {
        "word_chars": is_word_char,
        "n_symbols": np.isin(code_points, [*SYMBOLS.encode()]),
        "n_letters": is_letter,
        "n_capitals": is_letter & np.char.isupper(characters),
        "n_digits": np.char.isdigit(characters),
        "n_garbled": is_word_char & is_control
        | (characters == "\N{REPLACEMENT CHARACTER}"),
    }
    return sum(
        class_masks[name] * np.uint8(bit) for name, bit in _CHAR_CLASS_BITS.items()
    )


def _compute_char_metrics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    # Prepend a space so words do not merge across texts and empty texts still get their own segment.
    decoded = [" " + text.decode(errors="replace") for text in texts]
    char_classes = _build_char_class_table()[
        np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    ]
    bounds = arrays.sizes_to_bounds([len(text) for text in decoded])
    counts = {
        name: np.add.reduceat(char_classes & bit > 0, bounds[:-1], dtype=int)
        for name, bit in _CHAR_CLASS_BITS.items()
    }
    whitespace_indices = np.flatnonzero(char_classes == 0)
    has_letter = (
        np.bitwise_or.reduceat(char_classes, whitespace_indices)
        & _CHAR_CLASS_BITS["n_letters"]
        > 0
    )
    return counts | {
        "n_letter_words": np.diff(
            np.searchsorted(whitespace_indices[has_letter], bounds)
        )
    }


def _compute_word_metrics(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    words = Words(texts, PRESERVE_CASE)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    # Salt each hash with its text index so that words only match within the same text.
    hashes = arrays.mix64(
        words.hashes() + text_indices.view(np.uint64) * arrays.GOLDEN_GAMMA
    )
    word_groups = arrays.HashGroups(hashes)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_indices[word_groups.first], word_groups.sizes)

    # The salt also ensures that a window spanning two texts is never counted as a repeat.
    window_groups = arrays.HashGroups(arrays.window_hashes(hashes, REPEAT_WINDOW))
    repeat_starts = np.flatnonzero(window_groups.spread(window_groups.sizes > 1))
    starts, ends = arrays.merge_spans(repeat_starts, repeat_starts + REPEAT_WINDOW)
    repeat_word_counts = np.bincount(
        text_indices[arrays.concat_ranges(starts, ends - starts)], minlength=len(texts)
    )
    return {
        "n_words": words.counts,
        "n_top_word": top_word_counts,
        "n_repeat_words": repeat_word_counts,
    }


def _compute_line_metrics(texts: Sequence[bytes]) -> dict[str, list[int]]:
    lines_by_text = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    ]
    return {
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_bullet_lines": [
            sum(line.lstrip().startswith(_BULLET_PREFIXES) for line in lines)
            for lines in lines_by_text
        ],
        "n_ellipsis_lines": [
            sum(line.rstrip().endswith(_ELLIPSES) for line in lines)
            for lines in lines_by_text
        ],
    }
