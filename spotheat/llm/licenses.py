"""Fuzzy matching of short license notices, tolerating typos.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. At least one seed must match exactly, so a
single Aho-Corasick search over all seeds finds every candidate. Only the text around each seed hit is then
verified with the ``regex`` library's fuzzy matching.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from spotheat.llm import corpus
from spotheat.llm.corpus import Columns
from spotheat.llm.words import LOWER_ALPHANUMERIC

_MATCH_FIELDS = "label: string, phrase: string, edits: int, similarity: double, first_word: long, start: long, end: long"
_RESULT_SCHEMA = f"doc_id long, n_words long, notices array<struct<{_MATCH_FIELDS}>>"
_WORD_PATTERN = regex.compile("[^ ]+")


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` to tag with ``label``, allowing up to ``max_edits`` character insertions, deletions or substitutions."""

    label: str
    phrase: str
    max_edits: int = 0


# Common phrases from public licenses and rights-reserved notices.
NOTICES = (
    Notice("apache", "apache license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("gpl", "general public license", 2),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 1),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved", 2),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, keep: Sequence[str] = ()
) -> DataFrame:
    """Find all whole-word matches of each notice within its maximum edit distance.

    Texts and phrases are normalized by lowercasing A-Z and collapsing runs of non-alphanumeric ASCII to one
    space. Exact matches are always reported; a fuzzy match is dropped if it overlaps an equal or better
    match of the same notice. Returns one row per input row, without a shuffle:

    ``doc_id``, ``n_words``
    ``notices``  matches sorted by position: ``label``, ``phrase``, ``edits``, ``similarity`` (1 - edits per character),
                 ``first_word``, and ``start`` and ``end`` character offsets in the original text (all zero-based)

    Null texts are treated as empty. IDs are passed through and may be null or duplicated. Columns in
    ``keep`` are passed through unless their name collides with a result column. Texts are scanned in
    full, regardless of length. Empty input gives an empty result.
    """
    notices = tuple(notices)
    if any(
        not 0 <= notice.max_edits < len(_normalize_phrase(notice.phrase))
        for notice in notices
    ):
        raise ValueError("A notice needs more characters than it may have edits.")
    texts = corpus.select_texts(docs, keep)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        n_words, matches = zip(
            *map(_get_scanner(notices).scan, corpus.as_bytes(batch["text"]))
        )
        return corpus.to_column_dict(batch) | {"n_words": n_words, "notices": matches}

    return corpus.unpack_passthrough_columns(
        corpus.map_texts(
            texts, scan_batch, corpus.schema_with_passthrough(_RESULT_SCHEMA, texts)
        )
    )


def _normalize_text(text: bytes) -> str:
    return text.translate(LOWER_ALPHANUMERIC).decode(errors="replace")


def _normalize_phrase(phrase: str) -> str:
    return " ".join(_WORD_PATTERN.findall(_normalize_text(phrase.encode())))


@lru_cache(maxsize=1 << 14)
def _find_fuzzy_matches(
    spelling: str, max_edits: int, context: str
) -> tuple[tuple[int, int, int], ...]:
    """Return (edit distance, start, end) for each whole-word span of ``context`` within ``max_edits`` of ``spelling``."""
    space_offsets = [
        offset for offset, character in enumerate(context) if character == " "
    ]
    matches = []
    for start in (offset + 1 for offset in space_offsets):
        for end in (
            offset
            for offset in space_offsets
            if abs(offset - start - len(spelling)) <= max_edits
        ):
            candidate = context[start:end]
            matching_edits = (
                edits
                for edits in range(max_edits + 1)
                if _compile_fuzzy_pattern(spelling, edits).fullmatch(candidate)
            )
            if (edits := next(matching_edits, None)) is not None:
                matches.append((edits, start, end))
    return tuple(matches)


@lru_cache(maxsize=1 << 10)
def _compile_fuzzy_pattern(spelling: str, edits: int) -> regex.Pattern:
    return regex.compile(f"(?:{regex.escape(spelling)}){{e<={edits}}}")


class _Scanner:
    def __init__(self, notices: tuple[Notice, ...]) -> None:
        self._notices = notices
        self._spellings = [_normalize_phrase(notice.phrase) for notice in notices]
        entries_by_seed = defaultdict(list)
        for notice_index, (notice, phrase) in enumerate(zip(notices, self._spellings)):
            seed_bounds = [
                len(phrase) * i // (notice.max_edits + 1)
                for i in range(notice.max_edits + 2)
            ]
            for start, end in zip(seed_bounds, seed_bounds[1:]):
                entries_by_seed[phrase[start:end]].append((notice_index, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in entries_by_seed.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        words = text.translate(LOWER_ALPHANUMERIC).split()
        normalized_text = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidates = sorted(set(self._places(normalized_text))) if self._notices else []
        if not candidates:
            return len(words), []
        word_starts = [word.start() for word in _WORD_PATTERN.finditer(normalized_text)]
        original_spans = [
            word.span() for word in _WORD_PATTERN.finditer(_normalize_text(text))
        ]
        matched_words, matches = set(), []
        for edits, start, end, notice_index in candidates:
            first_word, last_word = (
                bisect_left(word_starts, start),
                bisect_left(word_starts, end) - 1,
            )
            candidate_words = {
                (notice_index, word) for word in range(first_word, last_word + 1)
            }
            if edits == 0 or matched_words.isdisjoint(candidate_words):
                matched_words |= candidate_words
                notice = self._notices[notice_index]
                similarity = 1 - edits / len(self._spellings[notice_index])
                span = original_spans[first_word][0], original_spans[last_word][1]
                matches.append(
                    (notice.label, notice.phrase, edits, similarity, first_word, *span)
                )
        return len(words), sorted(matches, key=lambda match: match[-2:])

    def _places(self, normalized_text: str) -> Iterator[tuple[int, int, int, int]]:
        candidates = {
            (notice_index, offset + 1 - end)
            for offset, entries in self._seeds.iter(normalized_text)
            for notice_index, end in entries
        }
        for notice_index, expected_start in candidates:
            phrase = self._spellings[notice_index]
            max_edits = self._notices[notice_index].max_edits
            window_start = max(expected_start - max_edits - 1, 0)
            window = normalized_text[
                window_start : expected_start + len(phrase) + max_edits + 1
            ]
            for edits, start, end in _find_fuzzy_matches(phrase, max_edits, window):
                yield edits, window_start + start, window_start + end, notice_index


@lru_cache(maxsize=4)
def _get_scanner(notices: tuple[Notice, ...]) -> _Scanner:
    return _Scanner(notices)
