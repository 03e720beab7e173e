"""Encode text using a ``tokenizers`` file, producing the same token ids as the library while caching frequent words."""

from __future__ import annotations

import re
import string
from array import array
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spotheat.llm import arrays, corpus
from spotheat.llm.words import PRESERVE_CASE, Words

_MAX_CACHE_BYTES = 24 << 20
_LATIN_1_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
# Captures each space-terminated word as (Latin letters, trailing punctuation), falling back to ("", whole word).
_STEM_AND_REST = re.compile(f"([{_LATIN_1_LETTERS}]++(?=[{_PUNCTUATION}]* ))?([^ ]*) ")
_SENTENCE_END = re.compile(r"[.!?…。！？\n][\"')\]]* *$")


class Encoder:
    """Encodes batches of UTF-8 texts without special tokens.

    There are two fast paths, each enabled only if a probe confirms that the tokenizer supports it. If the
    tokenizer ignores whitespace, words are encoded individually and their ids are cached. If it normalizes
    and pre-tokenizes plain Latin words character by character, those words are passed directly to its model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._remembered = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()
        probe = " It's  one,\ttwo.\nÜber 42 (x) "
        self._ignores_space = self._ids(probe) == b"".join(
            map(self._ids, probe.split())
        )
        self._letters = self._letter_table()
        decoded_tokens = self._tokenizer.decode_batch(
            [[token_id] for token_id in range(self._tokenizer.get_vocab_size())]
        )
        word_suffix = getattr(self._model, "end_of_word_suffix", None) or ""
        self.ends_sentence = np.array(
            [
                bool(_SENTENCE_END.search(token.removesuffix(word_suffix)))
                for token in decoded_tokens
            ]
        )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if not self._ignores_space:
            encoded_texts = [self._ids(text.decode(errors="replace")) for text in texts]
            return arrays.unpack_cells(
                pa.array(encoded_texts, pa.large_binary()), np.uint32
            )
        words = Words(texts, PRESERVE_CASE)
        dict_encoded = words.as_arrow().dictionary_encode()
        _, offsets, data = (
            self._looked_up(dict_encoded.dictionary.cast(pa.binary()))
            .take(dict_encoded.indices)
            .buffers()
        )
        bounds = np.frombuffer(offsets, np.int32)[words.bounds] // 4
        return np.frombuffer(data, np.uint32, bounds[-1]), bounds

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words, caching misses and evicting the least recently used entries when full."""
        word_indices = pc.index_in(self._remembered["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = pa.table(
            [
                words.take(miss_indices),
                self._word_ids(words.take(miss_indices), self._letters),
            ],
            self._remembered.schema,
        )
        hit_entries = self._remembered.filter(word_indices.is_valid())
        unused_entries = self._remembered.filter(word_indices.is_null())
        entries = pa.concat_tables([hit_entries, new_entries, unused_entries])
        entry_sizes = sum(
            pc.binary_length(column).to_numpy() + 4 for column in entries.columns
        )
        self._remembered = entries[
            : np.searchsorted(np.cumsum(entry_sizes), _MAX_CACHE_BYTES)
        ].combine_chunks()
        return (
            entries["ids"][: len(words)]
            .combine_chunks()
            .take(np.argsort(np.append(hit_indices, miss_indices)))
        )

    def _ids(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _word_ids(
        self, words: pa.Array, translation_table: list[str] | None
    ) -> list[bytes]:
        text = b" ".join([*corpus.as_bytes(words), b""]).decode(errors="replace")
        if not translation_table:
            return [self._ids(word) for word in text.split(" ")[:-1]]
        tokenize = self._model.tokenize
        encode_cached = cache(self._ids)
        return [
            array(
                "I", [token.id for token in tokenize(stem.translate(translation_table))]
            ).tobytes()
            + encode_cached(rest)
            for stem, rest in _STEM_AND_REST.findall(text)
        ]

    def _letter_table(self) -> list[str] | None:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            not normalizer
            or not pre_tokenizer
            or any(
                set(token.content) <= {*_LATIN_1_LETTERS, *_PUNCTUATION}
                for token in added_tokens
            )
        ):
            return None
        pieces_by_char = (
            pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(chr(code_point)))
            for code_point in range(0x100)
        )
        translation_table = [
            "".join(piece for piece, _ in pieces) for pieces in pieces_by_char
        ]
        probes = pa.array(
            [_LATIN_1_LETTERS + suffix for suffix in ("", _PUNCTUATION, *_PUNCTUATION)],
            pa.binary(),
        )
        return (
            translation_table
            if self._word_ids(probes, translation_table) == self._word_ids(probes, None)
            else None
        )
