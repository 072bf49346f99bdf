"""Text tokenization with a word-level cache, so tokenizer cost scales with the number of distinct words."""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roadlake.llm.batches import (
    lengths_to_offsets,
    to_binary_array,
    cache_per_worker,
    get_byte_buffer,
)

CHUNK_BYTES = 6 << 20

_CACHE_BYTES = 64 << 20
_WORDS_PER_BATCH = 500
# In UTF-8, every non-ASCII whitespace character has one of these as its penultimate byte.
_UNICODE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]
_LATIN_LETTERS = "".join(chr(code) for code in range(256) if chr(code).isalpha())
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")
_IS_ASCII_LETTER = np.array([byte < 128 and chr(byte).isalpha() for byte in range(256)])
# In UTF-8, accented Latin-1 letters consist of this lead byte and one continuation byte.
_ACCENT_LEAD_BYTE = 0xC3
_IS_ACCENT_CONTINUATION_BYTE = np.array(
    [0x80 <= byte < 0xC0 and chr(byte + 0x40).isalpha() for byte in range(256)]
)
_CLOSING_PUNCTUATION = list(b'!"#$%&)*,.:;?')
_PROBE_TEXT = f"It's  a\n\n word-by-word\tprobe, or\ntest: 12 345 (cafés)... {_LATIN_LETTERS}?! \n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Memoizes an expensive per-word function. When full, evicts the newer half, which holds the rarer words."""

    def __init__(
        self,
        compute: Callable[[list[str]], pa.Array],
        capacity_bytes: int = _CACHE_BYTES,
    ):
        self._compute = compute
        self._capacity_bytes = capacity_bytes
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing and storing it on a cache miss."""
        while self._words.nbytes + self._values.nbytes > self._capacity_bytes and len(
            self._words
        ):
            n_retained = len(self._words) // 2
            self._words, self._values = (
                self._words[:n_retained],
                self._values[:n_retained],
            )
        encoded = words.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._words, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        slots = np.full(len(encoded.dictionary), -1)
        slots[dictionary_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._values = pa.concat_arrays(
            [self._values, self._compute(new_words.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._values.take(slots).take(encoded.indices)


def _ends_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Check whether the byte at each offset is the last byte of a Latin letter. Offsets must be greater than 0."""
    return _IS_ASCII_LETTER[data[offsets]] | (
        (data[offsets - 1] == _ACCENT_LEAD_BYTE)
        & _IS_ACCENT_CONTINUATION_BYTE[data[offsets]]
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find word boundaries: between texts, at unambiguous starts of whitespace runs, and before closing punctuation.

    The punctuation must follow a letter. A single newline is also split from the next word, so most words are plain.
    """
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[spaces - 1]
    penultimate_bytes = data[spaces - 2]
    may_follow_space = (prev_bytes <= ord(" ")) | (
        (prev_bytes >= 0x80)
        & np.isin(penultimate_bytes, _UNICODE_SPACE_PENULTIMATE_BYTES)
    )
    spaces = spaces[~may_follow_space]
    line_starts = spaces[(data[spaces] == ord("\n")) & (spaces + 1 < len(data))] + 1
    punctuation = (
        np.flatnonzero((data[2:] > ord(" ")) & (data[2:] <= max(_CLOSING_PUNCTUATION)))
        + 2
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = True
    is_boundary[
        line_starts[
            _IS_ASCII_LETTER[data[line_starts]]
            | (data[line_starts] == _ACCENT_LEAD_BYTE)
        ]
    ] = True
    is_boundary[
        punctuation[
            np.isin(data[punctuation], _CLOSING_PUNCTUATION)
            & _ends_letter(data, punctuation - 1)
        ]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class TextEncoder:
    """Produces the same ids as running ``tokenizers`` on whole texts, but calls it only for uncached words.

    The result is exact as long as no token spans a word and the whitespace or punctuation that follows it.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = (
            pa.uint16()
            if max(self._tokenizer.get_vocab_size(), end_id) < 1 << 16
            else pa.uint32()
        )
        self._spellings = self._plain_spellings()
        self._memo = WordCache(self._encode_words)
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0][:-1].tolist()
            != self._encode_words([_PROBE_TEXT])[0].as_py()
        ):
            raise ValueError("this tokenizer cannot be applied word by word")

    def _plain_spellings(self) -> dict[int, str] | None:
        """Map Latin letters and a leading space to the model's alphabet; None unless a plain word is one pre-token."""

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                text
                if self._tokenizer.normalizer is None
                else self._tokenizer.normalizer.normalize_str(text)
            )
            return [
                piece
                for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalized
                )
            ]

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._tokenizer.pre_tokenizer is None or any(
            _PLAIN_WORD.fullmatch(token.content) for token in added_tokens
        ):
            return None
        char_map = {
            ord(character): "".join(pre_tokenize(character))
            for character in f" {_LATIN_LETTERS}"
        }
        is_valid = all(
            pre_tokenize(word) == [word.translate(char_map)]
            for word in (_LATIN_LETTERS, f" {_LATIN_LETTERS}")
        )
        return char_map if is_valid else None

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode each word. Plain words go directly to the model, which is 3x faster than the full pipeline."""
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spellings

        def encode_word(word: str) -> list[int]:
            if char_map and _PLAIN_WORD.fullmatch(word):
                return [token.id for token in tokenize(word.translate(char_map))]
            return self._tokenizer.encode(word, add_special_tokens=False).ids

        batch_starts = range(0, len(words) + 1, _WORDS_PER_BATCH)
        list_type = pa.list_(self._id_type)
        return pa.concat_arrays(
            [
                pa.array(map(encode_word, words[i : i + _WORDS_PER_BATCH]), list_type)
                for i in batch_starts
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id appended to each text, and the token count per text."""
        data, text_offsets = get_byte_buffer(texts)
        word_offsets = _word_bounds(data, text_offsets)
        ids_by_word = self._memo.look_up(
            to_binary_array(data, word_offsets).view(pa.string())
        )
        token_offsets = lengths_to_offsets(ids_by_word.value_lengths().to_numpy())[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return (
            np.insert(
                ids_by_word.flatten().to_numpy(), token_offsets[1:], self._end_id
            ),
            np.diff(token_offsets) + 1,
        )


def shared_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], TextEncoder]:
    """Return a getter for the per-worker encoder. The driver ships the tokenizer, so executors need no local file."""
    return cache_per_worker(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8"), end_id
    )
