from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlake.llm.tokenizing import TextEncoder, WordCache, tokenizer_file
from tests.llm.brute_force import token_ids

SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()]
TEXT_FRAGMENTS = [
    *SPACES,
    *" " * 12,
    *"\n" * 4,
    *"aaZéÉßµ×'sΣ1.,!#)",
    "́",
    "᠎",
    "😀",
    "漢",
    "<|endoftext|>",
    "'ll",
]


@cache
def encoder(name):
    return TextEncoder(Path(tokenizer_file(name)).read_text(encoding="utf-8"), 0)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join) | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, lengths = encoder(name).encode(pa.array(texts))
    expected = [token_ids(name, text) for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_splitting_at_newlines_and_punctuation_preserves_token_ids(name):
    texts = [
        "so" + "".join(parts)
        for parts in product([*"\n \u00a0sé×'!.7", "<|endoftext|>"], repeat=4)
    ]
    assert encoder(name).encode(pa.array(texts))[0].tolist() == [
        token for text in texts for token in token_ids(name, text)
    ]


def test_word_cache_computes_only_misses_and_is_correct_after_eviction():
    misses = []

    def compute_lengths(words):
        misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    word_cache = WordCache(compute_lengths, capacity_bytes=200)
    for words in (
        ["a", "bb", "a"],
        ["bb", "ccc"],
        ["d" * n for n in range(1, 20)],
        ["a", "d" * 19],
        [],
    ):
        assert word_cache.look_up(pa.array(words, pa.string())).to_pylist() == list(
            map(len, words)
        )
    assert (misses.count("a"), misses.count("bb"), misses.count("d" * 19)) == (1, 1, 2)


WORDS = st.builds(
    str.__add__,
    st.sampled_from(["", "a" * 7, "a" * 30]),
    st.text("a\x00ÿ😀", max_size=4),
)


@given(
    st.lists(st.lists(WORDS, max_size=40), max_size=8), st.sampled_from([0, 500, 10**6])
)
def test_word_cache_distinguishes_words_with_common_prefix(batches, capacity_bytes):
    word_cache = WordCache(lambda words: pa.array(words, pa.string()), capacity_bytes)
    for words in batches:
        assert word_cache.look_up(pa.array(words, pa.string())).to_pylist() == words


def test_word_cache_does_not_evict_below_capacity():
    misses = []

    def parse_ints(words):
        misses.extend(words)
        return pa.array(map(int, words), pa.int64())

    word_cache = WordCache(parse_ints)
    for n_words in (10, 1000, 1100, 50_000, 50_000):
        assert word_cache.look_up(
            pa.array(map(str, range(n_words)))
        ).to_pylist() == list(range(n_words))
    assert len(misses) == 50_000
