from collections import Counter
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadlake.llm.huffman import HuffmanCode, code_lengths
from roadlake.llm.token_files import read_tokens, write_tokens
from roadlake.llm.tokenizing import tokenizer_file
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.corpus import documents, edge_case_documents, prose

TOKENIZER = "byte_bpe_50k.json"


@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_codes_are_optimal(counts, max_bits):
    lengths = code_lengths(np.array(counts), max_bits).astype(int)
    codes = [
        bits
        for bits in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(0.5**n for n in bits) <= 1
    ]
    assert tuple(lengths) in codes
    assert lengths @ counts == (np.array(codes) @ counts).min()


def test_codes_are_canonical():
    stream, checkpoints = HuffmanCode([3, 1, 0, 3, 2]).encode(np.array([1, 4, 0, 3]))
    assert (stream, checkpoints.tolist()) == (bytes([0b0_10_110_11, 0b1_0000000]), [0])


@pytest.mark.parametrize("max_bits", [6, 18, 25])
def test_decodes_range_independently_of_earlier_blocks(max_bits):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_bits).tolist())
    symbols = np.random.default_rng(1).integers(0, 40, 1000)
    stream, checkpoints = code.encode(symbols)
    assert code.decode(stream, checkpoints, 0, 1000).tolist() == symbols.tolist()
    n_zeroed = checkpoints[2] // 8
    assert (
        code.decode(bytes(n_zeroed) + stream[n_zeroed:], checkpoints, 520, 999).tolist()
        == symbols[520:999].tolist()
    )


def test_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="cannot code"):
        code_lengths(np.ones(9, int), 3)


def test_token_files_round_trip_in_document_order(spark, tmp_path):
    rows = [*[(50 - i, prose(i * 7, i)) for i in range(50)], *edge_case_documents()]
    write_tokens(
        documents(spark, rows), f"{tmp_path}/tokens", tokenizer_file(TOKENIZER)
    )
    actual = sorted(
        read_tokens(spark, f"{tmp_path}/tokens").collect(), key=lambda row: row.start
    )
    expected = Counter(
        (doc_id, pack_token_ids(token_ids(TOKENIZER, text))) for doc_id, text in rows
    )
    assert Counter((row.doc_id, row.ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    range_rows = read_tokens(
        spark, f"{tmp_path}/tokens", actual[5].start + 1, actual[8].start
    ).collect()
    assert sorted(range_rows, key=lambda row: row.start) == actual[5:8]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_and_single_symbol_corpora_round_trip(spark, tmp_path, rows):
    write_tokens(
        documents(spark, rows), f"{tmp_path}/tokens", tokenizer_file(TOKENIZER)
    )
    expected = [(doc_id, doc_id - 1, 1, bytes(4)) for doc_id, _ in rows]
    assert sorted(read_tokens(spark, f"{tmp_path}/tokens").collect()) == expected
