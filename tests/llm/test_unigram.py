import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from roadlake.llm.tokenizing import tokenizer_file
from roadlake.llm.unigram import WORD_START, UnigramModel, count_tokens, read_pieces
from tests.llm.brute_force import best_segmentation
from tests.llm.corpus import row_counts, documents, edge_case_documents

PIECES = {
    "▁": -2.0,
    "a": -3.0,
    "b": -3.0,
    "ab": -4.0,
    "▁a": -5.0,
    "bab": -7.0,
    "aa": -9.0,
    "abc": -1.0,
    "x": -1.0,
}


@given(st.lists(st.text("abcé", max_size=9), unique=True))
def test_trie_segmentation_matches_brute_force(words):
    actual = [
        (entry["log_prob"], entry["n_tokens"])
        for entry in UnigramModel(PIECES).terminals(words).to_pylist()
    ]
    assert actual == [best_segmentation(WORD_START + word, PIECES) for word in words]


def test_shared_prefix_is_scored_once(monkeypatch):
    model, scored = UnigramModel(PIECES), []
    original_child = model._child
    monkeypatch.setattr(
        model,
        "_child",
        lambda node, char: scored.append(char) or original_child(node, char),
    )
    model.terminals(["abab", "b", "abaa", "ab"])
    assert "".join(scored) == "▁abaabb"


def test_converts_piece_ranks_to_log_probabilities():
    pieces = read_pieces(tokenizer_file("piece_bpe_32k.model"))
    assert (
        sum(map(math.exp, pieces.values())) == pytest.approx(1)
        and pieces["▁the"] > pieces["▁theory"]
    )


def test_aggregates_word_statistics_per_document(spark):
    counts = row_counts(
        count_tokens(
            documents(spark, [(1, " abc\nab  é "), *edge_case_documents()]), PIECES
        )
    )
    assert counts.total() == 1 + len(edge_case_documents())
    assert (
        counts[1, 3, 7, -3.0 - 6.0 - 40.0] == 1
        and counts[9008, 1, 50_001, -50_002.0] == 1
    )
    assert [counts[doc_id, 0, 0, 0.0] for doc_id in (9001, 9002, 9003, None)] == [1] * 4


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_table_and_null_text(spark, rows):
    assert count_tokens(documents(spark, rows), PIECES).collect() == [
        (1, 0, 0, 0.0)
    ] * len(rows)
