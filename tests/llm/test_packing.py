import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from roadlake.llm.packing import (
    assemble_sequences,
    best_fit,
    tokenize_into_pieces,
    pack,
)
from roadlake.llm.tokenizing import tokenizer_file
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.corpus import CLASHING_COLUMNS, documents, edge_case_documents

TOKENIZER = "word_bpe_49k.json"


def group_and_check_sequences(rows, capacity):
    """Group pieces by sequence ID, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(piece.length for piece in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def make_pieces_df(spark, lengths):
    extra_columns = {
        name: ["extra"] * len(lengths)
        for name in [*CLASHING_COLUMNS, "bin", "sequence_id"]
    }
    return spark.createDataFrame(pa.table(extra_columns | {"length": lengths}))


def test_best_fit_selects_tightest_bin():
    assert best_fit([7, 6, 3, 4, 10], 10) == ([0, 1, 0, 1, 4], [0, 0, 7, 6, 0])
    with pytest.raises(ValueError, match="cannot be packed"):
        best_fit([11], 10)


def test_sequences_contain_every_token_exactly_once(spark):
    rows = [(1, "a " * 2047), (2, "a " * 2048), *edge_case_documents()]
    packed = pack(
        tokenize_into_pieces(documents(spark, rows), tokenizer_file(TOKENIZER))
    )
    pieces = packed.collect()
    expected_pieces = Counter()
    for doc_id, text in rows:
        ids = token_ids(TOKENIZER, text)
        expected_pieces.update(
            (doc_id, i // 2048, i, pack_token_ids(ids[i : i + 2048]))
            for i in range(0, len(ids), 2048)
        )
    assert (
        Counter((row.doc_id, row.piece, row.start, row.ids) for row in pieces)
        == expected_pieces
    )
    expected_sequences = {
        key: b"".join(piece.ids for piece in group)
        for key, group in group_and_check_sequences(pieces, 2048).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == expected_sequences


def test_merges_underfilled_bins_across_tasks(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 40) for _ in range(2000)]
    rows = pack(make_pieces_df(spark, lengths), 2048, items_per_task=20).collect()
    assert sorted(row.length for row in rows) == sorted(lengths) and {
        row.item for row in rows
    } == {"extra"}
    assert len(group_and_check_sequences(rows, 2048)) <= 1.2 * math.ceil(
        sum(lengths) / 2048
    )


def test_packing_terminates_when_no_bins_can_be_merged(spark):
    assert (
        len(
            group_and_check_sequences(
                pack(make_pieces_df(spark, [6] * 100), 10, items_per_task=10).collect(),
                10,
            )
        )
        == 100
    )


def test_empty_table(spark):
    assert (
        pack(
            tokenize_into_pieces(documents(spark, []), tokenizer_file(TOKENIZER))
        ).collect()
        == []
    )
