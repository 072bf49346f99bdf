import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlake.llm.minhash import Shingles
from roadlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.brute_force import (
    duplicate_classes,
    probability_jaccard,
    shingle_weights,
)
from tests.llm.corpus import row_counts, documents, edge_case_documents, prose

TEXTS = st.lists(st.sampled_from(["a", "a", "A,", "extraordinarily"]), max_size=25).map(
    " ".join
)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}".replace(".", "")
    return " ".join(words)


def chain(n_texts):
    """Generate texts from a sliding window of words, so that only adjacent texts are near-duplicates."""
    words = prose(100 + 8 * n_texts, "chain").split()
    return [" ".join(words[8 * i : 8 * i + 100]) for i in range(n_texts)]


def expected_duplicates(rows):
    classes = duplicate_classes([text for _, text in rows])
    expected = Counter()
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in classes[text or ""]
        ]
        expected[
            doc_id, min(set(member_ids) - {None}, default=None), len(member_ids)
        ] += 1
    return expected


@settings(max_examples=200)
@given(TEXTS, TEXTS)
def test_similarity_matches_brute_force_and_pruning_preserves_links(left, right):
    shingles = Shingles.of(pa.array([left, right]), 5)
    similarity = probability_jaccard(shingle_weights(left), shingle_weights(right))
    assert shingles.similarity(0, 1) == pytest.approx(similarity)
    assert list(shingles.links(pa.array([0, 1]).to_numpy(), similarity)) == [(1, 0)]


@pytest.mark.parametrize("n_words", [8, 300])
def test_signatures_estimate_weighted_similarity(n_words):
    repeated_phrase = f" {prose(5, 'refrain')}"
    shingles = Shingles.of(
        pa.array(
            [
                prose(n_words, 1) + repeated_phrase * 40,
                prose(n_words * 2, 1) + repeated_phrase * 2,
            ]
        ),
        5,
    )
    left, right = shingles.signatures(8000)
    assert (left == right).mean() == pytest.approx(shingles.similarity(0, 1), abs=0.02)


def test_classes_match_brute_force(spark):
    base = prose(200, "base")
    words = prose(16, "edge").split()
    texts = [
        base,
        base,
        base.upper(),
        *[apply_random_edits(base, n, n) for n in range(1, 9)],
        *chain(12),
        "one two",
        "One, two!",
    ]
    texts += [" ".join(words[:12]), " ".join(words[:14]), " ".join(words[1:])]
    rows = [*enumerate(texts), *edge_case_documents()]
    assert row_counts(
        near_duplicate_classes(documents(spark, rows)),
        "doc_id",
        "class_id",
        "class_size",
    ) == expected_duplicates(rows)


def test_preserves_links_when_groups_span_many_tiles(spark):
    base = prose(150, "family")
    passage = prose(100, "passage")
    shared_prefix_texts = [f"{passage} {prose(30, i)}" for i in range(80)]
    texts = [
        *[apply_random_edits(base, 1 + i % 6, i) for i in range(150)],
        *chain(40),
        *shared_prefix_texts,
    ]
    texts += [
        apply_random_edits(text, 1, i)
        for i, text in enumerate(shared_prefix_texts[:20])
    ]
    rows = list(enumerate(texts))
    classes = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_bytes=4000, crowded_classes=5)
    )
    assert row_counts(
        classes, "doc_id", "class_id", "class_size"
    ) == expected_duplicates(rows)


def test_deduplication_keeps_one_row_per_class(spark):
    base = prose(200, "base")
    rows = [
        (None, base),
        (7, apply_random_edits(base, 1, 1)),
        (3, base),
        (3, base),
        (3, apply_random_edits(base, 2, 2)),
    ]
    rows += [(3, "other"), (5, None), (6, "")]
    docs = documents(spark, rows)
    deduplicated_docs = drop_near_duplicates(docs)
    actual = deduplicated_docs.collect()
    assert deduplicated_docs.dtypes == docs.dtypes and sorted(
        row.doc_id for row in actual
    ) == [3, 3, 5]
    assert (
        {(3, "other"), (5, None)}
        < {(row.doc_id, row.text) for row in actual}
        < set(rows)
    )


def test_empty_table(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
