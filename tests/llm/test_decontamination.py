from collections import Counter

from roadlake.llm.decontamination import (
    contamination,
    drop_contaminated,
    remove_passages,
)
from tests.llm import brute_force
from tests.llm.corpus import row_counts, documents, edge_case_documents, prose

QUESTION = prose(20, "question")
UNNAMED = prose(13, "unnamed")
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"{QUESTION} too"),
    (2, "Two, Words"),
]
BENCHMARK_ITEMS += [(None, UNNAMED), (3, None), (4, "?")]
ROWS = [
    (1, f"Before: {QUESTION.replace('b', 'B').replace(' ', ', ')}! After."),
    (2, f"{prose(247, 2)} {UNNAMED}"),
    (3, f"{prose(248, 3)} {UNNAMED}"),
    (4, " ".join(QUESTION.split()[:12])),
    (5, "two words two_WORDS and two"),
    (5, "two words two_WORDS and two"),
    (6, QUESTION.upper()),
    (None, QUESTION),
    *edge_case_documents(),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def expected_contamination(rows):
    results = brute_force.contamination([text for _, text in rows], BENCHMARK_ITEMS)
    return Counter(
        (doc_id, *result) for (doc_id, _), result in zip(rows, results, strict=True)
    )


def test_contamination_matches_brute_force(spark):
    assert row_counts(
        contamination(documents(spark, ROWS), benchmark(spark))
    ) == expected_contamination(ROWS)


def test_contamination_matches_brute_force_without_broadcast(spark, as_if_huge):
    rows = ROWS[:8] + [(7, QUESTION)] * 5
    assert row_counts(
        contamination(documents(spark, rows), benchmark(spark))
    ) == expected_contamination(rows)


def test_drops_only_contaminated_documents(spark):
    docs = documents(spark, ROWS)
    filtered_docs = drop_contaminated(docs, benchmark(spark))
    assert filtered_docs.dtypes == docs.dtypes
    assert Counter(ROWS) - row_counts(filtered_docs, "doc_id", "text") == Counter(
        ROWS[i] for i in (0, 1, 4, 5, 7)
    )


def test_removes_contaminated_passages(spark):
    cleaned_docs = remove_passages(
        documents(spark, [ROWS[0], ROWS[3], ROWS[4], (8, None)]), benchmark(spark)
    )
    expected = [
        (1, "Before: After.", 14),
        (*ROWS[3], len(ROWS[3][1])),
        (5, "and two", 7),
        (8, None, None),
    ]
    assert row_counts(cleaned_docs, "doc_id", "text", "n_chars") == Counter(expected)


def test_empty_tables(spark):
    assert contamination(documents(spark, []), benchmark(spark)).collect() == []
    assert row_counts(
        contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    ) == {(1, 2, (), (), False): 1}
