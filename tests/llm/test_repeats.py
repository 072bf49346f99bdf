import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlake.llm.repeats import remove_repeats, repeat_groups
from roadlake.llm.suffix_array import EnhancedSuffixArray, may_have_repeated_window
from tests.llm.brute_force import repeated_spans
from tests.llm.corpus import row_counts, documents, edge_case_documents, prose

PASSAGE = prose(70, "passage")


def expected_repeats(rows, min_bytes):
    results = repeated_spans([text for _, text in rows], min_bytes)
    sizes = [(doc_id, len((text or "").encode())) for doc_id, text in rows]
    return Counter(
        (*size, *result) for size, result in zip(sizes, results, strict=True)
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("a\0", min_size=8, max_size=24), st.integers(1, 2)),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_array_finds_all_maximal_repeats_and_occurrences(segments):
    matches_by_substring = defaultdict(list)
    for segment_id, (text, copies) in enumerate(segments):
        for copy in range(copies):
            padded = [(segment_id, copy, "start"), *text, (segment_id, copy, "end")]
            for start in range(len(text)):
                for end in range(start + 8, len(text) + 1):
                    matches_by_substring[text[start:end]].append(
                        (segment_id, start, padded[start], padded[end + 1])
                    )
    expected = {
        (len(repeat), frozenset(match[:2] for match in matches))
        for repeat, matches in matches_by_substring.items()
        if len({match[2] for match in matches}) > 1
        and len({match[3] for match in matches}) > 1
    }
    texts, copies = zip(*segments, strict=True)
    array = EnhancedSuffixArray(pa.array(texts), np.array(copies), 8)
    occurrences = list(
        zip(
            array.owners.tolist(),
            (array.starts - array.bounds[array.owners]).tolist(),
            strict=True,
        )
    )
    assert {
        (length, frozenset(occurrences[group]))
        for group, length in array.maximal_repeats()
    } == expected


@given(st.text("ab", min_size=8, max_size=18))
def test_repeated_window_check_has_no_false_negatives(segment):
    windows = [segment[i : i + 8] for i in range(len(segment) - 7)]
    assert may_have_repeated_window(segment.encode(), 8) or len(set(windows)) == len(
        windows
    )


def test_remove_repeats_matches_brute_force(spark):
    ascii_text = prose(200, "plain").encode("ascii", "ignore").decode()
    texts = [
        *[f"{prose(i, i)} {PASSAGE} {prose(30, -i)}" for i in range(1, 9)],
        f"<{ascii_text[:200]}>",
        f"[{ascii_text[:200]}]",
        f"<{ascii_text[300:499]}>",
        f"[{ascii_text[300:499]}]",
        ascii_text[600:750],
        ascii_text[750:900],
        ascii_text[600:900],
        f"{prose(50, 'again')} - {prose(50, 'again')}",
        "q" * 200,
        "r" * 201,
        "ab" * 101,
        f"{prose(40, 'cut')}é",
        f"{prose(40, 'cut')}è",
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    assert row_counts(remove_repeats(documents(spark, rows))) == expected_repeats(
        rows, 200
    )


def test_skewed_anchors_are_split_without_missing_repeats(spark, as_if_huge):
    quote = prose(4, "quote")
    rows = [
        (i % 35, f"{prose(3, i % 7)} {quote} {prose(3, i % 11)} {prose(4, i)}")
        for i in range(40)
    ]
    rows += [(1, "ab" * 40), *[(2, prose(12, "copies"))] * 5]
    assert row_counts(
        remove_repeats(documents(spark, rows), min_bytes=48, variants_per_array=2)
    ) == expected_repeats(rows, 48)


def test_groups_list_all_occurrences(spark):
    texts = [f"{prose(i, i)}{i}{PASSAGE}{i}" for i in range(5)] + [prose(90, "alone")]
    groups = defaultdict(list)
    for row in repeat_groups(documents(spark, list(enumerate(texts)))).collect():
        groups[row.group_id].append(
            (row.doc_id, texts[row.doc_id].encode()[row.start : row.end])
        )
    assert groups
    for occurrences in groups.values():
        assert sorted(occurrences) == [
            (doc_id, occurrences[0][1]) for doc_id in range(5)
        ]


def test_groups_are_maximal_across_full_documents(spark, as_if_huge):
    passage = prose(500, "long")
    quoting_texts = [f"{prose(20, i)}{i // 2}{passage}{i}" for i in range(4)]
    doubled_text = f"{prose(60, 'twice')}+{prose(60, 'twice')}"
    rows = [
        *enumerate([*quoting_texts, f"<{passage[1000:1600]}>", doubled_text, None, ""]),
        *[(9, prose(150, "row"))] * 2,
    ]
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    groups = defaultdict(list)
    covered_offsets = defaultdict(set)
    for group_id, doc_id, start, end in repeat_groups(documents(spark, rows)).collect():
        groups[group_id, dict(texts)[doc_id][start:end]].append((doc_id, start))
        covered_offsets[doc_id].update(range(start, end))

    repeats = [repeat for _, repeat in groups]
    assert len(set(repeats)) == len({group_id for group_id, _ in groups}) == len(groups)
    assert {
        text.encode() for text in (passage, passage[1000:1600], rows[-1][1])
    } <= set(repeats)
    for (_, repeat), occurrences in groups.items():
        pattern = re.compile(b"(?=" + re.escape(repeat) + b")")
        matches = [
            (doc_id, text, match.start())
            for doc_id, text in texts
            for match in pattern.finditer(text)
        ]
        assert sorted(occurrences) == [(doc_id, start) for doc_id, _, start in matches]
        for neighbors in zip(
            *[(text[:i][-1:], text[i + len(repeat) :][:1]) for _, text, i in matches],
            strict=True,
        ):
            assert len(set(neighbors)) > 1 or b"" in neighbors
    for (doc_id, _), (spans, _) in zip(
        rows, repeated_spans([text for _, text in rows], 200), strict=True
    ):
        assert covered_offsets[doc_id] == {
            offset for span in spans for offset in range(*span)
        }


def test_returns_no_groups_without_repeats(spark):
    assert repeat_groups(documents(spark, [(1, None), (2, "short")])).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_remove_repeats_handles_empty_null_and_short_input(spark, rows):
    assert row_counts(remove_repeats(documents(spark, rows))) == expected_repeats(
        rows, 200
    )
