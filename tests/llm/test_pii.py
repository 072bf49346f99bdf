"""All names, addresses, numbers and keys in these tests are synthetic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadlake.llm.pii import (
    SpanClassifier,
    estimate_accuracies,
    find_personal_data,
    redact_personal_data,
)
from roadlake.llm.pii_labelers import BASE_KINDS, find_candidates
from tests.llm.brute_force import base_spans
from tests.llm.corpus import row_counts, documents, edge_case_documents

TEXT_FRAGMENTS = [
    *"a@.+- (1)é_",
    *"255 256 0001. 1.2. b.c x@y. 000000".split(),
    "4111 1111 1111 1111",
    "+1 555 0100 123",
]
REDACTION_CASES = {
    "😀 write to jo@example.org or 203.0.113.9.": "😀 write to <EMAIL> or <IP>.",
    "Pay 4111-1111-1111-1111, call +1 (202) 555-0100.": "Pay <CARD>, call <PHONE>.",
    "version 10.0.0.1": "version <IP>",
    "203.0.113.9@example.org": "<EMAIL>",
    'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'token = "<SECRET>"',
    "Dear Maria Examplez, ship to 12 Sample Street": "Dear <NAME>, ship to <ADDRESS>",
    "SSN 123-45-6789, born 01/02/1990": "SSN <NATIONAL_ID>, born <BIRTH_DATE>",
    "IBAN DE89 3704 0044 0532 0130 00 or jo [at] example [dot] org": "IBAN <IBAN> or <SPELLED_EMAIL>",
    "phone (202) 555-0100": "phone <LOCAL_PHONE>",
}
NON_PII_TEXTS = [
    "4111 1111 1111 1112 and 1.2.3.456",
    "The Green Valley opened on 01/02/1990",
    "order 123456789",
]
NON_PII_TEXTS.append("1" * 30_000)


@settings(max_examples=600)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=16).map("".join))
def test_base_spans_match_brute_force(text):
    actual = [span for kind in BASE_KINDS for span in find_candidates(text, kind)]
    assert sorted(actual, key=lambda span: span.start) == base_spans(text)


def test_estimates_labeler_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((40_000, 1)) < 0.27, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((40_000, 4)) < accuracies, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )
    assert estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_redacts_pii_and_preserves_other_text(spark):
    rows = [*enumerate([*REDACTION_CASES, *NON_PII_TEXTS]), *edge_case_documents()]
    docs_df = documents(spark, rows)
    redacted_df = redact_personal_data(docs_df, SpanClassifier.fit(docs_df))
    expected = [(doc_id, REDACTION_CASES.get(text, text)) for doc_id, text in rows]
    assert redacted_df.dtypes == docs_df.dtypes
    assert row_counts(redacted_df, "doc_id", "text", "n_chars") == Counter(
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    )


def test_classifier_fit_on_empty_corpus_falls_back_to_labeler_votes(spark):
    classifier = SpanClassifier.fit(documents(spark, []))
    assert find_personal_data(documents(spark, []), classifier).collect() == []
    spans_df = find_personal_data(
        documents(spark, [(1, "😀 a@b.org SSN 123-45-6789"), (2, None)]), classifier
    )
    assert row_counts(spans_df) == Counter(
        [(1, (("email", 2, 9), ("national_id", 14, 25))), (2, ())]
    )
