"""PII detection and redaction using weak supervision (Ratner et al., NeurIPS 2016).

Pattern, gazetteer and context labelers vote on every candidate span in the corpus. Expectation-maximisation
estimates each labeler's accuracy from their agreement, and the resulting probabilistic labels train a span classifier.
Validated email addresses, IP addresses, card and phone numbers are always reported; the classifier decides the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from roadlake.llm.batches import apply_text_udf
from roadlake.llm.logistic import fit_logistic, sigmoid
from roadlake.llm.pii_labelers import (
    BASE_KINDS,
    KINDS,
    LABELERS,
    Span,
    find_candidates,
    extract_span_features,
    apply_labelers,
)
from roadlake.llm.rows import row_struct, replace_text

# A candidate with no positive votes is more likely not to be PII.
_PRIOR_LOG_ODDS = -1.0
# Labelers are designed to be better than chance: each starts with this prior accuracy and pseudo-count.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.9, 20
_ACCURACY_RANGE = 0.55, 0.99
_EM_STEPS = 100
_VOTE_PENALTY, _TRAIT_PENALTY = 0.01, 1.0
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, ignoring abstentions, by EM over distinct vote patterns and their counts."""
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_EM_STEPS):
        pii_probs = sigmoid(_PRIOR_LOG_ODDS + votes @ _log_odds(accuracies))
        n_correct = (counts * pii_probs) @ (votes > 0) + (counts * (1 - pii_probs)) @ (
            votes < 0
        )
        smoothed = (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        accuracies = np.clip(smoothed, *_ACCURACY_RANGE)
    return accuracies


def _extract_features(text: str, span: Span) -> list[int]:
    return apply_labelers(text, span) + extract_span_features(text, span)


def _with_candidates(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with its candidate spans, using each kind's ``trigger`` regex as a prefilter."""
    triggers = {kind.trigger for kind in KINDS.values()}
    matches = {
        trigger: pc.match_substring_regex(texts, trigger).to_pylist()
        for trigger in triggers
    }
    for i, text in enumerate(texts.to_pylist()):
        yield text, [
            span
            for name, kind in KINDS.items()
            if matches[kind.trigger][i]
            for span in find_candidates(text, name)
        ]


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on labeler votes and span features, with the labelers' estimated ``accuracies``."""

    accuracies: dict[str, float]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, docs: DataFrame) -> "SpanClassifier":
        """Fit on all candidate spans in ``docs``. If there are none, the labelers keep their prior accuracy.

        Only distinct feature vectors and their counts are collected to the driver; fewer than 20,000 are possible.
        """

        def featurize(texts: pa.Array) -> pa.Array:
            rows = [
                [_extract_features(text, span) for span in spans]
                for text, spans in _with_candidates(texts)
            ]
            return pa.array(rows, pa.list_(pa.list_(pa.int8())))

        featurized = docs.select(
            apply_text_udf(featurize, "array<array<tinyint>>").alias("rows")
        )
        count_rows = sorted(
            featurized.select(explode("rows").alias("features"))
            .groupBy("features")
            .count()
            .collect()
        )
        n_labelers = len(LABELERS)
        n_features = len(_extract_features("", Span("name", 0, 0)))
        features = np.array([row["features"] for row in count_rows], float).reshape(
            -1, n_features
        )
        counts = np.array([row["count"] for row in count_rows], float)
        accuracies = estimate_accuracies(features[:, :n_labelers], counts)

        # Add synthetic single-vote examples so that labelers that never fire on this corpus still get weights.
        one_hot_votes = np.eye(n_labelers, n_features)
        examples = np.vstack([features, one_hot_votes, -one_hot_votes])
        rows, columns = np.nonzero(examples)
        weights, bias = fit_logistic(
            (rows, columns, examples[rows, columns]),
            targets=sigmoid(
                _PRIOR_LOG_ODDS + examples[:, :n_labelers] @ _log_odds(accuracies)
            ),
            penalties=np.where(
                np.arange(n_features) < n_labelers, _VOTE_PENALTY, _TRAIT_PENALTY
            ),
            row_weights=np.append(1 + np.log(counts), np.ones(2 * n_labelers)),
        )
        return cls(dict(zip(LABELERS, accuracies.tolist(), strict=True)), weights, bias)

    def accepted(self, text: str, candidates: list[Span]) -> list[Span]:
        """Return ``BASE_KINDS`` spans plus predicted positives not nested in an accepted span.

        The result is sorted by start, then by kind.
        """
        accepted_spans, max_end = [], 0
        for span in sorted(candidates, key=lambda span: (span.start, -span.end)):
            if span.kind in BASE_KINDS or (
                span.end > max_end
                and self.weights @ _extract_features(text, span) + self.bias > 0
            ):
                accepted_spans.append(span)
                max_end = max(max_end, span.end)
        return sorted(
            accepted_spans, key=lambda span: (span.start, list(KINDS).index(span.kind))
        )


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans`` (``kind``, with ``start`` and ``end`` in code points).

    Spans are sorted by start, with ties broken by the order of ``KINDS``. A null or empty text has no spans.
    Duplicate input rows each get their own output row.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        detected = [
            list(map(tuple, classifier.accepted(text, spans)))
            for text, spans in _with_candidates(texts)
        ]
        return pa.array(detected, pa.list_(_SPAN))

    return docs.select(
        "doc_id",
        apply_text_udf(
            detect_spans, "array<struct<kind: string, start: long, end: long>>"
        ).alias("spans"),
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return all documents with PII replaced by tags like ``<EMAIL>``; overlapping spans share the first one's tag."""

    def redact(texts: pa.Array) -> pa.Array:
        masked = [
            _mask_spans(text, classifier.accepted(text, spans))
            for text, spans in _with_candidates(texts)
        ]
        return pa.array(masked, pa.string())

    return replace_text(
        docs.select(row_struct(), apply_text_udf(redact, "string").alias("redacted")),
        col("redacted"),
    )
