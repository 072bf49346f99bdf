"""Score documents for toxicity with a weighted lexicon, and learn that lexicon from labelled documents."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    desc,
    explode,
    greatest,
    left,
    length,
    lit,
    log,
    split,
    trim,
    when,
    xxhash64,
)

from roadlake.llm.batches import apply_text_udf, cache_per_worker
from roadlake.llm.lexicon import STEM_WILDCARD, TermMatcher, fold
from roadlake.llm.logistic import fit_logistic, sigmoid
from roadlake.llm.rows import row_struct
from roadlake.workspace import materialize

TOXIC_SCORE = 0.7
MAX_LABELLED_ROWS = 200_000
MAX_TERMS = 20_000

_SHORT_TEXT_WORDS, _LENGTH_POWER = 100, 0.75
_STEM_LENGTHS = range(4, 8)
_MIN_ODDS_RATIO, _MIN_EVIDENCE = 5.0, 4.0
_MIN_NON_TOXIC_COUNT = 3
# Scale of the prior: a term with this log-likelihood ratio is expected to have a weight of about 1.
_EVIDENCE_PER_WEIGHT = 7.0


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases that suppress matches inside them, and the log odds of a text with no matches."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0


def _length_norm(normalized: str) -> float:
    """Return the length normalization divisor for a text's summed term weights.

    It stops incidental matches from accumulating in long texts, but grows too slowly to mask an abusive paragraph.
    """
    return (1 + (normalized.count(" ") - 1) / _SHORT_TEXT_WORDS) ** _LENGTH_POWER


def _score(docs: DataFrame, lexicon: Lexicon) -> Column:
    get_matcher = cache_per_worker(
        docs.sparkSession, TermMatcher, list(lexicon.weights), list(lexicon.exceptions)
    )
    weights = list(lexicon.weights.values())
    bias = lexicon.bias

    def log_odds(normalized: str) -> float:
        return bias + sum(
            weights[term] for term, _ in get_matcher().hits(normalized)
        ) / _length_norm(normalized)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(np.array([log_odds(fold(text)) for text in texts.to_pylist()]))
        )

    return apply_text_udf(score_texts, "double").alias("score")


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each document's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its text.

    Null or empty text scores the same as text with no matching terms. Duplicate documents each produce a row.
    """
    return docs.select("doc_id", _score(docs, lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXIC_SCORE
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged."""
    return (
        docs.select(row_struct(), _score(docs, lexicon))
        .where(col("score") < threshold)
        .select("row.*")
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return the distinct normalized texts of at most ``max_rows`` labelled ids, with ``toxic`` as 0 or 1."""
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    labels_by_id = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = materialize(labels_by_id.orderBy(xxhash64("doc_id")).limit(max_rows))
    normalized = apply_text_udf(
        lambda texts: pa.array(map(fold, texts.to_pylist()), pa.string()), "string"
    )
    labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    return materialize(
        labelled_docs.select(normalized.alias("text"), "toxic").distinct()
    )


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return words and stems that are strongly overrepresented in toxic texts, with their log-likelihood ratios."""
    occurrences = examples.select(
        explode(array_distinct(split(trim("text"), " "))).alias("word"), "toxic"
    )
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("all")
        )
    )
    n_toxic, n_total = word_counts.agg(F.sum("toxic"), F.sum("all")).first()
    base_rate = ((n_toxic or 0) + 1) / ((n_total or 0) + 2)

    stems = [
        when(length("word") >= n, concat(left("word", lit(n)), lit(STEM_WILDCARD)))
        for n in _STEM_LENGTHS
    ]
    terms = word_counts.select(
        explode(array("word", *stems)).alias("term"), "toxic", "all"
    ).where(col("term") != "")
    term_counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all")
    )
    toxic = col("toxic")
    non_toxic = col("all") - col("toxic")

    def llr_component(count: Column, expected_rate: float) -> Column:
        return count * log(greatest(count, lit(1)) / (col("all") * expected_rate))

    candidates = term_counts.where(
        toxic * (1 - base_rate) >= _MIN_ODDS_RATIO * non_toxic * base_rate
    )
    scored_terms = candidates.select(
        "term",
        (
            llr_component(toxic, base_rate) + llr_component(non_toxic, 1 - base_rate)
        ).alias("evidence"),
    )
    top_terms = (
        scored_terms.where(col("evidence") >= _MIN_EVIDENCE)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return dict(top_terms.collect())


def _find_exception_phrases(
    examples: DataFrame, terms: list[str], max_phrases: int
) -> list[str]:
    """Return bigrams that contain a matched word and occur in several non-toxic texts but no toxic ones."""
    get_matcher = cache_per_worker(examples.sparkSession, TermMatcher, terms)

    def extract_bigrams(normalized: str) -> list[str]:
        bigrams = set()
        for _, start in get_matcher().hits(normalized):
            end = normalized.index(" ", start)
            if start > 1:
                bigrams.add(normalized[normalized.rindex(" ", 0, start - 1) + 1 : end])
            if end < len(normalized) - 1:
                bigrams.add(normalized[start : normalized.index(" ", end + 1)])
        return list(bigrams)

    phrases_col = apply_text_udf(
        lambda texts: pa.array(
            map(extract_bigrams, texts.to_pylist()), pa.list_(pa.string())
        ),
        "array<string>",
    )
    occurrences = examples.select(phrases_col.alias("phrases"), "toxic").select(
        explode("phrases").alias("phrase"), "toxic"
    )
    phrase_counts = occurrences.groupBy("phrase").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("all")
    )
    non_toxic_phrases = phrase_counts.where(
        (col("toxic") == 0) & (col("all") >= _MIN_NON_TOXIC_COUNT)
    )
    return [
        row.phrase
        for row in non_toxic_phrases.orderBy(desc("all"), "phrase")
        .limit(max_phrases)
        .collect()
    ]


def _fit_weights(
    examples: DataFrame,
    evidence: dict[str, float],
    exceptions: list[str],
    max_rows: int,
) -> Lexicon:
    """Fit all weights jointly with balanced classes, so no word gains weight just by co-occurring with toxic terms."""
    get_matcher = cache_per_worker(
        examples.sparkSession, TermMatcher, list(evidence), exceptions
    )
    feature_type = pa.struct([("term", pa.int32()), ("amount", pa.float64())])

    def extract_features(normalized: str) -> list[tuple[int, float]]:
        counts = Counter(term for term, _ in get_matcher().hits(normalized))
        norm = _length_norm(normalized)
        return [(term, count / norm) for term, count in counts.items()]

    features_col = apply_text_udf(
        lambda texts: pa.array(
            map(extract_features, texts.to_pylist()), pa.list_(feature_type)
        ),
        "array<struct<term: int, amount: double>>",
    )
    training_rows = examples.select(
        features_col.alias("hits"), "toxic", xxhash64("text", "toxic").alias("order")
    )
    table = training_rows.orderBy("order").limit(max_rows).toArrow()
    features = table["hits"].combine_chunks()
    term_ids, values = (field.to_numpy() for field in features.flatten().flatten())
    labels = table["toxic"].to_numpy()
    weights, bias = fit_logistic(
        (features.value_parent_indices().to_numpy(), term_ids, values),
        targets=labels,
        penalties=(_EVIDENCE_PER_WEIGHT / np.array(list(evidence.values()))) ** 2,
        row_weights=np.where(
            labels, (len(labels) - labels.sum() + 1) / (labels.sum() + 1), 1.0
        ),
        lowest=0.0,
    )
    nonzero_weights = {
        term: weight
        for term, weight in zip(evidence, weights.tolist(), strict=True)
        if weight
    }
    return Lexicon(nonzero_weights, exceptions, bias)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Learn terms, exception phrases and weights from the documents listed in ``labels`` (``doc_id``, ``toxic``).

    Training uses a deterministic sample of at most ``max_labelled_rows`` ids and the top ``max_terms`` terms by
    log-likelihood ratio, with ties broken lexicographically. Null labels and ids are ignored, conflicting labels
    resolve to toxic, and duplicate texts count once. If either class has no examples, all texts get the same score.
    """
    examples = _sample_training_examples(docs, labels, max_labelled_rows)
    evidence = _select_candidate_terms(examples, max_terms)
    return _fit_weights(
        examples,
        evidence,
        _find_exception_phrases(examples, list(evidence), max_terms),
        max_labelled_rows,
    )
