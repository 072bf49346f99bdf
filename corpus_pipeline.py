"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input schema, including
any extra columns. Null text is treated as empty and remains null. Empty input produces empty output.

    python corpus_pipeline.py <data folder> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from roadlake.llm.decontamination import drop_contaminated
from roadlake.llm.near_duplicates import drop_near_duplicates
from roadlake.llm.packing import assemble_sequences, tokenize_into_pieces, pack
from roadlake.llm.pii import SpanClassifier, redact_personal_data
from roadlake.llm.queries import (
    PACKING_TOKENIZER,
    read_corpus_table,
    packing_plan,
    toxicity_lexicon,
)
from roadlake.llm.tokenizing import tokenizer_file
from roadlake.llm.toxicity import drop_toxic
from roadlake.session import build_session
from roadlake.workspace import clear_scratch, materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels table; duplicate rows are classified alike."""
    return drop_toxic(docs, toxicity_lexicon(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated rows, exact duplicates and near-duplicates, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs)


def without_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages from the benchmark table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars``. No documents are dropped."""
    return redact_personal_data(docs, SpanClassifier.fit(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each piece a position in a sequence of at most 2,048 tokens."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_contaminated),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def _apply_stages(spark: SparkSession, stages: list[tuple], sf_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    return _apply_stages(spark, STAGES, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Like ``run``, but write token ID sequences to a new Parquet folder instead of returning the packing plan."""
    pieces = tokenize_into_pieces(
        _apply_stages(spark, STAGES[:-1], sf_dir), tokenizer_file(PACKING_TOKENIZER)
    )
    assemble_sequences(pack(pieces)).write.parquet(output)


def main() -> None:
    """Write the packed sequences and clean up intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir",
        metavar="data_dir",
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="new folder for the sequences")
    args, spark = parser.parse_args(), build_session()
    try:
        write_sequences(spark, **vars(args))
    finally:
        clear_scratch(spark)


if __name__ == "__main__":
    main()
