"""Named queries over the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables in a data directory.

Each query applies one operator to a full table and reports digests instead of raw text and ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from roadlake.llm.decontamination import contamination
from roadlake.llm.near_duplicates import near_duplicate_classes
from roadlake.llm.packing import tokenize_into_pieces, pack
from roadlake.llm.pii import SpanClassifier, find_personal_data
from roadlake.llm.pii_labelers import BASE_KINDS
from roadlake.llm.quality import quality_report
from roadlake.llm.repeats import remove_repeats
from roadlake.llm.site_tree import extract_main_text
from roadlake.llm.token_files import read_tokens, write_tokens
from roadlake.llm.tokenizing import tokenizer_file
from roadlake.llm.toxicity import TOXIC_SCORE, Lexicon, learn_lexicon, toxicity_scores
from roadlake.llm.unigram import count_tokens, read_pieces
from roadlake.sources.tables import table_path
from roadlake.workspace import scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the four base kinds."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    docs = read_corpus_table(spark, data_dir)
    return find_personal_data(docs, SpanClassifier.fit(docs)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation, using a 32,000-piece vocabulary."""
    return count_tokens(
        read_corpus_table(spark, data_dir),
        read_pieces(tokenizer_file("piece_bpe_32k.model")),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding the site template."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_into_pieces(docs, tokenizer_file(PACKING_TOKENIZER))
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 200-byte substrings, with a digest of the remaining bytes."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    report = contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking texts with five-word shingle similarity >= 0.8."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir))


def _is_held_out() -> Column:
    """Flag a deterministic third of the ids as held out from training. Null ids are unlabelled and not held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labelled documents, excluding the held-out set."""
    return learn_lexicon(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels").where(~_is_held_out()),
    )


def lexicon_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    scores = toxicity_scores(
        read_corpus_table(spark, data_dir), toxicity_lexicon(spark, data_dir)
    )
    predicted = (col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repeat counts, and whether it is kept after per-source boilerplate removal."""
    report = quality_report(read_corpus_table(spark, data_dir))
    return report.withColumn(
        "n_removed_lines", size("removed_lines").cast("long")
    ).drop("removed_lines")


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Huffman-coded token ids, then read them back to report location, length and checksum."""
    output_dir = scratch_path(spark, "tokens")
    write_tokens(
        read_corpus_table(spark, data_dir),
        output_dir,
        tokenizer_file("byte_bpe_50k.json"),
    )
    return (
        read_tokens(spark, output_dir).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
