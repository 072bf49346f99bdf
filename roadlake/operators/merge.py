"""Deduplication of raw accident records and upserts of corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from roadlake.functions.clock import normalize_year
from roadlake.functions.text import null_if_empty
from roadlake.operators.joins import join_small_left
from roadlake.operators.messages import get_latest_reports, decode_typed_messages
from roadlake.operators.records import is_missing_field, typed_field
from roadlake.schema import (
    CLEANED_TYPES,
    FIELDS,
    MESSAGE_ID,
    MESSAGE_ORDER,
    MESSAGE_TYPES,
)

# Curated rows store their source message's ordering columns, so an older message can never overwrite them.
CURATED_TYPES = (
    CLEANED_TYPES
    | {"origin": "string"}
    | {name: MESSAGE_TYPES[name] for name in MESSAGE_ORDER}
)


def deduplicate_raw_records(raw_df: DataFrame) -> DataFrame:
    """Keep one unmodified raw row per accident, adding its ``year`` and the duplicate count ``n_copies``.

    Keeps the row with the fewest missing fields, breaking ties by smallest file name, then smallest values.
    Rows without an accident number are not considered duplicates and are all kept.
    """
    n_missing = sum(is_missing_field(name).cast("int") for name in FIELDS)
    accident_id = typed_field("num_acc")
    deduplicated_df = (
        raw_df.where(accident_id.isNotNull())
        .select(
            accident_id.alias("accident"),
            struct(n_missing.alias("n_gaps"), "file_name", *FIELDS).alias("copy"),
        )
        .groupBy("accident")
        .agg(F.min("copy").alias("copy"), count("*").alias("n_copies"))
        .select(*[f"copy.{name}" for name in FIELDS], "n_copies")
    )
    combined_df = deduplicated_df.union(
        raw_df.where(accident_id.isNull()).select(*FIELDS, lit(1))
    )
    return combined_df.select(
        *FIELDS, normalize_year(col("an")).alias("year"), "n_copies"
    )


def to_curated_schema(df: DataFrame, origin: str) -> DataFrame:
    """Conform typed rows to the curated schema. Missing columns and empty departments become null."""
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in CURATED_TYPES.items()
        if name not in df.columns
    }
    overrides = {"origin": lit(origin), "dep": null_if_empty(col("dep"))}
    return df.withColumns(missing_cols | overrides).select(*CURATED_TYPES)


def curated_reports(messages: DataFrame) -> DataFrame:
    """Return the latest message for each accident in the curated schema.

    Messages from one load are contiguous in the log, so rebalance first to avoid decoding them all in a few tasks.
    """
    return to_curated_schema(
        get_latest_reports(
            decode_typed_messages(messages.hint("rebalance", *MESSAGE_ID))
        ),
        "inserted",
    )


def build_upsert_rows(curated_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Build the rows to upsert from ``curated_reports`` output, skipping reports no newer than the existing row.

    A report overwrites all accident fields, while ``grav`` is preserved.
    """
    existing_df = curated_df.select(
        "num_acc", struct("grav", "origin", *MESSAGE_ORDER).alias("old")
    )
    is_new = col("old").isNull()
    is_newer = struct(*MESSAGE_ORDER) > struct(
        *[f"old.{name}" for name in MESSAGE_ORDER]
    )
    origin = when(is_new | (col("old.origin") == "inserted"), "inserted").otherwise(
        "updated"
    )
    return (
        join_small_left(reports, existing_df, "num_acc")
        .where(is_new | is_newer)
        .withColumns({"grav": col("old.grav"), "origin": origin})
        .select(*CURATED_TYPES)
    )
