"""Serialization of accident rows to and from JSON messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from roadlake.functions import json_text
from roadlake.operators.frames import with_column_no_pushdown
from roadlake.operators.records import normalize_records, restore_types
from roadlake.schema import (
    FIELD_TYPES,
    FIELDS,
    MESSAGE_ORDER,
    MESSAGE_TYPES,
    SOURCE_NAMES,
    require_columns,
)

DEAD_LETTER_TYPES = MESSAGE_TYPES | {"reason": "string"}


def encode_json(accidents: DataFrame) -> DataFrame:
    """Serialize each typed row to a ``payload`` with the 16 fields under their source names, including nulls."""
    require_columns(accidents.columns, FIELDS, "publishing")
    values = {SOURCE_NAMES[name]: col(name) for name in FIELDS}
    float_keys = [
        SOURCE_NAMES[name] for name, dtype in FIELD_TYPES.items() if dtype == "double"
    ]
    return accidents.select(json_text.json_object(values, float_keys).alias("payload"))


def mark_readable(messages: DataFrame) -> DataFrame:
    """Add ``is_readable``: whether the payload is exactly one well-formed JSON object."""
    return messages.withColumn("is_readable", json_text.is_json_object(col("payload")))


def parse_messages(messages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Add ``is_readable`` and the accident fields as strings, taken verbatim from the payload."""
    values = json_text.json_fields(
        col("payload"), [SOURCE_NAMES[name] for name in fields]
    )
    parsed_cols = {"is_readable": col("_values").isNotNull()}
    parsed_cols |= {name: col("_values")[SOURCE_NAMES[name]] for name in fields}
    return (
        with_column_no_pushdown(messages, "_values", values)
        .withColumns(parsed_cols)
        .drop("_values")
    )


def decode_json(messages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the readable messages with their accident fields as strings."""
    return parse_messages(messages, fields).where("is_readable").drop("is_readable")


def dead_letters(marked_messages: DataFrame) -> DataFrame:
    """Return the messages marked unreadable, unchanged, with a ``reason`` of ``empty`` or ``malformed``."""
    reason = when(
        json_text.trim_white_space(col("payload")) != "", "malformed"
    ).otherwise("empty")
    return marked_messages.where(~col("is_readable")).select(
        *MESSAGE_TYPES, reason.alias("reason")
    )


def decode_typed_messages(
    messages: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Decode the readable messages, replacing the payload with typed accident fields."""
    return restore_types(decode_json(messages, fields)).drop("payload")


def decode_normalized_messages(
    messages: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Decode like ``decode_typed_messages``, applying the same normalization as the raw zone."""
    return restore_types(normalize_records(decode_json(messages, fields))).drop(
        "payload", "year"
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest typed message and ``n_messages`` per accident, ignoring null accident numbers."""
    other_cols = [
        name for name in reports.columns if name not in ("num_acc", *MESSAGE_ORDER)
    ]
    return (
        reports.where(col("num_acc").isNotNull())
        .groupBy("num_acc")
        .agg(
            F.max(struct(*MESSAGE_ORDER, *other_cols)).alias("latest"),
            count("*").alias("n_messages"),
        )
        .select("num_acc", "latest.*", "n_messages")
    )
