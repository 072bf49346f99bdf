"""NDJSON bulk files for a search service. Each action line is followed by its document, if any."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    split,
    struct,
    to_json,
)

from roadlake.functions.json_text import json_with_nulls
from roadlake.schema import ddl
from roadlake.sources.editions import current_edition_path

BATCH_SIZE = 1000

_ACTION_TYPE = "map<string, struct<_index: string, _id: string>>"
_ENTRY_SEPARATOR_PATTERN = r'\n(?=\{"(?:index|update|delete)":\{"_index")'


def _action(op_type: str, index: str, doc_id: Column) -> Column:
    metadata = struct(lit(index).alias("_index"), doc_id.alias("_id"))
    return to_json(struct(metadata.alias(op_type)), {"ignoreNullFields": "true"})


def index_entry(index: str, doc_id: Column, document: Column) -> Column:
    """Build a bulk entry that indexes a full document. If the ID is null, the service generates one."""
    return concat_ws("\n", _action("index", index, doc_id), json_with_nulls(document))


def update_entry(index: str, doc_id: Column, fields: Column) -> Column:
    """Build a bulk entry that upserts the given fields, leaving the document's other fields unchanged."""
    update_body = struct(fields.alias("doc"), lit(True).alias("doc_as_upsert"))
    return concat_ws(
        "\n", _action("update", index, doc_id), json_with_nulls(update_body)
    )


def delete_entry(index: str, doc_id: Column) -> Column:
    """Build a bulk entry that deletes a document."""
    return _action("delete", index, doc_id)


def write_batches(
    df: DataFrame, entry: Column, path: str, batch_size: int = BATCH_SIZE
) -> None:
    """Write one entry per row, without a shuffle. Each file is one batch of at most ``batch_size`` entries."""
    df.select(entry).write.mode("append").option("maxRecordsPerFile", batch_size).text(
        path
    )


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty batch file as one row with a ``body`` column."""
    return (
        spark.read.text(current_edition_path(spark, path), wholetext=True)
        .toDF("body")
        .where(col("body") != "")
    )


def read_entries(
    spark: SparkSession, path: str, document_types: Mapping[str, str]
) -> DataFrame:
    """Parse bulk entries into ``verb``, ``index_name``, ``doc_id`` and a ``document`` with the requested fields."""
    entries_df = read_batches(spark, path).select(
        explode(split("body", _ENTRY_SEPARATOR_PATTERN)).alias("entry")
    )
    lines = split("entry", "\n")
    parsed_df = entries_df.select(
        map_entries(from_json(lines[0], _ACTION_TYPE))[0].alias("action"),
        from_json(get(lines, 1), ddl(document_types)).alias("document"),
    )
    return parsed_df.select(
        col("action.key").alias("verb"),
        col("action.value._index").alias("index_name"),
        col("action.value._id").alias("doc_id"),
        "document",
    )
