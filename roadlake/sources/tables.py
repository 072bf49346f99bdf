"""Tables in a data directory, each stored as a Parquet file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from roadlake.schema import CLEANED_TYPES, MESSAGE_TYPES, RAW_TYPES, ddl

TABLE_TYPES = {
    "accidents": CLEANED_TYPES,
    "raw_zone": RAW_TYPES | {"folder_year": "int", "file_name": "string"},
    "yearly_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "topic_messages": MESSAGE_TYPES,
    "saved_searches": {
        "search_id": "bigint",
        "deps": "array<string>",
        "an_from": "int",
        "an_to": "int",
        "hour_from": "int",
        "hour_to": "int",
        "words": "string",
        "box": "struct<south: double, west: double, north: double, east: double>",
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(ddl(TABLE_TYPES[name])).parquet(table_path(data_dir, name))
