"""Search document schema, index mapping and incremental index updates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from roadlake.functions.geo import is_valid_point
from roadlake.operators.joins import join_small_left
from roadlake.schema import ONE_HOT_COLUMNS, PROCESSED_TYPES

INDEX_NAME = "accidents"
DOCUMENT_TYPES = PROCESSED_TYPES | {"location": "struct<lat: double, lon: double>"}
# Fields shown in search results; changes to other fields do not require reindexing.
SEARCHED_FIELDS = ("an", "dep", "gps", "com", "adr", "hrmn", "lat", "lon")


def index_mapping() -> dict:
    """Build the search index mapping, with codes as keywords and the address as full text."""
    index_types = {"string": "keyword", "int": "integer", "double": "float"}
    overrides = {"adr": {"type": "text"}, "location": {"type": "geo_point"}}
    overrides |= {name: {"type": "float", "index": False} for name in ONE_HOT_COLUMNS}
    fields = {
        name: overrides.get(name) or {"type": index_types[dtype]}
        for name, dtype in DOCUMENT_TYPES.items()
    }
    return {"mappings": {"properties": fields}}


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates; negative and zero values are allowed."""
    return df.where(is_valid_point())


def with_location(df: DataFrame) -> DataFrame:
    """Add the ``location`` geo point column."""
    return df.withColumn("location", struct("lat", "lon"))


def to_documents(processed_df: DataFrame) -> DataFrame:
    """Convert each processed row with valid coordinates to a typed search document."""
    located_df = with_location(filter_valid_coordinates(processed_df))
    return located_df.select(
        *[col(name).cast(dtype) for name, dtype in DOCUMENT_TYPES.items()]
    )


def document_changes(previous_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the ``index_action`` and new search fields for each accident whose document is out of date.

    ``updates_df`` holds the new row of every accident that may have changed; other accidents are ignored.
    """
    document = when(is_valid_point(), struct(*SEARCHED_FIELDS))
    indexed_df = filter_valid_coordinates(previous_df).select(
        "num_acc", document.alias("before")
    )
    before, after = col("before"), col("after")
    action = (
        when(before.isNull(), "create")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        join_small_left(
            updates_df.select("num_acc", document.alias("after")), indexed_df, "num_acc"
        )
        .where(~before.eqNullSafe(after))
        .select("num_acc", action.alias("index_action"), "after.*")
    )
